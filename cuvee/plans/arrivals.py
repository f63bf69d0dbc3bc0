"""Production scoring and monitoring of arriving samples."""

from __future__ import annotations

import hashlib

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import FEATURES, LABEL
from cuvee.functions import checks
from cuvee.functions.timeparts import hours_between, utc_date, utc_month
from cuvee.operators import metrics
from cuvee.operators import scores as S
from cuvee.operators.prepare import exclude_label, split_valid
from cuvee.plans import model as M
from cuvee.plans.jobs import shared_model_path
from cuvee.sources.tables import load_table, replace_table


def distinct_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per arrival: re-delivered messages are exact copies sharing ``arrival_id``."""
    return arrivals.dropDuplicates(["arrival_id"])


def late_arrivals(spark: SparkSession, tables_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Per UTC day of arrival: distinct arrivals, those more than ``late_hours`` after
    measurement, and the largest lateness in hours."""
    lateness = hours_between(F.col("arrived_at"), F.col("measured_at"))
    return (
        distinct_arrivals(load_table(spark, tables_dir, "arrivals"))
        .select(utc_date(F.col("arrived_at")).alias("day"), lateness.alias("hours"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.sum((F.col("hours") > late_hours).cast("long")).alias("late"),
            F.max("hours").alias("max_lateness_hours"),
        )
    )


def score_distinct_arrivals(pipeline, arrivals: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Predictions for each distinct arrival with complete features.

    Arrivals with a null or NaN feature are quarantined (written to ``quarantine_path``
    when given) and get no prediction.  Copies of a message are identical, so rows are
    split by validity first and each side is de-duplicated on its own: the two outputs
    shuffle disjoint rows instead of de-duplicating the whole feed twice.
    """
    valid, quarantined = split_valid(arrivals, label=None)
    if quarantine_path is not None:
        distinct_arrivals(quarantined).write.parquet(quarantine_path)
    return pipeline.transform(distinct_arrivals(valid)).select(
        "arrival_id", "prediction", vector_to_array("probability").alias("probability")
    )


def predictions_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the predictions for a tables folder's arrivals are kept; read it with ``current_table``."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return workspace.stable_path(spark, f"arrival-predictions/{key}")


def score_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every distinct arrival with the saved pipeline into the predictions table.

    The table has one row per ``arrival_id``.  A rerun replaces its content; see
    ``predictions_path``.
    """
    pipeline = M.load_pipeline(shared_model_path(spark, tables_dir))
    quarantine = workspace.fresh_path(spark, "arrival-quarantine")
    scored = score_distinct_arrivals(pipeline, load_table(spark, tables_dir, "arrivals"), quarantine)
    return replace_table(scored, predictions_path(spark, tables_dir))


def challenger_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the newly trained model agrees with each stored version's latest
    prediction on the arrivals both scored."""
    pipeline = M.load_pipeline(shared_model_path(spark, tables_dir))
    fresh = score_distinct_arrivals(pipeline, load_table(spark, tables_dir, "arrivals")).select(
        "arrival_id", F.col("prediction").alias("new_prediction")
    )
    stored = S.latest_predictions(load_table(spark, tables_dir, "past_scores"))
    return (
        stored.join(fresh, "arrival_id", "inner")
        .groupBy("model_version")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.sum((F.col("prediction") == F.col("new_prediction")).cast("long")).alias("agree"),
        )
        .withColumn("agreement", F.col("agree") / F.col("arrivals"))
    )


def arrival_grades(scores: DataFrame) -> DataFrame:
    """The known grade of each arrival: the label of its latest graded score (by
    ``graded_at``, ties to the larger ``score_id``)."""
    return S.latest_per_key(S.graded(scores), ["arrival_id"], ("graded_at", "score_id"), ("label",))


def evaluate_on_graded_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the newly trained model on arrivals whose grade is known.

    Both the distinct arrivals and the grades are keyed by ``arrival_id``, so they
    meet in one join; each graded arrival with complete features is scored once.
    """
    pipeline = M.load_pipeline(shared_model_path(spark, tables_dir))
    grades = arrival_grades(load_table(spark, tables_dir, "past_scores"))
    graded_arrivals = distinct_arrivals(load_table(spark, tables_dir, "arrivals")).join(grades, "arrival_id")
    valid, _ = split_valid(graded_arrivals, label=None)
    scored = pipeline.transform(valid).select("label", "prediction")
    return metrics.evaluate(scored).select(
        F.lit("new").alias("model_version"), F.col("rows").alias("arrivals"), "f1", "accuracy"
    )


def holdout_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out metrics of the trained pipeline per producer.

    The rows are those the evaluation job scores.  Grouping by producer is an
    aggregation combined map-side, so a producer holding a large share of the rows is
    reduced within each task before the shuffle; names are attached afterwards.
    """
    pipeline = M.load_pipeline(shared_model_path(spark, tables_dir))
    valid = split_valid(exclude_label(load_table(spark, tables_dir, "holdout_samples")))[0]
    result = metrics.evaluate(pipeline.transform(valid), label=LABEL, by=["producer_id"])
    producers = load_table(spark, tables_dir, "producers").select("producer_id", "producer_name")
    return result.join(producers, "producer_id", "left").select(
        "producer_id", "producer_name", "rows", "f1", "accuracy"
    )


def grade_share_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label drift: per UTC month of arrival, each known grade's share among graded
    arrivals, beside that grade's share among the training rows with a usable grade.

    Every month has a row for every grade known on either side, so a grade that vanishes
    shows with a share of 0.  Grades of arrivals come from their latest graded stored
    score.  Both sides are reduced to counts per grade before they meet.
    """
    grades = arrival_grades(load_table(spark, tables_dir, "past_scores"))
    months = distinct_arrivals(load_table(spark, tables_dir, "arrivals")).select(
        "arrival_id", utc_month(F.col("arrived_at")).alias("month")
    )
    monthly = (
        months.join(grades, "arrival_id")
        .groupBy("month", F.col("label").alias("grade"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    training = (
        load_table(spark, tables_dir, "train_samples")
        .where(F.col(LABEL) >= 0)
        .groupBy(F.col(LABEL).cast("double").alias("grade"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per grade: spreading the total over them is a window over a tiny table.
    train_share = training.select("grade", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("train_share"))
    known = monthly.select("grade").union(training.select("grade")).agg(F.collect_set("grade").alias("grades"))
    grid = (
        monthly.select("month", F.lit(1).alias("all")).distinct().join(known.withColumn("all", F.lit(1)), "all")
        .select("month", F.explode("grades").alias("grade"))
    )
    return (
        grid.join(monthly, ["month", "grade"], "left").join(train_share, "grade", "left")
        .withColumn("arrivals", F.coalesce("arrivals", F.lit(0)).cast("long"))
        .withColumn("share", F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy("month")))
        .withColumn("train_share", F.coalesce("train_share", F.lit(0.0)))
        .select("month", "grade", "arrivals", "share", "train_share",
                (F.col("share") - F.col("train_share")).alias("share_diff"))
    )


def arrival_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality of the scoring feed: per sending lab (trimmed, lower-cased) and UTC
    day of arrival, distinct arrivals, those with a null or a NaN feature, and the
    share that scoring has to quarantine.  One aggregation after de-duplication."""
    null_feature = checks.has_null_feature()
    nan_feature = checks.has_nan_feature()
    return (
        distinct_arrivals(load_table(spark, tables_dir, "arrivals"))
        .select(
            F.lower(F.trim("lab_name")).alias("lab"),
            utc_date(F.col("arrived_at")).alias("day"),
            null_feature.alias("has_null"),
            nan_feature.alias("has_nan"),
        )
        .groupBy("lab", "day")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.sum(F.col("has_null").cast("long")).alias("null_feature"),
            F.sum(F.col("has_nan").cast("long")).alias("nan_feature"),
            F.sum((F.col("has_null") | F.col("has_nan")).cast("long")).alias("quarantined"),
        )
        .withColumn("share", F.col("quarantined") / F.col("arrivals"))
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statement stating what ``late_arrivals`` returns; the tests compare them.

LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(*) AS arrivals,
       count(*) FILTER (WHERE (epoch_us(arrived_at) - epoch_us(measured_at)) / 3.6e9 > 24) AS late,
       max((epoch_us(arrived_at) - epoch_us(measured_at)) / 3.6e9)::DOUBLE AS max_lateness_hours
FROM (SELECT DISTINCT * FROM arrivals)
GROUP BY 1
"""

GRADE_SHARE_DRIFT_SQL = """
WITH g AS (
    SELECT arrival_id, label FROM (
        SELECT arrival_id, label,
               row_number() OVER (PARTITION BY arrival_id ORDER BY graded_at DESC, score_id DESC) AS r
        FROM past_scores WHERE label IS NOT NULL
    ) WHERE r = 1
), a AS (SELECT DISTINCT arrival_id, arrived_at FROM arrivals),
m AS (
    SELECT date_trunc('month', CAST(timezone('UTC', a.arrived_at) AS DATE))::DATE AS month,
           g.label AS grade, count(*) AS arrivals
    FROM a JOIN g ON a.arrival_id = g.arrival_id GROUP BY 1, 2
), t AS (
    SELECT CAST(quality AS DOUBLE) AS grade, count(*) / sum(count(*)) OVER () AS train_share
    FROM train_samples WHERE quality >= 0 GROUP BY quality
), k AS (
    SELECT month, grade FROM (SELECT DISTINCT month FROM m), (SELECT grade FROM m UNION SELECT grade FROM t)
), c AS (
    SELECT k.month, k.grade, coalesce(m.arrivals, 0) AS arrivals
    FROM k LEFT JOIN m ON k.month = m.month AND k.grade = m.grade
)
SELECT c.month, c.grade, c.arrivals,
       c.arrivals / sum(c.arrivals) OVER (PARTITION BY c.month) AS share,
       coalesce(t.train_share, 0)::DOUBLE AS train_share,
       c.arrivals / sum(c.arrivals) OVER (PARTITION BY c.month) - coalesce(t.train_share, 0) AS share_diff
FROM c LEFT JOIN t ON c.grade = t.grade
"""

_ANY_NULL = " OR ".join(f"{f} IS NULL" for f in FEATURES)
_ANY_NAN = " OR ".join(f"coalesce(isnan({f}), false)" for f in FEATURES)

ARRIVAL_QUARANTINE_SUMMARY_SQL = f"""
SELECT lower(trim(lab_name)) AS lab, CAST(timezone('UTC', arrived_at) AS DATE) AS day,
       count(*) AS arrivals,
       count(*) FILTER (WHERE {_ANY_NULL}) AS null_feature,
       count(*) FILTER (WHERE {_ANY_NAN}) AS nan_feature,
       count(*) FILTER (WHERE ({_ANY_NULL}) OR ({_ANY_NAN})) AS quarantined,
       (count(*) FILTER (WHERE ({_ANY_NULL}) OR ({_ANY_NAN})))::DOUBLE / count(*) AS share
FROM (SELECT DISTINCT * FROM arrivals)
GROUP BY 1, 2
"""
