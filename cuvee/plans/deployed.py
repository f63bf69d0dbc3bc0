"""Quality of the models that were in production, and when to retrain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.timeparts import utc_month
from cuvee.operators import metrics
from cuvee.operators import scores as S
from cuvee.plans.arrivals import distinct_arrivals
from cuvee.sources.tables import load_table


def live_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics of the deployed model: each arrival is judged only by the version
    that was live when it arrived.

    One row per live version and UTC month of arrival, with all arrivals, those the version
    scored, those graded since, and F1 and accuracy of the latter.  Of several scores the
    latest counts.  Arrivals before the first deployment are left out.
    """
    release = F.struct("live_from", "deployment_id", "model_version")
    # One row: the list of releases, which is short.
    releases = load_table(spark, tables_dir, "deployments").agg(F.collect_list(release).alias("releases"), F.lit(1).alias("all"))
    arrived = distinct_arrivals(load_table(spark, tables_dir, "arrivals").select("arrival_id", "arrived_at"))
    live = F.array_max(F.filter("releases", lambda r: r["live_from"] <= F.col("arrived_at")))["model_version"]
    served = (
        arrived.withColumn("all", F.lit(1)).join(releases, "all")
        .select("arrival_id", live.alias("model_version"), utc_month(F.col("arrived_at")).alias("month"))
        .where("model_version IS NOT NULL")
    )
    key = ["arrival_id", "model_version"]
    latest = S.latest_per_key(load_table(spark, tables_dir, "past_scores"), key, ("scored_at", "score_id"), ("prediction", "label"))
    judged = served.join(latest.withColumn("was_scored", F.lit(1)), key, "left")
    group = ["model_version", "month"]
    counts = judged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("was_scored").alias("scored"), F.count("label").alias("graded")
    )
    quality = metrics.evaluate(judged.where("label IS NOT NULL"), by=group).drop("rows")
    return counts.join(quality, group, "left").select(*group, "arrivals", "scored", "graded", "f1", "accuracy")


def retraining_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and UTC month of scoring, whether the accuracy on graded predictions is
    below the held-out accuracy the version had when it was last trained.

    ``retrain`` is null for a version that was never evaluated on held-out rows.
    """
    reported = load_table(spark, tables_dir, "model_metrics").where("split = 'holdout' AND accuracy IS NOT NULL AND NOT isnan(accuracy)")
    trained = S.latest_per_key(reported, ["model_version"], ("trained_at", "metric_id"), ("accuracy",)).select(
        "model_version", F.col("accuracy").alias("holdout_accuracy")
    )
    monthly = (
        load_table(spark, tables_dir, "past_scores").where("label IS NOT NULL")
        .groupBy("model_version", utc_month(F.col("scored_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    )
    return monthly.join(trained, "model_version", "left").select(
        "model_version", "month", "rows", "accuracy", "holdout_accuracy", (F.col("accuracy") < F.col("holdout_accuracy")).alias("retrain")
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements stating what the two reports return; the tests compare them.

LIVE_MODEL_METRICS_SQL = """
WITH a AS (SELECT DISTINCT arrival_id, arrived_at FROM arrivals),
v AS (
    SELECT arrival_id, model_version, arrived_at FROM (
        SELECT a.*, d.model_version,
               row_number() OVER (PARTITION BY arrival_id ORDER BY live_from DESC, deployment_id DESC) AS r
        FROM a JOIN deployments d ON d.live_from <= a.arrived_at
    ) WHERE r = 1
), s AS (
    SELECT arrival_id, model_version, prediction, label FROM (
        SELECT *, row_number() OVER (PARTITION BY arrival_id, model_version ORDER BY scored_at DESC, score_id DESC) AS r
        FROM past_scores
    ) WHERE r = 1
), j AS (
    SELECT v.model_version, date_trunc('month', CAST(timezone('UTC', v.arrived_at) AS DATE))::DATE AS month,
           s.arrival_id AS scored_id, s.prediction, s.label
    FROM v LEFT JOIN s ON v.arrival_id = s.arrival_id AND v.model_version = s.model_version
), c AS (
    SELECT model_version, month, label, prediction, count(*) AS n FROM j WHERE label IS NOT NULL GROUP BY ALL
), m AS (
    SELECT *, sum(n) OVER (PARTITION BY model_version, month, label) AS nk,
           sum(n) OVER (PARTITION BY model_version, month, prediction) AS mk
    FROM c
), q AS (
    SELECT model_version, month,
           sum(CASE WHEN label = prediction THEN 2.0::DOUBLE * n * nk / (nk + mk) ELSE 0 END) / sum(n) AS f1,
           sum(CASE WHEN label = prediction THEN n ELSE 0 END)::DOUBLE / sum(n) AS accuracy
    FROM m GROUP BY 1, 2
)
SELECT g.*, q.f1, q.accuracy FROM (
    SELECT model_version, month, count(*) AS arrivals, count(scored_id) AS scored, count(label) AS graded FROM j GROUP BY 1, 2
) g LEFT JOIN q ON g.model_version = q.model_version AND g.month = q.month
"""

RETRAINING_TRIGGER_SQL = """
WITH h AS (
    SELECT model_version, accuracy FROM (
        SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY trained_at DESC, metric_id DESC) AS r
        FROM model_metrics WHERE split = 'holdout' AND accuracy IS NOT NULL AND NOT isnan(accuracy)
    ) WHERE r = 1
), m AS (
    SELECT model_version, date_trunc('month', CAST(timezone('UTC', scored_at) AS DATE))::DATE AS month,
           count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
    FROM past_scores WHERE label IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, h.accuracy AS holdout_accuracy, m.accuracy < h.accuracy AS retrain
FROM m LEFT JOIN h ON m.model_version = h.model_version
"""
