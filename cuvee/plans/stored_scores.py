"""Reports over stored predictions of earlier model versions (``past_scores``).

All of them read the graded rows (label known), re-scorings included, and reduce
them with aggregations that Spark combines on the map side.  Results are small:
versions x classes x classes at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import EXCLUDED_GRADE
from cuvee.functions.timeparts import utc_month
from cuvee.operators import metrics, ranking
from cuvee.operators import scores as S
from cuvee.sources.tables import load_table, write_table

VERSION = "model_version"


def _graded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.graded(load_table(spark, tables_dir, "past_scores"))


def evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded rows, weighted F1 and accuracy per model version, in one pass."""
    return metrics.evaluate(_graded(spark, tables_dir), by=[VERSION])


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of stored predictions against their grades, per model version."""
    return metrics.weighted_f1(_graded(spark, tables_dir), by=[VERSION])


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of graded stored predictions equal to their grade, per model version."""
    return metrics.accuracy(_graded(spark, tables_dir), by=[VERSION])


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded rows per (model version, true grade, predicted class)."""
    return metrics.confusion_cells(_graded(spark, tables_dir), by=[VERSION])


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of every class seen by each model version."""
    return metrics.per_class(_graded(spark, tables_dir), by=[VERSION])


def top_confusions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent wrong (grade, predicted class) pairs of each version;
    ties by grade, then prediction, ascending."""
    cells = metrics.confusion_cells(_graded(spark, tables_dir), by=[VERSION])
    order = Window.partitionBy(VERSION).orderBy(F.desc("rows"), F.asc("label"), F.asc("prediction"))
    return (
        cells.where(F.col("label") != F.col("prediction"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(VERSION, "rank", "label", "prediction", "rows")
    )


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean negative log probability of the true grade per version (floored at 1e-15)."""
    p = S.true_probability(F.col("probability"), F.col("label"))
    return _graded(spark, tables_dir).groupBy(VERSION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-F.log(p)).alias("log_loss"),
    )


def calibration_bins(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Accuracy against stated confidence (largest probability) in equal-width bins."""
    confidence = F.array_max("probability")
    bin_index = F.least(F.floor(confidence * bins), F.lit(bins - 1)).cast("int")
    return (
        _graded(spark, tables_dir)
        .select(VERSION, confidence.alias("confidence"), bin_index.alias("bin"),
                (F.col("prediction") == F.col("label")).cast("double").alias("hit"))
        .groupBy(VERSION, "bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("confidence").alias("mean_confidence"),
            F.avg("hit").alias("accuracy"),
        )
    )


def class_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each version's probability for a grade ranks the arrivals of that grade above others."""
    return ranking.class_auc(_graded(spark, tables_dir), VERSION)


def f1_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% confidence interval of each version's weighted F1; an arrival's scores are drawn together."""
    found = ranking.f1_intervals(_graded(spark, tables_dir), VERSION, "arrival_id")
    return found.withColumnRenamed("units", "arrivals")


def prediction_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each version predicts each class, graded or not."""
    counts = (
        load_table(spark, tables_dir, "past_scores")
        .groupBy(VERSION, "prediction")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy(VERSION))
    return counts.withColumn("share", F.col("rows") / total)


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of versions, how often their latest predictions for an arrival agree."""
    return S.pairwise_agreement(S.latest_predictions(load_table(spark, tables_dir, "past_scores")))


def evaluate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 and accuracy per version and UTC month of scoring."""
    rows = _graded(spark, tables_dir).withColumn("month", utc_month(F.col("scored_at")))
    return metrics.evaluate(rows, by=[VERSION, "month"])


def evaluate_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 and accuracy per version and producer of the scored arrival.

    Graded scores are first counted per (arrival, version, grade, prediction), which
    Spark combines map-side, so an arrival scored very many times is one row per cell
    before it meets the arrivals.  The counts join the distinct arrivals on
    ``arrival_id``; the skewed producer grouping that follows is again an aggregation
    combined map-side.  Names are attached after aggregation, from the registry.
    """
    cells = (
        _graded(spark, tables_dir)
        .groupBy("arrival_id", VERSION, "label", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    arrivals = load_table(spark, tables_dir, "arrivals").select("arrival_id", "producer_id").dropDuplicates(["arrival_id"])
    located = cells.join(arrivals, "arrival_id", "inner")
    result = metrics.evaluate(located, by=[VERSION, "producer_id"], weight="n")
    producers = load_table(spark, tables_dir, "producers").select("producer_id", "producer_name")
    return result.join(producers, "producer_id", "left").select(
        VERSION, "producer_id", "producer_name", "rows", "f1", "accuracy"
    )


def evaluate_by_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 and accuracy per version and sending lab (trimmed, lower-cased) of
    the scored arrival, to spot a lab whose measurements the models read badly.

    Same plan as ``evaluate_by_producer``: graded scores are counted per (arrival,
    version, grade, prediction) before they meet the distinct arrivals.
    """
    cells = (
        _graded(spark, tables_dir)
        .groupBy("arrival_id", VERSION, "label", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    arrivals = (
        load_table(spark, tables_dir, "arrivals")
        .select("arrival_id", F.lower(F.trim("lab_name")).alias("lab"))
        .dropDuplicates(["arrival_id"])
    )
    return metrics.evaluate(cells.join(arrivals, "arrival_id"), by=[VERSION, "lab"], weight="n")


def exclusion_effect(spark: SparkSession, tables_dir: str, grade: float = EXCLUDED_GRADE) -> DataFrame:
    """Each version's metrics over all graded rows and without rows graded ``grade``.

    One scan: every row feeds the ``excluded = false`` group, and rows not graded
    ``grade`` also feed the ``excluded = true`` group.
    """
    rows = _graded(spark, tables_dir).select(
        VERSION,
        "label",
        "prediction",
        F.explode(
            F.when(F.col("label") != F.lit(grade), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        ).alias("excluded"),
    )
    return metrics.evaluate(rows, by=[VERSION, "excluded"])


def merge_into(spark: SparkSession, current: str | None, batch: DataFrame, output: str) -> DataFrame:
    """Merge a batch of score rows into the current-scores table stored at ``current``
    (none yet when ``None``) and write the result as a new table at ``output``.

    The stored table is only read, never replaced; the merged table is the new
    current one.  Merging the same batch again gives an equal table.
    """
    existing = None if current is None else spark.read.parquet(current)
    return write_table(S.merge_scores(existing, batch), output)


def merge_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all stored predictions into an empty current-scores table and write it."""
    batch = load_table(spark, tables_dir, "past_scores")
    return merge_into(spark, None, batch, workspace.fresh_path(spark, "current_scores"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements stating what the reports above return, over the tables registered
# as views under their own names.  The tests compare each report with its statement.

_GRADED_CLASSES = """
WITH cells AS (
    SELECT model_version, label, prediction, count(*) AS c
    FROM past_scores WHERE label IS NOT NULL
    GROUP BY model_version, label, prediction
), classes AS (
    SELECT model_version, k, sum(n)::DOUBLE AS n, sum(m)::DOUBLE AS m, sum(tp)::DOUBLE AS tp
    FROM (
        SELECT model_version, label AS k, c AS n, 0 AS m,
               CASE WHEN label = prediction THEN c ELSE 0 END AS tp FROM cells
        UNION ALL
        SELECT model_version, prediction AS k, 0 AS n, c AS m, 0 AS tp FROM cells
    ) GROUP BY model_version, k
)
"""

EVALUATE_SQL = _GRADED_CLASSES + """
SELECT model_version, CAST(sum(n) AS BIGINT) AS rows,
       sum(CASE WHEN n > 0 THEN 2 * tp * n / (n + m) ELSE 0 END) / sum(n) AS f1,
       sum(tp) / sum(n) AS accuracy
FROM classes GROUP BY model_version
"""

WEIGHTED_F1_SQL = _GRADED_CLASSES + """
SELECT model_version, sum(CASE WHEN n > 0 THEN 2 * tp * n / (n + m) ELSE 0 END) / sum(n) AS f1
FROM classes GROUP BY model_version
"""

ACCURACY_SQL = """
SELECT model_version, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM past_scores WHERE label IS NOT NULL GROUP BY model_version
"""

CONFUSION_MATRIX_SQL = """
SELECT model_version, label, prediction, count(*) AS rows
FROM past_scores WHERE label IS NOT NULL GROUP BY model_version, label, prediction
"""

PER_CLASS_METRICS_SQL = _GRADED_CLASSES + """
SELECT model_version, k AS class, CAST(n AS BIGINT) AS support, CAST(m AS BIGINT) AS predicted,
       CAST(tp AS BIGINT) AS hits,
       CASE WHEN m > 0 THEN tp / m ELSE 0 END AS precision,
       CASE WHEN n > 0 THEN tp / n ELSE 0 END AS recall,
       2 * tp / (n + m) AS f1
FROM classes
"""

TOP_CONFUSIONS_SQL = """
SELECT model_version, CAST(rank AS INTEGER) AS rank, label, prediction, rows FROM (
    SELECT model_version, label, prediction, count(*) AS rows,
           row_number() OVER (PARTITION BY model_version
                              ORDER BY count(*) DESC, label, prediction) AS rank
    FROM past_scores WHERE label IS NOT NULL AND label <> prediction
    GROUP BY model_version, label, prediction
) WHERE rank <= 10
"""

LOG_LOSS_SQL = """
SELECT model_version, count(*) AS rows,
       avg(-ln(CASE WHEN p IS NULL OR p < 1e-15 THEN 1e-15 ELSE p END)) AS log_loss
FROM (
    SELECT model_version,
           CASE WHEN label >= 0 AND label = floor(label) AND label < len(probability)
                THEN probability[CAST(label AS INTEGER) + 1] END AS p
    FROM past_scores WHERE label IS NOT NULL
) GROUP BY model_version
"""

CALIBRATION_BINS_SQL = """
SELECT model_version, bin, count(*) AS rows, avg(conf) AS mean_confidence,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM (
    SELECT model_version, prediction, label, list_max(probability) AS conf,
           CAST(least(floor(list_max(probability) * 10), 9) AS INTEGER) AS bin
    FROM past_scores WHERE label IS NOT NULL
) GROUP BY model_version, bin
"""

PREDICTION_DISTRIBUTION_SQL = """
SELECT model_version, prediction, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
FROM past_scores GROUP BY model_version, prediction
"""

_LATEST_SCORES = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY arrival_id, model_version
                                     ORDER BY scored_at DESC, score_id DESC) AS r
        FROM past_scores
    ) WHERE r = 1
)
"""

MODEL_AGREEMENT_SQL = _LATEST_SCORES + """
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS arrivals,
       sum(CASE WHEN a.prediction = b.prediction THEN 1 ELSE 0 END)::BIGINT AS agree,
       avg(CASE WHEN a.prediction = b.prediction THEN 1.0 ELSE 0.0 END)::DOUBLE AS agreement
FROM latest a JOIN latest b ON a.arrival_id = b.arrival_id AND a.model_version < b.model_version
GROUP BY a.model_version, b.model_version
"""

EVALUATE_BY_MONTH_SQL = """
WITH cells AS (
    SELECT model_version, date_trunc('month', CAST(timezone('UTC', scored_at) AS DATE))::DATE AS month,
           label, prediction, count(*) AS c
    FROM past_scores WHERE label IS NOT NULL GROUP BY ALL
), classes AS (
    SELECT model_version, month, k, sum(n)::DOUBLE AS n, sum(m)::DOUBLE AS m, sum(tp)::DOUBLE AS tp
    FROM (
        SELECT model_version, month, label AS k, c AS n, 0 AS m,
               CASE WHEN label = prediction THEN c ELSE 0 END AS tp FROM cells
        UNION ALL
        SELECT model_version, month, prediction AS k, 0, c, 0 FROM cells
    ) GROUP BY ALL
)
SELECT model_version, month, CAST(sum(n) AS BIGINT) AS rows,
       sum(CASE WHEN n > 0 THEN 2 * tp * n / (n + m) ELSE 0 END) / sum(n) AS f1,
       sum(tp) / sum(n) AS accuracy
FROM classes GROUP BY model_version, month
"""

EVALUATE_BY_PRODUCER_SQL = """
WITH a AS (SELECT DISTINCT arrival_id, producer_id FROM arrivals),
cells AS (
    SELECT s.model_version, a.producer_id, s.label, s.prediction, count(*) AS c
    FROM past_scores s JOIN a ON s.arrival_id = a.arrival_id
    WHERE s.label IS NOT NULL GROUP BY ALL
), classes AS (
    SELECT model_version, producer_id, k, sum(n)::DOUBLE AS n, sum(m)::DOUBLE AS m, sum(tp)::DOUBLE AS tp
    FROM (
        SELECT model_version, producer_id, label AS k, c AS n, 0 AS m,
               CASE WHEN label = prediction THEN c ELSE 0 END AS tp FROM cells
        UNION ALL
        SELECT model_version, producer_id, prediction AS k, 0, c, 0 FROM cells
    ) GROUP BY ALL
), m AS (
    SELECT model_version, producer_id, CAST(sum(n) AS BIGINT) AS rows,
           sum(CASE WHEN n > 0 THEN 2 * tp * n / (n + m) ELSE 0 END) / sum(n) AS f1,
           sum(tp) / sum(n) AS accuracy
    FROM classes GROUP BY model_version, producer_id
)
SELECT m.model_version, m.producer_id, p.producer_name, m.rows, m.f1, m.accuracy
FROM m LEFT JOIN producers p ON m.producer_id = p.producer_id
"""

EXCLUSION_EFFECT_SQL = """
WITH rows_ AS (
    SELECT model_version, false AS excluded, label, prediction FROM past_scores WHERE label IS NOT NULL
    UNION ALL
    SELECT model_version, true, label, prediction FROM past_scores WHERE label IS NOT NULL AND label <> 3
), cells AS (
    SELECT model_version, excluded, label, prediction, count(*) AS c FROM rows_ GROUP BY ALL
), classes AS (
    SELECT model_version, excluded, k, sum(n)::DOUBLE AS n, sum(m)::DOUBLE AS m, sum(tp)::DOUBLE AS tp
    FROM (
        SELECT model_version, excluded, label AS k, c AS n, 0 AS m,
               CASE WHEN label = prediction THEN c ELSE 0 END AS tp FROM cells
        UNION ALL
        SELECT model_version, excluded, prediction AS k, 0, c, 0 FROM cells
    ) GROUP BY ALL
)
SELECT model_version, excluded, CAST(sum(n) AS BIGINT) AS rows,
       sum(CASE WHEN n > 0 THEN 2 * tp * n / (n + m) ELSE 0 END) / sum(n) AS f1,
       sum(tp) / sum(n) AS accuracy
FROM classes GROUP BY model_version, excluded
"""

MERGE_SCORES_SQL = _LATEST_SCORES + """
SELECT arrival_id, model_version, score_id, scored_at, prediction, probability, label, graded_at
FROM latest
"""

EVALUATE_BY_LAB_SQL = """
WITH a AS (SELECT DISTINCT arrival_id, lower(trim(lab_name)) AS lab FROM arrivals),
cells AS (
    SELECT s.model_version, a.lab, s.label, s.prediction, count(*) AS c
    FROM past_scores s JOIN a ON s.arrival_id = a.arrival_id
    WHERE s.label IS NOT NULL GROUP BY ALL
), classes AS (
    SELECT model_version, lab, k, sum(n)::DOUBLE AS n, sum(m)::DOUBLE AS m, sum(tp)::DOUBLE AS tp
    FROM (
        SELECT model_version, lab, label AS k, c AS n, 0 AS m,
               CASE WHEN label = prediction THEN c ELSE 0 END AS tp FROM cells
        UNION ALL
        SELECT model_version, lab, prediction AS k, 0, c, 0 FROM cells
    ) GROUP BY ALL
)
SELECT model_version, lab, CAST(sum(n) AS BIGINT) AS rows,
       sum(CASE WHEN n > 0 THEN 2 * tp * n / (n + m) ELSE 0 END) / sum(n) AS f1,
       sum(tp) / sum(n) AS accuracy
FROM classes GROUP BY model_version, lab
"""

CLASS_AUC_SQL = """
WITH g AS (SELECT model_version, CAST(label AS DOUBLE) AS label, probability FROM past_scores WHERE label IS NOT NULL),
c AS (SELECT DISTINCT model_version, label AS class FROM g),
s AS (
    SELECT model_version, class, label = class AS hit,
           CASE WHEN class < 0 OR class <> floor(class) OR coalesce(isnan(probability[CAST(class AS INT) + 1]), true) THEN 0
                ELSE probability[CAST(class AS INT) + 1] END AS score
    FROM g JOIN c USING (model_version)
), r AS (
    SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model_version, class, score) - 1) / 2.0 AS place
    FROM s WINDOW w AS (PARTITION BY model_version, class ORDER BY score)
), t AS (
    SELECT model_version, class, count(*) FILTER (hit) AS positives, count(*) FILTER (NOT hit) AS negatives,
           sum(place) FILTER (hit) AS places
    FROM r GROUP BY model_version, class
)
SELECT model_version, class, positives, negatives,
       CASE WHEN negatives > 0 THEN CAST((places - positives * (positives + 1) / 2.0) / positives / negatives AS DOUBLE) END AS auc
FROM t
"""
