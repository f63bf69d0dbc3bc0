"""Data-quality reports and preparation steps over the sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import FEATURES, LABEL
from cuvee.functions import checks
from cuvee.operators import profile
from cuvee.operators.prepare import (
    assemble_features as assemble,
    exclude_label as drop_grade,
    features_array,
    project_label as to_label,
    select_features as pick_features,
    split_valid,
)
from cuvee.plans.arrivals import distinct_arrivals
from cuvee.sources.tables import load_table, write_table


def _both_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """train_samples and holdout_samples stacked, tagged by ``split``."""
    train = load_table(spark, tables_dir, "train_samples").withColumn("split", F.lit("train"))
    hold = load_table(spark, tables_dir, "holdout_samples").withColumn("split", F.lit("holdout"))
    return train.unionByName(hold)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of every grade value (null included) per split."""
    counts = _both_splits(spark, tables_dir).groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def validate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that cannot be fitted or scored, once per reason that applies.

    The quarantined rows are written with all their columns and reasons; the result is
    read from that quarantine table.
    """
    rows = _both_splits(spark, tables_dir).withColumn("reasons", checks.reasons())
    quarantine = write_table(
        rows.where(F.size("reasons") > 0), workspace.fresh_path(spark, "quarantine")
    )
    return quarantine.select("split", "sample_id", "loaded_at", F.explode("reasons").alias("reason"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per split and reason, with their share of the split's rows.

    One aggregation per split counts all rows and each reason; the small result is then
    turned into one row per reason.
    """
    reason_flags = {
        checks.NULL_FEATURE: checks.has_null_feature(),
        checks.NAN_FEATURE: checks.has_nan_feature(),
        checks.NULL_LABEL: F.col(LABEL).isNull(),
        checks.NEGATIVE_LABEL: F.coalesce(F.col(LABEL) < 0, F.lit(False)),
    }
    wide = _both_splits(spark, tables_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.sum(flag.cast("long")).alias(name) for name, flag in reason_flags.items()],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("reason"), F.col(name).alias("rows")) for name in reason_flags])
    )
    return (
        wide.select("split", "total", stacked.alias("r"))
        .select("split", "r.reason", "r.rows", (F.col("r.rows") / F.col("total")).alias("share"))
        .where(F.col("rows") > 0)
    )


def dedupe_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with exact repeats removed (nulls equal nulls, NaN equals NaN),
    written as a table."""
    train = load_table(spark, tables_dir, "train_samples")
    return write_table(train.dropDuplicates(), workspace.fresh_path(spark, "train_samples_dedup"))


def latest_sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently loaded row of every training sample, with its load count.

    One hash aggregation per sample; rows of one sample loaded at one time are copies.
    """
    train = load_table(spark, tables_dir, "train_samples")
    return train.groupBy("sample_id").agg(
        F.max("loaded_at").alias("loaded_at"), F.max_by("producer_id", "loaded_at").alias("producer_id"),
        F.max_by(LABEL, "loaded_at").alias(LABEL), F.count(F.lit(1)).alias("loads"),
    )


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, nulls, NaNs, range, mean and stddev of every feature, per split."""
    return profile.feature_summary(_both_splits(spark, tables_dir), by=["split"])


def feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of every training feature."""
    return profile.quantiles(load_table(spark, tables_dir, "train_samples"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sd of each feature in held-out samples and in arrivals against training,
    with the standardised mean shift."""
    train = profile.moments(load_table(spark, tables_dir, "train_samples")).select(
        "feature", F.col("mean").alias("train_mean"), F.col("sd").alias("train_sd")
    )
    others = (
        profile.moments(load_table(spark, tables_dir, "holdout_samples")).withColumn("compared", F.lit("holdout"))
        .unionByName(
            profile.moments(distinct_arrivals(load_table(spark, tables_dir, "arrivals")))
            .withColumn("compared", F.lit("arrivals"))
        )
        .select("compared", "feature", F.col("mean").alias("other_mean"), F.col("sd").alias("other_sd"))
    )
    pooled = F.sqrt((F.col("train_sd") ** 2 + F.col("other_sd") ** 2) / 2)
    return others.join(train, "feature").select(
        "compared",
        "feature",
        "train_mean",
        "train_sd",
        "other_mean",
        "other_sd",
        F.when(pooled > 0, (F.col("other_mean") - F.col("train_mean")) / pooled).alias("shift"),
    )


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out samples whose eleven measurements equal those of some training sample,
    with the number of distinct training samples matched.

    Training rows are first reduced to those whose vector occurs among the held-out rows,
    which is usually few; that is the one step that shuffles the training table.  They are
    then reduced to a count per distinct measurement vector, so a
    vector shared by very many samples is one row, not a fan-out of pairs.  A held-out
    sample's matches are the sum of those counts over its distinct vectors.  That sum
    counts a training sample twice only when both samples were seen with several
    vectors and share more than one of them; only such doubly-reloaded samples are
    paired, to subtract the overlap.
    """
    key = list(FEATURES)
    train = split_valid(load_table(spark, tables_dir, "train_samples"), label=None)[0]
    hold = split_valid(load_table(spark, tables_dir, "holdout_samples"), label=None)[0]

    def with_vector_count(df: DataFrame) -> DataFrame:
        # Vectors per sample are counted with an aggregation (combined map-side) and
        # joined back, rather than with a window, so a sample seen with very many
        # vectors is never sorted within one task.
        vectors = df.select("sample_id", *key).distinct()
        counts = vectors.groupBy("sample_id").agg(F.count(F.lit(1)).alias("_vectors"))
        return vectors.join(counts, "sample_id")

    shared_rows = train.select("sample_id", *key).join(hold.select(*key).distinct(), key, "left_semi")
    train_vectors = with_vector_count(write_table(shared_rows, workspace.fresh_path(spark, "split_leakage")))
    hold_vectors = with_vector_count(hold)
    per_vector = train_vectors.groupBy(*key).agg(F.count(F.lit(1)).alias("_matches"))
    summed = (
        hold_vectors.join(per_vector, key)
        .groupBy("sample_id")
        .agg(F.sum("_matches").alias("_summed"))
    )
    shared = (
        hold_vectors.where(F.col("_vectors") > 1).select("sample_id", *key)
        .join(
            train_vectors.where(F.col("_vectors") > 1).select(F.col("sample_id").alias("_train_id"), *key),
            key,
        )
        .groupBy("sample_id", "_train_id")
        .agg(F.count(F.lit(1)).alias("_shared"))
        .groupBy("sample_id")
        .agg(F.sum(F.col("_shared") - 1).alias("_overcount"))
    )
    return summed.join(shared, "sample_id", "left").select(
        "sample_id",
        (F.col("_summed") - F.coalesce(F.col("_overcount"), F.lit(0))).cast("long").alias("train_matches"),
    )


def producer_samples_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximately distinct samples per producer.

    HyperLogLog++ sketches are merged across tasks, so a producer holding a large share
    of the rows never gathers its sample ids in one place.  ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return load_table(spark, tables_dir, "train_samples").groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("sample_id", rsd).cast("long").alias("approx_samples"),
    )


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature columns of the training table: everything but the grade and ids."""
    return pick_features(load_table(spark, tables_dir, "train_samples"))


def exclude_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows without grade 3 and without missing grades."""
    return drop_grade(load_table(spark, tables_dir, "holdout_samples")).select("sample_id", "loaded_at", LABEL)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors (as arrays) of training rows whose features are complete."""
    complete = split_valid(load_table(spark, tables_dir, "train_samples"), label=None)[0]
    return features_array(assemble(complete)).select("sample_id", "loaded_at", "features")


def project_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table shape ``(features, label)`` for rows with complete features."""
    complete = split_valid(load_table(spark, tables_dir, "train_samples"), label=None)[0]
    return features_array(to_label(assemble(complete)))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements stating what the reports above return, over the tables registered
# as views under their own names.  The tests compare each report with its statement.

_FEATURE_LIST = ", ".join(FEATURES)
_ANY_NULL = " OR ".join(f"{f} IS NULL" for f in FEATURES)
_ANY_NAN = " OR ".join(f"coalesce(isnan({f}), false)" for f in FEATURES)
_BOTH_SPLITS = """
WITH both_ AS (
    SELECT 'train' AS split, * FROM train_samples
    UNION ALL
    SELECT 'holdout' AS split, * FROM holdout_samples
)
"""

CLASS_DISTRIBUTION_SQL = _BOTH_SPLITS + """
SELECT split, quality, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM both_ GROUP BY split, quality
"""

VALIDATE_SAMPLES_SQL = _BOTH_SPLITS + f"""
SELECT split, sample_id, loaded_at, 'null_feature' AS reason FROM both_ WHERE {_ANY_NULL}
UNION ALL
SELECT split, sample_id, loaded_at, 'nan_feature' FROM both_ WHERE {_ANY_NAN}
UNION ALL
SELECT split, sample_id, loaded_at, 'null_label' FROM both_ WHERE quality IS NULL
UNION ALL
SELECT split, sample_id, loaded_at, 'negative_label' FROM both_ WHERE quality < 0
"""

QUARANTINE_SUMMARY_SQL = _BOTH_SPLITS + f""",
flags AS (
    SELECT split, 'null_feature' AS reason, ({_ANY_NULL}) AS hit FROM both_
    UNION ALL SELECT split, 'nan_feature', ({_ANY_NAN}) FROM both_
    UNION ALL SELECT split, 'null_label', quality IS NULL FROM both_
    UNION ALL SELECT split, 'negative_label', coalesce(quality < 0, false) FROM both_
)
SELECT split, reason, rows, share FROM (
    SELECT split, reason, sum(CASE WHEN hit THEN 1 ELSE 0 END)::BIGINT AS rows,
           avg(CASE WHEN hit THEN 1.0 ELSE 0.0 END)::DOUBLE AS share
    FROM flags GROUP BY split, reason
) WHERE rows > 0
"""

DEDUPE_SAMPLES_SQL = "SELECT DISTINCT * FROM train_samples"

LATEST_SAMPLE_ROWS_SQL = """
SELECT sample_id, loaded_at, producer_id, quality, loads FROM (
    SELECT *, count(*) OVER (PARTITION BY sample_id) AS loads,
           row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) AS r
    FROM train_samples
) WHERE r = 1
"""

FEATURE_SUMMARY_SQL = _BOTH_SPLITS + "\n" + "\nUNION ALL\n".join(
    f"""SELECT split, '{f}' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE {f} IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan({f})) AS nans,
       min({f}) FILTER (WHERE NOT isnan({f}))::DOUBLE AS min,
       max({f}) FILTER (WHERE NOT isnan({f}))::DOUBLE AS max,
       avg({f}) FILTER (WHERE NOT isnan({f}))::DOUBLE AS mean,
       stddev_samp({f}) FILTER (WHERE NOT isnan({f}))::DOUBLE AS stddev
FROM both_ GROUP BY split"""
    for f in FEATURES
)

_MOMENTS = "\nUNION ALL\n".join(
    f"""SELECT '{{t}}' AS src, '{f}' AS feature, avg({f}) FILTER (WHERE NOT isnan({f}))::DOUBLE AS mean,
       stddev_samp({f}) FILTER (WHERE NOT isnan({f}))::DOUBLE AS sd FROM {{t}}"""
    for f in FEATURES
)

FEATURE_DRIFT_SQL = f"""
WITH arrivals_once AS (SELECT DISTINCT * FROM arrivals),
m AS (
{_MOMENTS.format(t="train_samples")}
UNION ALL
{_MOMENTS.format(t="holdout_samples")}
UNION ALL
{_MOMENTS.format(t="arrivals_once")}
)
SELECT CASE o.src WHEN 'holdout_samples' THEN 'holdout' ELSE 'arrivals' END AS compared, o.feature,
       t.mean AS train_mean, t.sd AS train_sd, o.mean AS other_mean, o.sd AS other_sd,
       CASE WHEN sqrt((t.sd * t.sd + o.sd * o.sd) / 2) > 0
            THEN (o.mean - t.mean) / sqrt((t.sd * t.sd + o.sd * o.sd) / 2) END AS shift
FROM m o JOIN m t ON t.src = 'train_samples' AND o.feature = t.feature
WHERE o.src <> 'train_samples'
"""

_COMPLETE = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)
_SAME_VECTOR = " AND ".join(f"h.{f} = t.{f}" for f in FEATURES)

SPLIT_LEAKAGE_SQL = f"""
SELECT h.sample_id, count(DISTINCT t.sample_id) AS train_matches
FROM (SELECT * FROM holdout_samples WHERE {_COMPLETE}) h
JOIN (SELECT * FROM train_samples WHERE {_COMPLETE}) t ON {_SAME_VECTOR}
GROUP BY h.sample_id
"""

SELECT_FEATURES_SQL = f"SELECT {_FEATURE_LIST} FROM train_samples"

EXCLUDE_LABEL_SQL = "SELECT sample_id, loaded_at, quality FROM holdout_samples WHERE quality <> 3"

_FEATURE_ARRAY = "[" + ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES) + "]"

ASSEMBLE_FEATURES_SQL = f"""
SELECT sample_id, loaded_at, {_FEATURE_ARRAY} AS features FROM train_samples WHERE {_COMPLETE}
"""

PROJECT_LABEL_SQL = f"""
SELECT {_FEATURE_ARRAY} AS features, CAST(quality AS DOUBLE) AS label FROM train_samples WHERE {_COMPLETE}
"""
