"""Streaming jobs over the arrival and stored-score tables, run to the end of the
table with an ``availableNow`` trigger: each function reads its table as a stream,
processes everything available, and returns the job's result table.  Running totals are
written out as a table with one row per key once a run has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee import workspace
from cuvee.plans import model as M
from cuvee.plans.jobs import shared_model_path
from cuvee.sources.tables import replace_table, table_path
from cuvee.streaming import jobs

AVAILABLE_NOW = {"availableNow": True}


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table (file or folder) as a stream with its own schema."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    # A one-character class turns the path into a pattern, which the streaming file
    # source accepts for a single file as well as for a folder of files.
    folder, _, leaf = path.rpartition("/")
    pattern = f"{folder}/[{leaf[0]}]{leaf[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def stream_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily scored, graded and hit counts per model version from the score stream."""
    out = workspace.fresh_path(spark, "stream_daily_metrics")
    scores = table_stream(spark, tables_dir, "past_scores")
    jobs.run_to_end(jobs.start_daily_metrics(scores, f"{out}/table", f"{out}/checkpoint", AVAILABLE_NOW))
    return replace_table(jobs.read_daily_metrics(spark, f"{out}/table"), f"{out}/result")


def stream_dedupe_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival stream with every re-delivered message dropped."""
    out = workspace.fresh_path(spark, "stream_dedupe_arrivals")
    arrivals = table_stream(spark, tables_dir, "arrivals")
    jobs.run_to_end(jobs.start_dedupe_arrivals(arrivals, f"{out}/table", f"{out}/checkpoint", AVAILABLE_NOW))
    return jobs.read_dedupe_arrivals(spark, f"{out}/table")


def stream_feature_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-feature monitor of distinct arrivals, by day of measurement."""
    out = workspace.fresh_path(spark, "stream_feature_monitor")
    arrivals = table_stream(spark, tables_dir, "arrivals")
    jobs.run_to_end(jobs.start_feature_monitor(arrivals, f"{out}/table", f"{out}/checkpoint", AVAILABLE_NOW))
    return replace_table(jobs.read_feature_monitor(spark, f"{out}/table"), f"{out}/result")


def stream_lab_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distinct arrivals per sending lab."""
    out = workspace.fresh_path(spark, "stream_lab_throughput")
    arrivals = table_stream(spark, tables_dir, "arrivals")
    jobs.run_to_end(jobs.start_lab_throughput(arrivals, f"{out}/table", f"{out}/checkpoint", AVAILABLE_NOW))
    return replace_table(jobs.read_lab_throughput(spark, f"{out}/table"), f"{out}/result")


def stream_lab_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a lab's readings of a feature shifted against its earlier ones."""
    out = workspace.fresh_path(spark, "stream_lab_alarm")
    arrivals = table_stream(spark, tables_dir, "arrivals")
    jobs.run_to_end(jobs.start_lab_alarms(arrivals, f"{out}/table", f"{out}/checkpoint", AVAILABLE_NOW))
    return jobs.read_lab_alarms(spark, f"{out}/table")


def stream_score_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for every distinct arrival with complete features, from the stream."""
    out = workspace.fresh_path(spark, "stream_score_arrivals")
    pipeline = M.load_pipeline(shared_model_path(spark, tables_dir))
    arrivals = table_stream(spark, tables_dir, "arrivals")
    query = jobs.start_score_arrivals(
        arrivals, pipeline, f"{out}/predictions", f"{out}/quarantine", f"{out}/checkpoint", AVAILABLE_NOW
    )
    jobs.run_to_end(query)
    return jobs.read_scored_arrivals(spark, f"{out}/predictions")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements stating the final result of each stream once the whole table has
# been read; the tests compare the streams with them.

STREAM_DAILY_METRICS_SQL = """
SELECT model_version, CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS scored,
       count(label) AS graded,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction = label) AS hits,
       CASE WHEN count(label) > 0
            THEN (count(*) FILTER (WHERE label IS NOT NULL AND prediction = label))::DOUBLE / count(label)
       END AS accuracy
FROM past_scores GROUP BY 1, 2
"""

STREAM_DEDUPE_ARRIVALS_SQL = "SELECT DISTINCT * FROM arrivals"

_FEATURE_NAMES = (
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
)

STREAM_FEATURE_MONITOR_SQL = "WITH a AS (SELECT DISTINCT * FROM arrivals)\n" + "\nUNION ALL\n".join(
    f"""SELECT CAST(timezone('UTC', measured_at) AS DATE) AS day, '{f}' AS feature, count(*) AS arrivals,
       count(*) FILTER (WHERE {f} IS NULL) AS nulls,
       avg({f}) FILTER (WHERE NOT isnan({f}))::DOUBLE AS mean
FROM a GROUP BY 1"""
    for f in _FEATURE_NAMES
)

STREAM_LAB_THROUGHPUT_SQL = """
SELECT lower(trim(lab_name)) AS lab,
       to_timestamp(CAST(floor(epoch_us(arrived_at) / 3600000000) * 3600 AS DOUBLE)) AS window_start,
       count(DISTINCT arrival_id) AS arrivals
FROM arrivals GROUP BY 1, 2
"""

STREAM_LAB_ALARM_SQL = "WITH a AS (SELECT DISTINCT * FROM arrivals), r AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT lower(trim(lab_name)) AS lab, '{f}' AS feature, CAST(timezone('UTC', arrived_at) AS DATE) AS day, {f}::DOUBLE AS x
FROM a WHERE {f} IS NOT NULL AND NOT isnan({f}::DOUBLE)"""
    for f in _FEATURE_NAMES
) + """), d AS (SELECT lab, feature, day, count(*) AS readings, avg(x) AS mean FROM r GROUP BY 1, 2, 3),
e AS (
    SELECT d.*, count(*) AS n, avg(r.x) AS earlier_mean, stddev_samp(r.x) AS s
    FROM d JOIN r ON r.lab IS NOT DISTINCT FROM d.lab AND r.feature = d.feature AND r.day < d.day
    GROUP BY ALL
)
SELECT lab, feature, day, readings, mean, earlier_mean, (mean - earlier_mean) / (s / sqrt(readings)) AS shift
FROM e WHERE n >= 30 AND s > 0 AND abs((mean - earlier_mean) / (s / sqrt(readings))) > 4
"""
