"""Predicting grades for uploaded files, whatever else their columns hold."""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.columns import FEATURES, UPLOAD_HEADER
from cuvee.functions import text as X
from cuvee.operators.uploads import header_names
from cuvee.sources.landing import one_per_name, read_uploads, split_lines
from cuvee.sources.tables import write_table
from cuvee.workspace import path_exists, subfolders

FEATURE_HEADER = UPLOAD_HEADER[: len(FEATURES)]


def _headers(lines: DataFrame) -> DataFrame:
    """Per file: ``places`` of the features among its columns, its ``width``, and the features ``missing``.

    A feature that several columns claim is missing too.
    """
    names = header_names(lines)
    once = [F.count_if(F.col("clean_name") == name) == 1 for name in FEATURE_HEADER]
    place = [F.min(F.when(F.col("clean_name") == name, F.col("position"))) for name in FEATURE_HEADER]
    return names.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("width"),
        F.array(*place).alias("places"),
        F.filter(F.array(*(F.when(~found, F.lit(name)) for found, name in zip(once, FEATURE_HEADER))), lambda name: name.isNotNull()).alias("missing"),
    )


def _field(i: int) -> Column:
    return F.trim(F.get("fields", F.get("places", F.lit(i)) - 1))


def score_uploads(spark: SparkSession, landing: str, pipeline: PipelineModel, table: str) -> DataFrame:
    """Predict the grade of every line of the landed uploads that has all measurements.

    Columns are found by their header names, in any order; all others, such as a grade, are ignored.
    Each run adds three parts to ``table``: ``predictions``; ``bad_lines``, which could not be scored; and
    ``files``, with the features that rejected files lack.  Returns the table's predictions, in which a
    file's latest run replaces its earlier ones.
    """
    run = f"run={time.time_ns():020d}"
    lines = write_table(split_lines(one_per_name(read_uploads(spark, landing))[0]), f"{table}/lines/{run}")
    headers = write_table(_headers(lines), f"{table}/headers/{run}")
    body = X.strip_cr(F.col("line"))
    accepted = headers.where(F.size("missing") == 0).drop("missing")
    fields = lines.where("line_no > 1").join(accepted, "file_name").withColumn("fields", X.split_fields(body, X.delimiter_for(F.col("file_name"))))
    numbers = [X.is_finite_number(_field(i)) for i in range(len(FEATURES))]
    complete = (F.size("fields") == F.col("width")) & F.coalesce(F.forall(F.array(*numbers), lambda ok: ok), F.lit(False))
    fields.where(~complete).select("file_name", "line_no").write.parquet(f"{table}/bad_lines/{run}")
    rows = fields.where(complete).select("file_name", "line_no", *(_field(i).try_cast("double").alias(f) for i, f in enumerate(FEATURES)))
    pipeline.transform(rows).select("file_name", "line_no", "prediction").write.parquet(f"{table}/predictions/{run}")
    # Written last: a run counts once its list of files is complete.
    headers.select("file_name", "missing").write.parquet(f"{table}/files/{run}")
    return read_file_predictions(spark, table)


def read_file_predictions(spark: SparkSession, table: str) -> DataFrame:
    """``file_name``, ``line_no`` and ``prediction`` from each file's latest complete run."""
    runs = [name for name in subfolders(spark, f"{table}/files") if path_exists(spark, f"{table}/files/{name}/_SUCCESS")]
    files, predictions = (
        spark.read.option("basePath", f"{table}/{part}").parquet(*(f"{table}/{part}/{name}" for name in runs)) for part in ("files", "predictions")
    )
    latest = files.groupBy("file_name").agg(F.max("run").alias("run"))
    return predictions.join(latest, ["file_name", "run"], "left_semi").select("file_name", "line_no", "prediction")
