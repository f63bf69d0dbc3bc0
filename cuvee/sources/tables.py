"""Reading the Parquet tables of a tables folder by name."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from cuvee.workspace import path_exists, subfolders

TABLES = ("producers", "train_samples", "holdout_samples", "raw_lines", "arrivals", "past_scores")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; columns that later steps do not use are pruned at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading back cuts the lineage: later steps start from stored files, so a lost
    executor costs a re-read instead of a recomputation of the whole plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the content of the table kept at ``table``, and return it read back.

    Every run goes to a folder of its own.  ``current_table`` reads the newest complete one, so
    readers see the earlier content until the new one is whole.
    """
    return write_table(df, f"{table.rstrip('/')}/run-{time.time_ns():020d}")


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest content that ``replace_table`` gave to ``table``."""
    paths = (f"{table.rstrip('/')}/{name}" for name in sorted(subfolders(spark, table), reverse=True))
    newest = next((path for path in paths if path_exists(spark, f"{path}/_SUCCESS")), None)
    if newest is None:
        raise FileNotFoundError(f"no complete table at {table}")
    return spark.read.parquet(newest)
