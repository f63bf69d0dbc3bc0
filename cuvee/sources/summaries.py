"""Tables of daily summaries that grow from new rows alone."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.timeparts import utc_date
from cuvee.workspace import path_exists, subfolders


def _complete(spark: SparkSession, table: str) -> list[str]:
    """The folders of completed runs, named after the day up to which each goes, in order."""
    return [name for name in sorted(subfolders(spark, table)) if path_exists(spark, f"{table}/{name}/_SUCCESS")]


def _start_of(day: dt.date):
    return F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))


def summarize_new_days(
    rows: DataFrame, time: str, table: str, summarize: Callable[[DataFrame], DataFrame], until: dt.date | None = None
) -> DataFrame:
    """Add the summaries of the days not yet in ``table``, and return the whole table.

    ``summarize`` gets the new rows with their UTC day of ``time`` as ``day``.  Days before ``until`` are
    final after a run; without it, all days that have rows.  ``time`` is when rows came in, so
    no row is added to a finished day later.

    Earlier days are left out by a condition on ``time`` that the scan can use to skip files.  A run
    counts once its folder is complete: after a stop its days are read again, and none is counted twice.
    """
    spark, table = rows.sparkSession, table.rstrip("/")
    done = _complete(spark, table)
    since = dt.date.fromisoformat(done[-1][:10]) if done else None
    if until is None:
        last = rows.agg(utc_date(F.max(time)).alias("day")).first().day
        until = last + dt.timedelta(days=1) if last else since or dt.date(1970, 1, 1)
    if since is None or since < until:
        new = rows.where(F.col(time) < _start_of(until))
        if since is not None:
            new = new.where(F.col(time) >= _start_of(since))
        summarize(new.withColumn("day", utc_date(F.col(time)))).write.parquet(f"{table}/{until.isoformat()}-{uuid.uuid4().hex[:8]}")
    return spark.read.parquet(*(f"{table}/{name}" for name in _complete(spark, table)))
