"""Profiles of feature columns: counts, moments, quantiles and drift.

Each profile is one aggregation with a column of results per feature, turned into
one row per feature afterwards.  Aggregating wide and unpivoting the tiny result
reads the table once instead of once per feature.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.columns import FEATURES


def number(c: str) -> Column:
    """The feature as a double, null where it is null or NaN."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _unpivot(wide: DataFrame, keys: Sequence[str], features: Sequence[str], stats: Sequence[str]) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}__{s}").alias(s) for s in stats])
                for f in features
            ]
        )
    )
    return wide.select(*keys, rows.alias("r")).select(*keys, "r.*")


def feature_summary(df: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES) -> DataFrame:
    """Per group and feature: rows, nulls, nans, min, max, mean and sample stddev over
    values that are neither null nor NaN."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        x = number(f)
        aggs += [
            F.sum(F.col(f).isNull().cast("long")).alias(f"{f}__nulls"),
            F.sum(F.isnan(F.col(f)).cast("long")).alias(f"{f}__nans"),
            F.min(x).alias(f"{f}__min"),
            F.max(x).alias(f"{f}__max"),
            F.avg(x).alias(f"{f}__mean"),
            F.stddev_samp(x).alias(f"{f}__stddev"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    long = _unpivot(wide, [*by, "_rows"], features, ("nulls", "nans", "min", "max", "mean", "stddev"))
    return long.select(
        *by,
        "feature",
        F.col("_rows").alias("rows"),
        "nulls",
        "nans",
        "min",
        "max",
        "mean",
        "stddev",
    )


def moments(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: mean and sample standard deviation over numeric values."""
    aggs = []
    for f in features:
        aggs += [F.avg(number(f)).alias(f"{f}__mean"), F.stddev_samp(number(f)).alias(f"{f}__sd")]
    return _unpivot(df.agg(*aggs), [], features, ("mean", "sd"))


def quantiles(
    df: DataFrame,
    probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    features: Sequence[str] = FEATURES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per feature from mergeable sketches.

    ``accuracy`` bounds the rank error to ``n / accuracy``; every value returned occurs
    in the data.  One pass, with a small sketch per feature per task.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(
        *[F.percentile_approx(number(f), probs, accuracy).alias(f"{f}__values") for f in features]
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__values").alias("values")) for f in features])
    )
    qs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (
        wide.select(rows.alias("r"))
        .select("r.feature", F.arrays_zip(qs.alias("q"), F.col("r.values").alias("value")).alias("z"))
        .select("feature", F.explode("z").alias("p"))
        .select("feature", F.col("p.q").alias("q"), F.col("p.value").alias("value"))
    )


def standard_deviations(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row with each feature's sample standard deviation, as column ``<feature>``."""
    return df.agg(*[F.stddev_samp(F.col(f).cast("double")).alias(f) for f in features])
