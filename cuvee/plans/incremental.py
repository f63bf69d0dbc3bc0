"""Reports and models kept current from daily summaries, so that old rows are never read again."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import EXCLUDED_GRADE, FEATURES, LABEL
from cuvee.operators import metrics
from cuvee.operators.discriminant import ClassSums, DiscriminantModel
from cuvee.operators.prepare import exclude_label, split_valid
from cuvee.plans import model as M
from cuvee.plans.arrivals import distinct_arrivals
from cuvee.sources.summaries import summarize_new_days
from cuvee.sources.tables import load_table, write_table

#: Accuracy of the quantile sketches; ranks are off by about 0.1% of the values.
SKETCH_SIZE = 2000
#: Steps of the quantiles at which two distributions are compared.
STEPS = 400


# ------------------------------------------------------------------ drift of measurements


def feature_sketches(rows: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ("day",)) -> DataFrame:
    """``feature``, ``readings`` and a mergeable quantile ``sketch`` of its values per group; nulls and NaN are left out."""
    numbers = {f: F.col(f).cast("double") for f in features}
    present = {f: F.when(~F.isnan(x), x) for f, x in numbers.items()}
    wide = rows.groupBy(*by).agg(
        *(F.count(x).alias(f"{f}__readings") for f, x in present.items()),
        *(F.kll_sketch_agg_double(x, SKETCH_SIZE).alias(f"{f}__sketch") for f, x in present.items()),
    )
    each = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f"{f}__readings").alias("readings"), F.col(f"{f}__sketch").alias("sketch")) for f in features))
    return wide.select(*by, F.inline(each)).where("readings > 0")


def _largest_gap(a: Column, b: Column) -> Column:
    """The largest difference between the shares that two sketched distributions have up to any one value."""
    middles = F.array(*(F.lit((i + 0.5) / STEPS) for i in range(STEPS)))

    def steps_of(sketch: Column, up: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, middles), lambda v: F.struct(v.alias("at"), F.lit(up).alias("up")))

    steps = F.array_sort(F.concat(steps_of(a, 1), steps_of(b, -1)))
    start = F.struct(F.lit(0).alias("gap"), F.lit(0).alias("most"), F.lit(None).cast("double").alias("at"))

    def passed(state: Column, step: Column) -> Column:
        # A gap counts once all steps at its value are taken.
        settled = F.when(state["at"] < step["at"], F.greatest(state["most"], F.abs(state["gap"]))).otherwise(state["most"])
        return F.struct((state["gap"] + step["up"]).alias("gap"), settled.alias("most"), step["at"].alias("at"))

    return F.aggregate(steps, start, passed, lambda state: state["most"] / F.lit(STEPS))


def monthly_drift(daily: DataFrame, training: DataFrame) -> DataFrame:
    """Per month and feature: readings, and how far their distribution is from the training one.

    Both tables are those of ``feature_sketches``.  The distance is the largest difference between the shares
    of values up to any one number, within 0.01; null if training has no value of the feature.
    """
    months = daily.groupBy(F.trunc("day", "month").alias("month"), "feature").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    known = training.groupBy("feature").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("trained"))
    return months.join(known, "feature", "left").select(
        "month", "feature", "readings", F.when(F.col("trained").isNotNull(), _largest_gap(F.col("sketch"), F.col("trained"))).alias("distance")
    )


def incremental_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distance of the arriving measurements from the training samples, from stored summaries."""
    out = workspace.fresh_path(spark, "incremental_drift")
    summarize = lambda rows: feature_sketches(distinct_arrivals(rows))
    daily = summarize_new_days(load_table(spark, tables_dir, "arrivals"), "arrived_at", f"{out}/arrivals", summarize)
    training = summarize_new_days(load_table(spark, tables_dir, "train_samples"), "loaded_at", f"{out}/training", feature_sketches)
    return monthly_drift(daily, training)


# ------------------------------------------------------------- model refitted from sums


def predictions_of(models: dict[dt.date, DiscriminantModel], features: Sequence[str]) -> Column:
    """An array with ``month`` and ``prediction`` for each month's model, from one pass over a row's features."""
    plain = [
        {"month": month.isoformat(), "classes": [
            {"grade": grade, "start": start, "weights": list(weights)} for grade, start, weights in zip(m.classes, m.starts, m.weights)
        ]}
        for month, m in models.items()
    ]
    schema = "array<struct<month: date, classes: array<struct<grade: double, start: double, weights: array<double>>>>>"
    values = F.array(*(F.col(f).cast("double") for f in features))

    def rated(known: Column) -> Column:
        terms = F.zip_with(known["weights"], values, lambda w, x: w * x)
        # The lower grade wins a tie.
        return F.struct(F.aggregate(terms, known["start"], lambda total, term: total + term).alias("margin"), (-known["grade"]).alias("low"))

    return F.transform(
        F.from_json(F.lit(json.dumps(plain)), schema),
        lambda m: F.struct(m["month"].alias("month"), (-F.array_max(F.transform(m["classes"], rated))["low"]).alias("prediction")),
    )


def refit(
    samples: DataFrame,
    holdout: DataFrame,
    table: str,
    model_path: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    exclude: float | None = EXCLUDED_GRADE,
    until: dt.date | None = None,
) -> DataFrame:
    """Bring the sums at ``table`` up to date, save the latest model, and evaluate each month's.

    Returns ``month``, ``train_rows`` (all up to its end), ``f1`` and ``accuracy`` on the held-out rows, for each UTC
    month of ``loaded_at`` with valid rows.  The metrics are null while there are too few rows for a model.
    An existing model at ``model_path`` is replaced once there is a new one.
    """
    spark = samples.sparkSession
    sums = ClassSums(tuple(features), label)
    daily = summarize_new_days(split_valid(samples, features, label)[0], "loaded_at", table, sums.by_day, until)
    months, models = {}, {}
    # One row per month and grade.
    for month, total in sums.running_totals(daily):
        months[month] = total.rows
        if (fitted := total.model()) is not None:
            models[month] = fitted
    found = {}
    if models:
        M.save_model(models[max(models)].pipeline(), model_path, overwrite=True)
        valid = split_valid(exclude_label(holdout, label, exclude), features, label)[0]
        scored = valid.select(F.col(label).cast("double").alias("label"), F.inline(predictions_of(models, features)))
        found = {row.month: (row.f1, row.accuracy) for row in metrics.evaluate(scored, by=["month"]).collect()}
    rows = [(month, count, *found.get(month, (None, None))) for month, count in months.items()]
    return spark.createDataFrame(rows, "month date, train_rows long, f1 double, accuracy double")


def incremental_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, whether more training samples still improve a model kept current from daily sums."""
    out = workspace.fresh_path(spark, "incremental_refit")
    samples, holdout = (load_table(spark, tables_dir, f"{split}_samples") for split in ("train", "holdout"))
    return write_table(refit(samples, holdout, f"{out}/sums", f"{out}/model"), f"{out}/metrics")
