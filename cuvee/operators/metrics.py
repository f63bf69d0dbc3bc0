"""Classification metrics as aggregations.

Everything here starts from one aggregation of the scored rows: into confusion cells
``(group..., label, prediction) -> rows``, or into per-class counts ``(group...,
class) -> support, predicted, hits``.  Spark combines that aggregation on the map
side, so only a few rows per task cross the shuffle, however large or skewed the
scored table is.  The metrics are then computed from the small per-class table.

With N rows, n_k rows labelled k, m_k rows predicted k and tp_k rows both:

* weighted F1 = sum over k with n_k > 0 of (n_k / N) * 2 tp_k / (n_k + m_k)
* accuracy    = sum tp_k / N

A class that is never predicted adds 0 to F1; a class only predicted adds nothing.
Labels and predictions are compared as doubles.  A null label fails the job, as the
evaluator of Spark ML does, so callers filter ungraded rows first.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_LABEL = "_label"
_PRED = "_prediction"


def _guarded_label(label: str) -> Column:
    value = F.col(label).cast("double")
    return F.when(
        value.isNull(),
        F.raise_error(F.lit(f"null value in label column '{label}'; filter ungraded rows first")),
    ).otherwise(value)


def confusion_cells(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Row counts per ``(by..., label, prediction)``; pairs that never occur have no row."""
    return (
        scored.select(
            *by,
            _guarded_label(label).alias(_LABEL),
            F.col(prediction).cast("double").alias(_PRED),
        )
        .groupBy(*by, _LABEL, _PRED)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumnRenamed(_LABEL, label)
        .withColumnRenamed(_PRED, prediction)
    )


def class_counts(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Per ``(by..., class)``: support (rows labelled), predicted and hits.

    Every class that occurs as a label or a prediction gets a row.  Scored rows are first
    counted per (label, prediction), combined map-side; each of these few counts then adds
    once to its label's class and once to its predicted class.  With ``weight`` each row
    stands for that many rows, so pre-aggregated counts can be passed in.
    """
    rows = F.lit(1) if weight is None else F.col(weight)
    cells = (
        scored.select(*by, _guarded_label(label).alias(_LABEL), F.col(prediction).cast("double").alias(_PRED), rows.cast("long").alias("_rows"))
        .groupBy(*by, _LABEL, _PRED)
        .agg(F.sum("_rows").alias("_rows"))
    )
    lab, pred, one, zero = F.col(_LABEL), F.col(_PRED), F.col("_rows"), F.lit(0).cast("long")
    sides = F.array(
        F.struct(lab.alias("class"), one.alias("support"), zero.alias("predicted"),
                 F.when(lab == pred, one).otherwise(zero).alias("hits")),
        F.struct(pred.alias("class"), zero.alias("support"), one.alias("predicted"), zero.alias("hits")),
    )
    return (
        cells.select(*by, F.explode(sides).alias("side"))
        .select(*by, "side.*")
        .groupBy(*by, "class")
        .agg(
            F.sum("support").alias("support"),
            F.sum("predicted").alias("predicted"),
            F.sum("hits").alias("hits"),
        )
    )


def metrics_from_class_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``rows``, weighted ``f1`` and ``accuracy`` per group of a class-count table.

    Without ``by`` the result is one row even for no input: rows 0, f1 and accuracy null.
    """
    n, m, tp = F.col("support"), F.col("predicted"), F.col("hits")
    total = F.sum(n)
    f1_terms = F.sum(F.when(n > 0, 2.0 * tp * n / (n + m)).otherwise(F.lit(0.0)))
    return counts.groupBy(*by).agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("rows"),
        (f1_terms / total).alias("f1"),
        (F.sum(tp) / total).cast("double").alias("accuracy"),
    )


def evaluate(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rows, weighted F1 and accuracy per group in one pass over the scored rows
    (each row counting ``weight`` times when given)."""
    return metrics_from_class_counts(class_counts(scored, label, prediction, by, weight), by)


def evaluate_side_by_side(scored: DataFrame, predictions: Sequence[str], label: str = "label") -> dict[str, Row]:
    """``rows``, ``f1`` and ``accuracy`` of several prediction columns of the same rows, by column.

    Rows are counted by grade and all predictions first, so only these few counts are
    repeated for each column.
    """
    counted = scored.groupBy(label, *predictions).agg(F.count(F.lit(1)).alias("_n"))
    sides = F.array(*[F.struct(F.lit(p).alias("model"), F.col(p).alias("prediction")) for p in predictions])
    each = counted.select(label, "_n", F.explode(sides).alias("side")).select(label, "_n", "side.*")
    found = {row.model: row for row in evaluate(each, label, by=["model"], weight="_n").collect()}
    return {p: found.get(p, Row(model=p, rows=0, f1=None, accuracy=None)) for p in predictions}


def weighted_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    return evaluate(scored, label, prediction, by).select(*by, "f1")


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Share of rows per group whose prediction equals their label."""
    hit = F.coalesce(_guarded_label(label) == F.col(prediction).cast("double"), F.lit(False))
    return scored.groupBy(*by).agg(F.avg(hit.cast("double")).alias("accuracy"))


def per_class(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Support, predicted, hits, precision, recall and F1 of every class of every group."""
    n, m, tp = F.col("support"), F.col("predicted"), F.col("hits")
    return class_counts(scored, label, prediction, by).select(
        *by,
        "class",
        "support",
        "predicted",
        "hits",
        F.when(m > 0, tp / m).otherwise(F.lit(0.0)).alias("precision"),
        F.when(n > 0, tp / n).otherwise(F.lit(0.0)).alias("recall"),
        (2.0 * tp / (n + m)).alias("f1"),
    )


def metrics_report(scored_by_split: dict[str, DataFrame], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One metrics row per named split (``split, rows, f1, accuracy``), in one union."""
    parts = [
        evaluate(df, label, prediction).select(F.lit(name).alias("split"), "rows", "f1", "accuracy")
        for name, df in scored_by_split.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
