"""A linear discriminant model that is fitted from sums alone.

Sums of different rows add up, so the model of all rows follows from stored sums of parts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features whose correlations have a smaller eigenvalue than this count as dependent.
LEAST_EIGENVALUE = 1e-8


@dataclass(frozen=True)
class DiscriminantModel:
    """The classes in order, and for each the start and the feature weights of its margin; the largest wins."""

    features: tuple[str, ...]
    classes: tuple[float, ...]
    starts: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]

    def pipeline(self) -> PipelineModel:
        """A Spark ML pipeline that adds ``prediction`` (ties: the lower class) to raw columns and can be saved."""
        number = lambda value: f"({float(value)!r}D)"
        margins = ", ".join(
            " + ".join([number(start), *(f"{number(w)} * `{name}`" for name, w in zip(self.features, weights))])
            for start, weights in zip(self.starts, self.weights)
        )
        classes = ", ".join(map(number, self.classes))
        statement = (
            f"SELECT * EXCEPT (_margins), element_at(array({classes}), CAST(array_position(_margins, array_max(_margins)) AS INT)) "
            f"AS prediction FROM (SELECT *, array({margins}) AS _margins FROM __THIS__)"
        )
        return PipelineModel(stages=[SQLTransformer(statement=statement)])


@dataclass(frozen=True)
class Totals:
    """Rows, feature sums and sums of products of two features, per class."""

    features: tuple[str, ...]
    classes: dict[float, tuple[int, np.ndarray, np.ndarray]]

    @property
    def rows(self) -> int:
        return sum(n for n, _, _ in self.classes.values())

    def model(self) -> DiscriminantModel | None:
        """The model with one covariance matrix for all classes, or None while that has no inverse."""
        grades = sorted(self.classes)
        count, sums, products = (np.array([self.classes[g][i] for g in grades], float) for i in range(3))
        free = count.sum() - len(grades)
        if free < len(self.features):
            return None
        means = sums / count[:, None]
        covariance = (products - count[:, None, None] * means[:, :, None] * means[:, None, :]).sum(0) / free
        scale = np.sqrt(np.maximum(np.diag(covariance), 0))
        if (scale <= 1e-7 * np.abs(means).max(0)).any() or (scale == 0).any():
            return None
        correlation = covariance / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlation)[0] < LEAST_EIGENVALUE:
            return None
        # Distances are taken from the mean of all rows, which keeps the numbers small.
        middle = sums.sum(0) / count.sum()
        at = (means - middle) / scale
        solved = np.linalg.solve(correlation, at.T).T
        weights = solved / scale
        starts = np.log(count) - (solved * at).sum(1) / 2 - weights @ middle
        return DiscriminantModel(self.features, tuple(grades), tuple(starts.tolist()), tuple(map(tuple, weights.tolist())))


@dataclass(frozen=True)
class ClassSums:
    """What the model needs to know of some rows: counts, sums and sums of products by day and class."""

    features: tuple[str, ...]
    label: str

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return [(i, j) for i in range(len(self.features)) for j in range(i, len(self.features))]

    def by_day(self, rows: DataFrame) -> DataFrame:
        """The sums of valid rows per ``day`` and class, combined within tasks before anything is shuffled."""
        x = [F.col(f"`{f}`").cast("double") for f in self.features]
        return rows.groupBy("day", F.col(self.label).cast("double").alias("grade")).agg(
            F.count(F.lit(1)).alias("rows"),
            *(F.sum(value).alias(f"sum_{i}") for i, value in enumerate(x)),
            *(F.sum(x[i] * x[j]).alias(f"sum_{i}_{j}") for i, j in self._pairs),
        )

    def running_totals(self, daily: DataFrame) -> Iterator[tuple[dt.date, Totals]]:
        """For each month with rows, in order, the totals of all days up to its end."""
        names = [c for c in daily.columns if c not in ("day", "grade")]
        months = daily.groupBy(F.trunc("day", "month").alias("month"), "grade").agg(*(F.sum(c).alias(c) for c in names))
        size, totals, last = len(self.features), {}, None
        for row in sorted(months.collect(), key=lambda r: (r.month, r.grade)):
            if last is not None and row.month != last:
                yield last, Totals(self.features, dict(totals))
            products = np.zeros((size, size))
            for i, j in self._pairs:
                products[i, j] = products[j, i] = row[f"sum_{i}_{j}"]
            new = row.rows, np.array([row[f"sum_{i}"] for i in range(size)]), products
            totals[row.grade] = tuple(a + b for a, b in zip(totals[row.grade], new)) if row.grade in totals else new
            last = row.month
        if last is not None:
            yield last, Totals(self.features, dict(totals))
