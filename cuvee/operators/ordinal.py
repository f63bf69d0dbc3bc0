"""A classifier for ordered classes: the proportional-odds (cumulative logit) model.

The chance that the class is at most ``g_j`` is ``1 / (1 + exp(w . x - a_j))``: one weight vector
for all classes and a cut point after each class but the last.  Newton's method maximizes the
likelihood.  Every step is one pass in which tasks add up the gradient and the second
derivatives of their rows, some hundred numbers whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 60
#: The fit ends once a step would gain less than this share of the log-likelihood.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class OrdinalModel:
    """The classes in order, a weight for each feature, and the cut points between the classes."""

    classes: tuple[float, ...]
    features: tuple[str, ...]
    weights: tuple[float, ...]
    cuts: tuple[float, ...]

    def pipeline(self) -> PipelineModel:
        """A Spark ML pipeline that scores raw columns and can be saved.

        It adds ``chances``, an array with the chance of each class in order, and ``prediction``, the
        most probable class (ties: the lower one).
        """
        number = lambda value: f"({float(value)!r}D)"
        margin = " + ".join(["0D", *(f"{number(w)} * `{name}`" for name, w in zip(self.features, self.weights))])
        most = ["0D", *(f"1D / (1D + exp(_margin - {number(cut)}))" for cut in self.cuts), "1D"]
        chances = ", ".join(f"{high} - {low}" for low, high in zip(most, most[1:]))
        classes = ", ".join(map(number, self.classes))
        statement = (
            f"SELECT * EXCEPT (_margin), element_at(array({classes}), CAST(array_position(chances, array_max(chances)) AS INT)) AS prediction "
            f"FROM (SELECT *, array({chances}) AS chances FROM (SELECT *, {margin} AS _margin FROM __THIS__))"
        )
        return PipelineModel(stages=[SQLTransformer(statement=statement)])


def _row_sums(x: np.ndarray, k: np.ndarray, cuts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-likelihood, gradient and second derivatives of some rows, one after another.

    ``k`` numbers the rows' classes.  Parameters are the cut points, then the weights.
    """
    edges, margin = np.concatenate([[-np.inf], cuts, [np.inf]]), x @ weights
    high, low = edges[k + 1] - margin, edges[k] - margin
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        below, above = 1 / (1 + np.exp(-high)), 1 / (1 + np.exp(low))
        chance = np.maximum(below * above * -np.expm1(low - high), 1e-300)
    a, b = below * (1 - below), above * (1 - above)
    up, down = a / chance, b / chance
    of = np.eye(len(cuts) + 2)
    to_high, to_low = (np.column_stack([of[at][:, 1:-1], -x]) for at in (k + 1, k))
    gradient = to_high.T @ up - to_low.T @ down
    second = (to_high * (up * (1 - 2 * below) - up**2)[:, None]).T @ to_high
    second -= (to_low * (down * (2 * above - 1) + down**2)[:, None]).T @ to_low
    both = (to_high * (up * down)[:, None]).T @ to_low
    return np.concatenate([[np.log(chance).sum()], gradient, (second + both + both.T).ravel()])


def fit_ordinal(rows: DataFrame, features: Sequence[str], label: str) -> OrdinalModel:
    """Fit the model, without a penalty and to convergence, to complete rows.

    The classes are the distinct values of ``label``.  Features without any spread get no weight.  ``rows`` are
    read once for every step, so pass a stored table.  Without rows the fit fails; with one
    class that class is always predicted.
    """
    features = tuple(features)
    numbers = rows.select(*(F.col(f"`{name}`").cast("double").alias(f"x{i}") for i, name in enumerate(features)), F.col(label).cast("double").alias("y"))
    counted = dict(sorted((row.y, row["count"]) for row in numbers.groupBy("y").count().collect()))
    if not counted:
        raise ValueError("no valid training rows: every row was quarantined or the input is empty")
    classes, shares = np.array(list(counted)), np.cumsum(list(counted.values()))[:-1] / sum(counted.values())
    spread = numbers.agg(*(f(f"x{i}") for f in (F.avg, F.stddev_pop) for i in range(len(features)))).first()
    mean, scale = np.array(spread[: len(features)]), np.array(spread[len(features) :])
    used = scale > 1e-12 * np.maximum(1, np.abs(mean))
    scale = np.where(used, scale, 1)

    def summed(at: np.ndarray) -> np.ndarray:
        def run(batches):
            total = np.zeros(1 + len(at) + len(at) ** 2)
            for batch in batches:
                table = np.column_stack([column.to_numpy() for column in batch.columns])
                x = ((table[:, :-1] - mean) / scale)[:, used]
                total += _row_sums(x, np.searchsorted(classes, table[:, -1]), at[: len(shares)], at[len(shares) :])
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "part"])

        found = numbers.mapInArrow(run, "i long, part double").groupBy("i").agg(F.sum("part").alias("total")).toArrow()
        return found.column("total").to_numpy()[np.argsort(found.column("i").to_numpy())]

    at = np.concatenate([np.log(shares / (1 - shares)), np.zeros(used.sum())])
    sums = summed(at) if len(shares) else None
    for _ in range(MAX_STEPS if len(shares) else 0):
        gradient, second = sums[1 : 1 + len(at)], sums[1 + len(at) :].reshape(len(at), -1)
        step = np.linalg.lstsq(-second, gradient, rcond=1e-12)[0]
        if gradient @ step <= TOLERANCE * abs(sums[0]):
            break
        length = 1.0
        while length > 1e-6:
            new = at + length * step
            if (np.diff(new[: len(shares)]) > 0).all() and (tried := summed(new))[0] >= sums[0]:
                at, sums = new, tried
                break
            length /= 2
        else:
            break
    weights = np.zeros(len(features))
    weights[used] = at[len(shares) :] / scale[used]
    cuts = at[: len(shares)] + weights @ mean
    return OrdinalModel(tuple(map(float, classes)), features, tuple(map(float, weights)), tuple(map(float, cuts)))
