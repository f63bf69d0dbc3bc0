"""Bootstrap intervals against drawing arrivals one by one."""

import numpy as np
import pytest

from cuvee.operators.ranking import f1_intervals


def weighted_f1(labels, predictions, weights):
    total = 0.0
    for k in np.unique(labels[weights > 0]):
        true, said = weights[labels == k].sum(), weights[predictions == k].sum()
        total += true / weights.sum() * 2 * weights[(labels == k) & (predictions == k)].sum() / (true + said)
    return total


def test_intervals_equal_those_of_drawn_arrivals(spark):
    draw = np.random.default_rng(8)
    arrival = np.repeat(np.arange(300), draw.integers(1, 4, 300))
    label = draw.integers(4, 8, 300)[arrival].astype(float)
    said = np.where(draw.random(len(arrival)) < 0.6, label, draw.integers(4, 9, len(arrival))).astype(float)
    rows = [("a", int(i), float(y), float(p)) for i, y, p in zip(arrival, label, said)]
    alike = [("b", i, 5.0, 5.0) for i in range(9)] + [("c", 1, 5.0, 6.0)]
    table = spark.createDataFrame([*rows, *alike], "version string, arrival long, label double, prediction double")
    found = {r.version: r for r in f1_intervals(table, "version", "arrival").collect()}
    times = (np.bincount(draw.integers(0, 300, 300), minlength=300)[arrival] for _ in range(6000))
    low, high = np.percentile([weighted_f1(label, said, w) for w in times], [2.5, 97.5])
    assert found["a"].units == 300 and found["a"].f1 == pytest.approx(weighted_f1(label, said, np.ones(len(label))))
    assert found["a"].low == pytest.approx(low, abs=(high - low) / 10) and found["a"].high == pytest.approx(high, abs=(high - low) / 10)
    assert tuple(found["b"])[1:] == (9, 1.0, 1.0, 1.0) and tuple(found["c"])[1:] == (1, 0.0, 0.0, 0.0)
    twice = {r.version: r for r in f1_intervals(table.union(table), "version", "arrival").collect()}
    assert twice["a"].low == pytest.approx(found["a"].low, abs=(high - low) / 10)
