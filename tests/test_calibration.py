"""Calibrated pipelines against isotonic curves worked out by hand."""

import numpy as np
import pytest

from cuvee.plans import calibration
from cuvee.plans import model as M


def pooled(p, hit):
    """The least-squares non-decreasing step values over sorted distinct ``p``."""
    at = np.unique(p)
    blocks = []
    for value in at:
        blocks.append([hit[p == value].sum(), (p == value).sum(), 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return at, np.concatenate([[s / n] * size for s, n, size in blocks])


def made_up(spark, seed, n, noise):
    draw = np.random.default_rng(seed)
    x = np.round(draw.normal(size=n), 1)
    grades = np.clip(np.round(x + noise * draw.normal(size=n) + 1), 0, 2).astype(int)
    return spark.createDataFrame([(float(a), int(g)) for a, g in zip(x, grades)], "x double, grade int")


def test_calibrated_probabilities_follow_the_graded_rows(spark, scratch):
    training, graded, holdout = made_up(spark, 1, 400, 0.2), made_up(spark, 2, 300, 1.0), made_up(spark, 3, 2000, 1.0)
    M.save_model(M.fit_pipeline(training, ["x"], "grade", reg_param=0.0001), f"{scratch}/current")
    graded_too = graded.union(spark.createDataFrame([(None, 1)], "x double, grade int"))
    options = dict(label="grade", exclude=None, quarantine_path=f"{scratch}/bad")
    got = {r.probabilities: r for r in calibration.calibrate(f"{scratch}/current", graded_too, holdout, f"{scratch}/new", **options).collect()}
    assert {(r.calibration_rows, r.rows) for r in got.values()} == {(300, 2000)} and spark.read.parquet(f"{scratch}/bad").count() == 1
    assert got["calibrated"].brier < got["fitted"].brier - 0.02

    current = M.load_pipeline(f"{scratch}/current")
    known = current.transform(graded).collect()
    p, grades = np.array([r.probability.toArray() for r in known]), np.array([r.grade for r in known])
    scored = M.load_pipeline(f"{scratch}/new").transform(holdout).collect()
    q = np.array([r.probability.toArray() for r in scored])
    want = np.column_stack([np.interp(q[:, k], *pooled(p[:, k], (grades == k).astype(float))) for k in range(3)])
    want = np.where(want.sum(axis=1, keepdims=True) > 0, want / want.sum(axis=1, keepdims=True), q)
    assert np.allclose([r.calibrated for r in scored], want, atol=1e-6)
    assert [r.prediction for r in scored] == [float(np.argmax(r.calibrated)) for r in scored]
    truth = np.eye(3)[[r.grade for r in scored]]
    assert got["calibrated"].brier == pytest.approx(((want - truth) ** 2).sum(axis=1).mean())
    assert got["fitted"].brier == pytest.approx(((q - truth) ** 2).sum(axis=1).mean())
    with pytest.raises(M.ModelPathError):
        calibration.calibrate(f"{scratch}/current", graded, holdout, f"{scratch}/new", label="grade")
