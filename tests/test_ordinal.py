"""The ordinal classifier on made-up samples."""

import numpy as np
import pytest

from cuvee.operators.ordinal import fit_ordinal
from cuvee.plans import model as M
from cuvee.plans import ordinal


def samples(spark, n=900, unit=1.0, seed=1):
    """Made-up samples with grades 4, 5, 7 and 8 that follow x1 and x2; x3 never changes."""
    draw = np.random.default_rng(seed)
    x1, x2 = draw.normal(size=n), draw.exponential(size=n)
    grades = np.array([4, 5, 7, 8])[np.searchsorted([-1.5, 0.3, 2.0], 1.2 * x1 - 0.8 * x2 + draw.logistic(size=n))]
    rows = [(i, float(a * unit + 3), float(b), 1.0, int(g), 0) for i, (a, b, g) in enumerate(zip(x1, x2, grades))]
    return spark.createDataFrame([*rows, (n, None, 1.0, 1.0, 5, 0), (0, *rows[0][1:4], 4, 1)], "sample_id long, x1 double, x2 double, x3 double, grade int, loaded_at int")


FEATURES = ["x1", "x2", "x3"]


def log_likelihood(rows, cuts, weights):
    x, k = np.array([r[1:4] for r in rows]), np.searchsorted([4, 5, 7, 8], [r.grade for r in rows])
    below = 1 / (1 + np.exp(x @ weights - np.array([-np.inf, *cuts, np.inf])[:, None]))
    return np.log(np.diff(below, axis=0)[k, np.arange(len(k))]).sum()


def test_the_fit_is_the_most_likely_one_in_any_unit(spark):
    rows = samples(spark).dropna()
    model, other = fit_ordinal(rows, FEATURES, "grade"), fit_ordinal(samples(spark, unit=1000.0).dropna(), FEATURES, "grade")
    given, at = rows.collect(), np.array([*model.cuts, *model.weights])
    best = log_likelihood(given, at[:3], at[3:])
    for i in range(5):
        for step in (-1e-3, 1e-3):
            moved = at + step * (np.arange(6) == i)
            assert log_likelihood(given, moved[:3], moved[3:]) < best
    assert model.classes == (4, 5, 7, 8) and model.weights[2] == 0
    assert other.weights[0] * 1000 == pytest.approx(model.weights[0]) and other.weights[1] == pytest.approx(model.weights[1])
    assert fit_ordinal(rows.where("grade = 5"), FEATURES, "grade").cuts == ()
    with pytest.raises(ValueError):
        fit_ordinal(rows.limit(0), FEATURES, "grade")


def test_training_saves_a_pipeline_for_raw_columns(spark, scratch):
    options = dict(features=FEATURES, label="grade", quarantine_dir=f"{scratch}/bad")
    holdout = samples(spark, seed=2).withColumn("grade", ordinal.F.expr("IF(sample_id < 50, 6, grade)"))
    got = {r.split: r for r in ordinal.train(samples(spark), holdout, f"{scratch}/model", **options).collect()}
    scored = M.load_pipeline(f"{scratch}/model").transform(holdout.dropna()).collect()
    assert got["train"].rows == 901 and got["holdout"].rows == len(scored) == 901
    assert got["holdout"].accuracy == pytest.approx(np.mean([r.grade == r.prediction for r in scored]))
    assert got["holdout"].mean_error == pytest.approx(np.mean([abs(r.grade - r.prediction) for r in scored]))
    for r in scored:
        assert sum(r.chances) == pytest.approx(1) and r.prediction == [4, 5, 7, 8][int(np.argmax(r.chances))]
    assert spark.read.parquet(f"{scratch}/bad/train").count() == 1
    with pytest.raises(M.ModelPathError):
        ordinal.train(samples(spark), holdout, f"{scratch}/model", features=FEATURES, label="grade")


def test_unlikely_grades_are_listed_once_from_the_last_load(spark):
    given = samples(spark)
    found = {r.sample_id: r for r in ordinal.unlikely_grades(given, 0.05, FEATURES, "grade").collect()}
    scored = fit_ordinal(given.dropna(), FEATURES, "grade").pipeline().transform(given.dropna()).where("sample_id > 0 OR loaded_at = 1").collect()
    want = {r.sample_id: r.chances[[4, 5, 7, 8].index(r.grade)] for r in scored}
    assert {i: r.chance for i, r in found.items()} == pytest.approx({i: c for i, c in want.items() if c < 0.05})
    assert found and all(r.likely_grade != r.grade for r in found.values())
