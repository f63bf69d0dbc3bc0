import random

import pytest

from cuvee.plans import challenger, model

DDL = "x double, y double, quality int"


def _rows(spark, seed, count=600):
    # Made-up rows: the grade is 6 where x and y have the same sign, which no linear model can tell.
    draw = random.Random(seed)
    points = [(draw.uniform(-1, 1), draw.uniform(-1, 1)) for _ in range(count)]
    return spark.createDataFrame([(x, y, 6 if x * y > 0 else 5) for x, y in points] + [(None, 1.0, 5)], DDL)


def test_trees_replace_a_model_they_beat_and_only_then(spark, scratch):
    train, holdout, features = _rows(spark, 1), _rows(spark, 2), ["x", "y"]
    model.save_model(model.fit_pipeline(train.dropna(), features), f"{scratch}/linear")
    found = {r.model: r for r in challenger.challenge(train, holdout, f"{scratch}/linear", f"{scratch}/trees", features).collect()}
    assert {(r.train_rows, r.holdout_rows) for r in found.values()} == {(600, 600)}
    assert found["trees"].kept and not found["current"].kept and found["trees"].f1 > 0.9 > 0.7 > found["current"].f1
    with pytest.raises(model.ModelPathError):
        challenger.challenge(train, holdout, f"{scratch}/linear", f"{scratch}/trees", features)
    # Against themselves the trees are no better: nothing is saved.
    again = {r.model: r.kept for r in challenger.challenge(train, holdout, f"{scratch}/trees", f"{scratch}/unused", features).collect()}
    assert again == {"current": True, "trees": False} and not model.path_exists(spark, f"{scratch}/unused")
