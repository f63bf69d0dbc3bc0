"""Choosing penalty strengths and retrained models, on made-up and stored samples."""

import pandas as pd
import pytest

from cuvee.columns import FEATURES
from cuvee.plans import model as M
from cuvee.plans import selection
from tests.conftest import tables_dir


def samples(spark, n=240, flip=0):
    """Made-up samples whose grade follows x1; each sample occurs twice.  ``flip`` grades are wrong."""
    rows = [(i // 2, float(i // 2 % 8), float(i % 3), int((i // 2 % 8 > 3) != (i < flip))) for i in range(n)]
    return spark.createDataFrame([*rows, (None, None, 1.0, 1)], "sample_id long, x1 double, x2 double, grade int")


def test_the_strength_that_separates_the_grades_is_chosen_and_saved(spark, scratch):
    options = dict(strengths=(5.0, 0.001), features=["x1", "x2"], label="grade", quarantine_path=f"{scratch}/bad")
    got = {r.reg_param: r for r in selection.tune(samples(spark), f"{scratch}/model", **options).collect()}
    assert {k: (r.rows, r.chosen) for k, r in got.items()} == {5.0: (240, False), 0.001: (240, True)}
    assert got[0.001].f1 == got[0.001].accuracy == 1.0
    assert M.nonzero_weights(M.classifier_of(M.load_pipeline(f"{scratch}/model"))) > 0
    assert spark.read.parquet(f"{scratch}/bad").count() == 1
    with pytest.raises(M.ModelPathError):
        selection.tune(samples(spark), f"{scratch}/model", **{**options, "quarantine_path": None})


def test_a_retrained_model_is_saved_only_if_it_is_better(spark, scratch):
    names = dict(features=["x1", "x2"], label="grade")
    wrong, right = samples(spark, flip=200), samples(spark, n=2400)
    for name, training in (("wrong", wrong), ("right", right)):
        M.save_model(M.fit_pipeline(training.dropna(), **names, reg_param=0.001), f"{scratch}/{name}")
    better = selection.retrain(wrong, right, right, f"{scratch}/wrong", f"{scratch}/new", **names).collect()
    assert {(r.model, r.train_rows, r.holdout_rows, r.kept) for r in better} == {
        ("current", 240, 2400, False), ("retrained", 2640, 2400, True)
    }
    M.load_pipeline(f"{scratch}/new")
    same = selection.retrain(right, wrong, right, f"{scratch}/right", f"{scratch}/other", **names).collect()
    assert {r.model for r in same if r.kept} == {"current"} and not M.path_exists(spark, f"{scratch}/other")


def test_retraining_adds_each_graded_arrival_once(spark):
    folder = tables_dir("sf0.001")
    got = {r.model: r for r in selection.retrain_on_graded_arrivals(spark, folder).collect()}
    arrivals = pd.read_parquet(f"{folder}/arrivals.parquet").drop_duplicates("arrival_id").dropna(subset=list(FEATURES))
    scores = pd.read_parquet(f"{folder}/past_scores.parquet")
    graded = set(scores[(scores.label >= 0) & (scores.label % 1 == 0)].arrival_id)
    assert got["retrained"].train_rows - got["current"].train_rows == arrivals.arrival_id.isin(graded).sum()
    assert got["retrained"].holdout_rows == got["current"].holdout_rows > 0
    assert got["retrained"].kept != got["current"].kept
