"""The training and evaluation jobs on made-up tables."""

import pytest

from cuvee import workspace
from cuvee.plans import jobs
from cuvee.plans import model as M


def table(spark, shift=0):
    rows = [(float(i % 7), float(i % 5), (i % 7 > 3) + shift) for i in range(200)]
    return spark.createDataFrame(rows, "x1 double, `\"x 2\"` double, `\"grade\"` int")


def test_any_numeric_table_with_quoted_headers(spark, scratch):
    result = jobs.train_then_evaluate(
        table(spark), table(spark), f"{scratch}/model", label="grade", features=None, quarantine_dir=f"{scratch}/bad", reg_param=0.001
    )
    found = {r.split: r for r in result.collect()}
    assert found["train"].accuracy == found["holdout"].accuracy == 1.0
    assert M.feature_names(M.load_pipeline(f"{scratch}/model")) == ["x1", "x 2"]
    assert spark.read.parquet(f"{scratch}/bad/holdout").isEmpty()


def test_an_incomplete_model_fails_clearly(spark, scratch):
    import os

    for part in ("metadata", "stages"):
        os.makedirs(f"{scratch}/model/{part}")
    with pytest.raises(M.ModelPathError):
        M.load_pipeline(f"{scratch}/model")
    assert not workspace.is_complete(spark, f"{scratch}/model")


def test_the_shared_model_follows_its_training_table(spark, scratch):
    from cuvee.columns import FEATURES

    def write(top, mode):
        rows = [(*[float((i * 7 + j) % 11) for j in range(len(FEATURES))], 5 + i % 2 * top) for i in range(60)]
        spark.createDataFrame(rows, [*FEATURES, "quality"]).write.mode(mode).parquet(f"{scratch}/train_samples.parquet")

    write(1, "errorifexists")
    first = jobs.shared_model_path(spark, scratch)
    assert jobs.shared_model_path(spark, scratch) == first
    write(3, "append")
    second = jobs.shared_model_path(spark, scratch)
    assert [M.classifier_of(M.load_pipeline(p)).numClasses for p in (first, second)] == [7, 9]
