import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from cuvee.operators.prepare import assembler
from cuvee.plans import importance, model


def test_only_the_telling_feature_matters(spark, monkeypatch):
    # Made-up rows: the label follows x, y is noise and z never changes.
    draw = random.Random(1)
    rows = [(float(i % 2), draw.random(), 3.0, float(i % 2)) for i in range(900)]
    rows = spark.createDataFrame(rows, "x double, y double, z double, quality double")
    assemble = assembler(["x", "y", "z"])
    fitted = LogisticRegression(regParam=0.01, elasticNetParam=1.0).fit(model.with_label(assemble.transform(rows)))
    monkeypatch.setattr(importance, "BLOCK_ROWS", 100)
    found = {r.feature: r for r in importance.importance(PipelineModel(stages=[assemble, fitted]), rows).collect()}
    assert {(r.rows, r.f1) for r in found.values()} == {(900, 1.0)}
    assert found["x"].shuffled_f1 == pytest.approx(0.5, abs=0.5 / 30)
    assert found["y"].f1_loss == found["z"].f1_loss == 0
