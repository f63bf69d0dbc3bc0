"""The training and scoring jobs over stored tables, against values worked out from the tables."""

import numpy as np
import pandas as pd
import pytest

from cuvee.columns import FEATURES
from cuvee.plans import jobs, selection, training
from cuvee.plans import model as M
from tests.conftest import tables_dir

FOLDER = tables_dir("sf0.001")


def stored(split, graded=True):
    rows = pd.read_parquet(f"{FOLDER}/{split}_samples.parquet").dropna(subset=list(FEATURES))
    return rows[rows.quality >= 0] if graded else rows


def metrics(labels, predictions):
    labels, predictions = np.asarray(labels, float), np.asarray(predictions, float)
    f1 = sum((labels == k).mean() * 2 * ((labels == k) & (predictions == k)).sum() / ((labels == k).sum() + (predictions == k).sum()) for k in set(labels))
    return pytest.approx(f1), pytest.approx((labels == predictions).mean())


def test_train_job_reports_the_fit_on_every_valid_row(spark):
    (row,) = jobs.train_job(spark, FOLDER).collect()
    scored = training.score_vectors(spark, FOLDER).toPandas()
    assert (row.split, row.rows) == ("train", len(stored("train"))) and (row.f1, row.accuracy) == metrics(scored.label, scored.prediction)


def test_score_vectors_turn_margins_into_chances(spark):
    scored = training.score_vectors(spark, FOLDER).toPandas()
    margins, chances = (np.array(scored[c].tolist()) for c in ("margins", "probability"))
    assert len(scored) == len(stored("train"))
    expected = np.exp(margins - margins.max(axis=1, keepdims=True))
    assert np.allclose(chances, expected / expected.sum(axis=1, keepdims=True)) and (scored.prediction == chances.argmax(axis=1)).all()


def test_score_table_equals_the_saved_weights_on_raw_columns(spark):
    scored = training.score_table(spark, FOLDER).toPandas()
    given = stored("holdout", graded=False)
    model = M.classifier_of(M.load_pipeline(jobs.shared_model_path(spark, FOLDER)))
    margins = given[list(FEATURES)].to_numpy(float) @ model.coefficientMatrix.toArray().T + model.interceptVector.toArray()
    chances = np.exp(margins - margins.max(axis=1, keepdims=True))
    chances /= chances.sum(axis=1, keepdims=True)
    order = np.argsort(given.sample_id.to_numpy(), kind="stable")
    scored = scored.sort_values("sample_id", kind="stable")
    assert scored.sample_id.tolist() == given.sample_id.to_numpy()[order].tolist()
    assert np.allclose(np.array(scored.probability.tolist()), chances[order])
    assert (scored.prediction == np.array(scored.probability.tolist()).argmax(axis=1)).all()


def test_model_roundtrip_predicts_the_same(spark):
    (row,) = jobs.model_roundtrip(spark, FOLDER).collect()
    assert tuple(row) == (len(stored("holdout", graded=False)), 0, int(stored("train").quality.max()) + 1, len(FEATURES))


def test_tune_penalty_keeps_the_best_strength(spark):
    rows = selection.tune_penalty(spark, FOLDER).collect()
    assert {r.reg_param for r in rows} == set(selection.STRENGTHS) and {r.rows for r in rows} == {len(stored("train"))}
    assert [r.f1 for r in rows if r.chosen] == [max(r.f1 for r in rows)]
