import os

import numpy as np
import pandas as pd
import pytest

from cuvee.columns import FEATURES
from cuvee.plans import arrivals
from cuvee.sources.tables import current_table, replace_table
from tests.conftest import tables_dir


def _frames(folder):
    a = pd.read_parquet(os.path.join(folder, "arrivals.parquet")).drop_duplicates("arrival_id")
    complete = a.dropna(subset=list(FEATURES))
    complete = complete[~complete[list(FEATURES)].astype(float).isna().any(axis=1)]
    s = pd.read_parquet(os.path.join(folder, "past_scores.parquet"))
    return complete, s


def test_score_arrivals_one_prediction_per_complete_arrival(spark):
    folder = tables_dir("sf0.001")
    got = arrivals.score_arrivals(spark, folder).toPandas()
    complete, _ = _frames(folder)
    assert sorted(got.arrival_id) == sorted(complete.arrival_id)
    probs = np.stack(got.probability.to_numpy())
    assert np.allclose(probs.sum(axis=1), 1.0, atol=1e-9)
    assert (probs.argmax(axis=1) == got.prediction.to_numpy()).all()
    arrivals.score_arrivals(spark, folder)  # a rerun replaces, never appends
    stored = current_table(spark, arrivals.predictions_path(spark, folder)).toPandas()
    assert sorted(stored.arrival_id) == sorted(got.arrival_id)


def test_readers_see_the_latest_complete_table(spark, scratch):
    for top in (5, 3):
        replace_table(spark.range(top), f"{scratch}/table")
    os.makedirs(f"{scratch}/table/run-{9 * 10**18:020d}")  # a run that has not finished
    assert current_table(spark, f"{scratch}/table").count() == 3


def test_challenger_agreement_counts_fixed_by_tables(spark):
    folder = tables_dir("sf0.001")
    got = {r.model_version: r.arrivals for r in arrivals.challenger_agreement(spark, folder).collect()}
    complete, scores = _frames(folder)
    pairs = scores[["arrival_id", "model_version"]].drop_duplicates()
    expected = pairs[pairs.arrival_id.isin(complete.arrival_id)].groupby("model_version").size().to_dict()
    assert got == expected


def test_evaluate_on_graded_arrivals_counts_graded_complete_arrivals(spark):
    folder = tables_dir("sf0.001")
    r = arrivals.evaluate_on_graded_arrivals(spark, folder).collect()[0]
    complete, scores = _frames(folder)
    graded = set(scores[scores.label.notna()].arrival_id)
    assert r.model_version == "new"
    assert r.arrivals == len(set(complete.arrival_id) & graded)
    assert 0 <= r.accuracy <= 1 and 0 <= r.f1 <= 1


def test_holdout_by_producer_adds_up_to_holdout_job(spark):
    from cuvee.plans import jobs

    folder = tables_dir("sf0.001")
    per_producer = arrivals.holdout_by_producer(spark, folder).toPandas()
    total = jobs.holdout_job(spark, folder).collect()[0]
    assert per_producer.rows.sum() == total.rows
    weighted = (per_producer.accuracy * per_producer.rows).sum() / per_producer.rows.sum()
    assert weighted == pytest.approx(total.accuracy)


def test_stream_scoring_equals_batch_scoring(spark):
    from cuvee.streaming import tables as streams

    folder = tables_dir("sf0.001")
    batch = {r.arrival_id: (r.prediction, r.probability) for r in arrivals.score_arrivals(spark, folder).collect()}
    stream = {r.arrival_id: (r.prediction, r.probability) for r in streams.stream_score_arrivals(spark, folder).collect()}
    assert batch.keys() == stream.keys()
    for k, (p, probs) in batch.items():
        assert stream[k][0] == p
        assert stream[k][1] == pytest.approx(probs, abs=1e-12)
