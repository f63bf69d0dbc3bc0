"""Daily summaries against one pass over all rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from cuvee.columns import FEATURES
from cuvee.plans import incremental, model
from cuvee.plans.arrivals import distinct_arrivals
from cuvee.sources.summaries import summarize_new_days
from cuvee.sources.tables import load_table
from tests.conftest import tables_dir

FOLDER = tables_dir("sf0.001")


def test_drift_is_the_largest_gap_between_the_shares(spark):
    found = incremental.incremental_drift(spark, FOLDER).toPandas()
    arrivals = pd.read_parquet(f"{FOLDER}/arrivals.parquet").drop_duplicates("arrival_id")
    training = pd.read_parquet(f"{FOLDER}/train_samples.parquet")
    months = arrivals.arrived_at.dt.strftime("%Y-%m-01")
    expected = {}
    for month, rows in arrivals.groupby(months):
        for feature in FEATURES:
            a, b = (np.sort(t[feature].dropna().to_numpy(float)) for t in (rows, training))
            if len(a):
                at = np.concatenate([a, b])
                gaps = np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)
                expected[month, feature] = len(a), np.abs(gaps).max()
    assert {(str(r.month), r.feature) for r in found.itertuples()} == set(expected)
    for r in found.itertuples():
        readings, distance = expected[str(r.month), r.feature]
        assert r.readings == readings and r.distance == pytest.approx(distance, abs=0.01)


def test_only_new_days_are_read_and_stopped_runs_do_not_count(spark, scratch):
    read = []

    def count(rows):
        read.append(rows.count())
        return rows.groupBy("day").count()

    rows = distinct_arrivals(load_table(spark, FOLDER, "arrivals"))
    parts = [summarize_new_days(rows, "arrived_at", f"{scratch}/t", count, day) for day in (dt.date(2025, 1, 1), dt.date(2025, 6, 1), dt.date(2025, 6, 1), None)]
    assert len(read) == 3 and sum(read) == rows.count()
    # A folder without the mark of a finished run is passed over.
    spark.range(1).selectExpr("DATE'2030-01-01' AS day", "1L AS count").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{scratch}/t/2030-01-02-stopped")
    again = summarize_new_days(rows, "arrived_at", f"{scratch}/t", count)
    whole = summarize_new_days(rows, "arrived_at", f"{scratch}/whole", count)
    assert sorted(again.collect()) == sorted(parts[-1].collect()) == sorted(whole.collect())


def discriminant(train, holdout):
    """The predictions of the textbook model, worked out from all rows at once."""
    x, y = train[list(FEATURES)].to_numpy(float), train.quality.to_numpy()
    grades = np.unique(y)
    means = np.array([x[y == g].mean(0) for g in grades])
    own = x - means[np.searchsorted(grades, y)]
    inverse = np.linalg.inv(own.T @ own / (len(x) - len(grades)))
    away = holdout[list(FEATURES)].to_numpy(float)[:, None] - means
    return grades[np.argmax(np.log([(y == g).sum() for g in grades]) - np.einsum("nki,ij,nkj->nk", away, inverse, away) / 2, axis=1)]


def test_refit_equals_a_fit_on_all_rows_however_days_are_divided(spark, scratch):
    samples, holdout = (load_table(spark, FOLDER, f"{split}_samples") for split in ("train", "holdout"))
    whole = sorted(incremental.refit(samples, holdout, f"{scratch}/whole", f"{scratch}/model").collect())
    incremental.refit(samples, holdout, f"{scratch}/parts", f"{scratch}/other", until=dt.date(2025, 3, 10))
    parts = sorted(incremental.refit(samples, holdout, f"{scratch}/parts", f"{scratch}/other").collect())
    assert [(r.month, r.train_rows) for r in whole] == [(r.month, r.train_rows) for r in parts]
    assert all(a.f1 == pytest.approx(b.f1) for a, b in zip(whole, parts))
    train, held = (pd.read_parquet(f"{FOLDER}/{split}_samples.parquet").dropna(subset=[*FEATURES, "quality"]) for split in ("train", "holdout"))
    train, held = train[train.quality >= 0], held[(held.quality >= 0) & (held.quality != 3)]
    expected = discriminant(train, held)
    assert whole[-1].train_rows == len(train) and whole[-1].accuracy == pytest.approx((expected == held.quality).mean())
    saved = model.load_pipeline(f"{scratch}/model").transform(spark.createDataFrame(held[["sample_id", *FEATURES]])).toPandas()
    assert (saved.prediction.to_numpy() == expected).all()
