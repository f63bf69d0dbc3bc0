import math
import os

import numpy as np
import pandas as pd

from cuvee.columns import FEATURES
from cuvee.plans import samples, stored_scores, training
from tests.conftest import tables_dir

SAMPLE_DDL = "sample_id long, " + ", ".join(
    f"{f} {'int' if f == 'total_sulfur_dioxide' else 'double'}" for f in FEATURES
)


def _vec(x):
    return [x, 0.5, 0.3, 2.0, 0.05, 30.0, 100, 0.996, 3.2, 0.6, 10.0]


def test_split_leakage_matches_brute_force(spark, scratch):
    # Made-up samples: shared vectors, a held-out sample seen with two vectors,
    # a training sample loaded twice, and rows that must never match.
    train = [(1, *_vec(1.0)), (2, *_vec(1.0)), (2, *_vec(1.0)), (3, *_vec(2.0)), (4, *_vec(3.0)),
             (5, *_vec(float("nan"))), (6, *([None] + _vec(0)[1:])),
             (7, *_vec(2.0)), (7, *_vec(3.0)), (7, *_vec(4.0)), (8, *_vec(4.0)), (8, *_vec(5.0))]
    hold = [(10, *_vec(1.0)), (11, *_vec(2.0)), (11, *_vec(3.0)), (12, *_vec(9.0)),
            (13, *_vec(float("nan"))), (14, *([None] + _vec(0)[1:])), (15, *_vec(3.0)), (15, *_vec(3.0)),
            (16, *_vec(4.0)), (16, *_vec(5.0)), (16, *_vec(2.0))]
    spark.createDataFrame(train, SAMPLE_DDL).write.parquet(os.path.join(scratch, "train_samples.parquet"))
    spark.createDataFrame(hold, SAMPLE_DDL).write.parquet(os.path.join(scratch, "holdout_samples.parquet"))
    got = {r.sample_id: r.train_matches for r in samples.split_leakage(spark, scratch).collect()}

    def ok(v):
        return all(x is not None and not (isinstance(x, float) and math.isnan(x)) for x in v)

    expected = {}
    for h in hold:
        for t in train:
            if ok(h[1:]) and ok(t[1:]) and h[1:] == t[1:]:
                expected.setdefault(h[0], set()).add(t[0])
    assert got == {k: len(v) for k, v in expected.items()} == {10: 2, 11: 3, 15: 2, 16: 3}


def test_feature_quantiles_within_rank_error(spark):
    folder = tables_dir("sf0.001")
    got = samples.feature_quantiles(spark, folder).collect()
    data = pd.read_parquet(os.path.join(folder, "train_samples.parquet"), columns=list(FEATURES))
    for r in got:
        values = np.sort(data[r.feature].dropna().to_numpy(dtype=float))
        values = values[~np.isnan(values)]
        n = len(values)
        lo = np.searchsorted(values, r.value, side="left") + 1
        hi = np.searchsorted(values, r.value, side="right")
        assert lo <= hi, "the value occurs in the data"
        target = r.q * n
        nearest = min(max(target, lo), hi)
        assert abs(nearest - target) <= 0.001 * n + 1


def test_producer_samples_approx_is_close(spark):
    folder = tables_dir("sf0.01")
    got = {r.producer_id: (r.rows, r.approx_samples) for r in samples.producer_samples_approx(spark, folder).collect()}
    exact = pd.read_parquet(os.path.join(folder, "train_samples.parquet"), columns=["producer_id", "sample_id"])
    truth = exact.groupby("producer_id").agg(rows=("sample_id", "size"), n=("sample_id", "nunique"))
    assert len(got) == len(truth)
    for pid, row in truth.iterrows():
        rows, approx = got[pid]
        assert rows == row.rows
        assert abs(approx - row.n) <= max(0.05 * row.n, 1)


def _objective(table, x, y):
    """Mean log loss plus the default elastic-net penalty on standardised weights."""
    classes = int(table.class_index.max()) + 1
    w = np.zeros((classes, len(FEATURES)))
    b = np.zeros(classes)
    for r in table.itertuples():
        if r.term == "intercept":
            b[r.class_index] = -np.inf if r.value is None or pd.isna(r.value) else r.value
        else:
            w[r.class_index, FEATURES.index(r.term)] = r.value
    margins = x @ w.T + b
    margins -= margins.max(axis=1, keepdims=True)
    logp = margins - np.log(np.exp(margins).sum(axis=1, keepdims=True))
    loss = -logp[np.arange(len(y)), y].mean()
    ws = w * x.std(axis=0, ddof=1)
    return loss + 0.3 * (0.8 * np.abs(ws).sum() + 0.1 * (ws ** 2).sum())


def test_converged_fit_is_no_worse_than_the_default_fit(spark):
    folder = tables_dir("sf0.001")
    default = training.fit_classifier(spark, folder).toPandas()
    converged = training.fit_converged(spark, folder).toPandas()
    data = pd.read_parquet(os.path.join(folder, "train_samples.parquet"))
    data = data.dropna(subset=list(FEATURES) + ["quality"])
    data = data[(data.quality >= 0)]
    x, y = data[list(FEATURES)].to_numpy(dtype=float), data.quality.to_numpy(dtype=int)
    classes = int(y.max()) + 1
    assert len(default) == len(converged) == classes * 12
    assert _objective(converged, x, y) <= _objective(default, x, y) + 1e-9
    empty = set(range(classes)) - set(y)
    assert all(pd.isna(r.value) for r in converged.itertuples() if r.class_index in empty and r.term == "intercept")


def test_zero_model_check_laws(spark):
    r = training.zero_model_check(spark, tables_dir("sf0.001")).collect()[0]
    assert r.all_zero == (r.nonzero == 0)
    assert r.warning == (r.all_zero or r.distinct_predictions == 1)


def test_filters_and_columns_reach_the_scan(spark):
    plan = stored_scores.evaluate(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(label)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("probability" not in line for line in scan)


def test_default_fit_beats_intercepts_alone(spark):
    folder = tables_dir("sf0.001")
    default = training.fit_classifier(spark, folder).toPandas()
    data = pd.read_parquet(os.path.join(folder, "train_samples.parquet"))
    data = data.dropna(subset=list(FEATURES) + ["quality"])
    data = data[data.quality >= 0]
    x, y = data[list(FEATURES)].to_numpy(dtype=float), data.quality.to_numpy(dtype=int)
    classes = int(y.max()) + 1
    counts = np.bincount(y, minlength=classes).astype(float)
    # Zero weights with intercepts at the log class shares: the best intercept-only model.
    logs = np.where(counts > 0, np.log(np.maximum(counts, 1e-300) / counts.sum()), -np.inf)
    rows = [(k, f, 0.0) for k in range(classes) for f in FEATURES]
    rows += [(k, "intercept", None if np.isinf(logs[k]) else float(logs[k])) for k in range(classes)]
    baseline = pd.DataFrame(rows, columns=["class_index", "term", "value"])
    assert _objective(default, x, y) <= _objective(baseline, x, y) + 1e-9


def test_no_python_evaluation_in_report_plans(spark):
    from tests.test_reference_sql import CASES

    folder = tables_dir("sf0.001")
    for report, _ in CASES:
        if report.__module__.endswith("streaming.tables"):
            continue  # streams run to completion before returning their table
        plan = report(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan, (report.__name__, python_node)


def test_command_line_lists_every_job():
    from cuvee.__main__ import available_jobs

    jobs_by_name = available_jobs()
    assert {"train_and_evaluate", "evaluate", "stream_daily_metrics", "bad_lines"} <= set(jobs_by_name)
    assert "shared_model_path" not in jobs_by_name and "table_stream" not in jobs_by_name


def test_quarantine_summary_counts_validate_samples(spark):
    folder = tables_dir("odd")
    summary = {(r.split, r.reason): r.rows for r in samples.quarantine_summary(spark, folder).collect()}
    listed = samples.validate_samples(spark, folder).groupBy("split", "reason").count().collect()
    assert summary == {(r.split, r.reason): r["count"] for r in listed}


def test_distribution_shares_sum_to_one(spark):
    folder = tables_dir("odd")
    for df, key in [
        (samples.class_distribution(spark, folder), "split"),
        (stored_scores.prediction_distribution(spark, folder), "model_version"),
    ]:
        totals = df.groupBy(key).sum("share").collect()
        assert all(abs(r["sum(share)"] - 1.0) <= 1e-12 for r in totals)
