import itertools
import random

import pytest
from pyspark.sql import functions as F

from cuvee.operators import scores as S

SCORE_DDL = ("score_id long, arrival_id long, model_version string, scored_at timestamp, prediction double, "
             "probability array<double>, label double, graded_at timestamp")


def _scores(spark, n=200, seed=3):
    """Made-up stored predictions, with re-scorings and versions differing only by case."""
    import datetime as dt

    rng = random.Random(seed)
    versions = ["v1", "V1", "v2.0", "rc 3"]
    rows = []
    for i in range(n):
        a = rng.randint(1, 40)
        v = rng.choice(versions)
        t = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 10))
        p = [0.1] * 10
        rows.append((i, a, v, t, float(rng.randint(4, 7)), p, rng.choice([None, 5.0, 6.0]), None))
    return spark.createDataFrame(rows, SCORE_DDL)


def _latest_brute(rows):
    best = {}
    for r in rows:
        k = (r.arrival_id, r.model_version)
        if k not in best or (r.scored_at, r.score_id) > (best[k].scored_at, best[k].score_id):
            best[k] = r
    return best


def test_merge_keeps_latest_per_key_and_is_idempotent(spark):
    df = _scores(spark)
    merged = S.merge_scores(None, df)
    expected = {k: v.score_id for k, v in _latest_brute(df.collect()).items()}
    got = {(r.arrival_id, r.model_version): r.score_id for r in merged.collect()}
    assert got == expected
    again = S.merge_scores(merged, df)
    assert {(r.arrival_id, r.model_version): r.score_id for r in again.collect()} == expected
    first, second = df.randomSplit([0.5, 0.5], seed=1)
    pieces = S.merge_scores(S.merge_scores(None, second), first)
    assert {(r.arrival_id, r.model_version): r.score_id for r in pieces.collect()} == expected


def test_pairwise_agreement_matches_brute_force(spark):
    df = _scores(spark)
    latest = S.latest_predictions(df)
    versions = sorted({r.model_version for r in df.collect()})
    got = {(r.version_a, r.version_b): (r.arrivals, r.agree) for r in S.pairwise_agreement(latest).collect()}
    rows = latest.collect()
    by_arrival = {}
    for r in rows:
        by_arrival.setdefault(r.arrival_id, {})[r.model_version] = r.prediction
    expected = {}
    for a, b in itertools.combinations(versions, 2):
        both = [p for p in by_arrival.values() if a in p and b in p]
        if both:
            expected[(a, b)] = (len(both), sum(1 for p in both if p[a] == p[b]))
    assert got == expected


def test_true_probability_edges(spark):
    rows = [([0.2, 0.8], 1.0), ([0.2, 0.8], 2.0), ([0.2, 0.8], -1.0), ([0.2, 0.8], 0.5), ([0.0, 1.0], 0.0)]
    df = spark.createDataFrame(rows, "probability array<double>, label double")
    got = [r.p for r in df.select(S.true_probability(F.col("probability"), F.col("label")).alias("p")).collect()]
    assert got == pytest.approx([0.8, 1e-15, 1e-15, 1e-15, 1e-15])


def test_merging_the_same_batch_into_the_stored_table_changes_nothing(spark, scratch):
    from cuvee.plans.stored_scores import merge_into

    df = _scores(spark)
    first = merge_into(spark, None, df, f"{scratch}/v1")
    second = merge_into(spark, f"{scratch}/v1", df, f"{scratch}/v2")
    a = sorted(tuple(r) for r in first.collect())
    b = sorted(tuple(r) for r in second.collect())
    assert a == b and len(a) == df.select("arrival_id", "model_version").distinct().count()


def test_command_line_writes_a_job_result(spark, scratch):
    from cuvee.__main__ import main
    from tests.conftest import tables_dir

    main(["evaluate", tables_dir("sf0.001"), "--output", f"{scratch}/evaluate"])
    out = spark.read.parquet(f"{scratch}/evaluate")
    assert out.columns == ["model_version", "rows", "f1", "accuracy"] and out.count() > 0
