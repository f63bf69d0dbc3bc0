import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from cuvee.operators import metrics

# Scored rows with one class never predicted (7) and one only predicted (8).
FX4 = [(5.0, 5.0), (5.0, 5.0), (5.0, 6.0), (6.0, 6.0), (6.0, 5.0), (7.0, 6.0), (7.0, 8.0), (4.0, 4.0)]


def _evaluator(df, name):
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=name).evaluate(df)


def test_weighted_f1_and_accuracy_of_known_rows(spark):
    df = spark.createDataFrame(FX4, "label double, prediction double")
    row = metrics.evaluate(df).collect()[0]
    assert row["rows"] == 8
    assert row["f1"] == pytest.approx(0.475, abs=1e-12)
    assert row["accuracy"] == pytest.approx(0.5, abs=1e-12)
    assert row["f1"] == pytest.approx(_evaluator(df, "f1"), abs=1e-12)


def test_per_class_counts_cover_labels_and_predictions(spark):
    df = spark.createDataFrame(FX4, "label double, prediction double")
    rows = {r["class"]: r for r in metrics.per_class(df).collect()}
    assert set(rows) == {4.0, 5.0, 6.0, 7.0, 8.0}
    assert (rows[7.0]["support"], rows[7.0]["predicted"], rows[7.0]["f1"]) == (2, 0, 0.0)
    assert (rows[8.0]["support"], rows[8.0]["predicted"], rows[8.0]["recall"]) == (0, 1, 0.0)
    weighted = sum(r["support"] * r["f1"] for r in rows.values()) / 8
    assert weighted == pytest.approx(0.475)


def test_empty_input_gives_one_row_of_nulls(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    row = metrics.evaluate(df).collect()[0]
    assert (row["rows"], row["f1"], row["accuracy"]) == (0, None, None)


def test_null_label_fails(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, 1.0)], "label double, prediction double")
    with pytest.raises(Exception, match="null value in label"):
        metrics.evaluate(df).collect()


def test_grouped_metrics_match_each_group_alone(spark):
    rows = [("a", l, p) for l, p in FX4] + [("b", 1.0, 1.0), ("b", 2.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, label double, prediction double")
    got = {r["g"]: r for r in metrics.evaluate(df, by=["g"]).collect()}
    assert got["a"]["f1"] == pytest.approx(0.475)
    assert got["b"]["accuracy"] == pytest.approx(0.5)
    assert got["b"]["f1"] == pytest.approx(0.5 * (2 * 1 / 3))


def test_metrics_report_tags_splits(spark):
    df = spark.createDataFrame(FX4, "label double, prediction double")
    empty = spark.createDataFrame([], "label double, prediction double")
    out = {r["split"]: r for r in metrics.metrics_report({"train": df, "holdout": empty}).collect()}
    assert out["train"]["rows"] == 8 and out["holdout"]["rows"] == 0 and out["holdout"]["f1"] is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=40))
def test_matches_spark_evaluator(spark, pairs):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")
    row = metrics.evaluate(df).collect()[0]
    assert row["f1"] == pytest.approx(_evaluator(df, "f1"), abs=1e-9)
    assert row["accuracy"] == pytest.approx(_evaluator(df, "accuracy"), abs=1e-9)


def test_one_aggregation_over_scored_rows(spark):
    df = spark.range(100).select((F.col("id") % 3).cast("double").alias("label"), F.lit(1.0).alias("prediction"))
    plan = metrics.evaluate(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_weighted_rows_equal_repeated_rows(spark):
    weighted = spark.createDataFrame([(5.0, 5.0, 2), (5.0, 6.0, 1), (7.0, 6.0, 3)], "label double, prediction double, n long")
    repeated = spark.createDataFrame([(5.0, 5.0)] * 2 + [(5.0, 6.0)] + [(7.0, 6.0)] * 3, "label double, prediction double")
    a = metrics.evaluate(weighted, weight="n").collect()[0]
    b = metrics.evaluate(repeated).collect()[0]
    assert (a["rows"], a["f1"], a["accuracy"]) == (b["rows"], pytest.approx(b["f1"]), pytest.approx(b["accuracy"]))
