import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cuvee.columns import FEATURES
from cuvee.plans import jobs
from cuvee.plans import model as M

FEATURE_DDL = ", ".join(f"{f} {'int' if f == 'total_sulfur_dioxide' else 'double'}" for f in FEATURES)


def _samples(spark, n=400, seed=7, shift=0.0):
    """Made-up lab rows: alcohol drives the grade, plus a few dirty rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        alcohol = rng.uniform(8, 14) + shift
        grade = 5 if alcohol < 10.5 else (6 if alcohol < 12.5 else 7)
        if rng.random() < 0.1:
            grade = rng.choice([3, 4, 8])
        feats = [rng.uniform(4, 12), rng.uniform(0.1, 1), rng.uniform(0, 0.8), rng.uniform(0.5, 15),
                 rng.uniform(0.01, 0.2), rng.uniform(2, 70), int(rng.uniform(10, 250)), rng.uniform(0.99, 1.01),
                 rng.uniform(2.8, 3.9), rng.uniform(0.3, 1.2), alcohol]
        rows.append((i, *feats, grade))
    rows.append((n, *([None] + [1.0] * 5 + [1] + [1.0] * 4), 5))  # null feature
    rows.append((n + 1, *([1.0] * 6 + [1] + [1.0] * 4), None))  # no grade
    rows.append((n + 2, *([1.0] * 6 + [1] + [1.0] * 4), -1))  # not graded
    rows.append((n + 3, *([float("nan")] + [1.0] * 5 + [1] + [1.0] * 4), 6))  # NaN feature
    return spark.createDataFrame(rows, f"sample_id long, {FEATURE_DDL}, quality int")


def test_unpenalised_fit_reaches_closed_form(spark):
    # One binary feature: the fitted probability equals the observed rate per value.
    rows = [(0, 0)] * 30 + [(0, 1)] * 10 + [(1, 0)] * 5 + [(1, 1)] * 45
    df = spark.createDataFrame(rows, "x int, label int").withColumn("label", F.col("label").cast("double"))
    vectors = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    model = M.fit_classifier(vectors, max_iter=100, reg_param=0.0, tol=1e-10)
    scored = model.transform(vectors).select("x", vector_to_array("probability")[1].alias("p"))
    probs = {r.x: r.p for r in scored.distinct().collect()}
    assert probs[0] == pytest.approx(0.25, abs=1e-6)
    assert probs[1] == pytest.approx(0.9, abs=1e-6)


def test_save_load_round_trip_and_refusal(spark, scratch):
    valid = _samples(spark).where(F.col("quality") >= 0).dropna()
    fitted = M.fit_pipeline(valid.where(~F.isnan("fixed_acidity")))
    path = f"{scratch}/model"
    M.save_model(fitted, path)
    with pytest.raises(M.ModelPathError):
        M.save_model(fitted, path)
    reloaded = M.load_pipeline(path)
    test = _samples(spark, seed=8).where(F.col("quality") >= 0).dropna().where(~F.isnan("fixed_acidity"))
    a = fitted.transform(test).select("sample_id", F.col("prediction").alias("a"))
    b = reloaded.transform(test.select(*reversed(test.columns))).select("sample_id", F.col("prediction").alias("b"))
    assert a.join(b, "sample_id").where("a <> b").count() == 0
    M.save_model(fitted, path, overwrite=True)


def test_loading_a_bare_classifier_fails_clearly(spark, scratch):
    df = _samples(spark).dropna().where(F.col("quality") >= 0).where(~F.isnan("fixed_acidity"))
    clf = M.fit_classifier(M.with_label(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)))
    clf.write().save(f"{scratch}/bare")
    with pytest.raises(M.ModelPathError, match="not a fitted pipeline"):
        M.load_pipeline(f"{scratch}/bare")
    with pytest.raises(M.ModelPathError):
        M.load_pipeline(f"{scratch}/missing")


def test_pipeline_with_scaler_loads_and_scores(spark, scratch):
    df = M.with_label(_samples(spark).dropna().where(F.col("quality") >= 0).where(~F.isnan("fixed_acidity")))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=10, regParam=0.01),
    ]).fit(df)
    pipe.write().save(f"{scratch}/scaled")
    assert M.load_pipeline(f"{scratch}/scaled").transform(df).count() == df.count()


def test_train_then_evaluate_reports_both_splits(spark, scratch):
    train, hold = _samples(spark), _samples(spark, seed=9, shift=0.2)
    out = {r.split: r for r in jobs.train_then_evaluate(train, hold, f"{scratch}/m", reg_param=0.01, max_iter=50).collect()}
    assert out["train"].rows == 400
    expected_hold = hold.where("quality IS NOT NULL AND quality <> 3 AND quality >= 0").dropna()
    assert out["holdout"].rows == expected_hold.where(~F.isnan("fixed_acidity")).count()
    assert out["train"].accuracy > 0.6
    # A rerun needs overwrite, and then gives the same row counts.
    with pytest.raises(M.ModelPathError):
        jobs.train_then_evaluate(train, hold, f"{scratch}/m")
    again = {r.split: r.rows for r in jobs.train_then_evaluate(train, hold, f"{scratch}/m", overwrite=True).collect()}
    assert again == {"train": 400, "holdout": out["holdout"].rows}


def test_holdout_metrics_equal_scoring_the_same_rows(spark, scratch):
    train, hold = _samples(spark), _samples(spark, seed=10)
    jobs.train(train, f"{scratch}/m", reg_param=0.01, max_iter=30).collect()
    got = jobs.evaluate_holdout(hold, f"{scratch}/m").collect()[0]
    pipeline = M.load_pipeline(f"{scratch}/m")
    rows = hold.where("quality IS NOT NULL AND quality <> 3 AND quality >= 0").dropna().where(~F.isnan("fixed_acidity"))
    scored = pipeline.transform(rows).select("quality", "prediction").collect()
    hits = sum(1 for r in scored if r.quality == r.prediction)
    assert got.rows == len(scored)
    assert got.accuracy == pytest.approx(hits / len(scored))


def test_holdout_confusion_matrix_counts_the_scored_rows(spark):
    import os
    from tests.conftest import tables_dir

    folder = tables_dir("sf0.001")
    got = {(r.label, r.prediction): r.rows for r in jobs.holdout_confusion_matrix(spark, folder).collect()}
    pipeline = M.load_pipeline(jobs.shared_model_path(spark, folder))
    hold = spark.read.parquet(os.path.join(folder, "holdout_samples.parquet"))
    rows = hold.where("quality IS NOT NULL AND quality <> 3 AND quality >= 0").dropna(subset=list(FEATURES))
    for f in FEATURES:
        rows = rows.where(~F.isnan(f))
    expected = {}
    for r in pipeline.transform(rows).select("quality", "prediction").collect():
        key = (float(r.quality), r.prediction)
        expected[key] = expected.get(key, 0) + 1
    assert got == expected
    hold_row = jobs.holdout_job(spark, folder).collect()[0]
    assert sum(got.values()) == hold_row.rows


def test_whole_tables_with_missing_features_fail_to_assemble_or_score(spark):
    import os
    from cuvee.operators.prepare import assemble_features
    from tests.conftest import tables_dir

    folder = tables_dir("sf0.001")
    train = spark.read.parquet(os.path.join(folder, "train_samples.parquet"))
    with pytest.raises(Exception, match="(?i)null|nan"):
        assemble_features(train).write.format("noop").mode("overwrite").save()
    pipeline = M.load_pipeline(jobs.shared_model_path(spark, folder))
    hold = spark.read.parquet(os.path.join(folder, "holdout_samples.parquet"))
    with pytest.raises(Exception, match="(?i)null|nan"):
        pipeline.transform(hold).write.format("noop").mode("overwrite").save()


def test_binomial_coefficients_have_a_row_per_class(spark):
    rows = [(float(i % 7), float(i % 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "x double, label double")
    vectors = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    model = M.fit_classifier(vectors, reg_param=0.0)
    table = {(r.class_index, r.term): r.value for r in M.coefficient_table(spark, model, ["x"]).collect()}
    assert set(table) == {(0, "x"), (0, "intercept"), (1, "x"), (1, "intercept")}
    assert table[(0, "x")] == 0.0 and table[(1, "x")] == pytest.approx(model.coefficients[0])


def test_margins_match_coefficients_and_probabilities(spark):
    import numpy as np

    rows = [(float(i % 7), float(i % 3)) for i in range(90)]
    df = spark.createDataFrame(rows, "x double, label double")
    vectors = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    model = M.fit_classifier(vectors, reg_param=0.0)
    table = {(r.class_index, r.term): r.value for r in M.coefficient_table(spark, model, ["x"]).collect()}
    for r in M.score_arrays(model, vectors.withColumn("x0", F.col("x")), keep=["x0"]).collect():
        expected = [table[(k, "x")] * r.x0 + table[(k, "intercept")] for k in range(3)]
        assert r.margins == pytest.approx(expected, abs=1e-9)
        e = np.exp(np.array(r.margins) - max(r.margins))
        assert r.probability == pytest.approx(list(e / e.sum()), abs=1e-9)
        assert r.prediction == float(np.argmax(r.probability))


def test_metrics_report_equals_train_and_evaluate(spark):
    from tests.conftest import tables_dir

    folder = tables_dir("sf0.001")
    report = {r.split: r for r in jobs.metrics_report(spark, folder).collect()}
    both = {r.split: r for r in jobs.train_and_evaluate(spark, folder).collect()}
    assert set(report) == set(both) == {"train", "holdout"}
    for split in report:
        assert report[split].rows == both[split].rows
        assert report[split].f1 == pytest.approx(both[split].f1, abs=1e-9)
        assert report[split].accuracy == pytest.approx(both[split].accuracy, abs=1e-9)


def test_scaled_pipeline_and_inferred_feature_columns(spark, scratch):
    samples = _samples(spark).drop("sample_id")
    valid = samples.where("quality >= 0").dropna()
    for f in FEATURES:
        valid = valid.where(~F.isnan(f))
    plain = M.fit_pipeline(valid, reg_param=0.01, max_iter=50)
    scaled = M.fit_pipeline(valid, reg_param=0.01, max_iter=50, scale=True)
    assert len(scaled.stages) == 3
    a = plain.transform(valid).select("prediction").collect()
    b = scaled.transform(valid).select("prediction").collect()
    agree = sum(1 for x, y in zip(a, b) if x.prediction == y.prediction) / len(a)
    assert agree > 0.98
    row = jobs.train(samples, f"{scratch}/m", features=None, reg_param=0.01).collect()[0]
    assert row.rows == valid.count()
    assert M.classifier_of(M.load_pipeline(f"{scratch}/m")).numFeatures == len(FEATURES)


def test_training_without_valid_rows_fails_clearly(spark, scratch):
    rows = _samples(spark).where("quality IS NULL OR quality < 0")
    with pytest.raises(ValueError, match="no valid training rows"):
        jobs.train(rows, f"{scratch}/m").collect()
