"""Correcting a saved classifier's probabilities with grades that became known since."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import EXCLUDED_GRADE, LABEL
from cuvee.operators import metrics
from cuvee.operators.prepare import assemble_features, exclude_label, split_valid
from cuvee.plans import model as M
from cuvee.plans.arrivals import distinct_arrivals
from cuvee.plans.jobs import shared_model_path
from cuvee.plans.selection import whole_grades
from cuvee.sources.tables import load_table, write_table


def _curve(rows: DataFrame, slot: int, output: str):
    """The non-decreasing curve from one slot of ``probability`` to ``label`` with the least squared error."""
    return IsotonicRegression(featuresCol="probability", featureIndex=slot, labelCol="label", predictionCol=output).fit(rows)


def calibrated_pipeline(pipeline: PipelineModel, graded: DataFrame, label: str = LABEL) -> PipelineModel:
    """``pipeline`` with a correction of its probabilities, learnt from ``graded`` rows with complete features.

    The result scores raw columns and can be saved.  It adds ``calibrated``, an array with the corrected
    probability of each class, and puts the most probable class (ties: the lower) into ``prediction``;
    the classifier's own choice moves to ``fitted_prediction``.  Each class has a curve of its own, and
    a row's values are divided by their sum.  Where that is 0 the classifier's probabilities stay.
    """
    classes = range(M.classifier_of(pipeline).numClasses)
    scored = pipeline.transform(graded).select("probability", F.col(label).cast("double").alias("grade"))
    scored = write_table(scored, workspace.fresh_path(graded.sparkSession, "calibration-rows"))
    if scored.isEmpty():
        raise ValueError("no graded rows with complete features to calibrate with")
    curves = [_curve(scored.withColumn("label", (F.col("grade") == k).cast("double")), k, f"_curve_{k}") for k in classes]
    # A curve through (0, 0) and (1, 1) reads a slot as it is, which SQL cannot do with a vector.
    ends = assemble_features(graded.sparkSession.createDataFrame([(0.0,), (1.0,)], "label double"), ["label"], "probability")
    same = _curve(ends, 0, "_same")
    slots = [same.copy().setFeatureIndex(k).setPredictionCol(f"_same_{k}") for k in classes]
    listed = lambda name: ", ".join(f"_{name}_{k}" for k in classes)
    total = " + ".join(f"_curve_{k}" for k in classes)
    choose = SQLTransformer(statement=(
        f"SELECT * EXCEPT (prediction, {listed('curve')}, {listed('same')}), prediction AS fitted_prediction, "
        "CAST(array_position(calibrated, array_max(calibrated)) - 1 AS DOUBLE) AS prediction FROM ("
        f"SELECT *, IF({total} > 0, transform(array({listed('curve')}), v -> v / ({total})), array({listed('same')})) AS calibrated FROM __THIS__)"
    ))
    return PipelineModel(stages=[*pipeline.stages, *curves, *slots, choose])


def _brier(values: Column, grade: Column) -> Column:
    """Squared distance between a row's probabilities and its grade; a class without a slot has none."""
    own = F.when(grade == F.floor(grade), F.coalesce(F.get(values, grade.cast("int")), F.lit(0.0))).otherwise(0.0)
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v * v) - 2 * own + 1


def calibrate(
    current_path: str,
    graded: DataFrame,
    holdout: DataFrame,
    model_path: str,
    label: str = LABEL,
    exclude: float | None = EXCLUDED_GRADE,
    overwrite: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Calibrate the pipeline at ``current_path``, save the result at ``model_path``, and compare both.

    Returns one row for the ``fitted`` and one for the ``calibrated`` probabilities on the held-out rows:
    ``probabilities``, ``calibration_rows``, ``rows``, ``brier``, ``f1`` and ``accuracy``.  The current pipeline stays as it is.  An existing
    ``model_path`` stops the job before anything is fitted unless ``overwrite``.  Graded rows with
    missing features are written to ``quarantine_path``.
    """
    spark = graded.sparkSession
    if not overwrite and M.path_exists(spark, model_path):
        raise M.ModelPathError(f"model path {model_path} already exists; pass overwrite=True to replace it")
    current = M.load_pipeline(current_path)
    features = M.feature_names(current)
    valid, quarantined = split_valid(graded, features, label)
    if quarantine_path is not None:
        quarantined.write.parquet(quarantine_path)
    valid = write_table(valid.select(*features, label), workspace.fresh_path(spark, "graded-rows"))
    M.save_model(calibrated_pipeline(current, valid, label), model_path, overwrite)
    scored = M.load_pipeline(model_path).transform(split_valid(exclude_label(holdout, label, exclude), features, label)[0])
    grade = F.col(label).cast("double")
    scored = write_table(scored.select(
        grade.alias("label"), F.col("fitted_prediction").alias("fitted"), F.col("prediction").alias("calibrated"),
        _brier(vector_to_array("probability"), grade).alias("fitted_brier"), _brier(F.col("calibrated"), grade).alias("calibrated_brier"),
    ), workspace.fresh_path(spark, "calibration-scores"))
    found = metrics.evaluate_side_by_side(scored, ["fitted", "calibrated"])
    brier, count = scored.agg(F.avg("fitted_brier").alias("fitted"), F.avg("calibrated_brier").alias("calibrated")).first(), valid.count()
    rows = [(name, count, found[name].rows, brier[name], found[name].f1, found[name].accuracy) for name in ("fitted", "calibrated")]
    return spark.createDataFrame(rows, "probabilities string, calibration_rows long, rows long, brier double, f1 double, accuracy double")


def calibrate_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrate the saved classifier with the arrivals graded since; each arrival counts once."""
    out = workspace.fresh_path(spark, "calibrate_pipeline")
    graded = distinct_arrivals(load_table(spark, tables_dir, "arrivals")).join(whole_grades(load_table(spark, tables_dir, "past_scores")), "arrival_id")
    result = calibrate(
        shared_model_path(spark, tables_dir), graded, load_table(spark, tables_dir, "holdout_samples"), f"{out}/model", quarantine_path=f"{out}/quarantine"
    )
    return write_table(result, f"{out}/metrics")
