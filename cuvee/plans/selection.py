"""Choosing between fitted models: penalty strengths by cross-validation, and retraining."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import FEATURES, LABEL, REG_PARAM
from cuvee.operators import metrics
from cuvee.operators.prepare import assemble_features, exclude_label, split_valid
from cuvee.plans import model as M
from cuvee.plans.arrivals import arrival_grades, distinct_arrivals
from cuvee.plans.jobs import shared_model_path
from cuvee.sources.tables import load_table, write_table

STRENGTHS = (REG_PARAM, 0.1, 0.01, 0.001)
FOLDS = 3


def _require_free(spark: SparkSession, model_path: str, overwrite: bool = False) -> None:
    if not overwrite and M.path_exists(spark, model_path):
        raise M.ModelPathError(f"model path {model_path} already exists")


def tune(
    samples: DataFrame,
    model_path: str,
    strengths: Sequence[float] = STRENGTHS,
    folds: int = FOLDS,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    sample_key: str = "sample_id",
    overwrite: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Choose the penalty strength by cross-validation and save the model fitted with it.

    Returns one row per strength: ``reg_param``, ``rows``, ``f1``, ``accuracy`` and ``chosen``.
    All rows of a sample share a fold, so no row is predicted by a model that saw its
    sample.  The metrics count the predictions of all folds together; the highest F1 wins,
    ties going to the stronger penalty.  The winner is then fitted on all valid rows.

    The vectors are stored once.  Each fold is scored with all strengths in one scan.
    """
    spark = samples.sparkSession
    _require_free(spark, model_path, overwrite)
    valid, quarantined = split_valid(samples, features, label)
    if quarantine_path is not None:
        quarantined.write.parquet(quarantine_path)
    fold = F.pmod(F.xxhash64(sample_key), F.lit(folds)).alias("fold")
    vectors = M.with_label(assemble_features(valid, features), label).select("features", "label", fold)
    vectors = write_table(vectors, workspace.fresh_path(spark, "folds"))
    names = [f"with_{i}" for i in range(len(strengths))]
    counted = None
    for held_out in range(folds):
        scored = vectors.where(F.col("fold") == held_out)
        for name, strength in zip(names, strengths):
            fitted = M.fit_classifier(vectors.where(F.col("fold") != held_out), reg_param=strength)
            fitted = fitted.setPredictionCol(name).setRawPredictionCol("").setProbabilityCol("")
            scored = fitted.transform(scored)
        scored = scored.select("label", *names)
        counted = scored if counted is None else counted.unionByName(scored)
    found = metrics.evaluate_side_by_side(counted, names)
    best = max(range(len(strengths)), key=lambda i: (found[names[i]].f1 or 0.0, strengths[i]))
    M.save_model(M.fit_pipeline(valid, features, label, reg_param=strengths[best]), model_path, overwrite)
    rows = [
        (float(strength), found[name].rows, found[name].f1, found[name].accuracy, i == best)
        for i, (name, strength) in enumerate(zip(names, strengths))
    ]
    return spark.createDataFrame(rows, "reg_param double, rows long, f1 double, accuracy double, chosen boolean")


def retrain(
    samples: DataFrame,
    graded: DataFrame,
    holdout: DataFrame,
    current_path: str,
    model_path: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Fit a model on ``samples`` and newly ``graded`` rows, and keep it if it beats the current one.

    Returns one row for the ``current`` and one for the ``retrained`` model: ``model``,
    ``train_rows``, ``holdout_rows``, ``f1``, ``accuracy`` and ``kept``.  ``samples`` are those the
    current model was fitted on.  The retrained pipeline is saved at ``model_path``, which
    must be free, only if its F1 on the held-out rows is higher; the current pipeline is
    not touched, so jobs that use it go on until they are pointed to the new one.  Graded rows
    with missing features are written to ``quarantine_path``.
    """
    spark = samples.sparkSession
    _require_free(spark, model_path)
    current = M.load_pipeline(current_path)
    columns = [*features, F.col(label).cast("double").alias(label)]
    known = split_valid(samples, features, label)[0].select(*columns)
    added, quarantined = split_valid(graded, features, label)
    if quarantine_path is not None:
        quarantined.write.parquet(quarantine_path)
    added = write_table(added.select(*columns), workspace.fresh_path(spark, "graded-rows"))
    retrained = M.fit_pipeline(known.unionByName(added), features, label)
    scored = split_valid(exclude_label(holdout, label), features, label)[0].select(*columns)
    for name, pipeline in (("current", current), ("retrained", retrained)):
        scored = pipeline.transform(scored).withColumnRenamed("prediction", name)
        scored = scored.select(*(c for c in scored.columns if c in (*features, label, "current", "retrained")))
    found = metrics.evaluate_side_by_side(scored, ["current", "retrained"], label)
    better = (found["retrained"].f1 or 0.0) > (found["current"].f1 or 0.0)
    if better:
        M.save_model(retrained, model_path)
    before = known.count()
    rows = [
        (name, count, found[name].rows, found[name].f1, found[name].accuracy, kept)
        for name, count, kept in (("current", before, not better), ("retrained", before + added.count(), better))
    ]
    return spark.createDataFrame(
        rows, "model string, train_rows long, holdout_rows long, f1 double, accuracy double, kept boolean"
    )


def whole_grades(scores: DataFrame) -> DataFrame:
    """``arrival_id`` and grade of each arrival: its latest grade that is a whole number of at least 0."""
    usable = scores.where((F.col("label") >= 0) & (F.col("label") == F.floor("label")))
    return arrival_grades(usable).withColumnRenamed("label", LABEL)


def tune_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate four penalty strengths on the training samples; the default can
    collapse the model to one class."""
    out = workspace.fresh_path(spark, "tune_penalty")
    samples = load_table(spark, tables_dir, "train_samples")
    return write_table(tune(samples, f"{out}/model", quarantine_path=f"{out}/quarantine"), f"{out}/metrics")


def retrain_on_graded_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain with the arrivals graded since, and compare with the current model.

    An arrival counts once, with its latest grade that is a whole number of at least 0.
    """
    out = workspace.fresh_path(spark, "retrain_on_graded_arrivals")
    grades = whole_grades(load_table(spark, tables_dir, "past_scores"))
    graded = distinct_arrivals(load_table(spark, tables_dir, "arrivals")).join(grades, "arrival_id")
    result = retrain(
        load_table(spark, tables_dir, "train_samples"), graded, load_table(spark, tables_dir, "holdout_samples"),
        shared_model_path(spark, tables_dir), f"{out}/model", quarantine_path=f"{out}/quarantine",
    )
    return write_table(result, f"{out}/metrics")
