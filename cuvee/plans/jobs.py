"""Training and evaluation jobs: train, save, reload, score and measure.

``train`` and ``evaluate_holdout`` work on DataFrames and a model path; the functions
named after the jobs (``train_job``, ``holdout_job``, ...) run them over the tables of
a tables folder and write their results below the session's shared directory.
"""

from __future__ import annotations

import hashlib
import threading
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import EXCLUDED_GRADE, FEATURES, LABEL
from cuvee.operators import metrics
from cuvee.operators.prepare import clean_column_names, exclude_label, feature_columns, split_valid
from cuvee.plans import model as M
from cuvee.sources.tables import load_table, table_path, write_table

METRICS_SCHEMA = "split string, rows bigint, f1 double, accuracy double"


def train(
    samples: DataFrame,
    model_path: str,
    features: Sequence[str] | None = FEATURES,
    label: str = LABEL,
    overwrite: bool = False,
    quarantine_path: str | None = None,
    ignore: Sequence[str] = (),
    **fit_params,
) -> DataFrame:
    """Fit the pipeline on the valid rows of ``samples``, save it, and return the
    training metrics row ``(split 'train', rows, f1, accuracy)``.

    Double quotes are removed from column names first.  ``features=None`` uses every
    column but the label and ``ignore``, in table order.
    Rows with a null or NaN feature or a null or negative grade are quarantined, not
    fitted; with ``quarantine_path`` they are written there with their reasons.  An
    existing ``model_path`` stops the job before fitting unless ``overwrite``.
    """
    spark, samples = samples.sparkSession, clean_column_names(samples)
    if features is None:
        features = feature_columns(samples, label, ignore)
    if not overwrite and M.path_exists(spark, model_path):
        raise M.ModelPathError(f"model path {model_path} already exists; pass overwrite=True to replace it")
    valid, quarantined = split_valid(samples, features, label)
    if quarantine_path is not None:
        quarantined.write.parquet(quarantine_path)
    pipeline, vectors = M.fit_with_vectors(valid, features, label, **fit_params)
    M.save_model(pipeline, model_path, overwrite=overwrite)
    # The classifier's predictions on the vectors are exactly the saved pipeline's.
    scored = M.classifier_of(pipeline).transform(vectors)
    report = metrics.metrics_report({"train": scored}, label="label").collect()
    return spark.createDataFrame(report, METRICS_SCHEMA)


def evaluate_holdout(
    samples: DataFrame,
    model_path: str,
    label: str = LABEL,
    exclude: float | None = EXCLUDED_GRADE,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Score held-out rows with the saved pipeline and return ``(split 'holdout', rows,
    f1, accuracy)``.

    Rows of the excluded grade and ungraded rows are left out; of the rest, rows with a
    null or NaN feature or a negative grade are quarantined.  The pipeline is loaded
    from ``model_path``; it knows its features and builds the vector from the raw columns,
    after double quotes are removed from their names.
    """
    pipeline = M.load_pipeline(model_path)
    kept = exclude_label(clean_column_names(samples), label, exclude)
    valid, quarantined = split_valid(kept, M.feature_names(pipeline), label)
    if quarantine_path is not None:
        quarantined.write.parquet(quarantine_path)
    scored = pipeline.transform(valid)
    return metrics.metrics_report({"holdout": scored}, label=label)


def train_then_evaluate(
    training: DataFrame,
    holdout: DataFrame,
    model_path: str,
    overwrite: bool = False,
    exclude: float | None = EXCLUDED_GRADE,
    label: str = LABEL,
    quarantine_dir: str | None = None,
    **train_params,
) -> DataFrame:
    """Train and save, then evaluate the artifact reloaded from ``model_path``.

    With ``quarantine_dir``, rows left out for bad values are written below it, in
    ``train`` and ``holdout``.  Other arguments go to ``train``.

    Training computes its metrics row before returning, so a failed training stops
    the job before anything is scored.
    """
    train_bad, holdout_bad = (quarantine_dir and f"{quarantine_dir}/{split}" for split in ("train", "holdout"))
    train_part = train(training, model_path, label=label, overwrite=overwrite, quarantine_path=train_bad, **train_params)
    return train_part.unionByName(evaluate_holdout(holdout, model_path, label, exclude, holdout_bad))


# ---------------------------------------------------------------- jobs over a tables folder


_SHARED_MODELS: dict[str, str] = {}
_SHARED_LOCK = threading.Lock()


def shared_model_path(spark: SparkSession, tables_dir: str) -> str:
    """The pipeline trained on ``tables_dir``'s training table, fitted once for each state
    of that table and reused by every job that scores with "the saved pipeline".

    Its place below the shared directory follows the table's path and current files, so
    changed training data lead to a new model.  If an earlier attempt left that place
    incomplete, it is left alone and the model goes to a new path.
    """
    stamp = workspace.content_stamp(spark, table_path(tables_dir, "train_samples"))
    key = hashlib.sha1(f"{tables_dir.rstrip('/')} {stamp}".encode()).hexdigest()[:16]
    path = workspace.stable_path(spark, f"models/quality-{key}")
    # Jobs submitted from several threads share one fit.
    with _SHARED_LOCK:
        if path in _SHARED_MODELS:
            return _SHARED_MODELS[path]
        chosen = path
        if not workspace.is_complete(spark, path):
            if M.path_exists(spark, path):
                chosen = workspace.fresh_path(spark, f"models/quality-{key}")
            train(load_table(spark, tables_dir, "train_samples"), chosen).collect()
            workspace.mark_complete(spark, chosen)
        _SHARED_MODELS[path] = chosen
        return chosen


def train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on train_samples, save the pipeline to a new path, write the metrics row."""
    out = workspace.fresh_path(spark, "train_job")
    result = train(
        load_table(spark, tables_dir, "train_samples"),
        f"{out}/model",
        quarantine_path=f"{out}/quarantine",
    )
    return write_table(result, f"{out}/metrics")


def holdout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the saved pipeline on holdout_samples without grade 3; write the row."""
    out = workspace.fresh_path(spark, "holdout_job")
    result = evaluate_holdout(
        load_table(spark, tables_dir, "holdout_samples"),
        shared_model_path(spark, tables_dir),
        quarantine_path=f"{out}/quarantine",
    )
    return write_table(result, f"{out}/metrics")


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save, then evaluate the reloaded artifact: one row per split."""
    out = workspace.fresh_path(spark, "train_and_evaluate")
    result = train_then_evaluate(
        load_table(spark, tables_dir, "train_samples"),
        load_table(spark, tables_dir, "holdout_samples"),
        f"{out}/model",
        quarantine_dir=f"{out}/quarantine",
    )
    return write_table(result, f"{out}/metrics")


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and held-out metrics of the saved pipeline as one table, one row per split."""
    path = shared_model_path(spark, tables_dir)
    pipeline = M.load_pipeline(path)
    train_valid, _ = split_valid(load_table(spark, tables_dir, "train_samples"))
    hold_valid, _ = split_valid(exclude_label(load_table(spark, tables_dir, "holdout_samples")))
    return metrics.metrics_report(
        {"train": pipeline.transform(train_valid), "holdout": pipeline.transform(hold_valid)},
        label=LABEL,
    )


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, reload, and count held-out rows where the two pipelines disagree.

    A second save to the same path without ``overwrite`` must fail and leave the first
    artifact in place; the job fails if it does not.
    """
    out = workspace.fresh_path(spark, "model_roundtrip")
    train_valid, _ = split_valid(load_table(spark, tables_dir, "train_samples"))
    fitted = M.fit_pipeline(train_valid)
    M.save_model(fitted, f"{out}/model")
    try:
        M.save_model(fitted, f"{out}/model")
    except M.ModelPathError:
        pass
    else:
        raise AssertionError("saving over an existing model path did not fail")
    reloaded = M.load_pipeline(f"{out}/model")
    hold_valid, _ = split_valid(load_table(spark, tables_dir, "holdout_samples"), label=None)
    # One pass scores each row with both pipelines: the second transform reads the
    # first one's output columns, renamed out of its way.
    first = fitted.transform(hold_valid).select(
        *FEATURES, F.col("prediction").alias("prediction_in_memory")
    )
    both = reloaded.transform(first)
    lr = M.classifier_of(reloaded)
    return both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("prediction") != F.col("prediction_in_memory")).cast("long")).alias("mismatches"),
    ).select(
        "rows",
        F.coalesce("mismatches", F.lit(0)).cast("long").alias("mismatches"),
        F.lit(lr.numClasses).cast("int").alias("classes"),
        F.lit(lr.numFeatures).cast("int").alias("features"),
    )


def holdout_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows per (grade, predicted class) for the saved pipeline, on the rows
    the evaluation job scores: which grades the newly trained model confuses."""
    pipeline = M.load_pipeline(shared_model_path(spark, tables_dir))
    valid, _ = split_valid(exclude_label(load_table(spark, tables_dir, "holdout_samples")))
    scored = pipeline.transform(valid).select(F.col(LABEL).cast("double").alias("label"), "prediction")
    return metrics.confusion_cells(scored)
