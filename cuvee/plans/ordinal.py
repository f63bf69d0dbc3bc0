"""Jobs with the classifier that knows grades are ordered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import EXCLUDED_GRADE, FEATURES, LABEL
from cuvee.operators import metrics
from cuvee.operators.ordinal import fit_ordinal
from cuvee.operators.prepare import exclude_label, split_valid
from cuvee.operators.scores import latest_per_key
from cuvee.plans import model as M
from cuvee.sources.tables import load_table, write_table


def train(
    samples: DataFrame,
    holdout: DataFrame,
    model_path: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    exclude: float | None = EXCLUDED_GRADE,
    overwrite: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Fit on the valid ``samples``, save the pipeline, and evaluate it reloaded on both tables.

    Returns one row per split: ``split``, ``rows``, ``f1``, ``accuracy`` and ``mean_error``, the mean distance
    between predicted and true grade.  An existing ``model_path`` stops the job before fitting
    unless ``overwrite``.  Rows that cannot be fitted or scored are written below
    ``quarantine_dir``, in ``train`` and ``holdout``.
    """
    spark = samples.sparkSession
    if not overwrite and M.path_exists(spark, model_path):
        raise M.ModelPathError(f"model path {model_path} already exists; pass overwrite=True to replace it")
    splits = {"train": split_valid(samples, features, label), "holdout": split_valid(exclude_label(holdout, label, exclude), features, label)}
    if quarantine_dir is not None:
        for split, (_, quarantined) in splits.items():
            quarantined.write.parquet(f"{quarantine_dir}/{split}")
    fitted = write_table(splits["train"][0].select(*features, label), workspace.fresh_path(spark, "ordinal-rows"))
    M.save_model(fit_ordinal(fitted, features, label).pipeline(), model_path, overwrite)
    pipeline = M.load_pipeline(model_path)
    scored = [
        pipeline.transform(rows).select(F.lit(split).alias("split"), F.col(label).cast("double").alias("label"), "prediction")
        for split, rows in (("train", fitted), ("holdout", splits["holdout"][0]))
    ]
    scored = scored[0].unionByName(scored[1])
    errors = scored.groupBy("split").agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mean_error"))
    return metrics.evaluate(scored, by=["split"]).join(errors, "split").select("split", "rows", "f1", "accuracy", "mean_error")


def unlikely_grades(samples: DataFrame, below: float = 0.01, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Samples whose grade has a chance under ``below``, given their measurements.

    The model is fitted to all valid rows.  Of every ``sample_id`` the row loaded last is judged, if it
    is valid.  Returns ``sample_id``, the grade, ``likely_<grade>`` and the stored grade's ``chance``.
    """
    valid = write_table(split_valid(samples, features, label)[0].select(*features, label), workspace.fresh_path(samples.sparkSession, "ordinal-rows"))
    model = fit_ordinal(valid, features, label)
    current = latest_per_key(samples, ["sample_id"], ["loaded_at"], [*features, label])
    scored = model.pipeline().transform(split_valid(current, features, label)[0])
    own = F.array_position(F.array(*map(F.lit, model.classes)), F.col(label).cast("double")).cast("int")
    return scored.select(
        "sample_id", label, F.col("prediction").cast("int").alias(f"likely_{label}"), F.get("chances", own - 1).alias("chance")
    ).where(F.col("chance") < below)


def train_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the ordinal classifier on the training samples and evaluate it on both splits."""
    out = workspace.fresh_path(spark, "train_ordinal")
    samples, holdout = (load_table(spark, tables_dir, f"{split}_samples") for split in ("train", "holdout"))
    return write_table(train(samples, holdout, f"{out}/model", quarantine_dir=f"{out}/quarantine"), f"{out}/metrics")


def regrade_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training samples that tasters should grade again before the next training."""
    return unlikely_grades(load_table(spark, tables_dir, "train_samples"))
