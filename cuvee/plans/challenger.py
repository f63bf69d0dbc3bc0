"""Training a tree ensemble against the linear classifier in use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import EXCLUDED_GRADE, FEATURES, LABEL
from cuvee.operators import metrics
from cuvee.operators.prepare import assembler, exclude_label, split_valid
from cuvee.plans import model as M
from cuvee.plans.jobs import shared_model_path
from cuvee.sources.tables import load_table, write_table

TREES = 40
DEPTH = 10
BINS = 64


def fit_trees(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, trees: int = TREES, depth: int = DEPTH) -> PipelineModel:
    """A random forest on valid rows, as a pipeline that scores raw columns.

    Trees grow level by level from histograms of binned features, which tasks add up, so
    the driver holds no more than the trees and one group of histograms.
    """
    assemble = assembler(features)
    vectors = M.with_label(assemble.transform(rows), label).select("features", "label")
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=BINS, minInstancesPerNode=2, featureSubsetStrategy="onethird", seed=3
    )
    return PipelineModel(stages=[assemble, forest.fit(vectors)])


def challenge(
    samples: DataFrame,
    holdout: DataFrame,
    current_path: str,
    model_path: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    exclude: float | None = EXCLUDED_GRADE,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Fit trees on the rows the current pipeline was fitted on, and keep them if they beat it.

    Returns one row for the ``current`` model and one for the ``trees``: ``model``, ``train_rows``,
    ``holdout_rows``, ``f1``, ``accuracy`` and ``kept``.  The trees are saved at ``model_path``, which
    must be free, only if their F1 on the held-out rows is higher.  The current pipeline is not touched.
    Training rows that cannot be fitted are written to ``quarantine_path``.
    """
    spark = samples.sparkSession
    if M.path_exists(spark, model_path):
        raise M.ModelPathError(f"model path {model_path} already exists")
    valid, quarantined = split_valid(samples, features, label)
    if quarantine_path is not None:
        quarantined.write.parquet(quarantine_path)
    valid = write_table(valid.select(*features, label), workspace.fresh_path(spark, "challenger-rows"))
    count = valid.count()
    if not count:
        raise ValueError("no valid training rows: every row was quarantined or the input is empty")
    trees = fit_trees(valid, features, label)
    scored = split_valid(exclude_label(holdout, label, exclude), features, label)[0].select(*features, F.col(label).cast("double").alias(label))
    for name, pipeline in (("current", M.load_pipeline(current_path)), ("trees", trees)):
        scored = pipeline.transform(scored).withColumnRenamed("prediction", name).drop("features", "rawPrediction", "probability")
    found = metrics.evaluate_side_by_side(scored, ["current", "trees"], label)
    better = (found["trees"].f1 or 0.0) > (found["current"].f1 or 0.0)
    if better:
        M.save_model(trees, model_path)
    rows = [(name, count, found[name].rows, found[name].f1, found[name].accuracy, better == (name == "trees")) for name in ("current", "trees")]
    return spark.createDataFrame(rows, "model string, train_rows long, holdout_rows long, f1 double, accuracy double, kept boolean")


def train_tree_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train trees on the training samples and compare them with the saved classifier on held-out ones."""
    out = workspace.fresh_path(spark, "train_tree_challenger")
    samples, holdout = (load_table(spark, tables_dir, f"{split}_samples") for split in ("train", "holdout"))
    result = challenge(samples, holdout, shared_model_path(spark, tables_dir), f"{out}/model", quarantine_path=f"{out}/quarantine")
    return write_table(result, f"{out}/metrics")
