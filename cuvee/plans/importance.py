"""Which measurements a classifier relies on."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import LABEL
from cuvee.operators import metrics
from cuvee.operators.prepare import exclude_label, split_valid
from cuvee.plans import model as M
from cuvee.plans.selection import tune
from cuvee.sources.tables import load_table, write_table

ORDERS = 10
BLOCK_ROWS = 1000


def importance(pipeline: PipelineModel, rows: DataFrame, label: str = LABEL, orders: int = ORDERS, seed: int = 5) -> DataFrame:
    """F1 lost when one feature's values are put in random order among graded rows with complete features.

    Returns one row per feature: ``feature``, ``rows``, ``f1`` of the unchanged rows, the mean
    ``shuffled_f1`` over ``orders`` random orders, and their difference ``f1_loss``.

    Rows are dealt at random to blocks of about a thousand.  Within its block, in random order, a
    feature's values move on by a random number of places.  So each row gets the value of any
    other row with equal chance, every value is used once, and all orders take one shuffle.
    """
    spark, features = rows.sparkSession, M.feature_names(pipeline)
    values = [F.col(f).cast("double").alias(f) for f in features]
    kept = rows.select(*values, F.col(label).cast("double").alias("label"), F.rand(seed).alias("_at"))
    kept = write_table(kept, workspace.fresh_path(spark, "importance-rows"))
    blocks = max(1, kept.count() // BLOCK_ROWS)
    dealt = kept.groupBy(F.floor(F.col("_at") * blocks).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("_at", *features, "label"))).alias("own")
    )
    moves = F.array(*(F.struct(F.lit(f).alias("feature"), F.lit(i).alias("turn")) for f in features for i in range(orders)))
    size = F.size("own")
    # Places to move on, at least one where a block has other rows.
    places = F.when(size > 1, 1 + F.pmod(F.xxhash64("block", "move.feature", "move.turn", F.lit(seed)), size - 1)).otherwise(0).cast("int")
    moved = dealt.select("block", "own", F.explode(moves).alias("move")).withColumn("places", places)
    turned = F.concat(F.slice("own", F.col("places") + 1, size), F.slice("own", F.lit(1), F.col("places")))
    pairs = moved.select("move", F.explode(F.arrays_zip("own", turned.alias("other"))).alias("pair"))
    shuffled = pairs.select(
        "move.feature", "move.turn", "pair.own.label",
        *(F.when(F.col("move.feature") == f, F.col(f"pair.other.{f}")).otherwise(F.col(f"pair.own.{f}")).alias(f) for f in features),
    )
    found = metrics.evaluate(pipeline.transform(shuffled), by=["feature", "turn"]).groupBy("feature").agg(F.avg("f1").alias("shuffled_f1"))
    found = {row.feature: row.shuffled_f1 for row in found.collect()}
    whole = metrics.evaluate(pipeline.transform(kept)).first()
    table = [(f, whole.rows, whole.f1, found.get(f), None if whole.f1 is None else whole.f1 - found[f]) for f in features]
    return spark.createDataFrame(table, "feature string, rows long, f1 double, shuffled_f1 double, f1_loss double")


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each measurement to the tuned classifier, on the rows that held-out evaluation scores."""
    out = workspace.fresh_path(spark, "permutation_importance")
    tune(load_table(spark, tables_dir, "train_samples"), f"{out}/model", quarantine_path=f"{out}/quarantine")
    valid, _ = split_valid(exclude_label(load_table(spark, tables_dir, "holdout_samples")))
    return write_table(importance(M.load_pipeline(f"{out}/model"), valid), f"{out}/importance")
