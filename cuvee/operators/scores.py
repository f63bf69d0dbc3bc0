"""Operations on stored predictions (one row per scoring of an arrival by a model)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_KEY = ("arrival_id", "model_version")
SCORE_VALUES = ("score_id", "scored_at", "prediction", "probability", "label", "graded_at")


def graded(scores: DataFrame) -> DataFrame:
    """Stored predictions whose true grade is known."""
    return scores.where(F.col("label").isNotNull())


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Keep, for every key, the row that is largest by ``order`` (compared left to right).

    This is one aggregation taking the maximum of a struct whose leading fields are the
    ordering columns.  Spark combines it on the map side, so a key with very many rows
    never gathers them in one place.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order]))
    return rows.groupBy(*key).agg(best.alias("_best")).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in values]
    )


def merge_scores(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of score rows into a current-scores table keyed by
    ``(arrival_id, model_version)``: for each key the row with the latest ``scored_at``
    wins, then the larger ``score_id``.

    Merging is a maximum per key, so it is idempotent and gives the same table for any
    split of the batches and any merge order.
    """
    incoming = batch.select(*SCORE_KEY, *SCORE_VALUES)
    union = incoming if current is None else current.select(*SCORE_KEY, *SCORE_VALUES).unionByName(incoming)
    return latest_per_key(union, SCORE_KEY, ("scored_at", "score_id"), SCORE_VALUES)


def latest_predictions(scores: DataFrame) -> DataFrame:
    """``(arrival_id, model_version, prediction)`` of each key's latest score."""
    return latest_per_key(scores, SCORE_KEY, ("scored_at", "score_id"), ("prediction",))


def true_probability(probability: Column, label: Column, floor: float = 1e-15) -> Column:
    """Probability given to the true class, floored; a label that is not a slot index of
    the array (negative, fractional or too large) or a null slot uses ``floor``."""
    is_slot = (label >= 0) & (label == F.floor(label)) & (label < F.size(probability))
    p = F.when(is_slot, F.element_at(probability, (label + 1).cast("int")))
    return F.when(p.isNull() | (p < floor), F.lit(floor)).otherwise(p)


def pairwise_agreement(latest: DataFrame) -> DataFrame:
    """Agreement of every ordered pair of versions over the arrivals both scored.

    Each arrival's latest predictions, at most one per version, become one sorted list.
    Equal lists are counted before their pairs are formed, so arrivals on which the same
    versions said the same cost no more than one.
    """
    said = F.sort_array(F.collect_list(F.struct("model_version", "prediction"))).alias("said")
    counted = latest.groupBy("arrival_id").agg(said).groupBy("said").agg(F.count(F.lit(1)).alias("n"))
    first = counted.select("said", "n", F.explode("said").alias("a"))
    pairs = first.select("n", "a", F.explode(F.filter("said", lambda b: b["model_version"] > F.col("a.model_version"))).alias("b"))
    same = F.when(F.col("a.prediction") == F.col("b.prediction"), F.col("n")).otherwise(F.lit(0))
    totals = pairs.groupBy(F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b"))
    return totals.agg(F.sum("n").alias("arrivals"), F.sum(same).alias("agree")).withColumn(
        "agreement", F.col("agree") / F.col("arrivals")
    )
