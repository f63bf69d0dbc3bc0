"""Mixing the sources of a corpus to target weights, counted in words.

Every source gets a share of the corpus's total size by its weight, up to a number of
repetitions; what a capped source leaves over goes to the others.  Whole passes over a
source are taken as they are.  The remainder is a set of documents below a hash threshold,
found from histograms: sizes are summed by source and hash bucket, and only the bucket in
which the budget runs out is split further.  No document is sorted, and a rerun picks the
same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.sources.tables import load_table, write_table
from cuvee.workspace import fresh_path

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
HASH_BITS = 60
LEVEL_BITS = 10


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash() -> Column:
    """The number from 0 to 2^60 that decides whether a document is below its source's threshold."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn.  A target is
    ``min(most * source_size, rate * weight)`` with the rate at which all targets add up to
    all sizes.  The windows go over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(
        F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    rate = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        totals.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
        .withColumn("rate", rate)
        .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("full_at"), F.col("rate"))).over(whole))
        .select("source", "source_size", F.least(limit, F.coalesce("rate", F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def source_thresholds(hashed: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``passes`` and ``threshold`` to the targets: what each document of a source is taken.

    ``hashed`` has ``source``, ``size`` and ``hash``.  A document is taken ``passes`` times,
    and once more if its hash is below ``threshold``.  The sum comes as near to the target as
    whole documents allow; documents with one hash, which are copies, go together.
    """
    spark = hashed.sparkSession
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (
        targets.withColumn("passes", passes.cast("int"))
        .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumns({"threshold": F.lit(0).cast("long"), "open": F.col("budget") > 0})
    )
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        state = write_table(state, fresh_path(spark, "mixing"))
        undecided = state.where("open").select(F.col("source").alias("of"), F.col("threshold").alias("start"), "budget")
        if undecided.isEmpty():
            break
        within = F.col("hash").between(F.col("start"), F.col("start") + F.lit((1 << (shift + LEVEL_BITS)) - 1))
        histogram = (
            hashed.join(undecided, F.col("source").eqNullSafe(F.col("of")) & within)
            .groupBy("of", "budget", F.shiftleft(F.shiftright("hash", shift), shift).alias("bucket"))
            .agg(F.sum("size").alias("size"), (F.max("hash") > F.min("hash")).alias("several"))
        )
        upward = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        edges = (
            histogram.withColumn("reached", F.sum("size").over(upward)).where("reached > budget")
            .groupBy("of").agg(F.min(F.struct("bucket", "size", "reached", "several")).alias("edge"))
        )
        edge = F.col("edge")
        left = F.col("budget") - (edge["reached"] - edge["size"])
        beyond = F.when(~edge["several"] & (2 * left > edge["size"]), F.lit(1 << shift)).otherwise(F.lit(0))
        state = state.join(edges, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "passes",
            F.coalesce(left, "budget").alias("budget"),
            F.coalesce(edge["bucket"] + beyond, "threshold").alias("threshold"),
            F.coalesce(edge["several"], F.lit(False)).alias("open"),
        )
    return state.select("source", "source_size", "target", "passes", "threshold")


def _decided(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join each row to its source's decision and add ``copies``, the times it is taken."""
    of = thresholds.withColumnRenamed("source", "of")
    joined = rows.join(of, F.col("source").eqNullSafe(F.col("of")))
    return joined.withColumn("copies", F.col("passes") + (F.col("hash") < F.col("threshold")).cast("int"))


def _hashed(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_hash().alias("hash"))
    return write_table(rows, fresh_path(docs.sparkSession, "mixing"))


def mixture(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """What the mix takes of each row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` counts words, ``taken`` the words taken with repetitions.  A source without
    words has target 0.  Rows that are exact copies are taken alike.  Rows with a null source
    form one source.  Other columns are ignored.
    """
    hashed = _hashed(docs)
    taken = _decided(hashed, source_thresholds(hashed, source_targets(hashed, weights, most)))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: the input's columns, each row as often as it is taken."""
    hashed = _hashed(docs)
    of = source_thresholds(hashed, source_targets(hashed, weights, most)).select(
        F.col("source").alias("_of"), F.col("passes").alias("_passes"), F.col("threshold").alias("_threshold")
    )
    copies = F.col("_passes") + (document_hash() < F.col("_threshold")).cast("int")
    repeats = docs.join(of, F.col("source").eqNullSafe(F.col("_of"))).withColumn("_copies", copies).where("_copies > 0")
    return repeats.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by the weights 1, 2, 3, with at most three passes over a source."""
    return mixture(load_table(spark, tables_dir, "documents"))
