"""A Merkle manifest of a dataset: one digest for the whole, and a short proof for every row.

Rows are the leaves of one tree per group, whose tops are the leaves of a tree of their own.
Up to 16 neighbouring nodes form a *run*, and the digest of their digests stands for them one
level up.  A row's proof is the list of its siblings on every level.

Proofs are found by pointer jumping over the runs.  Each run starts with its own nodes and a
pointer to the run above it.  Joining the table to itself hands every run the segments of the
run it points to, with that run's pointer, so the distance covered doubles each time: a table
of 10**12 rows needs four joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.sources.tables import load_table, write_table
from cuvee.workspace import fresh_path

FAN_OUT = 16
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOP = "*"


def digest(*parts: Column) -> Column:
    """The SHA-256 of some texts joined together, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """The digest of a row: every field with its length in bytes, and ``-`` for nulls."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, each row's position in its ``tree`` from 0, and ``nodes``, the tree's size.

    Rows are sorted into ranges; only the size of every tree's part of a range is added up.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = write_table(ranges.withColumn("at", F.monotonically_increasing_id()), fresh_path(rows.sparkSession, "ordered"))
    stored = stored.withColumn("range", F.shiftright("at", 33))
    parts = stored.groupBy("tree", "range").agg(F.count("*").alias("size"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree", "range", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("nodes")
    )
    return stored.join(starts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _node(tree: Column, level: Column, run: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), run.cast("long").alias("run"))


def _runs(leaves: DataFrame) -> DataFrame:
    """All runs of the trees over ``tree``, ``place``, ``nodes`` and ``digest``: one row for each.

    ``held`` joins the digests of the run's nodes and ``digest`` stands for them; ``nodes`` counts
    the nodes on that level of the tree.  Every level is stored before the next one reads it.
    """
    spark, path = leaves.sparkSession, fresh_path(leaves.sparkSession, "runs")
    below, level, most = leaves, 0, leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        held = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda node: node["digest"]), "")
        runs = below.where("nodes > 1").groupBy("tree", F.shiftright("place", 4).alias("run")).agg(held.alias("held"), F.max("nodes").alias("nodes"))
        level, most = level + 1, -(-most // FAN_OUT)
        runs = runs.select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("nodes") / FAN_OUT).alias("nodes"), digest(F.col("held")).alias("digest"), "held"
        )
        below = write_table(runs, f"{path}/level={level}")
    if not level:
        return spark.createDataFrame([], "tree string, place long, nodes long, digest string, held string, level int")
    return spark.read.parquet(path)


def _jump(runs: DataFrame) -> DataFrame:
    """Follow every run's pointer ``up`` to the root, collecting ``held`` and ``slots`` on the way.

    Many runs point to the same one only where few are pointed to, and a small side is broadcast.
    """
    path, step = fresh_path(runs.sparkSession, "pointers"), 0
    runs = write_table(runs, f"{path}/0")
    while not runs.where("up IS NOT NULL").isEmpty():
        above = runs.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("held").alias("more"), F.col("slots").alias("more_slots"))
        above = above.join(runs.select("up").distinct(), "up", "left_semi")
        joined = runs.join(above, "up", "left").select(
            "node", F.col("next").alias("up"),
            F.concat("held", F.coalesce("more", F.array().cast("array<string>"))).alias("held"),
            F.concat("slots", F.coalesce("more_slots", F.array().cast("array<int>"))).alias("slots"),
        )
        step += 1
        runs = write_table(joined, f"{path}/{step}")
    return runs


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row digest leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Return ``rows`` with the ``subroot`` of their group, the ``root`` of all, and their ``proof``.

    ``leaf`` names the column of row digests.  Within a ``group`` leaves ascend by ``order``, nulls
    first and equal values by digest; groups ascend bytewise, null first.  ``proof`` is an array from the
    leaf upwards with the joined digests of the siblings ``before`` and ``after`` it on each level;
    a level where a node is alone in its run has two empty texts.  A single row is its own root,
    with an empty proof, and an empty table has an empty manifest.  All columns are kept; in the
    result the three new ones replace any of the same name.
    """
    new = ("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    own = [c for c in rows.columns if c not in new]
    given = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*own).alias("row"))
    leaves = _numbered(given, ["order", "digest"])
    runs = _runs(leaves.select("tree", "place", "nodes", "digest"))
    tops = leaves.select("tree", "nodes", "digest").unionByName(runs.select("tree", "nodes", "digest")).where("nodes = 1")
    # A tree of several leaves has one run on its highest level; a lone leaf is its own top.
    tops = _numbered(tops.select(F.lit(_TOP).alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    upper = _runs(tops)
    root = upper.where("nodes = 1").select("digest").unionByName(tops.where("nodes = 1").select("digest")).first()

    top = tops.select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"),
        F.when(F.col("nodes") > 1, _node(F.lit(_TOP), F.lit(1), F.shiftright("place", 4))).alias("top"), (F.col("place") % FAN_OUT).cast("int").alias("top_slot"),
    )
    above = _node(F.col("tree"), F.col("level") + 1, F.shiftright("place", 4))
    slot, inner = (F.col("place") % FAN_OUT).cast("int"), F.col("nodes") > 1
    pointed = runs.join(top, "tree").select(
        _node(F.col("tree"), F.col("level"), F.col("place")).alias("node"), F.when(inner, above).otherwise(F.col("top")).alias("up"),
        F.array("held").alias("held"), F.array(F.when(inner, slot).otherwise(F.col("top_slot"))).alias("slots"),
    ).unionByName(upper.select(
        _node(F.col("tree"), F.col("level"), F.col("place")).alias("node"), F.when(inner, above).alias("up"),
        F.array("held").alias("held"), F.array(slot).alias("slots"),
    ))
    paths = _jump(pointed).select("node", "held", "slots")

    first = F.when(inner, _node(F.col("tree"), F.lit(1), F.shiftright("place", 4))).otherwise(F.col("top"))
    placed = leaves.join(top, "tree").select(
        "row", "subroot", first.alias("node"), F.when(inner, slot).otherwise(F.col("top_slot")).alias("slot")
    )
    # A path's last slot is that of the root, which has no siblings.
    steps = F.zip_with(F.col("held"), F.concat(F.array("slot"), F.slice("slots", 1, F.size("slots") - 1)), lambda held, at: F.struct(
        F.substring(held, F.lit(1), at * DIGEST).alias("before"), F.substring(held, at * DIGEST + DIGEST + 1, F.lit(FAN_OUT * DIGEST)).alias("after")
    ))
    none = F.array().cast("array<struct<before:string,after:string>>")
    return placed.join(paths, "node", "left").select(
        "row.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"), F.coalesce(steps, none).alias("proof")
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the stored documents, and which rows still verify after some were changed.

    In the changed copy every fifth row, picked by a checksum of its id, has its text in lower
    case.  ``verified`` tells whether a row of the copy leads to the manifest's root.
    """
    docs = load_table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = row_digest([F.translate(F.col(c), _UPPER, _LOWER) if c == "text" else F.col(c) for c in FIELDS])
    leaves = docs.select("doc_id", "source", row_digest([F.col(c) for c in FIELDS]).alias("leaf"), F.when(changed, lowered).alias("changed"))
    proven = manifest(write_table(leaves, fresh_path(spark, "row-digests")), "source", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = proven.select(
        "doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
