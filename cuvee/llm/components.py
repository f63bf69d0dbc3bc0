"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.sources.tables import write_table
from cuvee.workspace import fresh_path


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node of the links ``(a, b)``, all of type long.

    Nodes of one component share a ``component`` value, which is one of them but not a
    chosen one.  Each pass moves every node to its smallest neighbour and renames the links
    accordingly, until none is left.  From the fourth pass on, every other one orders neighbours
    by a hash, so that long chains shrink by a constant share too.  A node with very many links is reduced to one
    row per task before the shuffle.  Every pass is written to shared storage.  Links that
    are null or join a node to itself count for nothing.
    """
    spark = links.sparkSession
    links = write_table(links.where("a <> b").select("a", "b").distinct(), fresh_path(spark, "links"))
    moves = []
    while not links.isEmpty():
        by_hash = len(moves) > 2 and len(moves) % 2
        order = (lambda c: F.xxhash64(c, F.lit(len(moves)))) if by_hash else F.col
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = near.groupBy(F.col("a").alias("node")).agg(F.min_by("b", order("b")).alias("to"))
        move = nearest.select("node", F.when(order("to") < order("node"), F.col("to")).otherwise(F.col("node")).alias("to"))
        move = write_table(move, fresh_path(spark, "moves"))
        moves.append(move)
        renamed = (
            links.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        )
        links = write_table(renamed.distinct(), fresh_path(spark, "links"))
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    groups = moves[0].toDF("node", "component")
    for move in moves[1:]:
        groups = groups.join(move.toDF("component", "to"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )
    return groups
