"""Near-duplicate groups of embedding vectors by cosine.

Each vector gets a code: the sides of random hyperplanes on which it lies.  A signature in each of
several tables takes a few of these bits.  Ids and codes of vectors that share a signature meet
first.  Only vectors whose codes are near follow them and are compared by their exact cosine, so
a vector without neighbours is never copied.  The number of hyperplanes in a table follows the number of vectors, so that shards stay small, and the number
of tables follows from it, so that a pair at the threshold is missed once in 100,000 times,
whatever the size of the table.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.components import connected_components
from cuvee.llm.shards import in_blocks, map_shards
from cuvee.sources.tables import load_table, write_table
from cuvee.workspace import fresh_path

THRESHOLD = 0.9
MISSED = 1e-5
SHARD_ROWS = 1000
SEED = 7
CODE_BITS = 1024
#: The bits of a code that tell whether two vectors can be linked.
NEAR_BITS = 256


def table_shape(vectors: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables for so many vectors."""
    planes = max(1, min(30, round(math.log2(max(2, vectors / SHARD_ROWS)))))
    apart = min(0.5, max(1e-12, math.acos(min(1.0, threshold)) / math.pi))
    # How many code bits a pair at the threshold differs in, and how often a table then shows both alike.
    bits = np.arange(CODE_BITS + 1)
    ways = np.array([math.lgamma(CODE_BITS + 1) - math.lgamma(k + 1) - math.lgamma(CODE_BITS - k + 1) for k in bits.tolist()])
    share = np.exp(ways + bits * math.log(apart) + (CODE_BITS - bits) * math.log1p(-apart))
    together = np.prod([np.maximum(0, CODE_BITS - bits - i) / (CODE_BITS - i) for i in range(planes)], axis=0)
    tables = 1
    while share @ (1 - together) ** tables > MISSED:
        tables += 1 + tables // 50
    return planes, tables


def _coded(distinct: DataFrame) -> DataFrame:
    """Unit vectors with their codes: the sides of ``CODE_BITS`` hyperplanes on which they lie."""

    def run(batches):
        for batch in batches:
            lists = batch.column("embedding")
            sizes = lists.value_lengths().to_numpy()
            edges, flat = np.concatenate([[0], np.cumsum(sizes)]), lists.flatten().to_numpy().astype(np.float64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = flat[edges[rows][:, None] + np.arange(size)]
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                codes = np.packbits(unit @ np.random.default_rng(SEED).standard_normal((size, CODE_BITS)) > 0, axis=1)
                at = pa.array(rows)
                yield pa.record_batch(
                    [
                        batch.column("node").take(at), batch.column("copies").take(at), pa.array(np.full(len(rows), size, np.int32)),
                        pa.array([row.tobytes() for row in unit], pa.binary()), pa.array([code.tobytes() for code in codes], pa.binary()),
                    ],
                    names=["node", "copies", "size", "unit", "code"],
                )

    return distinct.mapInArrow(run, "node long, copies long, size int, unit binary, code binary")


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


@cache
def _places(table: int) -> np.ndarray:
    """The code bits in the order in which a table takes them."""
    return np.random.default_rng([SEED, table]).permutation(CODE_BITS).astype(np.int16)


def _signatures(codes: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """Each code's signature in the first ``tables`` tables: the bits at places drawn for the table."""
    sides, signs = np.unpackbits(codes, axis=1), np.zeros((len(codes), tables), np.int32)
    for plane in range(planes):
        signs |= sides[:, [_places(table)[plane] for table in range(tables)]].astype(np.int32) << plane
    return signs


def _dealt(coded: DataFrame, planes: int, tables: int) -> DataFrame:
    """Ids and codes, once for every table, with the ``shard`` of those alike in it."""

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                signs = _signatures(_codes(part.column("code")), planes, tables)
                yield pa.record_batch([*part.columns, pa.array(signs.tolist(), pa.list_(pa.int32()))], names=["node", "size", "code", "signs"])

    signed = coded.select("node", "size", "code").mapInArrow(run, "node long, size int, code binary, signs array<int>")
    each = signed.select("node", "size", "code", F.posexplode("signs").alias("in_table", "sign"))
    return each.select("node", "code", "in_table", F.xxhash64("size", "in_table", "sign").alias("shard"))


def _with_neighbours(planes: int, threshold: float):
    """The task function that finds which vectors of a shard are needed there, from their codes alone.

    These have a neighbour whose code is as near as that of a link can be, and that no earlier table
    shows alike.
    """
    apart = math.acos(min(1.0, threshold)) / math.pi
    radius = NEAR_BITS * apart + 6 * math.sqrt(NEAR_BITS * apart * (1 - apart))
    least = NEAR_BITS - 2 * radius

    def run(left: pa.Table, right: pa.Table | None) -> pa.Table:
        rows = left if right is None else pa.concat_tables([left, right])
        codes, table = _codes(rows.column("code")), rows.column("in_table")[0].as_py()
        sides = np.unpackbits(codes[:, : NEAR_BITS // 8], axis=1).astype(np.float32) * 2 - 1
        others = 0 if right is None else left.num_rows
        close = np.vstack([part @ sides[others:].T >= least for part in np.split(sides[: left.num_rows], range(512, left.num_rows, 512))])
        if right is None:
            close = np.triu(close, 1)
        some = np.union1d(np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0)) + others)
        signs, needed = _signatures(codes[some], planes, table), np.zeros(len(codes), bool)
        for i in some[some < left.num_rows].tolist():
            near = np.flatnonzero(close[i]) + others
            if not (needed[i] and needed[near].all()):
                known = signs[np.searchsorted(some, i)]
                near = near[~(signs[np.searchsorted(some, near)] == known).any(axis=1)]
                needed[near] = True
                needed[i] |= len(near) > 0
        return rows.filter(pa.array(needed)).select(["node", "in_table", "shard"])

    return run


def _compare(planes: int, threshold: float):
    """The task function that counts and groups the close pairs of one shard or pair of blocks.

    A pair counts only in the first table in which its signatures agree.
    """

    def groups(close: np.ndarray) -> np.ndarray:
        label = np.arange(len(close))
        while True:
            least = np.minimum(label, np.where(close, label[None, :], len(close)).min(axis=1))
            least = least[least]
            if (least == label).all():
                return label
            label = least

    def run(left: pa.Table, right: pa.Table | None) -> pa.Table:
        rows = left if right is None else pa.concat_tables([left, right])
        unit = np.frombuffer(b"".join(rows.column("unit").to_pylist()), np.float64).reshape(rows.num_rows, -1)
        node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        close = unit @ unit.T >= threshold
        np.fill_diagonal(close, False)
        if right is not None:
            close[: left.num_rows, : left.num_rows] = close[left.num_rows :, left.num_rows :] = False
        some = np.flatnonzero(close.any(axis=1))
        if not len(some):
            return pa.table({name: np.zeros(0, np.int64) for name in ("node", "first", "links")})
        close, node, copies = close[np.ix_(some, some)], node[some], copies[some]
        before = _signatures(_codes(rows.column("code").take(pa.array(some))), planes, rows.column("in_table")[0].as_py())
        counts = np.zeros(len(some), np.int64)
        for i in range(len(some)):
            near = np.flatnonzero(close[i])
            counts[i] = copies[near[~(before[near] == before[i]).any(axis=1)]].sum()
        first = node[groups(close)]
        return pa.table({"node": node, "first": first, "links": counts})

    return run


def embedding_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and group them.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (it is its group's smallest).
    Equal vectors are compared once and count as often as they occur.  A vector that is null,
    empty, all zero, or holds a null or non-finite number links with nothing, and so do vectors
    of different lengths.  ``vec_id`` names a vector and is not null.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    usable = (
        F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists(value, lambda x: x != 0), F.lit(False))
    )
    keyed = vectors.select("vec_id", F.when(usable, value).alias("embedding")).withColumns(
        {"key": F.xxhash64("embedding"), "key2": F.xxhash64(F.lit(1), "embedding")}
    )
    distinct = (
        keyed.where("embedding IS NOT NULL").groupBy("key", "key2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    distinct = write_table(distinct, fresh_path(spark, "distinct-vectors"))
    planes, tables = table_shape(distinct.count(), threshold)
    coded = write_table(_coded(distinct.select("node", "copies", "embedding")), fresh_path(spark, "coded-vectors"))
    units = in_blocks(_dealt(coded, planes, tables), "shard", "node", SHARD_ROWS * 4)
    needed = map_shards(units, _with_neighbours(planes, threshold), "node long, in_table int, shard long").distinct()
    needed = write_table(needed, fresh_path(spark, "vectors-with-neighbours"))
    placed = needed.join(coded.drop("size"), "node")
    units = in_blocks(placed, "shard", "node", SHARD_ROWS * 4)
    found = write_table(map_shards(units, _compare(planes, threshold), "node long, first long, links long"), fresh_path(spark, "vector-links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    smallest = groups.groupBy("component").agg(F.min("node").alias("component_id"))
    linked = (
        distinct.select("key", "key2", "node", "copies")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups.join(smallest, "component").select("node", "component_id"), "node", "left")
        .select(
            "key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    alone = keyed.where("embedding IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    grouped = keyed.where("embedding IS NOT NULL").select("vec_id", "key", "key2").join(linked, ["key", "key2"])
    return grouped.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings: cosine of 0.9 or more."""
    return embedding_groups(load_table(spark, tables_dir, "embeddings"))
