"""SimHash near-duplicate groups over whole texts.

A document's fingerprint has one bit per hash position, set when more than half of the
64-bit hashes of its word shingles have that bit.  Documents whose fingerprints differ in
few bits are linked, and linked documents form a group.

Equal fingerprints are reduced to one row first.  Two fingerprints within ``radius`` bits
agree on all but ``radius`` of any set of bit blocks, so every close pair meets in at least
one *shard*: the fingerprints that share the values of ``agree`` blocks.  Each shard gets a
BK-tree, whose children are keyed by their Hamming distance to the parent; a search follows
only the edges that can lead to a fingerprint within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.components import connected_components
from cuvee.llm.shards import in_blocks, map_shards
from cuvee.sources.tables import load_table, write_table
from cuvee.workspace import fresh_path

BITS = 64
BLOCKS = 6
SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_SLOT = np.arange(8, dtype=np.int64) * 256


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of one text: lower-cased ASCII letters, words between white space.

    Shingles are hashed with XXH64 (seed 42), repeats included.  A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, last)
    counts = np.zeros(8 * 256, np.int64)
    for part in np.array_split(hashes, last // 65536 + 1):
        counts += np.bincount((part.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT).ravel(), minlength=8 * 256)
    ones = (counts.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<u8")[0])


def _prints(texts: pa.Array, shingle: int) -> pa.Array:
    values = np.fromiter((text_fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
    return pa.array(values.view(np.int64))


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row's text (null: no words)."""

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), _prints(batch.column(1), shingle)], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def bk_groups(values: np.ndarray, radius: int, first: int | None = None) -> np.ndarray:
    """For each value, the index of one value that stands for all those chained within ``radius`` bits.

    All values search the tree at once.  With ``first``, only pairs between the first ``first``
    values and the others are looked for.
    """
    root = np.arange(len(values))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tree = np.arange(len(values)) if first is None else np.arange(first)
    queries = tree if first is None else np.arange(first, len(values))
    todo = [(tree, queries)]
    while todo:
        nodes, asking = todo.pop()
        parent, below = nodes[0], nodes[1:]
        far = np.bitwise_count(values[asking] ^ values[parent]).astype(np.int64)
        for i in asking[far <= radius]:
            a, b = find(parent), find(i)
            if a != b:
                root[max(a, b)] = min(a, b)
        if len(below):
            edge = np.bitwise_count(values[below] ^ values[parent])
            for distance in np.unique(edge):
                near = asking[np.abs(far - int(distance)) <= radius]
                if len(near):
                    todo.append((below[edge == distance], near))
    return np.array([find(i) for i in range(len(values))])


def _shard_keys(radius: int) -> tuple[list[tuple[int, int]], list[tuple[int, ...]]]:
    """Bit blocks as (shift, width), and the block sets of which a close pair shares one."""
    blocks = max(BLOCKS, radius + 1)
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    spans = [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]
    return spans, list(combinations(range(blocks), blocks - radius))


def fingerprint_links(prints: DataFrame, radius: int, block_rows: int = 1024) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values chained within ``radius``.

    Each shard links its values to the smallest of their group, so a dense one gives fewer
    links than values.
    """
    spans, sets = _shard_keys(radius)
    value = F.col("fingerprint")
    keys = [
        F.xxhash64(
            F.lit(i), *(F.shiftrightunsigned(value, spans[b][0]).bitwiseAND((1 << spans[b][1]) - 1) for b in chosen)
        )
        for i, chosen in enumerate(sets)
    ]
    shards = prints.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))

    def search(left: pa.Table, right: pa.Table | None) -> pa.Table:
        own = left.column("fingerprint").to_numpy()
        both = own if right is None else np.concatenate([own, right.column("fingerprint").to_numpy()])
        group = bk_groups(both.view(np.uint64), radius, None if right is None else len(own))
        least = both.copy()
        np.minimum.at(least, group, both)
        linked = np.flatnonzero(least[group] != both)
        return pa.table({"a": least[group[linked]], "b": both[linked]})

    return map_shards(in_blocks(shards, "shard", "fingerprint", block_rows), search, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Every row's ``doc_id`` and ``fingerprint``, its group's ``component`` and smallest id, ``component_id``."""
    spark = docs.sparkSession
    prints = write_table(fingerprints(docs, shingle), fresh_path(spark, "fingerprints"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    distinct = write_table(distinct, fresh_path(spark, "distinct-fingerprints"))
    groups = connected_components(fingerprint_links(distinct, radius))
    named = (
        distinct.join(groups, distinct.fingerprint == groups.node, "left")
        .select("fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_print = named.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are chained within ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of its group.  Texts that are null or hold no
    word share fingerprint 0.  Rows with a null ``doc_id`` take part; their group has the
    smallest id that is not null, if any.  Other columns are ignored.
    """
    return _grouped(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each near-duplicate group, unchanged: the one with the smallest ``doc_id``.

    Of a group's rows that share this ``doc_id``, one stays.  Different texts with one ``doc_id`` are
    judged each by its own group.  Rows without a ``doc_id`` all stay.
    """
    groups = write_table(_grouped(docs, shingle, radius), fresh_path(docs.sparkSession, "near-duplicates"))
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():

        @F.arrow_udf("long")
        def fingerprint(texts: pa.Array) -> pa.Array:
            return _prints(texts, shingle)

        first = groups.where("doc_id IS NOT NULL").groupBy("component").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first"))
        several = docs.join(repeated, "doc_id", "left_semi").select(
            "doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint"), F.struct(*docs.columns).alias("row")
        )
        several = several.join(first.select("first.*"), ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
        kept = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(several.select("row.*"))
    return kept.select(*docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(load_table(spark, tables_dir, "documents"), shingle=4, radius=4)
