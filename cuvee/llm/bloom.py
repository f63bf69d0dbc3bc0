"""A Bloom-filter cascade: exact set membership over a known universe of keys.

The first filter encodes the listed keys.  Some other keys of the universe pass it; the
second filter encodes those.  Some listed keys pass that one by mistake; the third encodes
them, and so on until no key is mistaken.  A key of the universe is then listed exactly when
the first filter it fails is an even one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.sources.tables import write_table
from cuvee.workspace import fresh_path

BITS_PER_KEY = 16
PROBES = 8
MOST_LEVELS = 40
_STEP, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bit positions of each 64-bit key hash in the filter of one level."""
    mixed = (keys.view(np.uint64) + np.uint64(_STEP * (level + 1) % (1 << 64))) * _MIX
    low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
    return (low[:, None] + high[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(bits)


def _passes(keys: np.ndarray, level: int, words: np.ndarray) -> np.ndarray:
    places = _places(keys, level, 64 * len(words))
    return ((words[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=1)


class BloomCascade:
    """Filters for the executors, as one broadcast."""

    def __init__(self, filters: list[np.ndarray], shared: Broadcast):
        self.filters, self.shared = filters, shared

    def contains(self, hashes: Column) -> Column:
        """Which elements of an array of key hashes are listed, as an array of booleans."""
        shared = self.shared

        @F.arrow_udf("array<boolean>")
        def member(lists: pa.Array) -> pa.Array:
            keys = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            return pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32),
                pa.array(listed(keys, shared.value)),
            )

        return member(hashes)


def listed(keys: np.ndarray, filters: list[np.ndarray]) -> np.ndarray:
    """Membership of key hashes of the universe."""
    found, asking = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, words in enumerate(filters):
        passing = _passes(keys[asking], level, words)
        asking = asking[passing]
        found[asking] = level % 2 == 0
    return found


def _filter(hashes: DataFrame, count: int, level: int) -> np.ndarray:
    """The filter words of one level; tasks combine their keys before anything is sent on."""
    words = -(-count * BITS_PER_KEY // 64)

    def run(batches):
        for batch in batches:
            places = _places(batch.column(0).to_numpy(), level, 64 * words).ravel()
            word, of = np.unique(places >> np.uint64(6), return_inverse=True)
            mask = np.zeros(len(word), np.uint64)
            np.bitwise_or.at(mask, of, np.uint64(1) << (places & np.uint64(63)))
            yield pa.record_batch([pa.array(word.astype(np.int64)), pa.array(mask.view(np.int64))], names=["word", "mask"])

    parts = hashes.mapInArrow(run, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    found = np.zeros(words, np.uint64)
    found[parts.column("word").to_numpy()] = parts.column("mask").to_numpy().view(np.uint64)
    return found


def build_cascade(keys: DataFrame, universe: DataFrame, most_bytes: int) -> BloomCascade | None:
    """Build the cascade for the ``hash`` values of ``keys`` over those of ``universe``.

    The universe may repeat hashes.  Returns None when the filters would need more than
    ``most_bytes``: they are sent to every executor, so the caller has to join instead.
    """
    spark = keys.sparkSession
    encode, other, filters = keys.select("hash").distinct(), universe.select("hash"), []
    encode = write_table(encode, fresh_path(spark, "cascade"))
    outside = other.join(encode, "hash", "left_anti")
    while count := encode.count():
        if sum(8 * len(f) for f in filters) + count * BITS_PER_KEY // 8 > most_bytes:
            return None
        if len(filters) == MOST_LEVELS:
            raise RuntimeError("two keys share a 64-bit hash, so no filter can tell them apart")
        level = len(filters)
        filters.append(_filter(encode, count, level))
        words = spark.sparkContext.broadcast(filters[-1])

        def passing(batches, level=level, words=words):
            for batch in batches:
                keep = _passes(batch.column(0).to_numpy(), level, words.value)
                yield pa.record_batch([batch.column(0).filter(pa.array(keep))], names=["hash"])

        if not level:
            mistaken = other.mapInArrow(passing, "hash long").distinct().join(encode, "hash", "left_anti")
        else:
            mistaken = outside.mapInArrow(passing, "hash long").distinct()
        encode, outside = write_table(mistaken, fresh_path(spark, "cascade")), encode
    return BloomCascade(filters, spark.sparkContext.broadcast(filters))
