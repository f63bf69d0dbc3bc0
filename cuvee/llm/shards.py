"""Comparing the rows of each shard with each other, however large a shard is.

A *shard* is a set of rows that share a key and have to be compared.  Small shards are
handled whole.  A shard of more than ``block_rows`` rows is split into blocks, and every
pair of blocks becomes a unit of work of its own, so no row pair is lost and no task ever
holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ("shard", "block_a", "block_b", "side")


def in_blocks(rows: DataFrame, key: str, item: str, block_rows: int) -> DataFrame:
    """Deal ``rows`` to units of work: ``key`` becomes ``shard``, with the unit's columns before the rest.

    ``item`` is the column whose hash picks a row's block.
    """
    large = (
        rows.groupBy(key).count().where(F.col("count") > block_rows)
        .select(key, F.ceil(F.col("count") / (block_rows / 2)).cast("int").alias("blocks"))
    )
    dealt = rows.join(large, key, "left").withColumn("own", F.pmod(F.xxhash64(item, F.lit(7)), "blocks").cast("int"))
    whole = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("side")))
    paired = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least("own", other).alias("a"), F.greatest("own", other).alias("b"),
            (F.col("own") > other).cast("int").alias("side"),
        ),
    )
    rest = [c for c in rows.columns if c != key]
    return dealt.select(
        F.col(key).alias("shard"), F.explode(F.when(F.col("blocks").isNull(), whole).otherwise(paired)).alias("dealt_to"), *rest
    ).select("shard", F.col("dealt_to.a").alias("block_a"), F.col("dealt_to.b").alias("block_b"), F.col("dealt_to.side"), *rest)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables that hold all rows of each key, with the groups' edges."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        values = [held.column(key).to_numpy() for key in keys]
        new = np.flatnonzero(np.logical_or.reduce([v[1:] != v[:-1] for v in values])) + 1
        if len(new):
            yield held.slice(0, int(new[-1])).combine_chunks(), np.concatenate([[0], new])
            held = held.slice(int(new[-1]))
    if held is not None and held.num_rows:
        yield held.combine_chunks(), np.array([0, held.num_rows])


def _units(table: pa.Table, edges: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, first row of side 1 and end of every unit of two rows or more."""
    many = np.diff(edges) > 1
    starts, ends = edges[:-1][many], edges[1:][many]
    right = np.concatenate([[0], np.cumsum(table.column("side").to_numpy())])
    return zip(starts.tolist(), (ends - (right[ends] - right[starts])).tolist(), ends.tolist())


def map_shards(
    units: DataFrame, compare: Callable[[pa.Table, pa.Table | None], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to every unit of :func:`in_blocks` that has two rows or more.

    ``compare`` gets a whole shard or block and None, or two different blocks of one shard.
    """
    ordered = units.repartition("shard", "block_a", "block_b").sortWithinPartitions(*UNIT)

    def run(batches):
        for table, edges in whole_groups(batches, UNIT[:3]):
            found = []
            for start, right, end in _units(table, edges):
                left = table.slice(start, right - start)
                differs = table.column("block_a")[start].as_py() != table.column("block_b")[start].as_py()
                if not differs:
                    found.append(compare(left, None))
                elif start < right < end:
                    found.append(compare(left, table.slice(right, end - right)))
            if found:
                yield from pa.concat_tables(found).combine_chunks().to_batches()

    return ordered.mapInArrow(run, schema)
