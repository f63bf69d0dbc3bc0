"""Token-id shards packed with patched frame-of-reference coding.

A token table is a folder with two Parquet tables.  ``segments`` holds the ids: each row is
a run of whole documents in ``doc_id`` order, with the documents' ids and lengths and one
binary ``payload`` of blocks of 256 token ids.  ``shards`` holds the global position of each
shard's first id.  A block stores its smallest id, the others' distance to it in a width that
most of them fit, and the few larger distances in full in a list of exceptions.

Payload, little-endian: ``count`` u32, ``blocks`` u32; then for each block its start in the
packed bytes u32, smallest id u32, width u8 and number of exceptions u16; then the packed
bytes, the exceptions' positions in their blocks u8 and their distances u32.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.encoding import encoder_for, text_slices, tokenizer_definition
from cuvee.sources.tables import load_table, write_table
from cuvee.workspace import fresh_path

BLOCK = 256
FITTING = 90
SEGMENT_IDS = 1 << 18
END_ID = 2
_HEAD = np.dtype([("start", "<u4"), ("least", "<u4"), ("width", "u1"), ("patches", "<u2")])
SEGMENTS = (
    "shard int, segment int, first_doc_id long, local_start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "payload binary"
)


def _by_width(width: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The blocks of each width above 0, some thousands at a time, as their bits take space."""
    for w in np.unique(width[width > 0]):
        of = np.flatnonzero(width == w)
        for part in np.array_split(of, len(of) // 4096 + 1):
            yield int(w), part


def pack(ids: np.ndarray, fitting: float = FITTING) -> bytes:
    """Pack ids; ``fitting`` is the percentile of a block's distances that its width must hold."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.array([0, 0], "<u4").tobytes()
    full = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))]).astype("<u4").reshape(blocks, BLOCK)
    least = full.min(axis=1)
    gaps = full - least[:, None]
    rank = min(BLOCK - 1, int(np.ceil(BLOCK * fitting / 100)) - 1)
    held = np.partition(gaps, rank, axis=1)[:, rank]
    width = np.ceil(np.log2(held.astype(np.float64) + 1)).astype(np.uint8)
    patched = (gaps.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    head = np.zeros(blocks, _HEAD)
    head["least"], head["width"], head["patches"] = least, width, patched.sum(axis=1)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    head["start"] = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w, of in _by_width(width):
        bits = np.unpackbits(gaps[of].view(np.uint8).reshape(len(of), BLOCK, 4), axis=2, bitorder="little")[:, :, :w]
        rows = np.packbits(bits.reshape(len(of), -1), axis=1, bitorder="little")
        packed[head["start"][of].astype(np.int64)[:, None] + np.arange(rows.shape[1])] = rows
    size = np.array([len(ids), blocks], "<u4")
    spots = np.nonzero(patched)[1].astype(np.uint8)
    return b"".join([size.tobytes(), head.tobytes(), packed.tobytes(), spots.tobytes(), gaps[patched].tobytes()])


def unpack(payload: bytes) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    count, blocks = np.frombuffer(payload, "<u4", 2).tolist()
    if not blocks:
        return np.zeros(0, "<u4")
    head = np.frombuffer(payload, _HEAD, blocks, 8)
    at = 8 + head.nbytes
    packed = np.frombuffer(payload, np.uint8, int(head["width"].astype(np.int64).sum()) * (BLOCK // 8), at)
    gaps = np.zeros((blocks, BLOCK), "<u4")
    for w, of in _by_width(head["width"]):
        rows = packed[head["start"][of].astype(np.int64)[:, None] + np.arange(int(w) * (BLOCK // 8))]
        bits = np.zeros((len(of), BLOCK, 32), np.uint8)
        bits[:, :, :w] = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(of), BLOCK, int(w))
        gaps[of] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    patches = int(head["patches"].astype(np.int64).sum())
    at += packed.nbytes
    spots = np.frombuffer(payload, np.uint8, patches, at)
    gaps[np.repeat(np.arange(blocks), head["patches"]), spots] = np.frombuffer(payload, "<u4", patches, at + patches)
    return (gaps + head["least"][:, None]).reshape(-1)[:count]


def _segments(definition: Broadcast, end_id: int):
    """The task function that encodes sorted documents and packs them into segment rows."""

    def run(batches):
        from pyspark import TaskContext

        encoder, shard = encoder_for(definition), TaskContext.get().partitionId()
        docs, lengths, held, segment, start = [], [], [], 0, 0

        def close():
            nonlocal docs, lengths, held, segment, start
            ids = np.concatenate(held)
            row = [shard, segment, docs[0], start, len(ids), docs, lengths, pack(ids)]
            docs, lengths, held, segment, start = [], [], [], segment + 1, start + len(ids)
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names=names)

        names = ["shard", "segment", "first_doc_id", "local_start", "n_ids", "doc_ids", "lengths", "payload"]
        longs = pa.list_(pa.int64())
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), longs, longs, pa.binary()]
        waiting = 0
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids, sizes = encoder.encode(texts)
                for doc, one in zip(batch.column(0).slice(first, len(texts)).to_pylist(), np.split(ids, np.cumsum(sizes)[:-1])):
                    docs.append(doc)
                    lengths.append(len(one) + 1)
                    held += [one, np.array([end_id], np.uint32)]
                    waiting += len(one) + 1
                    if waiting >= SEGMENT_IDS:
                        yield close()
                        waiting = 0
        if docs:
            yield close()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` to each, and write the token table to ``path``.

    Documents are stored in ascending ``doc_id`` order, nulls first; rows that share a
    ``doc_id`` are all stored, in order of their text.  A null text is an empty one.  Columns
    other than ``doc_id`` and ``text`` are not stored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments = ordered.mapInArrow(_segments(tokenizer_definition(spark, tokenizer), end_id), SEGMENTS)
    stored = write_table(segments, f"{path}/segments")
    sizes = stored.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    write_table(
        sizes.select("shard", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id")), f"{path}/shards"
    )


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segment rows of a token table, with ``start``, the global position of their first id."""
    shards = spark.read.parquet(f"{path}/shards").select("shard", "first_id")
    return (
        spark.read.parquet(f"{path}/segments").join(F.broadcast(shards), "shard")
        .withColumn("start", F.col("first_id") + F.col("local_start"))
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, from its unpacked ids.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = unpack(row["payload"]).astype("<u4"), np.array(row["lengths"], np.int64)
                edges = np.concatenate([[0], np.cumsum(sizes)])
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges.tolist(), edges[1:].tolist())]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + edges[:-1]), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = read_segments(spark, path).select("start", "doc_ids", "lengths", "payload")
    return columns.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame) -> DataFrame:
    """Write a token table for ``docs`` below the shared folder and read its documents back."""
    path = fresh_path(docs.sparkSession, "tokens")
    write_tokens(docs, path)
    return read_documents(docs.sparkSession, path)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token table of all documents, read back as one row per document."""
    return tokenized(load_table(spark, tables_dir, "documents"))
