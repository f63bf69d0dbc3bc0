"""Removing passages that an earlier text already holds, byte for byte.

The corpus is treated like one suffix array that is only ever sorted as far as needed, by
bucket-pointer refinement.  The bucket of the bytes at a place is refined by the bucket at a
later offset: buckets of 2 bytes give those of 4, these those of 8, and so on, each step using
the identifiers of the last.

* Of every 100-byte window only one place is looked at first, the one whose 32 bytes have the
  smallest identifier.  Neighbouring windows mostly share that place and form a *run*.  Most
  buckets hold a single run, which is then settled.
* Runs in a shared bucket are refined by the identifiers at their outer ends.  All but the
  first of those that are equal throughout are repeats.
* Only runs that share a bucket but differ further out are refined to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.sources.tables import load_table, write_table
from cuvee.workspace import fresh_path

WINDOW = 100
GRAM = 32
SLICE_BYTES = 1 << 18
LARGE_BUCKET = 256
OPEN_COLUMNS = ["part", "doc_id", "first", "offsets", "windows"]
_PLACE_BITS = np.uint64(31)
_BYTE_BUCKETS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_A, _B, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(31)


def _refined(buckets: np.ndarray, later: int) -> np.ndarray:
    """Bucket identifiers refined by those ``later`` bytes further on."""
    out = buckets[: max(0, len(buckets) - later)] * _A
    out ^= out >> _TURN
    out += buckets[later:]
    out *= _B
    return out


def _buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the 32 bytes and of the 100 bytes from each place on."""
    buckets, length = _BYTE_BUCKETS[data], 1
    while length < GRAM:
        buckets, length = _refined(buckets, length), 2 * length
    return buckets, _refined(_refined(buckets, GRAM), WINDOW - 2 * GRAM)


class Runs:
    """The runs of windows in some texts: text number, first and last window, and bucket."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(text) for text in texts], np.int64)
        self.edges = np.concatenate([[0], np.cumsum(sizes)])
        grams, self.windows = _buckets(np.frombuffer(b"".join(texts), np.uint8))
        places = np.arange(len(grams), dtype=np.uint64)
        least, width, seen = (grams >> _PLACE_BITS << _PLACE_BITS) | places, WINDOW - GRAM + 1, 1
        while seen < width:
            step = min(seen, width - seen)
            least = np.minimum(least[:-step], least[step:])
            seen += step
        place = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
        inside = np.ones(len(place), bool)
        for edge in self.edges[1:-1].tolist():
            inside[max(0, edge - WINDOW + 1) : edge] = False
        starts = np.flatnonzero(inside)
        text = np.searchsorted(self.edges, starts, "right") - 1
        new = np.flatnonzero((np.diff(place[starts]) != 0) | (np.diff(text) != 0)) + 1
        first = np.concatenate([[0], new]) if len(starts) else np.zeros(0, np.int64)
        self.text = text[first]
        self.low, self.high = starts[first], starts[np.append(first[1:], len(starts)) - 1] if len(starts) else starts
        self.bucket = grams[place[self.low]]

    def contexts(self) -> np.ndarray:
        """Identifiers of all bytes that a run's windows cover."""
        ends = (self.windows[self.low] * _A) ^ (self.windows[self.high] + _B)
        return (ends ^ (ends >> _TURN)) * _B + (self.high - self.low).astype(np.uint64)


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The texts some at a time, so that their buckets fit in the processor's cache.

    Yields pieces with the row and place where each starts.  Long texts come in pieces that
    overlap, so that each window lies in exactly one.
    """
    held, size = [], 0
    for row, text in enumerate(texts):
        data = text.as_py() or b""
        for start in range(0, max(1, len(data) - WINDOW + 1), SLICE_BYTES):
            held.append((row, start, data[start : start + SLICE_BYTES + WINDOW - 1]))
            size += len(held[-1][2])
            if size >= SLICE_BYTES:
                yield _columns(held)
                held, size = [], 0
    if size:
        yield _columns(held)


def _columns(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    rows, starts, texts = zip(*pieces)
    return np.array(rows, np.int64), np.array(starts, np.int64), list(texts)


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of a batch's documents, with the windows it covers.

    Of runs that are equal throughout, the batch sends only the first to its bucket.  The
    others are known to be repeats and are dealt to any bucket.
    """
    for batch in batches:
        docs, parts = batch.column(0).to_numpy(), []
        for rows, places, texts in _slices(batch.column(1)):
            runs = Runs(texts)
            start = runs.low - runs.edges[runs.text] + places[runs.text]
            parts.append((runs.bucket, runs.contexts(), docs[rows[runs.text]], (start << 8) | (runs.high - runs.low)))
        if not parts:
            continue
        bucket, context, doc, span = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort((span, doc, context, bucket))
        bucket, context, doc, span = bucket[order], context[order], doc[order], span[order]
        again = np.concatenate([[False], (bucket[1:] == bucket[:-1]) & (context[1:] == context[:-1])])
        bucket = np.where(again, context + doc.view(np.uint64) * _A + span.view(np.uint64), bucket)
        columns = bucket.view(np.int64), np.where(again, 0, context).view(np.int64), doc, span
        yield pa.record_batch([pa.array(c) for c in columns], names=["bucket", "context", "doc_id", "span"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by bucket, context and order, those that are repeats or still open.

    Context 0 marks known repeats.  Nothing but the last row's bucket and the first run of
    its bucket is kept between batches, however large a bucket is.
    """
    last, waiting = (None, None), None
    for batch in batches:
        bucket, context, doc, span = (c.to_numpy() for c in batch.columns)
        known = context == 0
        out = [(bucket[known], doc[known], span[known], np.zeros(known.sum(), bool))]
        bucket, context, doc, span = (c[~known] for c in (bucket, context, doc, span))
        if len(bucket):
            new_bucket = np.concatenate([[bucket[0] != last[0]], bucket[1:] != bucket[:-1]])
            new = new_bucket | np.concatenate([[context[0] != last[1]], context[1:] != context[:-1]])
            heads = np.flatnonzero(new)
            lone = new_bucket[heads]
            followed = np.append(~lone[1:], False)
            opened = heads[~lone | followed]
            if waiting is not None and not new_bucket[0]:
                second = heads[0] if len(heads) else None
                if second is not None and not new_bucket[: second + 1].any():
                    out.append((*waiting, np.ones(1, bool)))
                    waiting = None
            else:
                waiting = None
            out += [(bucket[~new], doc[~new], span[~new], np.zeros((~new).sum(), bool)), (bucket[opened], doc[opened], span[opened], np.ones(len(opened), bool))]
            if len(heads) and lone[-1]:
                waiting = tuple(c[heads[-1:]] for c in (bucket, doc, span))
            elif len(heads):
                waiting = None
            last = bucket[-1], context[-1]
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["bucket", "doc_id", "span", "open"])


def _passages(batch: pa.RecordBatch) -> Iterator[tuple[list[tuple[int, int, int, int]], bytes]]:
    """The open runs of a batch's documents some at a time, with the bytes that each run's windows cover."""
    runs, held, size = [], [], 0
    for doc, text, wanted in zip(*(batch.column(name) for name in ("doc_id", "text", "runs"))):
        doc, data = doc.as_py(), text.as_py()
        for run in wanted.as_py():
            start, count = run["span"] >> 8, (run["span"] & 255) + 1
            runs.append((doc, run["span"], run["bucket"], run["parts"]))
            held.append(data[start : start + count + WINDOW - 1])
            size += len(held[-1])
            if size >= SLICE_BYTES:
                yield runs, b"".join(held)
                runs, held, size = [], [], 0
    if runs:
        yield runs, b"".join(held)


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two edges."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The window identifiers of open runs, split by value for large buckets.

    Of equal windows that are looked at together only the first is sent to its bucket, so a
    passage that very many documents hold sends few.  The others are known repeats: their rows
    have no windows, their span in ``first``, and are dealt to any bucket.
    """
    for batch in batches:
        for runs, data in _passages(batch):
            doc, span, bucket, parts = np.array(runs, np.int64).T
            start, count = span >> 8, (span & 255) + 1
            run = np.repeat(np.arange(len(runs)), count)
            offset = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            value = _buckets(np.frombuffer(data, np.uint8))[1][np.arange(len(run)) + run * (WINDOW - 1)]
            part = bucket[run] ^ (value % parts[run].astype(np.uint64)).astype(np.int64)
            order = np.lexsort((start[run] + offset, doc[run], value, part))
            again = np.zeros(len(run), bool)
            again[order[1:]] = (value[order][1:] == value[order][:-1]) & (part[order][1:] == part[order][:-1])
            sent = np.flatnonzero(~again)
            sent = sent[np.lexsort((offset[sent], part[sent], run[sent]))]
            heads = np.flatnonzero(np.diff(run[sent], prepend=-1) | (part[sent] != np.roll(part[sent], 1)))
            edges, first = np.append(heads, len(sent)), sent[heads]
            yield pa.record_batch(
                [part[first], doc[run[first]], start[run[first]], _packed(offset[sent].astype(np.uint8), edges), _packed(value[sent], edges)],
                names=OPEN_COLUMNS,
            )
            known, low, high = _bounds(run, offset, np.flatnonzero(again))
            nothing = pa.array([b""] * len(known), pa.binary())
            spans = ((start[known] + low) << 8) | (high - low)
            yield pa.record_batch([doc[known] ^ (spans << 20), doc[known], spans, nothing, nothing], names=OPEN_COLUMNS)


def _bounds(row: np.ndarray, place: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that hold chosen windows, and the first and last place chosen in each.

    ``chosen`` ascends, and so do rows and the places within a row.
    """
    rows, edge = np.unique(row[chosen], return_index=True)
    last = np.append(edge[1:], len(chosen))[: len(rows)] - 1
    return rows, place[chosen[edge]], place[chosen[last]]


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last window of each open run that occurs earlier, from rows in order of part and place.

    A run's windows overlap, so these two bound what it covers.  Between batches only the
    different windows of the last part are kept.  Large buckets are split by value, which bounds
    these however often one window occurs.
    """
    last, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        parts, docs, firsts = (batch.column(i).to_numpy() for i in range(3))
        offsets = batch.column("offsets").to_pylist()
        sizes = np.array([len(o) for o in offsets], np.int64)
        known = sizes == 0
        yield pa.record_batch([docs[known], firsts[known]], names=["doc_id", "span"])
        if known.all():
            continue
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = firsts[row] + np.frombuffer(b"".join(offsets), np.uint8)
        value, part = np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.uint64), parts[row]
        order = np.lexsort((np.arange(len(row)), value, part))
        again = np.zeros(len(row), bool)
        again[order[1:]] = (value[order][1:] == value[order][:-1]) & (part[order][1:] == part[order][:-1])
        if part[0] == last:
            again |= (part == last) & np.isin(value, seen)
        own = np.unique(value[part == part[-1]])
        seen, last = np.union1d(seen, own) if part[-1] == last else own, part[-1]
        rows, low, high = _bounds(row, place, np.flatnonzero(again))
        yield pa.record_batch([docs[rows], (low << 8) | (high - low)], names=["doc_id", "span"])


def _cut(text: bytes, spans: list[int]) -> tuple[bytes, int]:
    """What is left of a text without the windows of some spans, and the number of holes."""
    at = np.sort(np.array(spans, np.int64))
    low, high = at >> 8, np.maximum.accumulate((at >> 8) + (at & 255) + WINDOW)
    new = np.flatnonzero(low[1:] > high[:-1]) + 1
    starts, ends = low[np.append(0, new)], high[np.append(new - 1, len(high) - 1)]
    kept = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    return b"".join(text[a:b] for a, b in kept), len(starts)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of the documents that hold a repeated window.

    Each span is ``start * 256 + n``: the windows at ``start`` and at ``start + n`` both occur
    earlier, and the bytes from the first's start to the last's end are repeats.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    runs = texts.where(F.octet_length("text") >= WINDOW).mapInArrow(_all_runs, "bucket long, context long, doc_id long, span long")
    dealt = runs.repartition("bucket").sortWithinPartitions("bucket", "context", "doc_id", "span")
    settled = dealt.mapInArrow(_settle, "bucket long, doc_id long, span long, open boolean")
    settled = write_table(settled, fresh_path(spark, "shared-runs"))
    opened = settled.where("open")
    large = opened.groupBy("bucket").count().where(F.col("count") > LARGE_BUCKET).select(
        "bucket", F.ceil(F.col("count") / LARGE_BUCKET).cast("int").alias("parts")
    )
    wanted = opened.join(large, "bucket", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("bucket", "span", F.coalesce("parts", F.lit(1)).alias("parts"))).alias("runs")
    )
    windows = texts.join(wanted, "doc_id").mapInArrow(
        _open_windows, "part long, doc_id long, first long, offsets binary, windows binary"
    )
    again = windows.repartition("part").sortWithinPartitions("part", "doc_id", "first").mapInArrow(_repeated_windows, "doc_id long, span long")
    spans = settled.where("NOT open").select("doc_id", "span").unionByName(again)
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further left in the same one.
    Strings are judged on the input and never cross documents.  Returns ``doc_id``, ``kept``
    (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (holes) for every row.  Null
    texts are empty ones.  Rows without a ``doc_id`` stay whole and count as no earlier text;
    ``doc_id`` names a document.  Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            cut = [_cut(t, s) if s else (t, 0) for t, s in zip(texts, batch.column("spans").to_pylist())]
            sizes = np.array([(len(t), len(t) - len(kept), holes) for t, (kept, holes) in zip(texts, cut)], np.int64).reshape(-1, 3)
            kept = pa.array([kept for kept, _ in cut], pa.binary())
            yield pa.record_batch(
                [batch.column("doc_id"), kept, *(pa.array(sizes[:, i]) for i in range(3))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    joined = texts.join(repeated_spans(docs), "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each stored document, with a checksum of what is left."""
    cut = without_repeats(load_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
