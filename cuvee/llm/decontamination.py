"""Finding benchmark items inside documents, word for word or nearly so.

Texts are read as lower-case words without punctuation.  The shingles of a document name the
items that have them; an item stays in question if the whole document shares enough with it.
Every window of such an item's number of words around a shared shingle gets a SimHash
fingerprint.  A multi-index over the items' fingerprints finds all items within a Hamming
radius: of eight bytes, one must then differ in at most two bits, and the index knows for each
byte value which items have such a byte.  What it finds is verified by the exact weighted
similarity of the shingles, in which a shingle weighs as often as it occurs.  A document shorter
than an item is compared with it as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.sources.tables import load_table

SHINGLE = 5
SIMILARITY = 0.8
BYTE_RADIUS = 2
#: The largest total distance of which one byte in eight has at most BYTE_RADIUS bits.
RADIUS = 8 * (BYTE_RADIUS + 1) - 1
ITEMS_AT_ONCE = 20_000
WINDOWS_AT_ONCE = 16_384
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= BYTE_RADIUS
_PUNCTUATION = re.compile(r"[\W_]+")


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words that have a letter or digit, their places in the text, and the texts' edges."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    coded, edges = words.flatten().dictionary_encode(), words.offsets.to_numpy() - words.offsets[0].as_py()
    plain = [_PUNCTUATION.sub("", word) for word in coded.dictionary.to_numpy(zero_copy_only=False)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(word) if word else 0 for word in plain), np.uint64, len(plain))
    hashes = hashes[coded.indices.to_numpy()]
    kept = np.flatnonzero(hashes)
    new_edges = np.searchsorted(kept, edges)
    places = kept - np.repeat(edges[:-1], np.diff(new_edges))
    return hashes[kept], places, new_edges


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for the ``size`` words from each place on; empty if there are fewer."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = (total ^ words[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _window_prints(shingles: np.ndarray, width: int) -> np.ndarray:
    """SimHash bytes of every run of ``width`` shingles."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1)


def _overlaps(text: np.ndarray, item: np.ndarray) -> np.ndarray:
    """For every window of ``text`` as long as ``item``: how many shingles both share, counting repeats.

    An occurrence counts in those windows that hold it and, before it, fewer equal shingles than
    the item has.  These windows follow one another, so it is enough to note the first and the last.
    """
    width, windows = len(item), len(text) - len(item) + 1
    values, times = np.unique(item, return_counts=True)
    value = np.minimum(np.searchsorted(values, text), len(values) - 1)
    at = np.flatnonzero(values[value] == text)
    at = at[np.argsort(value[at], kind="stable")]
    value = value[at]
    earlier = np.arange(len(at)) - times[value]
    surplus = (earlier >= 0) & (value[earlier] == value)
    first = np.maximum(np.maximum(at - width + 1, 0), np.where(surplus, at[earlier] + 1, 0))
    last = np.minimum(at, windows - 1)
    some = first <= last
    change = np.bincount(first[some], minlength=windows + 1) - np.bincount(last[some] + 1, minlength=windows + 1)
    return np.cumsum(change[:windows])


@dataclass
class _Items:
    """Items of one length in words, with their fingerprint index."""

    numbers: np.ndarray
    shingles: np.ndarray
    prints: np.ndarray
    index: np.ndarray


@dataclass
class _Known:
    """Which items have a shingle, and how often: ``values`` ascend, and ``edges`` bound each one's entries."""

    values: np.ndarray
    edges: np.ndarray
    items: np.ndarray
    times: np.ndarray

    def shared(self, spots: np.ndarray, times: np.ndarray, items: int) -> np.ndarray:
        """For every item: how many shingles it shares with a text that has those at ``spots``, counting repeats."""
        sizes = self.edges[spots + 1] - self.edges[spots]
        entry = np.arange(sizes.sum()) + np.repeat(self.edges[spots] - np.cumsum(sizes) + sizes, sizes)
        both = np.minimum(self.times[entry], np.repeat(times, sizes))
        return np.bincount(self.items[entry], both, items).astype(np.int64)


class BenchmarkIndex:
    """Everything a task needs to find the items; its size is that of the items alone."""

    def __init__(self, texts: list[str | None]):
        hashes, _, edges = _word_hashes(pa.array(texts, pa.string()))
        self.lengths = np.diff(edges)
        self.items: dict[int, _Items] = {}
        entries: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for length in np.unique(self.lengths[self.lengths > 0]).tolist():
            numbers, size = np.flatnonzero(self.lengths == length), min(SHINGLE, length)
            shingles = np.stack([_shingles(hashes[edges[i] : edges[i + 1]], size) for i in numbers])
            prints = np.vstack([_window_prints(s, len(s)) for s in shingles])
            index = np.stack([np.stack([_NEAR[value, prints[:, b]] for value in range(256)]) for b in range(8)])
            self.items[length] = _Items(numbers, shingles, prints, np.packbits(index, axis=2))
            for number, own in zip(numbers.tolist(), shingles):
                values, times = np.unique(own, return_counts=True)
                entries.setdefault(size, []).append((values, np.full(len(values), number), times))
        self.known = {size: self._known(*map(np.concatenate, zip(*of))) for size, of in entries.items()}

    @staticmethod
    def _known(values: np.ndarray, items: np.ndarray, times: np.ndarray) -> _Known:
        order = np.argsort(values, kind="stable")
        distinct, first = np.unique(values[order], return_index=True)
        return _Known(distinct, np.append(first, len(values)), items[order], times[order])

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, item number, similarity, first word and number of words of the best window of each item found."""
        hashes, places, edges = _word_hashes(texts)
        for size, known in self.known.items():
            shingles = _shingles(hashes, size)
            spot = np.minimum(np.searchsorted(known.values, shingles), len(known.values) - 1)
            hits = np.flatnonzero(known.values[spot] == shingles)
            rows = np.searchsorted(edges, hits, "right") - 1
            inside = hits + size <= edges[rows + 1]
            hits, rows = hits[inside], rows[inside]
            for row in np.unique(rows).tolist():
                own, start, end = hits[slice(*np.searchsorted(rows, [row, row + 1]))], int(edges[row]), int(edges[row + 1])
                shared = known.shared(*np.unique(spot[own], return_counts=True), len(self.lengths))
                text = shingles[start : end - size + 1]
                for item, similarity, first in self._found(text, own - start, spot[own], size, shared):
                    first += start
                    last = min(first + int(self.lengths[item]), end) - 1
                    yield row, item, similarity, int(places[first]), int(places[last] - places[first] + 1)

    def _found(self, text, hits, spots, size, shared) -> Iterator[tuple[int, float, int]]:
        """The items that a text, or a window of it, is similar to, given how much of each the whole text shares."""
        named = np.flatnonzero(shared)
        widths, shared = self.lengths[named] - size + 1, shared[named]
        # No window shares more with an item than the whole text does.
        most = shared / (widths + np.minimum(widths, len(text)) - shared)
        likely = most >= SIMILARITY
        for item, similarity in zip(named[likely & (widths > len(text))].tolist(), most[likely & (widths > len(text))].tolist()):
            yield item, similarity, 0
        likely &= widths <= len(text)
        for width in np.unique(widths[likely]).tolist():
            items = self.items[width + size - 1]
            own = np.isin(text[hits], items.shingles[np.searchsorted(items.numbers, named[likely & (widths == width)])])
            yield from self._windows(text, hits[own], spots[own], items, self.known[size])

    def _windows(self, text, hits, spots, items: _Items, known: _Known) -> Iterator[tuple[int, float, int]]:
        """The items of one length that some window of the text with any of its ``hits`` is similar to."""
        width, best = items.shingles.shape[1], {}
        for group in np.split(hits, np.flatnonzero(np.diff(hits) >= width) + 1):
            begin, stop = max(0, int(group[0]) - width + 1), min(int(group[-1]), len(text) - width) + 1
            for low in range(begin, stop, WINDOWS_AT_ONCE):
                part = text[low : min(low + WINDOWS_AT_ONCE, stop) + width - 1]
                here = spots[slice(*np.searchsorted(hits, [low, low + len(part)]))]
                shared = known.shared(*np.unique(here, return_counts=True), len(self.lengths))[items.numbers]
                mask = np.packbits(shared / (2 * width - shared) >= SIMILARITY)
                columns = np.flatnonzero(mask)
                if not len(columns):
                    continue
                prints = _window_prints(part, width)
                near = np.bitwise_or.reduce([items.index[b][prints[:, b, None], columns] for b in range(8)]) & mask[columns]
                for column in np.flatnonzero(near.any(axis=0)).tolist():
                    for i in range(8 * columns[column], min(8 * columns[column] + 8, len(items.numbers))):
                        window = np.flatnonzero(near[:, column] & (128 >> i % 8))
                        window = window[np.bitwise_count(prints[window] ^ items.prints[i]).sum(axis=1) <= RADIUS]
                        if len(window):
                            both = _overlaps(part, items.shingles[i])[window]
                            top = int(np.argmax(both))
                            similarity = float(both[top] / (2 * width - both[top]))
                            if similarity >= SIMILARITY and similarity > best.get(i, (0, 0))[0]:
                                best[i] = similarity, low + int(window[top])
        for i, (similarity, first) in best.items():
            yield int(items.numbers[i]), similarity, first


def _indexes(benchmark: DataFrame) -> Iterator[tuple[list, Broadcast]]:
    """The items' ids and their shared index, for some thousands of items at a time."""
    spark, ids, texts = benchmark.sparkSession, [], []
    for row in benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        if len(ids) == ITEMS_AT_ONCE:
            yield ids, spark.sparkContext.broadcast(BenchmarkIndex(texts))
            ids, texts = [], []
    if ids:
        yield ids, spark.sparkContext.broadcast(BenchmarkIndex(texts))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item it contains: the best matching passage.

    Columns are ``doc_id``, ``item_id``, ``similarity`` (0.8 or more), ``first_word`` and
    ``n_words`` of the passage.  Documents without a leak have no row; repeated rows of ``docs``
    each give theirs.  Null texts and items without words match nothing; an item of fewer than
    five words must occur in full.  The documents are read once for every 20,000 items.
    """
    schema = "doc_id long, item_id long, similarity double, first_word int, n_words int"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, index in _indexes(benchmark):

        def run(batches, ids=ids, index=index):
            for batch in batches:
                for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                    rows = [
                        (part.column(0)[row].as_py(), ids[item], similarity, first, words)
                        for row, item, similarity, first, words in index.value.search(part.column(1))
                    ]
                    types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                    columns = zip(*rows) if rows else [()] * 5
                    names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    return found


def _leaks(index: Broadcast):
    @F.arrow_udf("boolean")
    def leaks(texts: pa.Array) -> pa.Array:
        flags = np.zeros(len(texts), bool)
        for start in range(0, len(texts), 512):
            for row, *_ in index.value.search(texts.slice(start, 512)):
                flags[start + row] = True
        return pa.array(flags)

    return leaks


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`benchmark_leaks` finds nothing in, unchanged."""
    for _, index in _indexes(benchmark):
        docs = docs.where(~_leaks(index)(F.col("text")))
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items contained in the stored documents."""
    return benchmark_leaks(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
