"""Mining collocations: phrases whose words occur together far more than apart.

Frequent phrases are found as Toivonen's algorithm finds frequent sets.  A sample of the
documents proposes phrases of frequent words.  One pass over all documents then counts exactly
the proposed phrases and their *negative border*: every phrase that was not proposed although
both phrases one word shorter were.  Where one of the border is frequent after all, a longer
phrase may have been missed, so the proposals grow by it and another pass counts the new border.

Tasks know the proposals as a Bloom filter of fixed size.  A phrase that it takes for proposed
by mistake is counted in vain, which changes no result.  Phrases are counted by two 64-bit
hashes, of their last word and of what comes before it; only frequent ones get their text back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.encoding import text_slices
from cuvee.sources.tables import load_table, write_table
from cuvee.workspace import fresh_path

LONGEST = 4
SLICE_BYTES = 3 << 20
#: One document in so many is sampled, and proposes what occurs at least twice.
SAMPLED = 8
SAMPLE_LEAST = 2
FILTER_WORDS = 1 << 20
_PROBES = np.arange(4, dtype=np.uint64)
_NEXT_WORD, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def _word_hashes(words: np.ndarray, lang: str) -> np.ndarray:
    seed = zlib.crc32(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _extended(shorter: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hashes of phrases from those without their last word, and that word's."""
    return shorter * np.uint64(_NEXT_WORD) + last


def _places(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return ((mixed >> np.uint64(32))[:, None] + (mixed | np.uint64(1))[:, None] * _PROBES) % np.uint64(64 * FILTER_WORDS)


def _proposed(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which phrase hashes the filter holds."""
    places = _places(hashes)
    return ((words[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=1)


def _sent(spark: SparkSession, words: np.ndarray) -> Broadcast:
    """A filter for the tasks, compressed as most of its words may be empty."""
    return spark.sparkContext.broadcast(zlib.compress(words.tobytes(), 1))


def _received(sent: Broadcast | None) -> np.ndarray | None:
    return None if sent is None else np.frombuffer(zlib.decompress(sent.value), np.uint64)


def _added(phrases: DataFrame, known: Broadcast) -> Broadcast | None:
    """The filter with the stored phrases ``before`` and ``last`` make, or None if it holds them all."""

    def run(batches):
        words = _received(known)
        for batch in batches:
            hashes = _extended(*(column.to_numpy().view(np.uint64) for column in batch.columns))
            places = _places(hashes[~_proposed(hashes, words)]).ravel()
            word, of = np.unique(places >> np.uint64(6), return_inverse=True)
            mask = np.zeros(len(word), np.uint64)
            np.bitwise_or.at(mask, of, np.uint64(1) << (places & np.uint64(63)))
            yield pa.record_batch([pa.array(word.astype(np.int64)), pa.array(mask.view(np.int64))], names=["word", "mask"])

    new = phrases.select("before", "last").mapInArrow(run, "word long, mask long").groupBy("word").agg(F.bit_or("mask")).toArrow()
    if not new.num_rows:
        return None
    words = _received(known).copy()
    words[new.column(0).to_numpy()] |= new.column(1).to_numpy().view(np.uint64)
    return _sent(phrases.sparkSession, words)


class Pieces:
    """The words of some texts of one language, and the pieces that punctuation cuts them into."""

    def __init__(self, lang: str, texts: pa.Array):
        marked = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\n\x0b\x0c\r]", " . ")
        words = pc.ascii_split_whitespace(marked)
        coded = words.flatten().dictionary_encode()
        self.names, self.at_place = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.ends = pc.is_in(self.names, pa.array([".", ""], self.names.type)).to_numpy(zero_copy_only=False)
        self.hashes = _word_hashes(self.names.to_numpy(zero_copy_only=False), lang)
        cuts = self.ends[self.at_place].astype(np.int64)
        starts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        np.add.at(cuts, starts[starts < len(cuts)], 1)
        self.piece = np.cumsum(cuts)

    def phrases(self, lengths: range, known: np.ndarray, earlier: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
        """For each length: the hashes of distinct phrases before their last word, of that word, and counts.

        Only phrases whose two parts one word shorter are ``known`` count.  With the filter of an
        ``earlier`` pass, only those not counted then do, and they are followed to their full length.
        """
        hashes, last_words = self.hashes, self.hashes[self.at_place]
        passing = _proposed(hashes, known) & ~self.ends
        phrase = np.where(passing[self.at_place], self.at_place, -1)
        counted = None if earlier is None else (_proposed(hashes, earlier) & ~self.ends)[self.at_place]
        for last in range(1, lengths[-1]):
            whole = (phrase[:-1] >= 0) & (phrase[1:] >= 0) & (self.piece[:-last] == self.piece[last:])
            at = np.flatnonzero(whole)
            found = pa.array(phrase[at] * len(self.names) + self.at_place[at + last]).dictionary_encode()
            which = found.indices.to_numpy()
            first = np.zeros(len(found.dictionary), np.int64)
            first[which[::-1]] = at[::-1]
            before, end = hashes[phrase[first]], last_words[first + last]
            new = np.ones(len(first), bool) if counted is None else ~(counted[first] & counted[first + 1])
            if last + 1 in lengths:
                yield before[new], end[new], np.bincount(which, minlength=len(first))[new]
            hashes = _extended(before, end)
            passing = _proposed(hashes, known)
            if counted is not None:
                old = ~new & _proposed(hashes, earlier)
                passing |= new
                counted = np.zeros(len(whole), bool)
                counted[at] = old[which]
            phrase = np.full(len(whole), -1)
            phrase[at] = np.where(passing[which], which, -1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Pieces]]:
    """The texts of ``lang`` and ``text`` batches, some megabytes of one language at a time."""
    for batch in batches:
        for first, texts in text_slices(batch.column(1), SLICE_BYTES):
            langs = batch.column(0).slice(first, len(texts))
            for lang in pc.unique(langs).to_pylist():
                yield lang, Pieces(lang, texts.filter(pc.equal(langs, lang)))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``hash`` and count ``n`` of all words; the row without a word counts them all."""

    def run(batches):
        for lang, pieces in _pieces(batches):
            real = np.flatnonzero(~pieces.ends)
            counts = np.bincount(pieces.at_place, minlength=len(pieces.names))[real]
            words = pa.concat_arrays([pieces.names.take(pa.array(real)).cast(pa.string()), pa.nulls(1, pa.string())])
            hashes = pa.array(np.append(pieces.hashes[real], np.uint64(0)).view(np.int64))
            yield pa.record_batch([pa.repeat(lang, len(words)), words, hashes, pa.array(np.append(counts, counts.sum()))], names=["lang", "word", "hash", "n"])

    return texts.mapInArrow(run, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _phrase_counts(texts: DataFrame, lengths: range, known: Broadcast, earlier: Broadcast | None = None) -> DataFrame:
    """Counts ``n`` of the phrases that :meth:`Pieces.phrases` finds, by the hashes ``before`` and ``last``."""

    def run(batches):
        filters = _received(known), _received(earlier)
        for _, pieces in _pieces(batches):
            for before, last, counts in pieces.phrases(lengths, *filters):
                yield pa.record_batch([pa.array(before.view(np.int64)), pa.array(last.view(np.int64)), pa.array(counts)], names=["before", "last", "n"])

    return texts.mapInArrow(run, "before long, last long, n long").groupBy("before", "last").agg(F.sum("n").alias("n"))


def _named(counted: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of counted phrases, put together from those one word shorter."""

    def run(batches):
        for batch in batches:
            before, last = (batch.column(i).to_numpy().view(np.uint64) for i in range(2))
            yield pa.record_batch([*batch.columns, pa.array(_extended(before, last).view(np.int64))], names=[*batch.schema.names, "hash"])

    path = fresh_path(counted.sparkSession, "frequent-phrases")
    hashed = write_table(counted.mapInArrow(run, "before long, last long, n long, hash long"), f"{path}/counts")
    shorter = words.select("lang", F.col("word").alias("phrase"), "n", "hash")
    ends = words.select(F.col("hash").alias("last"), "word")
    named = shorter
    for _ in range(1, longest):
        start = shorter.select("lang", F.col("phrase").alias("start"), F.col("hash").alias("before"))
        shorter = hashed.join(start, "before").join(ends, "last").select("lang", F.concat_ws(" ", "start", "word").alias("phrase"), "n", "hash")
        named = named.unionByName(shorter)
    return write_table(named.select("lang", "phrase", "n"), f"{path}/named")


def frequent_phrases(docs: DataFrame, least: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in the texts of their ``lang``.

    Returns ``lang``, ``phrase`` and the exact count ``n``, and all words of each ``lang`` as ``total``.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    words = write_table(_word_counts(texts.select("lang", "text")).where((F.col("n") >= least) | F.col("word").isNull()), f"{path}/words")
    totals, words = words.where("word IS NULL").select("lang", F.col("n").alias("total")), words.where("word IS NOT NULL")
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("lang", "text")
    sample, texts = write_table(sample, f"{path}/sample"), texts.select("lang", "text")

    known = _sent(spark, np.zeros(FILTER_WORDS, np.uint64))
    known = _added(words.select(F.lit(0).cast("long").alias("before"), F.col("hash").alias("last")), known) or known
    for length in range(2, longest):
        proposed = _phrase_counts(sample, range(length, length + 1), known).where(F.col("n") >= SAMPLE_LEAST)
        known = _added(proposed, known) or known
    counted = write_table(_phrase_counts(texts, range(2, longest + 1), known).where(F.col("n") >= least), f"{path}/counted/pass=0")
    grown = _added(counted, known)
    if grown is not None:
        # What this pass finds is followed to its full length at once, so nothing is left for a third.
        more = _phrase_counts(texts, range(3, longest + 1), grown, known).where(F.col("n") >= least)
        write_table(more, f"{path}/counted/pass=1")
    counted = spark.read.parquet(f"{path}/counted").select("before", "last", "n").distinct()
    return _named(counted, words, longest), totals


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words in each language, by how firmly they hold together.

    Texts are lower-cased (A-Z) and split at punctuation and line breaks; phrases never cross these.
    Cutting a phrase in two gives parts with counts ``l`` and ``r``; its ``score`` is two million
    times its own count ``a`` over ``l + r``, rounded down, at the cut where that is lowest.  A phrase is
    left out if a longer one that holds it occurs at least 0.8 times as often.  ``n`` counts the
    language's words.  Null texts are empty, a null ``lang`` is ``und``, rows that repeat count each
    time, and an empty table has no phrases.
    """
    frequent, totals = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    candidates = frequent.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cut = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.size("words")).alias("right")
    ))
    cuts = candidates.select("lang", "phrase", "a", F.explode(cut).alias("cut")).select("lang", "phrase", "a", "cut.*")
    counts_of = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(counts_of("left", "l"), ["lang", "left"]).join(counts_of("right", "r"), ["lang", "right"])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda s: part(s, m))))
    longer = candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.expr("within IS NULL OR CAST(within AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * 80")
    ).select("lang", "phrase", "a", "cut.*")
    # The best of each part of a language first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    ranked = lambda rows, *group: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    best = ranked(ranked(kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))), "lang", "part"), "lang")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest phrases of the stored documents, by language."""
    return collocations(load_table(spark, tables_dir, "documents"))
