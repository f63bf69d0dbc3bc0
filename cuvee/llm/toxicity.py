"""Scoring texts for toxicity with weak supervision.

Many simple *voters* look at a text: lexicon voters fire on one word, pattern voters on any
word with one beginning.  They are drawn from a bounded sample of labelled rows.  A
generative label model starts from the votes on labelled documents.  From the votes on all
documents it then estimates how often each voter fires on toxic and on clean texts and how far
voters repeat each other, and gives every vote pattern a probability of being toxic.  A linear
classifier is trained on those probabilities and scores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.encoding import forget_encoders, release_memory
from cuvee.sources.tables import load_table, write_table
from cuvee.workspace import fresh_path

#: Most labelled rows of each class from which voters are drawn.
SAMPLED_ROWS = 8000
STEMS = range(3, 7)
#: Least log-likelihood ratio between a word's documents and the classes; chance reaches it once in millions of words.
LEAST_EVIDENCE = 25.0
ROUNDS = 4
#: Voters count as repeating each other from this correlation on toxic texts; below it, sharing a language explains it.
DEPENDENT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Voters, each with the terms it fires on (``=word`` or ``beginning``), their weights, and the intercept."""

    voters: tuple[tuple[str, ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, fired: Column) -> Column:
        """The probability of being toxic, from the numbers of the voters that fired."""
        if not self.voters:
            return F.lit(0.0)
        weights = F.array(*map(F.lit, self.weights))
        odds = F.aggregate(fired, F.lit(self.intercept), lambda total, vote: total + F.get(weights, vote))
        return 1 / (1 + F.exp(-odds))


def held_out(doc_id: Column) -> Column:
    """The fixed fifth of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _terms(word: str) -> list[str]:
    """The voters a word can fire: itself, and each of its beginnings."""
    word = word.strip("\"'`.,;:!?()[]{}<>*#&%$@~_-+=/\\|")
    return [f"={word}", *(word[:n] for n in STEMS if len(word) >= n)] if word else []


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words of some texts, the number of each word in order, and the texts' edges."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    coded = words.flatten().dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()


def known_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` (0 or 1) of the labelled documents that may be learnt from."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    return usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """``text``, ``toxic`` and a ``mark`` of at most ``most_rows`` labelled rows per class, none of them held out."""
    known = known_labels(labels)
    drawn = [known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) for value in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic", F.xxhash64("doc_id", "text").alias("mark"))


def _draw_voters(sample: DataFrame) -> tuple[tuple[str, ...], ...]:
    """All words and beginnings that tell toxic sample rows from clean ones, as voters.

    Terms that fire on the same rows, as a word and its beginnings often do, are one voter.  A
    term needs some twenty rows to count, so the sample's size bounds their number.
    """

    def run(batches):
        forget_encoders()
        for batch in batches:
            toxic, marks, seen = batch.column(1).to_numpy(), batch.column(2).to_pylist(), {}
            words, which, edges = _words(batch.column(0))
            terms = [_terms(word) for word in words]
            for row, (start, end) in enumerate(zip(edges, edges[1:])):
                for term in {t for w in np.unique(which[start:end]) for t in terms[w]}:
                    counts = seen.setdefault(term, [0, 0, 0])
                    counts[toxic[row]] += 1
                    counts[2] ^= marks[row]
            counts = np.array(list(seen.values()), np.int64).reshape(-1, 3)
            yield pa.record_batch([pa.array(list(seen), pa.string()), *map(pa.array, counts.T.copy())], names=["term", "clean", "toxic", "rows"])

    rows = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(rows) < 2:
        return ()
    counted = sample.mapInArrow(run, "term string, clean long, toxic long, rows long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_xor("rows").alias("rows")
    )
    in_toxic, in_clean = (F.col("toxic") + 0.5) / (rows[1] + 1), (F.col("clean") + 0.5) / (rows[0] + 1)
    seen, share = F.col("toxic") + F.col("clean"), rows[1] / (rows[0] + rows[1])
    part = lambda count, expected: F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)
    evidence = 2 * (part(F.col("toxic"), seen * share) + part(F.col("clean"), seen * (1 - share)))
    telling = counted.where((in_toxic > 4 * in_clean) & (evidence >= LEAST_EVIDENCE))
    voters = telling.groupBy("clean", "toxic", "rows").agg(F.array_sort(F.collect_list("term")).alias("terms"))
    return tuple(sorted(tuple(row.terms) for row in voters.select("terms").collect()))


def votes(text: Column, voters: tuple[tuple[str, ...], ...]) -> Column:
    """The sorted numbers of the voters that fire on a whole text; null counts as empty."""
    number = {term: i for i, terms in enumerate(voters) for term in terms}

    def fired(texts: pa.Array) -> Iterator[list[int]]:
        words, which, edges = _words(texts)
        fires = [[number[t] for t in _terms(word) if t in number] for word in words]
        at = np.flatnonzero(np.fromiter(map(bool, fires), bool, len(fires))[which])
        rows = [set() for _ in range(len(texts))]
        for row, word in zip((np.searchsorted(edges, at, "right") - 1).tolist(), which[at].tolist()):
            rows[row].update(fires[word])
        return map(sorted, rows)

    @F.arrow_udf("array<int>")
    def vote(texts: pa.Array) -> pa.Array:
        forget_encoders()
        parts = (texts.slice(start, 512) for start in range(0, len(texts), 512))
        found = pa.array([row for part in parts for row in fired(part)], pa.list_(pa.int32()))
        release_memory()
        return found

    return vote(text)


@dataclass
class LabelModel:
    """How often voters fire on toxic and on clean texts, and how much each repeats others."""

    share: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    repeats: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each row of a 0/1 matrix of votes."""
        yes = np.log(self.on_toxic / self.on_clean) / self.repeats
        no = np.log((1 - self.on_toxic) / (1 - self.on_clean)) / self.repeats
        odds = np.log(self.share / (1 - self.share)) + no.sum() + fired @ (yes - no)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    fired = np.zeros((len(lists), width))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    fired[np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()] = 1
    return fired


def _toxic_share(batch: pa.RecordBatch, fired: np.ndarray, model: LabelModel | None) -> np.ndarray:
    """How toxic each vote pattern is: its label if it has one, else what the model says."""
    known = batch.column("known").to_numpy(zero_copy_only=False).astype(np.float64)
    return known if model is None else np.where(np.isnan(known), model.posterior(fired), known)


def _estimate(patterns: DataFrame, width: int, model: LabelModel | None = None) -> LabelModel:
    """One round of expectation and maximisation over vote patterns; the first needs labels on all."""

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
                fired, count = _matrix(part.column("votes"), width), part.column("documents").to_numpy()
                toxic = _toxic_share(part, fired, model) * count
                fired = np.column_stack([fired, np.ones(len(fired))])
                sums = [(fired * weight[:, None]).T @ fired for weight in (toxic, count - toxic)]
                i, j = np.nonzero(sums[0] + sums[1])
                yield pa.record_batch([pa.array(i), pa.array(j), pa.array(sums[0][i, j]), pa.array(sums[1][i, j])], names=["i", "j", "toxic", "clean"])

    together = patterns.mapInArrow(run, "i long, j long, toxic double, clean double").groupBy("i", "j").agg(F.sum("toxic"), F.sum("clean")).toArrow()
    i, j, *sums = (together.column(c).to_numpy() for c in range(4))
    toxic, clean = np.zeros((2, width + 1, width + 1))
    toxic[i, j], clean[i, j] = sums
    on_toxic, on_clean = ((s.diagonal()[:-1] + 0.5) / (s[-1, -1] + 1) for s in (toxic, clean))
    excess = toxic[:-1, :-1] / max(toxic[-1, -1], 1) - np.outer(on_toxic, on_toxic)
    spread = np.sqrt(on_toxic * (1 - on_toxic))
    alike = excess / np.outer(spread, spread)
    alike[alike < DEPENDENT] = 0
    np.fill_diagonal(alike, 1)
    return LabelModel(float(np.clip(toxic[-1, -1] / (toxic[-1, -1] + clean[-1, -1]), 1e-6, 1 - 1e-6)), on_toxic, on_clean, alike.sum(axis=1))


def fit_votes(voted: DataFrame, voters: tuple[tuple[str, ...], ...]) -> ToxicityModel:
    """Fit the label model and the classifier to ``votes``, of which some have a ``known`` label."""
    spark, width = voted.sparkSession, len(voters)
    patterns = write_table(voted.groupBy("votes", "known").agg(F.count("*").alias("documents")), fresh_path(spark, "vote-patterns"))
    model = _estimate(patterns.where("known IS NOT NULL"), width)
    for _ in range(ROUNDS):
        model = _estimate(patterns, width, model)

    def run(batches):
        for batch in batches:
            toxic = model.posterior(_matrix(batch.column("votes"), width))
            for label, share in ((1.0, toxic), (0.0, 1 - toxic)):
                weight = pa.array(share * batch.column("documents").to_numpy())
                yield pa.record_batch([batch.column("votes"), pa.array(np.full(batch.num_rows, label)), weight], names=["votes", "label", "weight"])

    judged = patterns.mapInArrow(run, "votes array<int>, label double, weight double").where("weight > 0")
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(width)], inputCol="votes", outputCol="features")
    rows = vectors.transform(judged.withColumn("votes", F.col("votes").cast("array<string>")))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, family="binomial", standardization=False).fit(rows)
    return ToxicityModel(voters, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sampled_rows: int = SAMPLED_ROWS) -> tuple[ToxicityModel, DataFrame]:
    """Fit the classifier; return it with ``doc_id``, ``held_out`` and ``votes`` of every row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with other values are ignored, and a
    document labelled both ways counts as toxic.  Voters are drawn from at most
    ``sampled_rows`` labelled rows of each class.  Held-out rows are not learnt from.  Without
    labels of both classes, or without a word that tells them apart, every score is 0.
    """
    spark = docs.sparkSession
    sample = write_table(labelled_sample(docs, labels, sampled_rows), fresh_path(spark, "labelled-sample"))
    voters = _draw_voters(sample)
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        votes(F.col("text"), voters).alias("votes"),
    )
    voted = write_table(rows, fresh_path(spark, "votes"))
    if not voters:
        return ToxicityModel((), (), 0.0), voted
    learnt = voted.where("NOT held_out").join(known_labels(labels), "doc_id", "left").withColumnRenamed("toxic", "known")
    return fit_votes(learnt, voters), voted


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Null and empty texts get the score of a text on which no voter fires.  Other columns than
    ``doc_id`` and ``text`` are ignored.  See :func:`fit_toxicity` for the labels.
    """
    model, voted = fit_toxicity(docs, labels)
    scored = voted.select("doc_id", "held_out", model.score(F.col("votes")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, unchanged."""
    model, _ = fit_toxicity(docs, labels)
    return docs.where(model.score(votes(F.col("text"), model.voters)) < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the stored labels."""
    return toxicity_scores(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
