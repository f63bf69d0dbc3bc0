"""Exact token counts of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.encoding import encoder_for, text_slices, tokenizer_definition
from cuvee.sources.tables import load_table


def encoded_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Number of token ids of every row's whole text, as ``n_tokens``; null texts have none."""
    definition = tokenizer_definition(docs.sparkSession, tokenizer)

    def run(batches):
        encoder = encoder_for(definition)
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                yield pa.record_batch([pa.array(encoder.encode(texts)[1])], names=["n_tokens"])

    return docs.select("text").mapInArrow(run, "n_tokens long")


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per encoded length that occurs, with what a context limit of that length keeps.

    ``documents`` and ``tokens`` count the documents of exactly ``n_tokens``.
    ``documents_within`` and ``share_within`` count those of at most that length, so the
    q-quantile is the first ``n_tokens`` whose share reaches q.  ``longer_documents`` would be
    cut by the limit, and ``tokens_truncated`` is what the corpus has left if each is cut to
    it.  For a limit between two rows, add ``longer_documents`` of the lower row for every
    token above it.  An empty table gives no rows.

    Documents are counted by length before anything is summed; the running sums go over one
    row per distinct length, which is at most the longest document's length.
    """
    counted = encoded_lengths(docs, tokenizer).groupBy("n_tokens").agg(F.count("*").alias("documents"))
    upward = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    downward = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    whole = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    longer = F.coalesce(F.sum("documents").over(downward), F.lit(0))
    return counted.select(
        "n_tokens", "documents", tokens.alias("tokens"),
        F.sum("documents").over(upward).alias("documents_within"),
        (F.sum("documents").over(upward) / F.sum("documents").over(whole)).alias("share_within"),
        longer.alias("longer_documents"),
        (F.sum(tokens).over(upward) + longer * F.col("n_tokens")).alias("tokens_truncated"),
    )


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length histogram of all documents."""
    return length_histogram(load_table(spark, tables_dir, "documents"))
