"""Allowing and blocking pages by rules on their URL's host and path.

A rule such as ``example.net/en/`` covers the host and all its subdomains, for paths that
start with the rule's; the longest rule that covers a URL decides.  Which rules cover which
URL is answered by Bloom-filter cascades built over all rule candidates in the pages, so
the pages are never joined or shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.bloom import build_cascade
from cuvee.sources.tables import load_table

#: Rules of the standing URL policy.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
FILTER_BYTES = 64 << 20


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", most_bytes: int = FILTER_BYTES) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``rule`` (host, then a path that starts with ``/``) and ``verdict``
    (``allow`` or ``block``); a rule listed with both counts as ``block``.  A URL that no rule
    covers has a null rule and the ``default`` verdict, as is a null or malformed one, whose
    host and path are empty.  Other columns of ``pages`` are ignored.
    """
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    shape = F.struct(
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.char_length("rule") - F.char_length(F.substring_index("rule", "/", 1))).alias("path"),
    )
    shapes = [row.s for row in rules.select(shape.alias("s")).distinct().collect()]
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    candidates = [
        F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.path)) for s in shapes
    ]
    if not candidates:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    asked = parsed.withColumn("keys", F.array_distinct(F.array(*candidates)))
    universe = asked.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("hash"))
    verdicts = {
        verdict: build_cascade(rules.where(F.col("verdict") == verdict).select(F.xxhash64("rule").alias("hash")), universe, most_bytes)
        for verdict in ("allow", "block")
    }
    if None in verdicts.values():
        return _judge_by_join(parsed, candidates, rules, default)
    hashes = F.transform("keys", lambda key: F.xxhash64(key))
    for verdict, cascade in verdicts.items():
        asked = asked.withColumn(verdict, cascade.contains(hashes))
    covering = F.concat(*map(_covering, verdicts))
    return _decided(asked.withColumn("best", F.array_max(covering)), default)


def _covering(verdict: str) -> Column:
    """The candidate rules of a page that are listed with this verdict."""
    listed = F.filter(F.arrays_zip("keys", verdict), lambda pair: pair[verdict])
    return F.transform(listed, lambda pair: _ranked(pair["keys"], F.lit(verdict)))


def _ranked(rule: Column, verdict: Column) -> Column:
    return F.struct(F.char_length(rule).alias("length"), rule.alias("rule"), verdict.alias("verdict"))


def _decided(best: DataFrame, default: str) -> DataFrame:
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), verdict)


def _judge_by_join(parsed: DataFrame, candidates: list[Column], rules: DataFrame, default: str) -> DataFrame:
    """The same result for rule lists whose filters are too large to send to every executor."""
    best = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    for candidate in candidates:
        found = parsed.withColumn("best", best).withColumn("key", candidate)
        parsed = found.join(rules.toDF("key", "found"), "key", "left").withColumn(
            "best", F.array_max(F.array("best", F.when(F.col("found").isNotNull(), _ranked(F.col("key"), F.col("found")))))
        ).select("page_id", "host", "path", "best")
        best = F.col("best")
    return _decided(parsed, default)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page by the standing URL policy."""
    return judge_urls(load_table(spark, tables_dir, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))
