"""Finding personal data in texts: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  They seed a
search for identifiers of other forms: what stands before a seed, such as a word and a colon, is
a lexical pattern.  Patterns and the identifiers they precede make a graph.  A pattern is
trusted by the share of trusted identifiers after it, an identifier by the patterns before it,
and a few rounds of this carry trust from the seeds to identifiers no fixed pattern knows.

Identifiers mostly hold a digit.  A word without one is an identifier where the pattern before
it stays trusted when all such words after it count too, as ordinary ones: 'contact: ' leads to
account names, 'the ' does not, whatever addresses follow it.

All of it runs as Spark column functions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.sources.tables import load_table, write_table
from cuvee.workspace import fresh_path

#: What each kind looks like.  Runs are entered at their start only, or where the last match
#: ended, and never given back, so that long texts are read once.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters of which a text must hold one to have a kind at all.
MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: An e-mail address, a phone or card number, or a run of characters that has a digit and no address.
MENTION = (
    FORMS["email"] + r"|\+[0-9][\x20().0-9-]+[0-9]|(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+"
    r"|(?<![A-Za-z0-9._%+@/-])(?=[A-Za-z._%+@/-]*+[0-9])"
    r"(?![A-Za-z0-9._%+/-]*+(?<!/)@[A-Za-z0-9-]++\.[A-Za-z0-9-])[A-Za-z0-9._%+@/-]++"
)
LEAD = r"(\p{L}[\p{L}_]*[^\p{L}]{0,4})$"
#: Where a word starts that may be an identifier without digits.  Looking behind goes by UTF-16
#: units, of which a letter has up to two.
WORD_START = r"(?<!\p{L}{1,2})(?<![0-9._%+@/-])(?=\p{L})"
#: Such a word, and the pattern that ends right before it.
PLAIN_WORD = r"^(\p{L}[\p{L}._%+/-]*+)(?![0-9@])"
PLAIN_LEAD = r"(?<![\p{L}_])_*+(\p{L}[\p{L}_]*+[^\p{L}]{1,4}+)\z"
#: How many words make a section of a text.
SECTION = 128
#: How many hash values stand for all patterns, so that a broadcast of them never outgrows this.
SLOTS = 1 << 18
#: One text in so many is read first, to rule out patterns that ordinary words follow.
FIRST_READ = 64
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
LEAST_LENGTH = 6
LEAST_SUPPORT = 5
TRUST = 0.8
ROUNDS = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of a card number pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def weighed(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        twice = 2 * digit
        return F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    places = F.sequence(F.lit(1), F.char_length(digits))
    return F.aggregate(places, F.lit(0), lambda total, place: total + weighed(place)) % 10 == 0


def is_kind(kind: str, value: Column) -> Column:
    """Whether a text of a kind's form is one: number ranges, digit counts and check digits."""
    size = F.char_length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.lpad(F.ltrim(part, F.lit("0")), 4, "0") <= "0255")
    if kind == "card":
        return F.when(size.between(16, 19), _luhn(value)).otherwise(False)
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, form: str) -> Column:
    """All matches of a regular expression as an array of start, end, value and the text before.

    Positions count code points from 0, ends are exclusive.  ``before`` reaches back to the
    previous match.
    """
    pairs = F.arrays_zip(F.split(text, form, -1).alias("before"), F.regexp_extract_all(text, F.lit(form), 0).alias("value"))
    empty = F.array().cast(SPANS)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["before"])
        end = start + F.char_length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.array_append(done["found"], span).alias("found"))

    real = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    return F.aggregate(real, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda done: done["found"])


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def formal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, for each kind, its ``kind:start:end`` strings in order of appearance."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.select("doc_id", *(_formal(kind).alias(kind) for kind in FORMS))


def _formal(kind: str) -> Column:
    """The named spans of one kind in the column ``text``."""
    marked = F.contains("text", F.lit(MARKS[kind]))
    found = F.when(marked, matches(F.col("text"), FORMS[kind])).otherwise(F.array().cast(SPANS))
    return _named(kind, F.filter(found, lambda span: is_kind(kind, span["value"])))


def _word(value: Column) -> Column:
    """An identifier without the punctuation that ends a sentence or joins it to the next word."""
    return F.regexp_replace(value, r"[.%+/-]+$", "")


def _pattern(lead: Column) -> Column:
    return F.lower(F.right(lead, F.lit(64)))


def mentions(docs: DataFrame) -> DataFrame:
    """Everything that looks like an identifier, with the pattern before it and whether it is a seed.

    The pattern is empty where no word comes right before, as at the start of a text or in a list.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.explode(matches(F.coalesce("text", F.lit("")), MENTION)).alias("m"))
    value = _word(F.col("m.value"))
    rows = found.select(
        "doc_id", F.col("m.start").alias("start"), (F.col("m.start") + F.char_length(value)).alias("end"), value.alias("value"),
        F.lower(F.regexp_extract(F.right("m.before", F.lit(64)), LEAD, 1)).alias("pattern"),
    )
    seed = F.lit(False)
    for kind, form in FORMS.items():
        seed = seed | F.when(F.regexp_like("value", F.lit(f"^(?:{form})$")), is_kind(kind, F.col("value"))).otherwise(False)
    return rows.withColumn("seed", seed).where(F.col("seed") | (F.char_length("value") >= LEAST_LENGTH))


def scored_graph(seen: DataFrame) -> DataFrame:
    """Each ``pattern`` with each ``value`` it precedes, whether that is a ``seed``, and its ``score``."""
    spark = seen.sparkSession
    edges = write_table(seen.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed")), fresh_path(spark, "identifier-graph"))
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count("*").alias("support"))
        good = patterns.where((F.col("support") >= LEAST_SUPPORT) & (F.col("trust") >= TRUST)).select("pattern", "trust")
        values = edges.join(good, "pattern").groupBy("value").agg((1 - F.exp(F.sum(F.log(1.000001 - F.col("trust"))))).alias("by_context"))
        values = write_table(values, fresh_path(spark, "identifier-trust"))
        scored = edges.join(values, "value", "left").withColumn(
            "score", F.when(F.col("seed"), F.lit(1.0)).otherwise(F.coalesce("by_context", F.lit(0.0)))
        )
    return scored


def _slot(pattern: Column) -> Column:
    return F.xxhash64(pattern).bitwiseAND(F.lit(SLOTS - 1))


def _sections(pieces: Column) -> Column:
    """The pieces of a text in short runs, each with where it starts and the first piece of the next."""

    def add(done: Column, first: Column) -> Column:
        size = F.char_length(F.array_join(F.slice(pieces, first, SECTION), ""))
        section = F.struct(done["at"].alias("at"), F.slice(pieces, first, SECTION + 1).alias("pieces"))
        return F.struct((done["at"] + size).alias("at"), F.array_append(done["found"], section).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,pieces:array<string>>>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(SECTION)), start, add, lambda done: done["found"])


def _led_words(texts: DataFrame, leads: DataFrame) -> DataFrame:
    """The words without digits after the patterns of ``leads``: ``doc_id``, ``pattern``, ``value`` and ``start``.

    Words after a few other patterns, whose hash values are the same, are among them.
    """
    pieces = texts.select("doc_id", F.split("text", WORD_START, -1).alias("pieces"))
    sections = pieces.select("doc_id", F.explode(_sections(F.col("pieces"))).alias("s"))
    words = sections.select("doc_id", "s", F.posexplode("s.pieces").alias("place", "before"))
    words = words.withColumn("rest", F.get("s.pieces", F.col("place") + 1)).where(F.char_length("rest") >= LEAST_LENGTH)
    words = words.withColumn("pattern", _pattern(F.regexp_extract("before", PLAIN_LEAD, 1)))
    slots = leads.select(_slot(F.col("pattern")).alias("slot")).distinct()
    led = words.join(F.broadcast(slots), _slot(words["pattern"]) == slots["slot"], "left_semi")
    start = F.col("s.at") + F.char_length(F.array_join(F.slice("s.pieces", F.lit(1), F.col("place") + 1), ""))
    return led.select("doc_id", "pattern", _word(F.regexp_extract("rest", PLAIN_WORD, 1)).alias("value"), start.alias("start"))


def _still_trusted(leads: DataFrame, words: DataFrame) -> DataFrame:
    """The patterns of ``leads`` that stay trusted when the words without digits after them count too."""
    words = words.where(F.char_length("value") >= LEAST_LENGTH).select("pattern", "value").distinct()
    counted = leads.join(words.groupBy("pattern").agg(F.count("*").alias("plain")), "pattern", "left")
    return counted.where(F.col("trusted") / (F.col("support") + F.coalesce("plain", F.lit(0))) >= TRUST).drop("plain")


def plain_identifiers(docs: DataFrame, graph: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of the identifiers without digits.

    More words only lower the trust in a pattern, so what a part of the texts rules out is out for
    good.  The patterns left are judged by all texts; few words follow them, and only those are sent
    between tasks.
    """
    spark = docs.sparkSession
    leads = graph.groupBy("pattern").agg(F.sum("score").alias("trusted"), F.count("*").alias("support"))
    leads = leads.where((F.col("support") >= LEAST_SUPPORT) & (F.col("trusted") / F.col("support") >= TRUST))
    leads = write_table(leads, fresh_path(spark, "identifier-leads"))
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    part = texts.where(F.xxhash64("doc_id") % FIRST_READ == 0)
    leads = write_table(_still_trusted(leads, _led_words(part, leads)), fresh_path(spark, "identifier-leads"))
    words = write_table(_led_words(texts, leads), fresh_path(spark, "led-words"))
    kept = write_table(_still_trusted(leads, words).select("pattern"), fresh_path(spark, "identifier-leads"))
    spans = words.where(F.char_length("value") >= LEAST_LENGTH).join(kept, "pattern")
    return spans.select("doc_id", "start", (F.col("start") + F.char_length("value")).alias("end"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``kind:start:end`` spans of every row's text, as arrays.

    There is one array for each of ``email``, ``ip``, ``card`` and ``phone``, and ``context`` for
    identifiers found by what precedes them.  Positions count code points, ends are exclusive.
    Null texts have no spans.  Rows without a ``doc_id`` get no ``context`` spans; repeated rows
    get the same ones.  Other columns are ignored.
    """
    spark = docs.sparkSession
    seen = write_table(mentions(docs), fresh_path(spark, "mentions"))
    graph = scored_graph(seen)
    trusted = graph.where(~F.col("seed") & (F.col("score") >= TRUST)).select("value").distinct()
    spans = seen.where(~F.col("seed")).join(trusted, "value").select("doc_id", "start", "end")
    spans = spans.unionByName(plain_identifiers(docs, graph))
    found = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("context"))
    return formal_spans(docs).join(found, "doc_id", "left").withColumn(
        "context", F.coalesce(_named("context", F.col("context")), F.array().cast("array<string>"))
    )


def document_privacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the stored documents: counts, a checksum of the formal spans, and all spans."""
    found = personal_data(load_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(F.concat_ws(",", *FORMS).cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", *FORMS, "context").alias("spans"),
    )
