"""Corpus operators against brute-force versions on small made-up tables."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from cuvee.llm import bloom, components, decontamination, embeddings, encoding, lengths, mixing, packed, passages, privacy, simhash, toxicity, urls
from tests.llm.rows import documents, sentence, texts


def groups_of(nodes, links):
    """Smallest member of each node's component."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_url_policy_matches_longest_rule(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("b.example.net/en/x", "block")]
    given = ["http://Example.NET/en/a?q", "https://b.example.net/en/xy#t", "http://net", "http://net/?", "xnet/", None, "://a.net/", "http://a.net:80/", "h://b.example.net/en/x\n"]
    pages = spark.createDataFrame([(i, u, "allow") for i, u in enumerate(given)], "page_id long, url string, verdict string")
    table = spark.createDataFrame(rules, "rule string, verdict string")

    def judged(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(r), r, v) for r, v in rules for h, p in [r.split("/", 1)] if (f".{host}").endswith(f".{h}") and path.startswith("/" + p)]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    want = {(i, *judged(u)) for i, u in enumerate(given)}
    assert {tuple(r) for r in urls.judge_urls(pages, table).collect()} == want
    assert {tuple(r) for r in urls.judge_urls(pages, table, most_bytes=1).collect()} == want
    assert {r.verdict for r in urls.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    monkeypatch.setattr(bloom, "BITS_PER_KEY", 5)
    cascade = bloom.build_cascade(spark.range(0, 3000, 3).toDF("hash"), spark.range(9000).toDF("hash"), 1 << 20)
    keys = np.arange(9000)
    assert len(cascade.filters) > 2
    assert (bloom.listed(keys, cascade.filters) == ((keys % 3 == 0) & (keys < 3000))).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    parts, want = defaultdict(set), defaultdict(set)
    for row in found:
        parts[row.component].add(row.node)
    for node, low in groups_of({n for link in links for n in link}, links).items():
        want[low].add(node)
    assert sorted(map(sorted, parts.values())) == sorted(map(sorted, want.values()))
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    some = [t for t in texts() if len(t or "") < 9000]
    prints = [fingerprint(t, 4) for t in some]
    ids = range(len(some))
    want = groups_of(ids, [(i, j) for i in ids for j in ids if i < j and (prints[i] ^ prints[j]).bit_count() <= 4])
    found = simhash.near_duplicates(documents(spark, some)).collect()
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found} == {(i, prints[i], want[i]) for i in ids}
    kept = simhash.without_near_duplicates(documents(spark, some))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()


def test_texts_that_share_an_id_are_reduced_each_in_its_own_group(spark):
    a, b, c, d = (sentence(i, 60) for i in range(4))
    rows = [(3, a), (5, a), (5, b), (6, c), (6, d), (6, d), (8, c), (9, d), (None, a)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, fingerprint string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(3, a), (5, b), (6, c), (6, d), (None, a)])


def test_close_fingerprints_meet_even_in_large_shards(spark):
    draw = np.random.default_rng(5)
    centre = int(draw.integers(1 << 60))
    values = {centre} | {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in draw.integers(0, 62, (300, 2))} | set(map(int, draw.integers(0, 1 << 62, 200)))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = groups_of(values, [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4])
    links = [(r.a, r.b) for r in simhash.fingerprint_links(table, 4, block_rows=16).collect()]
    assert groups_of(values, links) == want


def test_packing_is_an_exact_round_trip():
    draw = np.random.default_rng(1)
    for count in (0, 1, 255, 256, 257, 3000):
        for most in (1, 2, 49_408, 2**32 - 1):
            ids = draw.integers(0, most, count, dtype=np.uint64).astype(np.uint32)
            ids[: count // 100] = 2**32 - 1
            assert (packed.unpack(packed.pack(ids)) == ids).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_table_holds_the_whole_encoding(spark, name, scratch):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    some = [*texts(), "Don't! <|endoftext|> a<|ENDOFTEXT|>.", "É. é́a", "1.2,3"]
    for i, text in enumerate(some):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    packed.write_tokens(documents(spark, some), f"{scratch}/tokens", path)
    assert sorted(map(tuple, packed.read_documents(spark, f"{scratch}/tokens").collect())) == want
    counted = {r.n_tokens: r for r in lengths.length_histogram(documents(spark, some), path).collect()}
    sizes = [n - 1 for _, _, n, _ in want]
    assert {n: r.documents for n, r in counted.items()} == Counter(sizes)
    assert all(r.tokens_truncated == sum(min(s, n) for s in sizes) for n, r in counted.items())


def test_empty_token_table(spark):
    assert packed.tokenized(documents(spark, [])).isEmpty()
    assert lengths.length_histogram(documents(spark, [])).isEmpty()


def test_benchmark_items_are_found_despite_case_and_punctuation(spark):
    item, short = sentence(99, 40), "one"
    benchmark = spark.createDataFrame([(1, item.upper()), (2, short), (3, None), (4, ""), (5, sentence(1234, 30))], "item_id long, text string")
    changed = item.split()
    changed[1] = "other"
    far = item.split()
    far[10] = far[20] = far[30] = "other"
    docs = documents(spark, [*texts(), f"a b {' '.join(changed)} c", f"a {' '.join(far)} b"])
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    count = len(texts())
    holders = {i for i, t in enumerate(texts()) if t and item in t}
    assert found == {(i, 1) for i in holders | {count}} | {(texts().index("one"), 2)}
    left = decontamination.without_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(count + 2)) - {i for i, _ in found}


def test_items_are_found_in_documents_shorter_than_they_are(spark):
    long, short = sentence(99, 50).split(), sentence(98, 9).split()
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    docs = documents(spark, [" ".join(words) for words in (long[:-1], ["-", *long[3:]], long[:40], short[1:], short[:7])])
    found = {tuple(r) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 1, 45 / 46, 0, 49), (1, 1, 43 / 46, 1, 47), (3, 2, 4 / 5, 0, 8)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {2, 4}


def best_windows(text, items):
    """Highest similarity of every item to a window of its length, or to the whole of a shorter text."""
    words, found = text.split(), {}
    for number, item in enumerate(items):
        own = item.split()
        size = min(5, len(own))
        shingles, wanted = ([tuple(w[i : i + size]) for i in range(len(w) - size + 1)] for w in (words, own))
        for first in range(max(1, len(shingles) - len(wanted) + 1) if shingles else 0):
            window = Counter(shingles[first : first + len(wanted)])
            similarity = (window & Counter(wanted)).total() / (window | Counter(wanted)).total()
            if similarity >= 0.8 and similarity > found.get(number, (0, 0))[0]:
                found[number] = similarity, first
    return found


def test_benchmark_search_matches_every_window(monkeypatch):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 50)
    draw = np.random.default_rng(5)
    items = [sentence(100 + i, n) for i, n in enumerate([3, 5, 6, 9, 20, 20, 20, 41, 41, 80, 80, 150])]
    items += ["la la la la la la la la lu", " ".join([sentence(300, 7)] * 4), items[4].replace(items[4].split()[0], "again", 1)]
    docs = []
    for number in range(80):
        words = sentence(1000 + number, int(draw.integers(0, 90))).split()
        for _ in range(int(draw.integers(1, 4))):
            passage = items[draw.integers(len(items))].split()
            for _ in range(int(draw.integers(0, 3))):
                passage[draw.integers(len(passage))] = "changed"
            at = int(draw.integers(0, len(words) + 1))
            words[at:at] = passage[int(draw.integers(0, 2)) :] * int(draw.integers(1, 3))
        docs.append(" ".join(words))
    found = [{} for _ in docs]
    for row, item, similarity, first, _ in decontamination.BenchmarkIndex(items).search(pa.array(docs)):
        found[row][item] = similarity, first
    expected = [best_windows(doc, items) for doc in docs]
    assert sum(map(len, expected)) > 50 and found == expected


def test_a_long_text_is_searched_for_many_items_of_one_length():
    items = [" ".join(np.random.default_rng(i).permutation([f"w{i}x{j}" for j in range(200)])) for i in range(200)]
    text = " ".join(items * 5)
    found = list(decontamination.BenchmarkIndex(items).search(pa.array([text])))
    assert [(item, similarity, first) for _, item, similarity, first, _ in sorted(found, key=lambda f: f[1])] == [(i, 1.0, 200 * i) for i in range(200)]


def test_toxicity_is_learnt_from_labels_and_held_out(spark):
    # Made-up labelled texts: toxic ones hold an invented insult.
    insults = ("grobnik", "grobnak", "zulpert")
    rows = [sentence(i, 40) + (f" {insults[i % 3]}! {insults[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(600)] + [None, ""]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    right = [found[i].predicted == int(i % 4 == 0) for i in range(600) if found[i].held_out or i >= 400]
    assert np.mean(right) > 0.97 and found[600].predicted == found[601].predicted == 0
    none = toxicity.toxicity_scores(docs, labels.limit(0)).collect()
    assert {r.score for r in none} == {0.0}


KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_kind(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers.
    some = [
        "a@b.com_x@y.com c@d e@f.g.", "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.0001", "4111 1111 1111 1111 4111-1111-1111-1112x", "9" * 20_000,
        "+1 (555) 123-4567 ++12 3 +1.2.3.4.5.6.7.8-", "\U0001F600 a@b.co é +4912345678 )", None, "", "a" * 50_000 + "@", "x@y.z" * 300,
    ]
    for row in privacy.personal_data(documents(spark, some)).collect():
        for kind, form in KINDS.items():
            want = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(form, some[row.doc_id] or "") if is_kind(kind, m[0])]
            assert row[kind] == want


def test_context_leads_to_identifiers_of_unknown_form(spark):
    # Made-up contact lines: addresses seed the pattern, which then finds account names.
    some = [f"{sentence(i, 5)} contact: user{i}@mail.example" for i in range(30)] + [f"{sentence(77, 5)} contact: member/4711x", "room: member/4712x"]
    found = {r.doc_id: r.context for r in privacy.personal_data(documents(spark, some)).collect()}
    start = some[30].index("member")
    assert found[30] == [f"context:{start}:{len(some[30])}"] and not found[31]


def test_context_is_learnt_from_and_leads_to_words_without_digits(spark):
    # Made-up contact lines and account names.
    names = [a + b for a in ("jane", "omar", "lena", "igor", "mary", "tomas") for b in (".doe", ".roe", "_poe", "-low", "kay")]
    some = [f"{sentence(i, 5)} contact: {name}@mail.example and the {name}@post.example" for i, name in enumerate(names)]
    some += [f"{sentence(77, 5)} contact: member/4711x", "é contact: janedoe. Contact: omar-roe", "room: janedoe", "a/jane1@mail.example"]
    some += [f"the {word}" for word in set(sentence(5, 200).split())]
    found = {r.doc_id: r.context for r in privacy.personal_data(documents(spark, some)).collect()}
    spans = {i: [some[i][int(a) : int(b)] for _, a, b in (s.split(":") for s in context)] for i, context in found.items() if context}
    assert spans == {30: ["member/4711x"], 31: ["janedoe", "omar-roe"]}


def test_trusted_identifiers_are_found_in_lists_and_at_the_start(spark):
    # Made-up contact lines and account names.
    some = [f"contact: user{i}@mail.example" for i in range(30)] + ["contact: user4711a", "contact: user4712b"]
    some += ["user4711a", "accounts: user4711a, user4712b, user4713c"]
    found = {r.doc_id: r.context for r in privacy.personal_data(documents(spark, some)).collect()}
    assert found[32] == ["context:0:9"] and found[33] == ["context:10:19", "context:21:30"]


#: A word and up to four other characters, right before a word without digits.
LED = re.compile(
    r"(?<![^\W\d])_*+([^\W\d_][^\W\d]*+[\W\d_]{1,4}+)(?<![0-9._%+@/-])"
    r"(?=([^\W\d_](?:[^\W\d]|[.%+/-])*+)(?![0-9@]))"
)


def test_words_without_digits_match_a_plain_search(spark):
    # Made-up texts of odd characters, with letters and signs of two UTF-16 units, and one of many sections.
    draw = random.Random(3)
    bits = ["a", "B", "\u00e9", "janedoe", "omar.roe", "cd", "_", " ", " ", " ", ".", "-", "/", "@", "%", "1", "\n", ": ", ", ", "\U0001F600", "\U00020000"]
    some = ["".join(draw.choice(bits) for _ in range(draw.randrange(50))) for _ in range(3000)]
    some += ["", " ", "janedoe", "a janedoe " * 1000, "".join(draw.choice(bits) for _ in range(20_000))]
    want, leads = set(), {"a ", "b: ", "cd, ", "janedoe ", "\U00020000 "}
    for i, text in enumerate(some):
        for m in LED.finditer(text):
            value = re.sub(r"[.%+/-]+$", "", m[2])
            if m[1].lower() in leads and len(value) >= 6:
                want.add((i, m[1].lower(), value, m.end()))
    texts = spark.createDataFrame([*enumerate(some)], "doc_id long, text string")
    found = privacy._led_words(texts, spark.createDataFrame([(lead,) for lead in leads], "pattern string"))
    got = [tuple(r) for r in found.select("doc_id", "pattern", "value", "start").collect() if len(r.value) >= 6]
    assert len(got) == len(want) > 1000 and set(got) == want


def test_words_without_digits_are_found_without_moving_texts(spark):
    # Made-up contact lines and account names; an id with two texts, and rows without an id or text.
    rows = [(i, f"contact: user{i}@mail.example") for i in range(30)]
    rows += [(30, "contact: janedoe"), (30, "write to contact: omar-roe"), (31, "contact: lenapoe"), (31, "contact: lenapoe"), (None, "contact: igorlow"), (32, None), (33, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = privacy.plain_identifiers(docs, privacy.scored_graph(privacy.mentions(docs)))
    assert "text#" not in found._jdf.queryExecution().executedPlan().toString()
    both = ["context:9:16", "context:18:26"]
    context = [(r.doc_id, r.context) for r in privacy.personal_data(docs).collect() if r.context]
    assert sorted(context) == [(30, both), (30, both), (31, both[:1]), (31, both[:1])]


def cut(values):
    seen, out = set(), {}
    for i, text in enumerate(values):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = kept, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone)))
    return out


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_repeated_passages_match_every_window(spark, batch_rows):
    some = [t for t in texts() if len(t or "") < 9000] + ["y" * 99, "y" * 99, "z" * 100, "z" * 100, sentence(3, 63) + sentence(4, 64)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = passages.without_repeats(documents(spark, some)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.doc_id: tuple(r)[1:] for r in found} == cut(some)


def test_a_passage_in_many_surroundings_and_long_texts_in_pieces(spark, monkeypatch):
    # Made-up documents that share one passage, each between words of its own, and two long ones.
    passage = sentence(99, 40)
    some = [f"{sentence(i, 9)} {passage[i % 9 :]} {sentence(i + 500, 9)}" for i in range(300)]
    long = sentence(7, 2000)
    some += [long, "odd " + long[:5000], "y" * 4000]
    expected = cut(some)
    found = passages.without_repeats(documents(spark, some)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    column = pa.array([(text or "").encode() for text in some])
    monkeypatch.setattr(passages, "SLICE_BYTES", 1000)
    pieces = [piece for rows, places, texts in passages._slices(column) for piece in zip(rows, places, texts)]
    assert max(len(text) for _, _, text in pieces) < 1100
    windows = [(row, place + i) for row, place, text in pieces for i in range(len(text) - 99)]
    assert sorted(windows) == [(row, i) for row, text in enumerate(some) for i in range(len(text) - 99)]


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 20)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    vectors = [*np.repeat(centres, 5, axis=0) + 0.25 * draw.standard_normal((200, 16)), *centres[:3], *centres[:3], 2 * centres[0]]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    unit = np.array([r[1] for r in rows[: len(vectors)]], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    links = [(i, j) for i, j in zip(*np.nonzero(close)) if i != j]
    count, want = Counter(int(i) for i, _ in links), groups_of([r[0] for r in rows], links)
    found = embeddings.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {tuple(r) for r in found} == {(i, count[i], int(want[i]), want[i] == i) for i, _ in rows}


def test_mixture_meets_targets_and_reruns_agree(spark):
    docs = documents(spark, [sentence(i, 5 + i % 40) for i in range(900)] + [None, ""])
    found = mixing.mixture(docs).collect()
    assert set(found) == set(mixing.mixture(docs.repartition(7)).collect())
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in found:
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
        assert 0 <= row.taken <= 3 * row.size
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 45 and target[s] <= 3 * sizes[s] for s in sizes)
    rows = Counter(r.doc_id for r in mixing.mixed(docs).collect())
    assert all(r.taken == r.size * rows[r.doc_id] for r in found)
    assert mixing.mixture(documents(spark, [])).isEmpty()


def test_capped_source_leaves_its_share_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), (None, 10)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 111 words by weights 1, 2, 3: b stops at 3 and null at 30, so a gets the other 78.
    assert found == {"a": 78.0, "b": 3.0, None: 30.0}


def test_words_are_encoded_alike_alone_and_in_texts():
    import os

    import pyarrow as pa

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, sizes = encoding.TextEncoder(tokenizer).encode(pa.array(texts(), pa.string()))
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts()]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_known_words_take_little_memory():
    import os
    import tracemalloc

    import pyarrow as pa

    encoder = encoding.TextEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], encoding.TOKENIZER_FILE)))
    words, arrow = pa.array([f"w{i}x" for i in range(50_000)]), pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(words)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 80 * len(words)


def test_checksum_of_kept_bytes(spark):
    row = passages.without_repeats(documents(spark, ["abc"])).collect()[0]
    assert hashlib.sha256(row.kept).hexdigest() == hashlib.sha256(b"abc").hexdigest()


def test_a_large_toxic_vocabulary_is_learnt_whole(spark):
    # Made-up labelled texts: each toxic one holds one of a hundred invented insults.
    insults = [f"{a}{b}{c}ax" for a in "bdfgk" for b in "aeiou" for c in ("zz", "vr", "pl", "xt")]
    rows = [(i, f"{sentence(i, 20)} {insults[i // 2 % 100]} {sentence(i + 9000, 8)}" if i % 2 else sentence(i, 28)) for i in range(8000)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    found = [r for r in toxicity.toxicity_scores(docs, labels).collect() if r.held_out]
    assert np.mean([r.predicted for r in found if r.doc_id % 2]) >= 0.95
    assert np.mean([r.predicted for r in found if not r.doc_id % 2]) <= 0.01


def test_every_letter_before_punctuation_is_encoded_like_the_tokenizer_does(spark):
    import os
    import unicodedata

    import pyarrow as pa

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], encoding.TOKENIZER_FILE))
    letters = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c))[0] in "LM"]
    for end in encoding.ENDINGS:
        words = [f"ab{letter}{end}" for letter in letters]
        want = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids, sizes = encoding.TextEncoder(tokenizer).encode(pa.array(words))
        assert sizes.tolist() == list(map(len, want)) and ids.tolist() == [i for one in want for i in one]
