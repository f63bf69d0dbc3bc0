"""Phrase mining against counting every phrase of small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cuvee.llm import phrases


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        candidates, found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return out


def made_up_rows():
    draw = random.Random(4)
    fixed = ["new york city hall", "as a matter of fact", "tel aviv", "é ü 漢字"]
    for i in range(400):
        words = [draw.choice(fixed) if draw.random() < 0.1 else f"w{int(draw.expovariate(0.2))}" for _ in range(draw.randint(0, 60))]
        yield draw.choice(["en", "de", None, ""]), draw.choice([" ", "\t", "  "]).join(w + draw.choice(["", "", "", ".", "!\n", ", "]) for w in words).title()
    yield from [("en", None), ("en", ""), ("en", " ,. "), (None, "Tel Aviv " * 3000), ("xx", "a")]


@pytest.mark.parametrize("sampled", [8, 10**9])
def test_collocations_equal_counting_everything(spark, monkeypatch, sampled):
    monkeypatch.setattr(phrases, "SAMPLED", sampled)  # the larger one leaves all phrases to the border
    rows = list(made_up_rows())
    docs = spark.createDataFrame([(i, t, lang, 1, "x") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, n long, phrase string")
    found = {tuple(r) for r in phrases.collocations(docs, least=5, top=50).collect()}
    assert found == brute_force(rows, 5, 50) and len(found) > 100
    assert phrases.collocations(docs.limit(0)).isEmpty()
