"""Small made-up tables for the corpus tests, odd rows included."""

import random

WORDS = [a + b for a in ("ta", "ri", "mo", "le", "su", "ka", "no", "vi") for b in ("n", "ra", "sto", "l", "mi", "ped")]


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def texts() -> list[str | None]:
    """Prose with exact and near copies, shared passages, empty, null and very long texts."""
    own = [sentence(i, 60 + i) for i in range(12)]
    passage = sentence(99, 40)
    near = own[0].replace(own[0].split()[30], "changed", 1)
    return [
        *own, own[0], own[0], near, f"{sentence(50, 20)} {passage} {sentence(51, 9)}", f"{sentence(52, 5)}\n{passage}. {sentence(53, 30)}",
        None, "", " \t\n", "one", "Ünï cödé 漢字 \U0001F600 text", "x" * 5000, f"{passage} {passage}", sentence(7, 30_000),
    ]


def documents(spark, values=None):
    """The texts as documents, with columns whose names clash with those the operators use."""
    rows = [(i, text, "en", f"s{i % 3}" if i % 7 else None, i, i, "x") for i, text in enumerate(texts() if values is None else values)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, hash int, votes string")
