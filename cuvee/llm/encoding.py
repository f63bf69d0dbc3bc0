"""Encoding whole texts to token ids inside Spark tasks.

The tokenizer's definition travels to the executors with the job, so they need no file.
Tokenizers that drop white space encode each word on its own; their words are encoded once
per worker and then looked up, which gives the same ids as encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 690_000
SLICE_BYTES = 6 << 20
#: Punctuation that may end a word and is encoded apart from the letters before it.  Other letters
#: than A-Z may be taken apart before encoding, and their marks then belong to what follows.
ENDINGS = ".,;:!?$%&*#"
_STEM_AND_END = rf"(?s)^(?P<stem>.*[A-Za-z])(?P<end>[{ENDINGS}]+)$"
_encoders: dict[int, "TextEncoder"] = {}


def tokenizer_definition(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Share a ``tokenizers`` JSON file; the default is the word-level BPE in ``$TOKENIZER_DIR``.

    The file holds a vocabulary, a few megabytes whatever the corpus.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder_for(definition: Broadcast) -> "TextEncoder":
    """This worker's encoder for a shared definition; its word cache outlives a task."""
    text = definition.value
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    if hash(text) not in _encoders:
        _encoders.clear()
        _encoders[hash(text)] = TextEncoder(Tokenizer.from_str(text))
    return _encoders[hash(text)]


def forget_encoders() -> None:
    """Free what this worker keeps for encoding, when it turns to work without it."""
    _encoders.clear()


def release_memory() -> None:
    """Hand memory that this worker has freed back to the system; Spark keeps workers for later tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column of texts of some megabytes each, with their first row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield start, texts.slice(start, end - start)
        start = end
    release_memory()


class TextEncoder:
    """Encodes columns of texts, without special tokens around them."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        probe = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        apart = probe("one") + probe("two")
        self.by_word = all(probe(f"one{gap}two") == apart for gap in (" ", "  ", "\t", "\n", "\r\n", "\v", "\f"))
        self.lowers = probe("oNE TWO") == apart
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.ends_apart = self.by_word and all(probe("one" + end) == probe("one") + probe(end) for end in (*ENDINGS, ENDINGS))
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.starts, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not self.by_word:
            coded = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            sizes = np.array([len(ids) for ids in coded], np.int64)
            return np.fromiter(chain.from_iterable(coded), np.uint32, int(sizes.sum())), sizes
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids, size = self._words(coded.dictionary)
        which = coded.indices.to_numpy()
        ids, sizes = _gathered(ids, (np.cumsum(size) - size)[which], size[which])
        edges = words.offsets.to_numpy() - words.offsets[0].as_py()
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[edges])

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct words in order, and the number of each; letters and endings are looked up apart."""
        if not self.ends_apart:
            return _gathered(self.pool, *self._lookup(words))
        split = pc.extract_regex(words, _STEM_AND_END)
        stems = pc.coalesce(pc.struct_field(split, "stem"), words)
        if self.lowers:
            small = pc.ascii_lower(stems)
            if not any(pc.any(pc.match_substring(small, token)).as_py() for token in self.added):
                stems = small  # the tokenizer would do it too, except for the added tokens' names
        parts = pa.chunked_array([stems, pc.fill_null(pc.struct_field(split, "end"), "")]).combine_chunks().dictionary_encode()
        start, size = self._lookup(parts.dictionary)
        pairs = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, sizes = _gathered(self.pool, start[pairs], size[pairs])
        return ids, sizes.reshape(-1, 2).sum(axis=1)

    def _lookup(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each text start in the pool, and how many they are; new texts are encoded."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        # An Arrow column holds the known texts in a tenth of the memory of a dict, which every idle worker would keep.
        found = pc.index_in(distinct, value_set=self.known)
        which = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        new = distinct.filter(pc.is_null(found))
        if len(new):
            fresh = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
            sizes = np.array(list(map(len, fresh)), np.int64)
            which[which < 0] = len(self.known) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(fresh), np.uint32, int(sizes.sum()))])
            self.known = pa.concat_arrays([self.known, new])
        return self.starts[which], self.sizes[which]


def _gathered(pool: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``size`` elements from each ``start`` on, one after another."""
    before = np.cumsum(size) - size
    return pool[np.repeat(start - before, size) + np.arange(int(size.sum()))], size
