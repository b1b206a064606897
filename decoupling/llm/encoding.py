"""Byte-level BPE encoding of whole texts, fast enough for a corpus.

A byte-level vocabulary never merges across the space in front of a word, so a
text can be cut there and each distinct piece encoded once per task. The result
is the same ids as one call over the whole text; only the work differs. Ids
spell out the text's bytes exactly, so their byte lengths give every id's span.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_MODEL = "byte_bpe_50k.json"

# Distinct pieces a task remembers before it starts afresh (some 150 bytes each).
MAX_PIECES = 800_000

# A space in front of a non-space always starts a new piece; other white space
# belongs to the run it stands in.
_CUT = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?!\S)")

# How a byte-level vocabulary writes a space.
_SPACE = "Ġ"


def shared_model(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file's text (a few MB, whatever the corpus), sent once to every executor.

    `path` defaults to the 50k byte-level vocabulary in the folder TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class _Codes(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, piece) -> int:
        code = self[piece] = len(self)
        self.new.append(piece)
        return code


class TextEncoder:
    """Encodes lists of texts; keeps the ids of every piece it has met.

    As in the library itself, a special token's string inside a text becomes that token.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(model)
        size = self._tokenizer.get_vocab_size()
        spelled = [self._tokenizer.id_to_token(i) or "" for i in range(size)]
        self.byte_lengths = np.array([len(t) for t in spelled], np.int64)
        self._opens = np.array([t.startswith(_SPACE) for t in spelled])
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._first = np.zeros(0, np.int64)
        self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _ids_of(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        # A few texts at a time: the library keeps some hundred bytes for each id.
        found = [np.zeros(0, np.uint32)]
        for start in range(0, len(texts), 20):
            found += [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts[start : start + 20], add_special_tokens=False)]
        return np.concatenate(found), [len(ids) for ids in found[1:]]

    def _learn(self, pieces: list) -> None:
        """Encode pieces that have just got the next codes."""
        # A text's first piece stands in a tuple: it has no space in front.
        plain = np.array([type(p) is str and p != "" and " " not in p for p in pieces], bool)
        words = [p for p, is_plain in zip(pieces, plain.tolist()) if is_plain]
        others = [p for p, is_plain in zip(pieces, plain.tolist()) if not is_plain]
        # Words go in long runs; an id that starts with a space starts the next word.
        ids, _ = self._ids_of([" " + " ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)])
        sizes = np.diff(np.append(np.flatnonzero(self._opens[ids]), len(ids)))
        if len(sizes) != len(words):
            raise ValueError("the vocabulary is not byte-level: words can't be told apart by their leading space")
        more, more_sizes = self._ids_of([p[0] if type(p) is tuple else " " + p for p in others])
        first, size = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        size[plain], size[~plain] = sizes, more_sizes
        first[plain] = len(self._ids) + np.cumsum(sizes) - sizes
        first[~plain] = len(self._ids) + len(ids) + np.cumsum(more_sizes, dtype=np.int64) - size[~plain]
        self._first = np.append(self._first, first)
        self._size = np.append(self._size, size)
        self._ids = np.concatenate([self._ids, ids, more])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        pieces: list = []
        starts = np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            starts[k] = len(pieces)
            own = _CUT.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
            own[0] = (own[0],)
            pieces += own
        if len(self._codes) > MAX_PIECES:
            self._forget()
        codes = np.fromiter(map(self._codes.__getitem__, pieces), np.int64, len(pieces))
        if self._codes.new:
            self._learn(self._codes.new)
            self._codes.new = []
        sizes = self._size[codes]
        before = np.cumsum(sizes) - sizes
        where = np.repeat(self._first[codes] - before, sizes) + np.arange(int(sizes.sum()))
        return self._ids[where], np.add.reduceat(sizes, starts)
