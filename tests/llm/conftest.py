"""Small invented corpora with the odd rows that real ones hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, quality double, part int, _cuts string"


def prose(seed: int, n_words: int) -> str:
    """Made-up sentences; equal seeds give equal texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(n_words)]
    return " ".join(w.capitalize() if k % 9 == 0 else w + "." * (k % 9 == 8) for k, w in enumerate(words))


@pytest.fixture(scope="session")
def frame(spark):
    """Builds documents from (doc_id, text), with more columns whose names operators use themselves."""

    def build(rows):
        full = [(i, t, "en" if (i or 0) % 2 else None, "site", len(t or ""), 7, 0.5, 3, "x") for i, t in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    return [
        (1, prose(1, 120)),
        (2, prose(1, 120)),  # an exact copy
        (3, prose(1, 119) + " changed."),
        (4, None),
        (5, ""),
        (6, " \n\t \n"),
        (None, prose(2, 60)),
        (7, "The café's  menu\n\n\n日本語 text,   twice?\n" + prose(3, 40)),
        (7, "The café's  menu\n\n\n日本語 text,   twice?\n" + prose(3, 40)),  # the same row again
        (8, prose(4, 30_000)),
        (9, "word " * 400),
    ]
