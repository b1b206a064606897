"""Encoding, section counts, id files and packing against the tokenizer itself."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from decoupling.llm import encoding, id_files, packing, token_counts


@pytest.fixture(scope="module")
def ids_of():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], encoding.DEFAULT_MODEL))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_pieces_give_the_ids_of_the_whole_text(ids_of):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], encoding.DEFAULT_MODEL), encoding="utf-8") as file:
        encoder = encoding.TextEncoder(file.read())
    texts = ["", " ", "  ", " a", "  a  b ", "a \n b", "\n a\n\n  b", "it's  we'll 's", "<|endoftext|> a  <|endoftext|>", "é日本 \u3000 x\u00a0y", "a\t b"]
    for _ in range(2):  # once new, once remembered
        ids, counts = encoder.encode(texts)
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [ids_of(t) for t in texts]


def test_random_texts_with_special_strings(ids_of):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], encoding.DEFAULT_MODEL), encoding="utf-8") as file:
        encoder = encoding.TextEncoder(file.read())
    rng = random.Random(5)
    parts = ["<|endoftext|>", "<|endoftext", " ", "  ", "\n", "a", "word", "'s", "é", "12", ".", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)]
    ids, counts = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [ids_of(t) for t in texts]


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_section_counts_add_up_to_the_document(frame, odd_rows, ids_of, crossing):
    found = defaultdict(list)
    for row in token_counts.section_token_counts(frame(odd_rows), crossing).collect():
        found[row.doc_id].append(row)
    for doc_id, text in odd_rows:
        copies = sum(i == doc_id for i, _ in odd_rows)
        assert sum(r.n_tokens for r in found[doc_id]) == copies * len(ids_of(text))
        assert sum(r.n_chars for r in found[doc_id]) == copies * len(text or "")
    assert [r.n_tokens for r in found[4]] == [0]


def test_a_token_over_a_boundary_counts_for_one_side(frame, ids_of):
    text = "a\n\n\nb"  # the first two line feeds are one token
    assert len(ids_of(text)) == 4
    rows = lambda crossing: [(r.section, r.start, r.n_tokens, r.n_crossing) for r in token_counts.section_token_counts(frame([(1, text)]), crossing).collect()]
    assert rows("first") == [(0, 0, 2, 1), (1, 2, 0, 0), (2, 3, 1, 0), (3, 4, 1, 0)]
    assert rows("last") == [(0, 0, 1, 0), (1, 2, 1, 1), (2, 3, 1, 0), (3, 4, 1, 0)]


def test_id_files_return_what_was_written(frame, odd_rows, ids_of):
    stored = id_files.stored_ids(frame(odd_rows), end_id=0).collect()
    key = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert sorted(((r.doc_id, _list(r.ids)) for r in stored), key=key) == sorted(((i, [*ids_of(t), 0]) for i, t in odd_rows), key=key)


def test_starts_count_all_ids_before(spark, frame, odd_rows, ids_of):
    stored = id_files.stored_ids(frame(odd_rows), end_id=0).selectExpr("part", "doc_id", "length(ids) div 4 as n_tokens")
    rows = sorted(id_files.with_starts(stored).collect(), key=lambda r: (r.start, r.n_tokens))
    assert [r.doc_id for r in rows] == sorted((i for i, _ in odd_rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


def test_no_documents_give_no_files_content(frame):
    assert id_files.stored_ids(frame([])).count() == 0
    assert packing.pack_documents(frame([])).count() == 0
    assert token_counts.section_token_counts(frame([])).count() == 0


def test_code_lengths_are_optimal_within_the_limit():
    counts = {0: 1, 1: 1, 2: 2, 3: 4, 4: 8, 5: 16}
    assert id_files.code_lengths(counts, 10) == {5: 1, 4: 2, 3: 3, 2: 4, 0: 5, 1: 5}
    assert id_files.code_lengths(counts, 3) == {5: 2, 4: 2, 3: 3, 2: 3, 1: 3, 0: 3}
    with pytest.raises(ValueError):
        id_files.code_lengths(dict.fromkeys(range(9), 1), 3)
    assert id_files.code_lengths({7: 5}) == {7: 1}


def test_packing_covers_every_id_once(frame, odd_rows, ids_of):
    rows = packing.pack_documents(frame(odd_rows).coalesce(1), capacity=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append(row)
        documents[row.doc_id].append(row)
    for pieces in sequences.values():
        at = 0
        for piece in sorted(pieces, key=lambda p: p.offset):
            assert piece.offset == at and len(piece.ids) == 4 * piece.length
            at += piece.length
        assert at <= 64
    for doc_id, text in odd_rows:
        if doc_id != 7:
            pieces = sorted(documents[doc_id], key=lambda p: p.start)
            assert sum((_list(p.ids) for p in pieces), []) == [*ids_of(text), 1]
    assert len(sequences) * 64 - sum(r.length for r in rows) < 64  # one window's worth of padding at most


def test_windows_are_near_equal_and_rise_with_the_load():
    assert sorted(sum([8, 7, 6, 5, 4][k] for k in w) for w in packing.spread_evenly([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert len(packing.fill_windows([5, 5], 10)) == 1
    assert len(packing.fill_windows([5, 5, 1], 10)) == 2
    assert packing.spread_evenly([], 2) == [[], []]
