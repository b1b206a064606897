"""Two vocabularies' alignment against whole-text encoding and plain counting."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from decoupling.llm import perfect_hash, token_alignment


@pytest.fixture(scope="module")
def encoders():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def _tokens(encoders, text):
    """(id, start, end) in bytes for both vocabularies, or None where they don't spell the text."""
    a, b = encoders
    tables = token_alignment._byte_level_tokens(a), token_alignment._piece_tokens(b)
    sides = []
    for table, ids in zip(tables, (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text))):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return None
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
    return sides


def _brute_force(encoders, texts):
    found, documents = [], Counter()
    for text in texts:
        sides = _tokens(encoders, text) if text else None
        a, b = sides or ([], [])
        links = [(i, k) for i, s, e in a for k, t, f in b if s < f and t < e]
        documents.update(set(links))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda side, s, e: ",".join(str(i) for i, t, f in side if s <= t and f <= e)
        groups = [f"{inside(a, s, e)}|{inside(b, s, e)}" for s, e in zip([0, *ends], ends)]
        found.append((len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links), digest)
        for n_a, n_b, n_groups, links, digest in found
    ]


TEXTS = [
    None, "", " ", "  ", " a", "a  b   c ", "a \n b\n\n  c\t d", "the cat's naïve café", "日本語 テキスト 　 x y", "has ▁ inside",
    "<|endoftext|> and <s> are text here", "unbelievable tokenization of uncommonwordsx", "unbelievable tokenization of uncommonwordsx",
    "nul \x00 byte", "🙂 emoji 🙃🙂", "word " * 50 + "end", "x" * 300,
]


@pytest.mark.parametrize("pass_pairs", [token_alignment.PASS_PAIRS, 40])
def test_documents_match_brute_force(frame, encoders, pass_pairs, monkeypatch):
    monkeypatch.setattr(token_alignment, "SHARD_PAIRS", min(pass_pairs, token_alignment.SHARD_PAIRS))
    docs = frame(list(enumerate(TEXTS))).repartition(3)
    rows = sorted(token_alignment.aligned_documents(docs, pass_pairs=pass_pairs).collect())
    assert [tuple(r)[1:] for r in rows] == _brute_force(encoders, TEXTS)
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))


def test_no_documents_and_odd_rows(frame, odd_rows):
    assert token_alignment.aligned_documents(frame([])).count() == 0
    rows = token_alignment.aligned_documents(frame(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    assert {r.n_a for r in rows if r.doc_id in (4, 5)} == {0}


def test_numbers_are_dense_and_unknown_keys_are_found_out():
    rng = np.random.default_rng(3)
    keys = np.unique(rng.integers(-(2**62), 2**62, 20_000))
    dealt = perfect_hash.shard_of(keys, 7)
    parts = [perfect_hash.hashed_shard(keys[dealt == k]) for k in range(2, 6)]
    numbering = perfect_hash.PerfectHash(parts, 2, 7)
    inside = (dealt >= 2) & (dealt < 6)
    assert sorted(numbering.numbers(keys[inside])) == list(range(inside.sum()))
    assert (numbering.numbers(keys[~inside]) == -1).all()
    assert (numbering.numbers(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert perfect_hash.PerfectHash([], 0, 1).numbers(keys).max() == -1
