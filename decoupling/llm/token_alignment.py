"""How the tokens of two vocabularies match, within each text and over the corpus.

A byte-level vocabulary (A) and a sentence-piece vocabulary (B) cut the same bytes
differently. Where both end a token, a group ends; tokens that share bytes are linked.
Over the corpus, each linked pair of ids is counted once per document that holds it,
which tells which B id an A id usually goes with.

Pairs are numbered by a minimal perfect hash, so that each task counts into one dense
vector and the vectors are summed in a tree. A second pass aligns the stored ids again
and looks the counts up. At most PASS_PAIRS pairs are held at a time; more pairs take
more passes over the stored ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoupling.llm.batches import text_slices
from decoupling.llm.encoding import DEFAULT_MODEL
from decoupling.llm.id_files import _binary, _bytes_of
from decoupling.llm.perfect_hash import PerfectHash, Shard, hashed_shard, shard_of
from decoupling.llm.scratch import written

PIECE_MODEL = "piece_bpe_32k.model"

# Pairs that one pass holds in memory (some 30 bytes each), and pairs hashed by one task.
PASS_PAIRS = 4_000_000
SHARD_PAIRS = 250_000

# Counts of a vector that travel in one row.
SLICE = 1 << 16

# Distinct pieces of text a task remembers before it starts afresh.
MAX_PIECES = 150_000

# Bytes of text, or of one vocabulary's ids, that are worked on at a time.
BATCH_BYTES = 1 << 20

# Pieces that are encoded in one call.
RUN = 300

# Neither vocabulary has a token that goes on over a space after a non-space.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")


def _byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each token: printable bytes stand for themselves, the others for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of[c] for c in name) for name in names]


def _piece_tokens(pieces) -> list[bytes]:
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


class _Ids(NamedTuple):
    """The ids of all known pieces, and where each piece's end, after a first 0."""

    ids: array
    ends: array


class TwoEncoders:
    """Both vocabularies' ids of a space and a text; every distinct piece between spaces is encoded once.

    Special tokens' strings inside a text are ordinary text.
    """

    def __init__(self, byte_model: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(byte_model)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        self.tokens = (_byte_level_tokens(self._a), _piece_tokens(self._b))
        self.sizes = tuple(np.array([len(t) for t in tokens], np.int64) for tokens in self.tokens)
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[str, int] = {}
        self._exact = array("b")
        self._known = [_Ids(array("i"), array("q", [0])) for _ in range(2)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces; those that can follow each other without a change go in runs."""
        plain = [p for p in pieces if p[-1] != " "]
        runs = [plain[i : i + RUN] for i in range(0, len(plain), RUN)] + [[p] for p in pieces if p[-1] == " "]
        while runs:
            again = []
            for start in range(0, len(runs), 20):
                some = runs[start : start + 20]
                texts = [" ".join(run) for run in some]
                encoded = [e.ids for e in self._a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
                for run, text, *ids in zip(some, texts, encoded, self._b.encode(texts, num_threads=1)):
                    spelled = (" " + text).encode()
                    exact = all(b"".join(map(tokens.__getitem__, own)) == spelled for tokens, own in zip(self.tokens, ids))
                    if exact or len(run) == 1:
                        self._add(run, ids if exact else [[], []], exact)
                    else:
                        again += [[p] for p in run]
            runs = again

    def _add(self, run: list[str], ids: list[list[int]], exact: bool) -> None:
        """Remember the ids of pieces that were encoded together."""
        known = len(self._codes)
        self._codes.update(zip(run, range(known, known + len(run))))
        self._exact.extend(repeat(exact, len(run)))
        ends = np.cumsum([len(p.encode()) + 1 for p in run])
        for held, own, sizes in zip(self._known, ids, self.sizes):
            stops = np.searchsorted(np.cumsum(sizes[own]) if own else [], ends, side="right")
            held.ends.extend((len(held.ids) + stops).tolist())
            held.ids.extend(own)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vocabulary all ids in one array, and their number per text.

        Texts that are null, empty, or that the ids of either vocabulary don't spell
        exactly have none.
        """
        if len(self._codes) > MAX_PIECES:
            self._forget()
        cut = [_CUT.split(text) if text else [] for text in texts]
        pieces = [p for own in cut for p in own]
        new = [p for p in dict.fromkeys(pieces) if p not in self._codes]
        self._learn(new)
        codes = np.fromiter(map(self._codes.__getitem__, pieces), np.int64, len(pieces))
        text_of = np.repeat(np.arange(len(texts)), [len(own) for own in cut])
        inexact = np.array(self._exact, np.int8)[codes] == 0
        spelled = np.bincount(text_of, inexact, len(texts)) == 0
        codes, text_of = codes[spelled[text_of]], text_of[spelled[text_of]]
        found = []
        for held in self._known:
            ends = np.array(held.ends, np.int64)
            sizes = ends[codes + 1] - ends[codes]
            where = np.repeat(ends[codes] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
            found.append((np.array(held.ids, np.int32)[where], np.bincount(text_of, sizes, len(texts)).astype(np.int64)))
        return found


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


class Alignment(NamedTuple):
    """Links of a batch of texts, text by text, and the groups' ends as places among each side's tokens."""

    pairs: np.ndarray
    n_links: np.ndarray
    n_groups: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray


def aligned(a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> Alignment:
    """Match two token sequences over the same bytes; a pair is the A id in the upper and the B id in the lower half."""
    a_ends, b_ends = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    shared = np.append(False, ends[1:] == ends[:-1])[: len(ends)]
    a_last, b_last = np.searchsorted(a_ends, ends[shared]), np.searchsorted(b_ends, ends[shared])
    # Between two neighbouring token ends of either side lies exactly one link.
    ends = ends[~shared]
    pairs = (a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32) | b[np.searchsorted(b_ends, ends)]
    text_of = np.repeat(np.arange(len(a_counts)), a_counts)
    n_groups = np.bincount(text_of[a_last], minlength=len(a_counts))
    return Alignment(pairs, a_counts + b_counts - n_groups, n_groups, a_last, b_last)


class GroupSpelling:
    """Writes groups as `a1,a2|b1;a3|b2,b3` and returns each text's SHA-256, '' for texts without tokens."""

    def __init__(self, sizes: tuple[int, int]):
        self._b_names = 2 * sizes[0]
        self._names = [f"{i}{after}" for n, last in zip(sizes, "|;") for i in range(n) for after in (",", last)]

    def digests(self, a: np.ndarray, b: np.ndarray, counts: np.ndarray, found: Alignment) -> list[str]:
        group = np.searchsorted(found.a_last, np.arange(len(a)))
        a_place = np.arange(len(a)) + np.append(0, found.b_last + 1)[group]
        group = np.searchsorted(found.b_last, np.arange(len(b)))
        b_place = np.arange(len(b)) + (found.a_last + 1)[group]
        codes = np.empty(len(a) + len(b), np.int64)
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[found.a_last], closes_b[found.b_last] = 1, 1
        codes[a_place], codes[b_place] = 2 * a.astype(np.int64) + closes_a, self._b_names + 2 * b.astype(np.int64) + closes_b
        words = list(map(self._names.__getitem__, codes.tolist()))
        ends = np.append(0, np.cumsum(counts)).tolist()
        return [sha256("".join(words[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]


class _Models:
    """The vocabulary files' contents (a few MB), sent once to every executor."""

    def __init__(self, docs: DataFrame, byte_model: str | None, piece_model: str | None):
        folder = os.environ.get("TOKENIZER_DIR", "")
        with open(byte_model or os.path.join(folder, DEFAULT_MODEL), encoding="utf-8") as file:
            a = file.read()
        with open(piece_model or os.path.join(folder, PIECE_MODEL), "rb") as file:
            b = file.read()
        self._sent: Broadcast = docs.sparkSession.sparkContext.broadcast((a, b))

    def encoders(self) -> TwoEncoders:
        return TwoEncoders(*self._sent.value)


def encoded_twice(docs: DataFrame, models: _Models) -> DataFrame:
    """doc_id and the ids of both vocabularies, in as few bytes as their size allows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = models.encoders()
        for batch in text_slices(batches, limit=BATCH_BYTES):
            sides = [(ids.astype(_kind(own)), counts) for (ids, counts), own in zip(encoders.encode(batch.column("text").to_pylist()), encoders.sizes)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(_binary(*side) for side in sides)], names=["doc_id", "a", "b"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, a binary, b binary")


def _kind(sizes: np.ndarray) -> type:
    """The type in which a vocabulary's ids are stored."""
    return np.uint16 if len(sizes) <= 1 << 16 else np.int32


def _sides(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both vocabularies' ids of a batch, each with their number per text."""
    found = []
    for side, own in zip(("a", "b"), sizes):
        data, ends = _bytes_of(batch.column(side))
        ids = data.view(_kind(own))
        found += [ids.astype(np.int32), np.diff(np.append(0, ends)) // ids.itemsize]
    return tuple(found)


def linked_pairs(encoded: DataFrame, sizes: Broadcast) -> DataFrame:
    """The distinct pairs that are linked anywhere."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in text_slices(batches, "a", BATCH_BYTES // 4):
            seen = _distinct(np.append(seen, _distinct(aligned(*_sides(batch, sizes.value), sizes.value).pairs)))
            if len(seen) > PASS_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(seen)], names=["pair"])
                seen = seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen)], names=["pair"])

    return encoded.select("a", "b").mapInArrow(pairs, "pair long").distinct()


def hashed_pairs(pairs: DataFrame, shards: int) -> DataFrame:
    """A perfect hash of the pairs, one row per shard."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = shard_of(batch.column("pair").to_numpy(), shards)
            yield pa.RecordBatch.from_arrays([pa.array(dealt), batch.column("pair")], names=["shard", "pair"])

    def build(key, group):
        part = hashed_shard(group.column("pair").to_numpy())
        return pa.table({"shard": [key[0].as_py()], "sizes": [part.sizes], "tables": [part.tables], "keys": [part.keys.tobytes()]}, SHARD_TYPES)

    dealt = pairs.mapInArrow(deal, "shard long, pair long")
    return dealt.groupBy("shard").applyInArrow(build, "shard long, sizes array<long>, tables array<binary>, keys binary")


SHARD_TYPES = pa.schema([("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("tables", pa.list_(pa.binary())), ("keys", pa.binary())])


def _loaded(hashed: DataFrame, first: int, stop: int, shards: int) -> PerfectHash:
    """The hash of the shards from `first` up to `stop`, at most PASS_PAIRS pairs or so."""
    rows = {r.shard: r for r in hashed.where(F.col("shard").between(first, stop - 1)).collect()}
    empty = Shard([], [], np.zeros(0, np.int64))
    parts = [Shard(rows[k].sizes, rows[k].tables, np.frombuffer(rows[k].keys, np.int64)) if k in rows else empty for k in range(first, stop)]
    return PerfectHash(parts, first, shards)


def _sum_slices(vectors: DataFrame) -> DataFrame:
    """Sum dense vectors, given as slices, in two levels: first within branches, then over the branches."""

    def add(key, group):
        total = np.zeros(SLICE, np.int64)
        for counts in group.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    branches = vectors.groupBy("slice", "branch").applyInArrow(add, "slice int, counts binary")
    return branches.groupBy("slice").applyInArrow(add, "slice int, counts binary")


def document_counts(encoded: DataFrame, numbering: Broadcast, sizes: Broadcast) -> DataFrame:
    """In how many documents each numbered pair is linked, as the slices of a vector that aren't all zero."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(numbering.value.keys)
        totals = np.zeros(-(-n // SLICE) * SLICE, np.int64)
        for batch in text_slices(batches, "a", BATCH_BYTES // 4):
            found = aligned(*_sides(batch, sizes.value), sizes.value)
            number = numbering.value.numbers(found.pairs)
            text_of = np.repeat(np.arange(batch.num_rows), found.n_links)
            once = _distinct((text_of * n + number)[number >= 0])
            totals += np.bincount(once % max(n, 1), minlength=len(totals))
        used = [k for k in range(0, len(totals), SLICE) if totals[k : k + SLICE].any()]
        values = [totals[k : k + SLICE].tobytes() for k in used]
        yield pa.RecordBatch.from_arrays([pa.array([k // SLICE for k in used], pa.int32()), pa.array(values, pa.binary())], names=["slice", "counts"])

    # One vector for each core, not for each file split.
    cores = encoded.sparkSession.sparkContext.defaultParallelism
    vectors = encoded.select("a", "b").coalesce(cores).mapInArrow(count, "slice int, counts binary")
    return _sum_slices(vectors.withColumn("branch", F.spark_partition_id() % 64))


def _dense(slices: DataFrame, size: int) -> np.ndarray:
    """The vector that `document_counts` returned."""
    counts = np.zeros(-(-size // SLICE) * SLICE, np.int64)
    for row in slices.collect():
        counts[row.slice * SLICE : (row.slice + 1) * SLICE] = np.frombuffer(row.counts, np.int64)
    return counts[:size]


def _looked_up(encoded: DataFrame, numbering: Broadcast, counts: Broadcast, sizes: Broadcast, last: bool) -> DataFrame:
    """Add the counts of this pass's pairs to n_best and count_sum; the last pass describes the alignment instead of returning the ids."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts, best = counts.value
        spelling = GroupSpelling(tuple(map(len, sizes.value))) if last else None
        for batch in text_slices(batches, "a", BATCH_BYTES // 4):
            a, a_counts, b, b_counts = _sides(batch, sizes.value)
            found = aligned(a, a_counts, b, b_counts, sizes.value)
            number = numbering.value.numbers(found.pairs)
            held, text_of = number >= 0, np.repeat(np.arange(batch.num_rows), found.n_links)
            count, text_of = pair_counts[number[held]], text_of[held]
            is_best = count == best[found.pairs[held] >> 32]
            sums = np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, text_of, count)
            n_best = np.bincount(text_of[is_best], minlength=batch.num_rows)
            sums = [pa.array(batch.column(c).to_numpy() + more) for c, more in (("n_best", n_best), ("count_sum", sums))]
            if last:
                digests = pa.array(spelling.digests(a, b, a_counts + b_counts, found), pa.string())
                numbers = [pa.array(x.astype(np.int64)) for x in (a_counts, b_counts, found.n_groups, found.n_links)]
                columns = [batch.column("doc_id"), *numbers, *sums, digests]
            else:
                columns = [*(batch.column(c) for c in ("doc_id", "a", "b")), *sums]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [column.split()[0] for column in DESCRIBED.split(", ")] if last else encoded.columns
    return encoded.mapInArrow(look_up, DESCRIBED if last else encoded.schema)


DESCRIBED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def aligned_documents(
    docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None, pass_pairs: int = PASS_PAIRS
) -> DataFrame:
    """Per document how its tokens of two vocabularies match, and how common its linked pairs are in the corpus.

    `docs` needs doc_id and text; other columns are ignored. n_a and n_b count tokens,
    n_groups the groups, n_links the linked token pairs; count_sum adds up in how many
    documents each link's pair occurs, and n_best counts links whose pair is the most
    common one of its A id, ties included. Every row counts as a document, repeated ones
    too. A text that is null, empty, or not spelled exactly by both vocabularies has zeros
    and an empty digest. `byte_model` and `piece_model` default to files in the folder that
    TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    models = _Models(docs, byte_model, piece_model)
    sizes = spark.sparkContext.broadcast(models.encoders().sizes)
    encoded = written(encoded_twice(docs, models), "two-encodings")
    pairs = written(linked_pairs(encoded, sizes), "linked-pairs")
    shards = max(1, -(-pairs.count() // min(SHARD_PAIRS, pass_pairs)))
    hashed = written(hashed_pairs(pairs, shards), "hashed-pairs")

    step = max(1, pass_pairs // SHARD_PAIRS)
    bounds = [(first, min(first + step, shards)) for first in range(0, shards, step)]
    best, counted = np.zeros(len(sizes.value[0]), np.int64), []
    for first, stop in bounds:
        numbering = spark.sparkContext.broadcast(_loaded(hashed, first, stop, shards))
        counted.append(written(document_counts(encoded, numbering, sizes), "pair-counts"))
        keys = numbering.value.keys
        np.maximum.at(best, keys >> 32, _dense(counted[-1], len(keys)))
        numbering.unpersist()

    result = encoded.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k, ((first, stop), stored) in enumerate(zip(bounds, counted)):
        numbering = spark.sparkContext.broadcast(_loaded(hashed, first, stop, shards))
        counts = spark.sparkContext.broadcast((_dense(stored, len(numbering.value.keys)), best))
        last = k + 1 == len(bounds)
        result = _looked_up(result, numbering, counts, sizes, last)
        if not last:
            result = written(result, "looked-up")
            numbering.unpersist()
            counts.unpersist()
    return result
