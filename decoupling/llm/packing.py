"""Packing of encoded documents into training sequences of near-equal length.

Each task encodes its documents and packs them as they come, so nothing is
shuffled. Whole windows are cut off long documents first. What remains of the
documents is gathered into groups, and each group is divided over its windows by
Karmarkar-Karp differencing: the two partial partitions with the largest
imbalances are merged so that these oppose each other, until one is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from decoupling.llm.batches import text_slices, texts_of
from decoupling.llm.encoding import TextEncoder, shared_model

CAPACITY = 2048
END_ID = 1

# Windows that are filled together.
GROUP_WINDOWS = 32

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def spread_evenly(sizes: list[int], windows: int) -> list[list[int]]:
    """Divide the sizes over so many windows with near-equal sums; returns the positions in each.

    Ties are broken by the order of the sizes, so equal input gives equal output.
    """
    partial = []
    for at, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        partial.append((-size, at, sums, [[at], *([] for _ in range(windows - 1))]))
    if not partial:
        return [[] for _ in range(windows)]
    heapq.heapify(partial)
    made = len(sizes)
    while len(partial) > 1:
        _, _, one, own = heapq.heappop(partial)
        _, _, other, theirs = heapq.heappop(partial)
        sums = one + other[::-1]
        order = np.argsort(-sums, kind="stable")
        members = [own[k] + theirs[-1 - k] for k in order.tolist()]
        sums = sums[order]
        heapq.heappush(partial, (int(sums[-1] - sums[0]), made, sums, members))
        made += 1
    return partial[0][3]


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (position, start, length) parts, none over the capacity and each size covered once.

    The sizes, none over the capacity, are spread evenly; the number of windows
    rises as long as they exceed the capacity together. What then stands over the
    edge of a single window is cut off and laid where there is room.
    """
    windows = max(1, sum(sizes) // capacity)
    while sum(sizes) > windows * capacity:
        windows += 1
    filled, surplus, room = [], [], []
    for members in spread_evenly(sizes, windows):
        parts = [(k, 0, sizes[k]) for k in members]
        left = capacity - sum(sizes[k] for k in members)
        while left < 0:
            k, start, length = parts.pop()
            kept = max(0, length + left)
            if kept:
                parts.append((k, start, kept))
            surplus.append((k, start + kept, length - kept))
            left += length - kept
        filled.append(parts)
        room.append(left)
    at = 0
    for k, start, length in surplus:
        while length:
            if not room[at]:
                at += 1
                continue
            laid = min(length, room[at])
            filled[at].append((k, start, laid))
            room[at] -= laid
            start, length = start + laid, length - laid
    return [parts for parts in filled if parts]


class _Packer:
    """Collects one task's documents and hands out filled sequences."""

    def __init__(self, capacity: int, task: int):
        self.capacity = capacity
        self.sequence = task << 40
        self.waiting: list[tuple[int | None, int, np.ndarray, int]] = []
        self.tokens = 0
        self.rows: list[tuple] = []
        self.ready = 0

    def _emit(self, parts: list[tuple[int | None, int, np.ndarray, int]]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in parts:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.ready += offset
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._emit([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole == len(ids):
            return
        rest, full = ids[whole:], GROUP_WINDOWS * self.capacity
        fits = full - self.tokens
        self.waiting.append((doc_id, whole, rest[:fits], len(ids)))
        self.tokens += min(fits, len(rest))
        if self.tokens == full:
            self.close_group()
            if len(rest) > fits:
                self.waiting.append((doc_id, whole + fits, rest[fits:], len(ids)))
                self.tokens = len(rest) - fits

    def close_group(self) -> None:
        if self.waiting:
            for parts in fill_windows([len(piece[2]) for piece in self.waiting], self.capacity):
                pieces = [(self.waiting[k], start, length) for k, start, length in parts]
                self._emit([(p[0], p[1] + start, p[2][start : start + length], p[3]) for p, start, length in pieces])
        self.waiting, self.tokens = [], 0

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        types = [pa.int64()] * 6 + [pa.binary()]
        self.rows, self.ready = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema=_ARROW_SCHEMA)


_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)

_BATCH_TOKENS = 2 << 20


def _packing(model, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(model.value), _Packer(capacity, TaskContext.get().partitionId())
        for batch in text_slices(batches):
            ids, counts = encoder.encode(texts_of(batch))
            ends = np.cumsum(counts)
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), (ends - counts).tolist(), ends.tolist()):
                packer.add(doc_id, np.append(ids[start:end], np.uint32(end_id)))
                if packer.ready > _BATCH_TOKENS:
                    yield packer.batch()
        packer.close_group()
        yield packer.batch()

    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, model_path: str | None = None) -> DataFrame:
    """Pack all documents' ids, each document closed by `end_id`, into sequences of at most `capacity`.

    `docs` needs doc_id and text; other columns are ignored. One row per piece:
    doc_id, start (its document's ids before it), length, doc_tokens, sequence_id,
    offset (its place in the sequence) and ids (little-endian unsigned 32-bit).
    Every id lies in exactly one piece. All sequences of a task are full but for its
    last group's, which are near-equal. A null or empty text is its end id alone;
    rows with the same or no doc_id are packed as separate documents.
    """
    model = shared_model(docs.sparkSession, model_path)
    return docs.select("doc_id", "text").mapInArrow(_packing(model, capacity, end_id), SCHEMA)
