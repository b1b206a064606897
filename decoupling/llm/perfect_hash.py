"""Minimal perfect hashing: distinct 64-bit keys are numbered from 0 without gaps.

Keys are dealt to shards by their hash. Within a shard they are thrown into a bit
table; those that land alone keep their bit, the others go on to a smaller table,
until none is left. A key's number is the rank of its bit over all tables, so counts
per key fit a dense vector. A lookup compares the key that owns the number found, so
unknown keys are told apart.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Bits of a table for each key thrown into it.
BITS_PER_KEY = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Keys as well-spread unsigned integers; each seed spreads them anew, and distinct keys stay distinct."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(keys, 0) % np.uint64(shards)).astype(np.int64)


class Shard(NamedTuple):
    """The tables of one shard's keys, as packed bits with each table's size, and the keys in the order of their numbers."""

    sizes: list[int]
    tables: list[bytes]
    keys: np.ndarray


def hashed_shard(keys: np.ndarray) -> Shard:
    """Build the tables of distinct keys."""
    sizes, tables, ordered = [], [], [np.zeros(0, np.int64)]
    while len(keys):
        size = BITS_PER_KEY * len(keys)
        at = (mixed(keys, len(sizes) + 1) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        ordered.append(keys[placed][np.argsort(at[placed])])
        sizes.append(size)
        tables.append(np.packbits(alone).tobytes())
        keys = keys[~placed]
    return Shard(sizes, tables, np.concatenate(ordered))


class PerfectHash:
    """Numbers the keys of some neighbouring shards out of `shards`, the first of which is `first`."""

    def __init__(self, parts: Iterable[Shard], first: int, shards: int):
        parts = list(parts)
        self.first, self.shards = first, shards
        self.keys = np.concatenate([np.zeros(0, np.int64), *(p.keys for p in parts)])
        depth = max((len(p.sizes) for p in parts), default=0)
        bits = [np.unpackbits(np.frombuffer(t, np.uint8), count=n) for p in parts for n, t in zip(p.sizes, p.tables)]
        # The last cell is always empty: tables that a shard doesn't have point there.
        taken = np.concatenate([*bits, np.zeros(1, np.uint8)]).astype(bool)
        self._number = np.where(taken, np.cumsum(taken, dtype=np.int32) - 1, -1).astype(np.int32)
        self._sizes = np.ones((len(parts), depth), np.uint64)
        self._starts = np.full((len(parts), depth), len(taken) - 1, np.int64)
        start = 0
        for k, part in enumerate(parts):
            for level, size in enumerate(part.sizes):
                self._sizes[k, level], self._starts[k, level] = size, start
                start += size

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, -1 for keys of other shards and unknown ones."""
        shard = shard_of(keys, self.shards) - self.first
        found = np.full(len(keys), -1, np.int64)
        left = np.flatnonzero((shard >= 0) & (shard < len(self._sizes)))
        for level in range(self._sizes.shape[1]):
            own = shard[left]
            at = self._starts[own, level] + (mixed(keys[left], level + 1) % self._sizes[own, level]).astype(np.int64)
            found[left] = self._number[at]
            left = left[found[left] < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
