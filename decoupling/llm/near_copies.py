"""Near-copies of documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in few bits differ in fewer still in one of
their halves. Every distinct fingerprint is stored under each half, and looks up
all values within a small distance of its own halves; what it meets there is
compared in full. Equal fingerprints are one entry, so groups of copies cost no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoupling.llm.batches import text_slices, texts_of
from decoupling.llm.components import component_roots
from decoupling.llm.scratch import written
from decoupling.workspace import growing

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_HALF_BITS = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles; zero without words.

    Words are separated by ASCII white space, A-Z count as a-z, and a text shorter
    than a shingle is one shingle.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), ">u8")
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].view(np.uint8)
        set_bits += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint's 64 bits as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(text, shingle_words) for text in texts_of(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _ball(radius: int) -> list[int]:
    """All changes of at most `radius` bits of a half."""
    return [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(_HALF_BITS), r)]


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in `fingerprint` that differ in 1 to `max_distance` bits.

    The halves' radii add up to one less than the distance: whoever differs by more
    than the first radius in the upper half differs by at most the second in the lower.
    """
    upper = F.shiftrightunsigned("fingerprint", _HALF_BITS)
    lower = F.col("fingerprint").bitwiseAND((1 << _HALF_BITS) - 1)
    radii = (max_distance // 2, max_distance - max_distance // 2 - 1)
    stored, asked = [], []
    for half, (value, radius) in enumerate(zip((upper, lower), radii)):
        if radius < 0:
            continue
        keyed = prints.select("fingerprint", F.lit(half).alias("half"), value.alias("value"))
        changes = F.explode(F.array(*(F.lit(change).cast("long") for change in _ball(radius))))
        stored.append(keyed.withColumnRenamed("fingerprint", "b"))
        asked.append(keyed.select(F.col("fingerprint").alias("a"), "half", "value", changes.alias("change")))
    table = stored[0] if len(stored) == 1 else stored[0].union(stored[1])
    questions = asked[0] if len(asked) == 1 else asked[0].union(asked[1])
    questions = questions.select("a", "half", F.col("value").bitwiseXOR(F.col("change")).alias("value"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    met = questions.alias("q").join(
        growing(table).alias("t"),
        (F.col("q.half") == F.col("t.half")) & (F.col("q.value") == F.col("t.value")) & (F.col("a") < F.col("b")) & (distance <= max_distance),
    )
    return met.select("a", "b").distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `max_distance` bits.

    `docs` needs doc_id and text; other columns are ignored. One row per document:
    doc_id, fingerprint (long) and component_id, the smallest doc_id of its group.
    Texts without words share fingerprint zero and so one group. A null doc_id is
    never the smallest unless its whole group has none. Repeated rows stay.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(close_pairs(first, max_distance)).withColumnRenamed("node", "fingerprint")
    linked = first.join(growing(roots), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = linked.join(growing(groups), "root").select("fingerprint", "component_id")
    return prints.join(growing(found), "fingerprint")
