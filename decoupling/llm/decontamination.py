"""Benchmark passages inside documents, found by a prefix-filtered join and exact verification.

A document contains a window of an item only if it contains all of its words, so
the window's rarest word in the corpus is the only one that has to be joined. Where
that word occurs, its place in the window gives the one place where the window can
start; there all words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoupling.llm.batches import text_slices, texts_of
from decoupling.llm.scratch import written
from decoupling.llm.words import words_of

WINDOW_WORDS = 10

# Windows with their item that one pass over the documents looks for; a larger benchmark takes more passes.
PASS_WINDOWS = 500_000

SCHEMA = "doc_id long, text string, n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>"


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, words): every run of `window_words` consecutive words, or all words of a shorter item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [
                (item, b" ".join(words[k : k + window_words]).decode())
                for item, words in zip(batch.column("item_id").to_pylist(), map(words_of, texts_of(batch)))
                for k in range(max(1, len(words) - window_words + 1) if words else 0)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string())], names=["item_id", "words"]
            )

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id string, words string").distinct()


def _word_counts(docs: DataFrame, vocabulary) -> dict[bytes, int]:
    """How often each word of the vocabulary stands in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = {word: k for k, word in enumerate(vocabulary.value)}
        totals = np.zeros(len(codes) + 1, np.int64)
        for batch in text_slices(batches):
            for text in texts_of(batch):
                words = words_of(text)
                totals += np.bincount(np.fromiter((codes.get(w, -1) + 1 for w in words), np.int64, len(words)), minlength=len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(codes))), pa.array(totals[1:])], names=["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {vocabulary.value[row.word]: row.n for row in counted.collect()}


def _find(words: list[bytes], items: dict, places: dict, hit: np.ndarray, found: set[str]) -> None:
    """Mark the words inside occurrences of windows and collect their items."""
    for at in [k for k, word in enumerate(words) if word in places]:
        for before, length in places[words[at]]:
            start = at - before
            if start >= 0 and start + length <= len(words):
                owners = items.get(tuple(words[start : start + length]))
                if owners:
                    hit[start : start + length] = True
                    found.update(owners)


def _index(docs: DataFrame, windows: DataFrame) -> Broadcast:
    """Items by window, and by each window's rarest word its place and the window's length."""
    context = docs.sparkSession.sparkContext
    items: dict[tuple[bytes, ...], list[str]] = {}
    for row in windows.select("item_id", "words").collect():
        items.setdefault(tuple(row.words.encode().split()), []).append(row.item_id)
    counts = _word_counts(docs, context.broadcast(sorted({word for words in items for word in words})))
    places: dict[bytes, set[tuple[int, int]]] = {}
    for words in items:
        at = min(range(len(words)), key=lambda k: (counts[words[k]], words[k], k))
        places.setdefault(words[at], set()).add((at, len(words)))
    return context.broadcast((items, places))


_HITS = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def _searching(index: Broadcast):
    """Adds one pass' hits to those of the passes before."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, places = index.value
        for batch in text_slices(batches):
            sizes, hits, names, spans = [], [], [], []
            earlier = zip(batch.column("item_ids").to_pylist(), batch.column("spans").to_pylist())
            for text, (known, marked) in zip(texts_of(batch), earlier):
                words = words_of(text)
                hit, found = np.zeros(len(words), bool), set(known)
                for span in marked:
                    hit[span["start"] : span["end"]] = True
                _find(words, items, places, hit, found)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                sizes.append(len(words))
                hits.append(int(hit.sum()))
                names.append(sorted(found))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            columns = [pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()), pa.array(names, pa.list_(pa.string())), pa.array(spans, pa.list_(_HITS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), *columns],
                names=["doc_id", "text", "n_words", "n_hit", "item_ids", "spans"],
            )

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every document with the benchmark items found in it.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are
    ignored. One row per document: doc_id, text, n_words, n_hit (words inside any
    occurrence of a window), item_ids (distinct, sorted as strings) and spans (hit
    words, [start, end) from 0). Texts without words, null included, hit nothing;
    neither do items without words or without an id. Repeated rows are judged each
    by itself.
    """
    windows = written(item_windows(benchmark, window_words).where("item_id is not null").distinct(), "benchmark-windows")
    passes = max(1, -(-windows.count() // PASS_WINDOWS))
    # The items of a window that very many share are dealt over all passes, so no pass holds much more than its share.
    dealt = windows.withColumn("pass", F.pmod(F.xxhash64("words", "item_id"), F.lit(passes)))
    found = docs.select("doc_id", "text", F.lit(0).alias("n_words"), F.lit(0).alias("n_hit"), _nothing("string"), _nothing("struct<start:int,end:int>"))
    found = found.toDF("doc_id", "text", "n_words", "n_hit", "item_ids", "spans")
    for k in range(passes):
        found = found.mapInArrow(_searching(_index(docs, dealt.where(F.col("pass") == k))), SCHEMA)
        if k < passes - 1:
            found = written(found, "benchmark-hits")
    return found


def _nothing(kind: str) -> Column:
    return F.array().cast(f"array<{kind}>")
