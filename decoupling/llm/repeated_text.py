"""Passages that repeat across the corpus, found by hashing sentences and lines.

Texts are cut into units at line feeds and sentence ends. Units that read the same
once normalised share a digest; of each digest the occurrence that ranks first stays,
and all others are repeats. Short units repeat by chance or by custom, so only runs
of neighbouring repeats with enough words count as a repeated passage. A passage may
begin and end inside a unit: runs are extended word by word as far as the units next to
them read like those next to the first occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoupling.llm.batches import text_slices, texts_of
from decoupling.llm.scratch import passing_tables, written
from decoupling.workspace import growing

# Fewest words of a repeated passage that is taken out.
MIN_WORDS = 20

# A unit ends with its line, or with a run of marks that white space follows.
_UNIT = re.compile(r"(?:[^\n.!?]++|[.!?]++(?=\S))++[.!?]*+|[.!?]++")
_WORD = re.compile(r"[^\W_]+")

UNIT_SCHEMA = "doc_id long, text_key long, starts array<int>, ends array<int>, sizes array<int>, edges array<int>, digests array<binary>"
WORD_SCHEMA = "doc_id long, text_key long, unit int, words array<string>, starts array<int>, ends array<int>"


def text_units(text: str) -> list[tuple[int, int]]:
    """(start, end) of each sentence or line with a word."""
    return [span for span in (match.span() for match in _UNIT.finditer(text)) if _WORD.search(text, *span)]


def unit_digests(text: str) -> tuple[list[int], list[int], list[int], list[int], list[bytes]]:
    """Where the units of `text_units` start and end, how many words they have, what stands beside them, and what they say.

    Case, punctuation and white space don't count towards the digest. What stands beside a unit is
    told by 15 bits of the word before it and 15 bits of the word after it, zero where there is none.
    """
    import xxhash

    brief = lambda word: 1 + xxhash.xxh32_intdigest(word) % 0x7FFF
    starts, ends, sizes, digests, opening, closing = [], [], [], [], [], [0]
    for match in _UNIT.finditer(text):
        words = _WORD.findall(match[0].lower())
        if words:
            starts.append(match.start())
            ends.append(match.end())
            sizes.append(len(words))
            digests.append(xxhash.xxh3_128_digest(" ".join(words)))
            opening.append(brief(words[0]))
            closing.append(brief(words[-1]))
    edges = [before << 15 | after for before, after in zip(closing, [*opening[1:], 0])] if digests else []
    return starts, ends, sizes, edges, digests


def corpus_units(docs: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """All units of all documents; text_key tells apart different texts under one doc_id.

    The texts are cut once: `store` keeps their units, some 20 bytes each.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            found = list(zip(*map(unit_digests, texts_of(batch))))
            lists = [pa.array(values, pa.list_(kind)) for values, kind in zip(found, (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *lists], names=names)

    names = ["doc_id", "text_key", "starts", "ends", "sizes", "edges", "digests"]
    stored = store(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(cut, UNIT_SCHEMA), "units")
    units = stored.select("doc_id", "text_key", F.posexplode(F.arrays_zip("starts", "ends", "sizes", "edges", "digests")).alias("unit", "of"))
    columns = (F.col(f"of.{many}").alias(one) for many, one in (("starts", "start"), ("ends", "end"), ("sizes", "n_words"), ("edges", "edges"), ("digests", "digest")))
    return units.select("doc_id", "text_key", "unit", *columns)


def unit_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words of the wanted (doc_id, text_key, unit) and where they stand in the text; units that don't exist have no row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            rows = []
            for doc_id, key, numbers, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "units")), texts_of(batch)):
                units = text_units(text)
                for k in numbers:
                    if 0 <= k < len(units):
                        found = list(_WORD.finditer(text, *units[k]))
                        rows.append((doc_id, key, k, [m[0].lower() for m in found], [m.start() for m in found], [m.end() for m in found]))
            columns = list(zip(*rows)) or [()] * len(_WORD_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _WORD_TYPES.values())], names=list(_WORD_TYPES))

    # Plain equality of keys that are never null lets the join keep the partitioning that removes repeated rows.
    keyed = lambda df: df.withColumns({"_id": F.coalesce("doc_id", F.lit(0)), "_no_id": F.col("doc_id").isNull()})
    keys = ["_id", "_no_id", "text_key"]
    texts = keyed(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")).dropDuplicates(keys)
    by_text = keyed(wanted).groupBy(*keys).agg(F.collect_set("unit").alias("units"))
    return texts.join(growing(by_text), keys).select("doc_id", "text_key", "units", "text").mapInArrow(cut, WORD_SCHEMA)


_WORD_TYPES = {"doc_id": pa.int64(), "text_key": pa.int64(), "unit": pa.int32(), "words": pa.list_(pa.string())} | dict.fromkeys(("starts", "ends"), pa.list_(pa.int32()))


def _may_go_on(edge: str, step: int) -> Column:
    """Whether the words next to a run's first or last unit may be alike; they differ for certain if it's false."""
    word = lambda edges: F.shiftright(edges, 15) if step < 0 else F.col(edges).bitwiseAND(0x7FFF)
    own, other = word(f"{edge}.edges"), word(f"{edge}.first.edges")
    return (own != 0) & (own == other)


def _extended(docs: DataFrame, runs: DataFrame, first: DataFrame) -> DataFrame:
    """The runs with the words before and after them that also stand beside the first occurrence.

    n_alike counts all of these words. A neighbour that is itself a first occurrence stays
    whole, since its repeats go: its words count there, but not in n_words, start and end.
    Texts are only looked into where the next word may be alike.
    """
    beside = lambda edge, step: F.struct(
        F.lit(step).alias("step"),
        _may_go_on(edge, step).alias("open"),
        F.struct("doc_id", "text_key", (F.col(f"{edge}.unit") + step).alias("unit")).alias("own"),
        F.struct(f"{edge}.first.doc_id", f"{edge}.first.text_key", (F.col(f"{edge}.first.unit") + step).alias("unit")).alias("other"),
    )
    all_sides = runs.withColumn("side", F.explode(F.array(beside("head", -1), beside("tail", 1)))).drop("head", "tail")
    sides = all_sides.where("side.open")
    wanted = sides.select(F.explode(F.array("side.own", "side.other")).alias("place")).select("place.*")
    words = written(unit_words(docs, wanted), "neighbouring-words")
    place, content = F.struct("doc_id", "text_key", "unit").alias("_place"), F.struct("words", "starts", "ends")
    for name, facts in (
        ("own", first.select(F.col("first").alias("_place"), F.lit(True).alias("stays"))),
        ("own", words.select(place, content.alias("own_words"))),
        ("other", words.select(place, content.alias("other_words"))),
    ):
        same = [F.col(f"side.{name}.{c}").eqNullSafe(F.col(f"_place.{c}")) for c in ("doc_id", "text_key", "unit")]
        sides = sides.join(growing(facts), same, "left").drop("_place")
    ahead = F.col("side.step") > 0
    from_run = lambda column: F.when(ahead, F.col(column)).otherwise(F.reverse(column))
    equal = F.zip_with(from_run("own_words.words"), from_run("other_words.words"), lambda a, b: a.eqNullSafe(b))
    # Counted up to the first word that differs; a missing neighbour has none in common.
    differs = F.array_position(equal, F.lit(False))
    more = F.coalesce(F.when(differs > 0, differs - 1).otherwise(F.size(equal)), F.lit(0)).cast("int")
    more = F.when(F.col("own_words").isNull() | F.col("other_words").isNull(), 0).otherwise(more)
    sides = sides.withColumn("alike", more).withColumn("more", F.when(F.col("stays"), 0).otherwise(F.col("alike")))
    start = F.when(~ahead & (F.col("more") > 0), F.try_element_at("own_words.starts", -F.greatest("more", F.lit(1))))
    end = F.when(ahead & (F.col("more") > 0), F.try_element_at("own_words.ends", F.greatest("more", F.lit(1))))
    own = ["doc_id", "text_key", "run", "n_words", "first_ids"]
    compared = sides.select(*own, F.coalesce(start, "start").alias("start"), F.coalesce(end, "end").alias("end"), "more", "alike")
    closed = all_sides.where("NOT side.open").select(*own, "start", "end", F.lit(0).alias("more"), F.lit(0).alias("alike"))
    return compared.unionByName(closed).groupBy("doc_id", "text_key", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.first("n_words") + F.sum("more")).alias("n_words"),
        F.first("first_ids").alias("first_ids"),
        (F.first("n_words") + F.sum("alike")).alias("n_alike"),
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of which an earlier occurrence exists, as spans of the original texts.

    `docs` needs doc_id and text; other columns are ignored. Occurrences rank by
    doc_id (null first), then by place in the text. One row per passage that is to go:
    doc_id, text_key, start and end (characters of the text), n_words, and first_ids,
    the documents that keep its units. A text without repeats has no row. Rows equal in
    id and text are one document, so such a row is no repeat of the other.
    """
    with passing_tables(docs.sparkSession) as store:
        units = corpus_units(docs, store)
        place = F.struct("doc_id", "text_key", "unit", "edges")
        first = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
        # Read back, the first occurrences leave Spark free to split a digest that is everywhere over many tasks.
        first = written(first, "first-occurrences")
        repeats = units.join(growing(first), "digest").where(place != F.col("first"))
        # Neighbouring units are as far apart as their ranks. Dealt out by text once, they are ranked and gathered where they are.
        document = Window.partitionBy("doc_id", "text_key").orderBy("unit")
        repeats = repeats.repartition("doc_id", "text_key").dropDuplicates(["doc_id", "text_key", "unit"]).withColumn("run", F.col("unit") - F.row_number().over(document))
        runs = repeats.groupBy("doc_id", "text_key", "run").agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("n_words").alias("n_words"),
            F.array_sort(F.collect_set("first.doc_id")).alias("first_ids"),
            F.min(F.struct("unit", "first", "edges")).alias("head"),
            F.max(F.struct("unit", "first", "edges")).alias("tail"),
        )
        # A run with too few words that can't go on at either end is no passage.
        runs = runs.where((F.col("n_words") >= min_words) | _may_go_on("head", -1) | _may_go_on("tail", 1))
        runs = written(runs, "repeated-runs")
    passages = _extended(docs, runs, first)
    return passages.where(F.col("n_alike") >= min_words).drop("run", "n_alike")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the passages' characters taken out of their texts; all rows and columns stay."""
    spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    cuts = passages.groupBy("doc_id", "text_key").agg(spans.alias("cuts"))
    # The documents' own columns stay packed, so that none can clash with the cuts'.
    rows, text = docs.select(F.struct("*").alias("row")), F.col("row.text")
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    # What stands before each cut, from the end of the one before, and what follows the last.
    from_end = lambda k: F.when(k > 0, F.col("cuts")[k - 1]["end"]).otherwise(0)
    before = F.transform("cuts", lambda cut, k: F.substring(text, from_end(k) + 1, cut["start"] - from_end(k)))
    after = F.substring(text, F.element_at("cuts", -1)["end"] + 1, F.length(text))
    kept = F.when(F.col("cuts").isNull(), text).otherwise(F.concat(F.array_join(before, ""), after))
    joined = rows.join(growing(cuts), same, "left")
    return joined.select(*(kept.alias("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
