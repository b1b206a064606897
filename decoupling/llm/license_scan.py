"""License notices in documents: stated phrases, and blocks of text that contain most of a known notice.

A block is any stretch of words that is about as long as the notice, across line ends
too. Blocks and notices are sets of words. A notice's words are ordered by how rare they
are in the corpus; a block that holds enough of them must hold one of the few rarest, so
only blocks around these are joined. Sizes and positions then bound how many words can
match, and the remaining pairs are counted exactly. All of it is Spark expressions.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases by their first word: the phrase and its label.
PHRASES = {
    "gnu": ("gnu general public license", "gpl"),
    "apache": ("apache license", "apache"),
    "cc": ("cc by", "cc-by"),
    "mit": ("mit license", "mit"),
}

# Notices as they are put into works under these licenses.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "mit-notice": "Released under the MIT License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "bsd-conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted",
}

# Share of a notice's words that a block must hold. In short notices one missing word can be the license's name.
CONTAINED = 0.9

_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_OTHER}]"
_GAP = f"[{_OTHER}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _any_of(phrases: list[str]) -> str:
    """A pattern for whole phrases whose words stand consecutively; only A-Z match a-z."""
    return f"(?<!{_WORD})(?i:{'|'.join(_GAP.join(p.split()) for p in phrases)})(?!{_WORD})"


def _n_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, f"[{_OTHER}]"), ""))


def _holds_any(text: Column, words: list[str]) -> Column:
    """Whether a text can hold any of the words; far cheaper than looking for whole words."""
    lowered = F.lower(text)
    return reduce(lambda a, b: a | b, [lowered.contains(word) for word in words])


def _words(text: Column) -> Column:
    """The words of a text in their order, A-Z as a-z."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _GAP), "")


def phrase_places(docs: DataFrame) -> DataFrame:
    """Per document n_words, n_phrases, the words with which the first and last phrase start, and the labels."""
    phrases = [phrase for phrase, _ in PHRASES.values()]
    text, pattern = F.coalesce("text", F.lit("")), _any_of(phrases)
    # Only texts with a phrase's longest word are searched.
    searched = F.when(_holds_any(text, [max(phrase.split(), key=len) for phrase in phrases]), text).otherwise("")
    counted = docs.select("doc_id", _n_words(text).alias("n_words"), searched.alias("text"))
    counted = counted.withColumn("n_phrases", F.regexp_count("text", F.lit(pattern)))
    rest, found = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    last = F.col("n_words") - _n_words(F.element_at(rest, -1)) - _n_words(F.try_element_at(found, F.lit(-1)))
    labels = F.create_map(*(F.lit(part) for word, (_, label) in PHRASES.items() for part in (word, label)))
    named = F.transform(found, lambda phrase: F.element_at(labels, F.lower(F.regexp_extract(phrase, f"^{_WORD}+", 0))))
    some = F.col("n_phrases") > 0
    return counted.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_phrases").cast("long"),
        F.when(some, _n_words(rest[0])).cast("long").alias("first_word"),
        F.when(some, last).cast("long").alias("last_word"),
        F.when(some, F.array_sort(F.array_distinct(named))).otherwise(F.array().cast("array<string>")).alias("phrase_labels"),
    )


def word_ranks(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """The vocabulary's words from the rarest on, by the number of documents in the corpus that have them."""
    known = F.array(*map(F.lit, vocabulary))
    present = docs.select(F.explode(F.array_intersect(_words(F.col("text")), known)).alias("word"))
    counts = {row.word: row["count"] for row in present.groupBy("word").count().collect()}
    return {word: k for k, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


def contained_notices(docs: DataFrame, notices: dict[str, str], contained: float = CONTAINED) -> DataFrame:
    """(doc_id, label, score): the notices of which a block holds at least the share `contained`, and the largest such share.

    A block has as many words as the notice would fill to that share.
    """
    listed = {label: re.findall("[a-z0-9]+", notice.lower()) for label, notice in notices.items()}
    ranks = word_ranks(docs, sorted(set().union(*listed.values())))
    spans = {label: math.ceil(len(words) / contained - 1e-9) for label, words in listed.items()}
    rows, rare = [], set()
    for label, words in listed.items():
        ordered = sorted(set(words), key=ranks.get)
        needed = math.ceil(contained * len(ordered) - 1e-9)
        for word in ordered[: len(ordered) - needed + 1]:
            rare.add(word)
            rows.append((ranks[word], label, [ranks[w] for w in ordered], needed, spans[label]))
    index = docs.sparkSession.createDataFrame(rows, "rank int, label string, notice array<int>, needed int, span int")

    known = F.create_map(*(F.lit(part) for word, rank in ranks.items() for part in (word, rank)))
    ranked = F.transform(_words(F.col("text")), lambda word: F.try_element_at(known, word))
    texts = docs.where(_holds_any(F.col("text"), sorted(rare))).select("doc_id", ranked.alias("ranks"))
    # Each rare word with all words that a block around it can hold, and how many of them stand before it.
    reach, rarest = max(spans.values()) - 1, [ranks[word] for word in sorted(rare)]
    around = lambda rank, at: F.when(
        rank.isin(rarest),
        F.struct(
            rank.alias("rank"),
            F.least(at, F.lit(reach)).alias("before"),
            F.slice("ranks", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)) + reach + 1).alias("near"),
        ),
    )
    places = texts.select("doc_id", F.explode(F.array_compact(F.transform("ranks", around))).alias("place")).select("doc_id", "place.*")
    joined = places.join(F.broadcast(index), "rank")
    shared = lambda words: F.size(F.array_intersect(words, F.col("notice")))
    possible = joined.where(shared(F.col("near")) >= F.col("needed"))
    starts = F.sequence(F.greatest(F.col("before") - F.col("span") + 1, F.lit(0)), F.col("before"))
    most = F.array_max(F.transform(starts, lambda start: shared(F.slice("near", start + 1, F.col("span")))))
    counted = possible.select("doc_id", "label", "needed", most.alias("shared"), F.size("notice").alias("size")).where("shared >= needed")
    return counted.groupBy("doc_id", "label").agg((F.max(F.col("shared") / F.col("size"))).alias("score"))


def license_labels(docs: DataFrame, notices: dict[str, str] | None = None, contained: float = CONTAINED) -> DataFrame:
    """Every document with its license phrases and the notices found in it, wrapped ones included.

    `docs` needs doc_id and text; other columns are ignored. Besides the columns of
    `phrase_places`: labels, those of phrases and notices, and score, the largest share
    of a notice that a block holds, 0 if none holds enough. A null text is empty. Rows
    that share a doc_id each have their own phrases but all notices of that id.
    """
    found = contained_notices(docs, notices or NOTICES, contained)
    by_doc = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("label").alias("_labels"), F.max("score").alias("_score"))
    joined = phrase_places(docs).join(by_doc, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    labels = F.array_sort(F.array_union("phrase_labels", F.coalesce("_labels", F.array().cast("array<string>"))))
    return joined.withColumns({"labels": labels, "score": F.coalesce("_score", F.lit(0.0))}).drop("_doc", "_labels", "_score")
