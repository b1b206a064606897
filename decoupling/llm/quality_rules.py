"""Quality filtering by rules that vote, weighed by how far they can be trusted.

Each rule votes to reject a document or abstains. No rule is right always, and no
labels are needed: expectation-maximisation finds how often each rule rejects good
and bad documents, from how the rules agree over the whole corpus. Every fault is
measured in two ways, so that rules can confirm each other; a rule that others never
confirm loses its say. A document that rules reject is then judged by its posterior
probability; all others are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoupling.llm.batches import text_slices, texts_of
from decoupling.llm.scratch import written

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_marks", "n_capitals")
SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in SIGNALS)

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?~^=+"
CAPITALS = bytes(range(65, 91))
REPEAT_WINDOW = 8

# Rules by name: what is divided by what, and the value from which the rule votes to reject. Below it, it
# abstains: each rule knows one fault and can't vouch for a text.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.2),
    "symbols_among_letters": ("n_symbols", "word_chars", 0.03),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.5),
    "repeated_runs": ("n_repeat_words", "n_words", 0.3),
    "few_distinct_words": ("n_words - n_distinct", "n_words", 0.8),
    "marks": ("n_marks", "n_words", 0.3),
    "marks_among_letters": ("n_marks", "word_chars", 0.05),
    "capitals": ("n_capitals", "word_chars", 0.5),
    "capitals_in_words": ("n_capitals", "n_words", 2.5),
    "long_words": ("word_chars", "n_words", 20),
    "long_distinct_words": ("word_chars", "n_distinct", 25),
    "few_words": ("-n_words", "1", -3),
    "few_letters": ("-word_chars", "1", -20),
}


def _words_in_repeats(words: list[bytes]) -> int:
    """Words inside windows of eight that occur twice or more; windows are ranked by doubling their width, which is exact."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    codes: dict[bytes, int] = {}
    rank = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    if len(codes) == len(words):
        return 0
    width = 1
    while width < REPEAT_WINDOW:
        rank = np.unique(rank[:-width] * len(words) + rank[width:], return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(np.bincount(rank)[rank] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + REPEAT_WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def text_signals(text: str) -> tuple[int, ...]:
    """The values of SIGNALS for one text; words are separated by ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    count = lambda kinds: len(data) - len(data.translate(None, kinds))
    return (
        len(words),
        len(text) - count(b" \t\n\v\f\r"),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        _words_in_repeats(words),
        len(lines),
        len(set(words)),
        count(MARKS),
        count(CAPITALS),
    )


def document_signals(docs: DataFrame) -> DataFrame:
    """doc_id and SIGNALS of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = np.array([text_signals(text) for text in texts_of(batch)], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T.copy())], names=["doc_id", *SIGNALS])

    return docs.select("doc_id", "text").mapInArrow(measure, SCHEMA)


def _vote(rule: str) -> Column:
    """1 to reject, 0 to abstain, also where the measure is undefined."""
    measure, by, reject = RULES[rule]
    return F.coalesce((F.expr(f"try_divide({measure}, {by})") >= reject).cast("int"), F.lit(0))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a document is good, for each combination of votes.

    `patterns` has one row of votes per distinct combination, `counts` its documents.
    There is one class of good documents and one for each kind of fault, and each class has
    its own rate of rejections by each rule. The classes start from what rules agree on:
    documents with two or more rejections, told apart by the busiest rule among them. All
    rejected documents are then judged anew in each round; the others are good.
    """
    votes = patterns.sum(axis=1)
    busiest = np.where(votes > 1, (patterns * (1 + counts @ patterns)).argmax(axis=1), -1)
    kinds = np.unique(np.append(-1, busiest))  # the good ones come first
    belongs = (busiest[:, None] == kinds).astype(float)
    for _ in range(rounds):
        held = belongs * counts[:, None]
        rates = (held.T @ patterns + 0.1) / (held.sum(axis=0)[:, None] + 0.2)
        likely = patterns @ np.log(rates).T + (1 - patterns) @ np.log(1 - rates).T + np.log(held.sum(axis=0) + 0.1)
        belongs = np.exp(likely - likely.max(axis=1, keepdims=True))
        belongs /= belongs.sum(axis=1, keepdims=True)
        belongs[votes == 0] = kinds == -1
    return belongs[:, 0]


def judged_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Every document with its signals, its votes, `quality` (probability of being good) and `kept`.

    `docs` needs doc_id and text; other columns are ignored. A document that no rule
    rejects is kept, however much of the corpus is bad; any other is kept if its quality
    is at least `least`. A text without words, null included, is measured as all zeros;
    rules that divide by them abstain. Repeated rows are judged alike.
    """
    voted = written(document_signals(docs), "signals").withColumns({f"vote_{rule}": _vote(rule) for rule in RULES})
    names = [f"vote_{rule}" for rule in RULES]
    # At most two to the power of the number of rules rows.
    table = voted.groupBy(*names).count().orderBy(*names).collect()
    if not table:
        return voted.withColumns({"quality": F.lit(0.0), "kept": F.lit(False)})
    patterns = np.array([row[:-1] for row in table], np.int64)
    quality = fit_votes(patterns, np.array([row[-1] for row in table], np.float64))
    rows = [(*votes, q) for votes, q in zip(patterns.tolist(), quality.tolist())]
    judged = docs.sparkSession.createDataFrame(rows, ", ".join(f"{name} int" for name in names) + ", quality double")
    return voted.join(F.broadcast(judged), names).withColumn("kept", F.col("quality") >= least)
