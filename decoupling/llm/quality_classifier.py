"""Document quality from the document itself and from the site it comes from.

A logistic classifier, fitted on labelled documents, gives each document's own
evidence. Sites, and languages within sites, add theirs: the mean evidence of their
documents, shrunk towards the level above by as much as the corpus shows sites to
be alike. A site with few documents says little, a large one speaks for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoupling.llm.batches import text_slices, texts_of
from decoupling.llm.quality_rules import SIGNALS, text_signals
from decoupling.llm.scratch import written
from decoupling.llm.words import words_of

# Labelled documents that the classifier is fitted on at most; which ones depends on their ids' hashes alone.
TRAINING_DOCUMENTS = 20_000

# Words that tell the classes apart best, and the least gain in log-likelihood that isn't put down to chance.
TELLING_WORDS = 256
WORD_GAIN = 5.0

# Quantiles of each measure at which the classifier may change its mind.
STEPS = (0.02, 0.1, 0.5, 0.9, 0.98)

# A site counts as at least this many average documents' worth of prior belief.
LEAST_PRIOR = 20.0


def _measures(text: str) -> list[float]:
    """Shares and sizes that don't depend on the language."""
    own = dict(zip(SIGNALS, text_signals(text)))
    words, lines, chars = max(own["n_words"], 1), max(own["n_lines"], 1), max(own["word_chars"], 1)
    by_word = [own[name] / words for name in ("n_symbols", "n_repeat_words", "n_distinct", "n_marks", "word_chars")]
    return [np.log1p(own["n_words"]), own["n_dup_lines"] / lines, own["n_capitals"] / chars, *by_word]


def _telling_words(sample: DataFrame) -> list[bytes]:
    """Words whose presence differs most between good and other documents, by the likelihood ratio."""

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [(word, good) for text, good in zip(texts_of(batch), batch.column("good").to_pylist()) for word in set(words_of(text))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.int32())], names=["word", "good"]
            )

    totals = sample.agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).first()
    counts = sample.select("text", "good").mapInArrow(present, "word binary, good int").groupBy("word").agg(F.sum("good").alias("g"), F.sum(1 - F.col("good")).alias("b"))
    part = lambda n, total: n * F.log((n + 0.5) / (total * (F.col("g") + F.col("b")) / (totals.good + totals.bad) + 0.5))
    scored = counts.select("word", (part(F.col("g"), totals.good) + part(F.col("b"), totals.bad)).alias("told")).where(F.col("told") >= WORD_GAIN)
    return [bytes(row.word) for row in scored.orderBy(F.desc("told"), "word").limit(TELLING_WORDS).collect()]


def _features(texts: list[str], words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Measures, and which of the words each text has."""
    codes = {word: k for k, word in enumerate(words)}
    has = np.zeros((len(texts), len(words)), np.float32)
    for k, text in enumerate(texts):
        has[k, [codes[word] for word in codes.keys() & set(words_of(text))]] = 1
    return np.array([_measures(text) for text in texts], np.float32).reshape(len(texts), -1), has


def _design(measures: np.ndarray, has: np.ndarray, steps: np.ndarray) -> np.ndarray:
    over = (measures[:, :, None] > steps[None]).reshape(len(measures), -1)
    return np.hstack([np.ones((len(measures), 1)), over, has])


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5, rounds: int = 25) -> np.ndarray:
    """Weights by Newton's method; the first column is the intercept and isn't shrunk."""
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def document_evidence(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """doc_id, source, lang and `own`: the probability, by its text alone, that a document is good.

    Good documents have quality 1 and aren't toxic. Without labels of both kinds all have probability one half.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    known = labels.where("quality is not null").select("doc_id", good.alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents)
    sample = written(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled-documents")
    both = sample.agg(F.min("good"), F.max("good")).first()
    columns = docs.select("doc_id", "source", "lang", "text")
    if both[0] == both[1]:
        return columns.select("doc_id", "source", "lang", F.lit(0.5).alias("own"))
    words = _telling_words(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            measures, has = _features(texts_of(batch), words)
            rows = np.hstack([measures, has])
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array([row.tobytes() for row in rows], pa.binary())], names=["good", "row"])

    fitted = sample.orderBy("doc_id").select("good", "text").mapInArrow(describe, "good int, row binary").collect()
    rows = np.frombuffer(b"".join(bytes(row.row) for row in fitted), np.float32).reshape(len(fitted), -1)
    measures, has = rows[:, : rows.shape[1] - len(words)], rows[:, rows.shape[1] - len(words) :]
    steps = np.quantile(measures, STEPS, axis=0, method="lower").T
    weights = _fit_logistic(_design(measures, has, steps), np.array([row.good for row in fitted], np.float64))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            total = _design(*_features(texts_of(batch), words), steps) @ weights
            own = pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), batch.column("lang"), own], names=["doc_id", "source", "lang", "own"])

    return columns.mapInArrow(judge, "doc_id long, source string, lang string, own double")


def _log_odds(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def _prior_documents(groups: DataFrame) -> float:
    """How many documents the level above is worth: few if groups differ much, many if they are alike.

    `groups` has n and total, the sum of its documents' probabilities. The variance between
    groups is what remains after the variance that chance gives means of so many documents.
    """
    all_n, all_total, n_groups = groups.agg(F.sum("n"), F.sum("total"), F.count("*")).first()
    mean = all_total / all_n
    within = mean * (1 - mean)
    spread = groups.agg(F.sum(F.col("n") * (F.col("total") / F.col("n") - mean) ** 2)).first()[0]
    between = max(0.0, spread - (n_groups - 1) * within) / all_n
    return max(LEAST_PRIOR, within / between if between > within * 1e-9 else 1e9)


def judged_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Every document's probability of being good, given its text, its site and its language there.

    `docs` needs doc_id, text, source and lang, `labels` doc_id, quality and toxic; other
    columns are ignored. One row per document: doc_id, own (by the text alone), site (the
    shrunk mean of its source and language), quality and kept (quality of at least
    `least`). A null source or language is a site or language of its own; a null text is
    empty. Repeated rows are judged alike.
    """
    judged = written(document_evidence(docs, labels, training_documents), "document-evidence")
    paths = judged.groupBy("source", "lang").agg(F.count("*").alias("n"), F.sum("own").alias("total"))
    paths = written(paths, "site-evidence")
    if paths.isEmpty():
        return judged.select("doc_id", "own", F.col("own").alias("site"), F.col("own").alias("quality"), F.lit(True).alias("kept"))
    sites = paths.groupBy("source").agg(F.sum("n").alias("site_n"), F.sum("total").alias("site_total"))
    mean = paths.agg(F.sum("total") / F.sum("n")).first()[0]
    site_prior = _prior_documents(sites.select(F.col("site_n").alias("n"), F.col("site_total").alias("total")))
    path_prior = _prior_documents(paths)
    site = (F.col("site_total") + site_prior * mean) / (F.col("site_n") + site_prior)
    path = (F.col("total") + path_prior * site) / (F.col("n") + path_prior)
    sites = sites.withColumnRenamed("source", "_source")
    levels = paths.join(sites, F.col("source").eqNullSafe(F.col("_source")))
    levels = levels.select("_source", F.col("lang").alias("_lang"), path.alias("site"))
    joined = judged.join(levels, F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang")), "left")
    total = _log_odds(F.col("own")) + _log_odds(F.col("site")) - _log_odds(F.lit(mean))
    quality = 1 / (1 + F.exp(-total))
    return joined.select("doc_id", "own", "site", quality.alias("quality"), (quality >= least).alias("kept"))
