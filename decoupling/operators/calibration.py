"""Scores turned into probabilities by a monotone curve, fitted exactly and in parallel.

Lay the scores out from high to low and count rows and positives so far: each score
is a point. The best curve that never falls as the score rises is given by the slopes
of the upper hull of these points (least squares, as in isotonic regression). The hull
of all points is the hull of the parts' hulls, so each range of scores is reduced by
itself and one task joins what is left. A hull over counts has few corners: for n rows
at most in the order of n^(2/3), usually far fewer. All comparisons are between whole
numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoupling.operators import metrics

CORNERS = "n long, k long, score double, next_score double"
CURVE = "low double, high double, value double, n_rows long"


def hull(points: Iterable[tuple], corners: list[list]) -> list[list]:
    """The corners of the upper hull of points (n, k, score, next lower score) with rising n, after those given.

    Corners on a straight line are left out. A missing next score is taken from the point that follows.
    """
    for n, k, score, following in points:
        if corners and corners[-1][3] is None:
            corners[-1][3] = score
        while len(corners) > 1:
            (n1, k1, *_), (n2, k2, *_) = corners[-2:]
            if (k2 - k1) * (n - n2) > (k - k2) * (n2 - n1):
                break
            corners.pop()
        corners.append([n, k, score, following])
    return corners


def _points(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        following = [None if np.isnan(s) else s for s in batch["next_score"].astype(float)]
        yield from zip(batch["n"].tolist(), batch["k"].tolist(), batch["score"].tolist(), following)


def _part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield pd.DataFrame(hull(_points(batches), []), columns=["n", "k", "score", "next_score"]).astype({"next_score": float})


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    corners = hull(_points(batches), [[0, 0, None, None]])
    steps = [(b[2], a[3], (b[1] - a[1]) / (b[0] - a[0]), b[0] - a[0]) for a, b in zip(corners, corners[1:])]
    yield pd.DataFrame(steps, columns=["low", "high", "value", "n_rows"])


def fit_curve(scored: DataFrame) -> DataFrame:
    """The curve of (score, label) rows: one value for all scores from `low` to `high`, and how many rows it rests on.

    Rows without a score or a label are left out; without any rows the curve is empty.
    """
    table = metrics.score_table(scored)
    points = table.select((F.col("tp") + F.col("fp")).alias("n"), F.col("tp").alias("k"), "score", F.lit(None).cast("double").alias("next_score"))
    parts = points.repartitionByRange(F.desc("score")).sortWithinPartitions(F.desc("score")).mapInPandas(_part, CORNERS)
    return parts.repartition(1).sortWithinPartitions(F.desc("score")).mapInPandas(_steps, CURVE)


def read_curve(curve: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Scores in rising order, and the curve's value at each."""
    steps = sorted(tuple(row) for row in curve.select("low", "high", "value").collect())
    return np.array([s for low, high, _ in steps for s in (low, high)], float), np.repeat([value for *_, value in steps], 2)


def curve_values(scores: np.ndarray, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The curve at each score: a straight line between two steps, and the nearest end's value beyond the ends."""
    left = np.maximum(np.searchsorted(at, scores, side="right") - 1, 0)
    right = np.minimum(left + 1, len(at) - 1)
    gap = at[right] - at[left]
    share = np.clip((scores - at[left]) / np.where(gap > 0, gap, 1), 0, 1)
    return np.minimum(values[left] + share * (values[right] - values[left]), values[right])


def calibrate(rows: DataFrame, curve: DataFrame, score: str = "p_anom", out: str = "p_calibrated") -> DataFrame:
    """Adds the curve's value at each row's score; null without a score, and everywhere if the curve is empty.

    The curve goes to all executors. Its size is bounded as the module's first lines say.
    """
    at, values = read_curve(curve)
    if not len(at):
        return rows.withColumn(out, F.lit(None).cast("double"))
    shared = rows.sparkSession.sparkContext.broadcast((at, values))

    @F.pandas_udf("double")
    def value_of(scores: pd.Series) -> pd.Series:
        return pd.Series(curve_values(scores.to_numpy(dtype=float, na_value=np.nan), *shared.value))

    return rows.withColumn(out, F.when(F.col(score).isNotNull() & ~F.isnan(score), value_of(score)))
