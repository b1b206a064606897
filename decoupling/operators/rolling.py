"""Trailing statistics of series: deviations, z-scores and correlations over the last rows.

Spark evaluates a moving frame anew for every row, at the price of one aggregate update for each
row in it. Here Spark deals the rows out by series and sorts them, and NumPy takes all frames of
many rows at once. Rows are cut into blocks as long as a frame, so each frame is the end of one
block and the beginning of the next. Moments are added up from both ends of every block and then
joined, which costs the same for a long frame as for a short one. Nothing outside a frame enters
its moments: a jump elsewhere in the series costs no digits, and equal values have no deviation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from decoupling.workspace import by_series


@dataclass
class Values:
    """One column of whole series, in order: values, which of them are there, and each row's place in its series."""

    of: np.ndarray
    there: np.ndarray
    place: np.ndarray


@dataclass
class Moments:
    """Per frame its number of rows, the columns' means, and the summed products of two columns' distances from them."""

    n: np.ndarray
    means: list[np.ndarray]
    products: dict[tuple[int, int], np.ndarray]

    def each(self, change) -> Moments:
        return Moments(change(self.n), [change(m) for m in self.means], {pair: change(p) for pair, p in self.products.items()})

    def joined(self, other: Moments) -> Moments:
        n = self.n + other.n
        share = other.n / np.maximum(n, 1)
        apart = [b - a for a, b in zip(self.means, other.means)]
        means = [a + d * share for a, d in zip(self.means, apart)]
        products = {(i, j): p + other.products[i, j] + apart[i] * apart[j] * self.n * share for (i, j), p in self.products.items()}
        return Moments(n, means, products)


def _running(columns: list[np.ndarray], there: np.ndarray) -> Moments:
    """Moments of each block (a column of the arrays) up to and with each of its rows."""
    n = np.cumsum(there, axis=0, dtype=float)
    found = Moments(n, [np.empty(n.shape) for _ in columns], {(i, j): np.empty(n.shape) for i in range(len(columns)) for j in range(i, len(columns))})
    means = [np.zeros(n.shape[1]) for _ in columns]
    sums = {pair: np.zeros(n.shape[1]) for pair in found.products}
    for t, rows in enumerate(there):
        before = [np.where(rows, column[t] - mean, 0.0) for column, mean in zip(columns, means)]
        means = [mean + d / np.maximum(n[t], 1) for mean, d in zip(means, before)]
        after = [np.where(rows, column[t] - mean, 0.0) for column, mean in zip(columns, means)]
        for (i, j), total in sums.items():
            total += before[i] * after[j]
            found.products[i, j][t] = total
        for kept, mean in zip(found.means, means):
            kept[t] = mean
    return found


def _frames(columns: list[Values], window: int) -> Moments:
    """Moments of each row's frame, over the rows that all columns have."""
    place = columns[0].place
    # Empty places between two series keep a frame from reaching into the series before.
    at = np.arange(len(place)) + (window - 1) * (np.cumsum(place == 0) - 1)
    blocks = at[-1] // window + 1

    def laid(values: np.ndarray) -> np.ndarray:
        out = np.zeros(blocks * window, values.dtype)
        out[at] = values
        return np.ascontiguousarray(out.reshape(blocks, window).T)

    there, values = laid(np.logical_and.reduce([c.there for c in columns])), [laid(c.of) for c in columns]

    def end_of_last_block(moments: np.ndarray) -> np.ndarray:
        out = np.zeros_like(moments)
        out[:-1, 1:] = moments[::-1][1:, :-1]
        return out

    ends = _running([v[::-1] for v in values], there[::-1]).each(end_of_last_block)
    return ends.joined(_running(values, there)).each(lambda moments: moments.T.ravel()[at])


@dataclass(frozen=True)
class Deviation:
    """Sample deviation of the values in the frame; NULL with fewer than two."""

    column: str
    window: int
    out: str

    def inputs(self) -> list[str]:
        return [self.column]

    def over(self, columns: list[Values]) -> tuple[np.ndarray, np.ndarray]:
        found = _frames(columns, self.window)
        return np.sqrt(found.products[0, 0] / np.maximum(found.n - 1, 1)), found.n > 1


@dataclass(frozen=True)
class ZScore(Deviation):
    """Distance of the row's value from the frame's mean in sample deviations; NULL without a value or a deviation."""

    def over(self, columns: list[Values]) -> tuple[np.ndarray, np.ndarray]:
        found = _frames(columns, self.window)
        deviation = np.sqrt(found.products[0, 0] / np.maximum(found.n - 1, 1))
        return (columns[0].of - found.means[0]) / deviation, columns[0].there & (found.n > 1) & ~(deviation <= 0)


@dataclass(frozen=True)
class Correlation:
    """Pearson correlation of the complete pairs in the frame; NULL for the series `apart`, with too few pairs or without variation."""

    y: str
    x: str
    window: int
    out: str
    apart: str

    def inputs(self) -> list[str]:
        return [self.y, self.x]

    def over(self, columns: list[Values]) -> tuple[np.ndarray, np.ndarray]:
        found = _frames(columns, self.window)
        yy, xy, xx = (found.products[pair] for pair in ((0, 0), (0, 1), (1, 1)))
        return np.fmin(np.maximum(xy / np.sqrt(xx * yy), -1.0), 1.0), (found.n >= self.window // 2) & ~(xx <= 0) & ~(yy <= 0)


@dataclass(frozen=True)
class Change:
    """The row's value minus the one `lag` rows earlier; NULL without either."""

    column: str
    lag: int
    out: str

    def inputs(self) -> list[str]:
        return [self.column]

    def over(self, columns: list[Values]) -> tuple[np.ndarray, np.ndarray]:
        (now,) = columns
        return now.of - np.roll(now.of, self.lag), now.there & np.roll(now.there, self.lag) & (now.place >= self.lag)


@dataclass(frozen=True)
class BothBelow:
    """1 where on any row of the frame both columns lay below their limits, else 0."""

    limits: tuple[tuple[str, float], ...]
    window: int
    out: str

    def inputs(self) -> list[str]:
        return [column for column, _ in self.limits]

    def over(self, columns: list[Values]) -> tuple[np.ndarray, np.ndarray]:
        row = np.arange(len(columns[0].of))
        below = np.logical_and.reduce([c.there & (c.of < limit) for c, (_, limit) in zip(columns, self.limits)])
        since = row - np.maximum.accumulate(np.where(below, row, -self.window))
        return ((since < self.window) & (since <= columns[0].place)).astype(float), np.ones(len(row), bool)


Statistic = Deviation | Correlation | Change | BothBelow


def _series_starts(keys: pa.Array) -> np.ndarray:
    """Where each run of equal keys begins."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.diff(codes, prepend=-1))


def _added(rows: pa.RecordBatch, stats: list[Statistic], key: str) -> pa.RecordBatch:
    """The rows of whole series with a column for each statistic; a later one may build on an earlier."""
    starts = _series_starts(rows.column(key))
    place = np.arange(rows.num_rows) - np.repeat(starts, np.diff(starts, append=rows.num_rows))
    for stat in stats:
        columns = []
        for name in stat.inputs():
            column = pc.cast(rows.column(name), pa.float64())
            columns.append(Values(pc.fill_null(column, 0.0).to_numpy(), column.is_valid().to_numpy(zero_copy_only=False), place))
        with np.errstate(all="ignore"):
            value, known = stat.over(columns)
        if isinstance(stat, Correlation):
            known &= pc.fill_null(pc.not_equal(rows.column(key), stat.apart), False).to_numpy(zero_copy_only=False)
        rows = rows.append_column(stat.out, pa.array(value, mask=~known))
    return rows


def with_trailing(df: DataFrame, stats: list[Statistic], key: str = "symbol", order: str = "date", rows: int | None = None) -> DataFrame:
    """Add trailing statistics of each series, all in one pass; a frame is the row and its window - 1 predecessors.

    Missing values take places in a frame but don't count. `rows` sizes the partitions as in `by_series`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the series that the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            last = int(_series_starts(batch.column(key))[-1])
            if last or (held and held[-1].column(key)[-1] != batch.column(key)[0]):
                yield _added(pa.concat_batches([*held, batch.slice(0, last)]), stats, key)
                held = []
            held.append(batch.slice(last))
        if held:
            yield _added(pa.concat_batches(held), stats, key)

    schema = T.StructType([*df.schema.fields, *(T.StructField(stat.out, T.DoubleType()) for stat in stats)])
    return by_series(df, key, rows).sortWithinPartitions(key, order).mapInArrow(run, schema)
