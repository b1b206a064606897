"""Daily features of a price panel: returns, volatility, benchmark correlation, z-scores, index.

All windows count rows of a series (trading days), never calendar time, and need
the rows dealt out by symbol and sorted by date, so Spark does that once for the
returns and for all trailing statistics. Per-date inputs (the
benchmark's return, the volatility index) form one small table with a row per
trading day, joined by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decoupling.functions import log_ratio, nan_to_null, ratio
from decoupling.operators.rolling import Correlation, Deviation, Statistic, ZScore, with_trailing
from decoupling.sources.quotes import BENCHMARK
from decoupling.workspace import bounded_broadcast, by_series

VOLATILITY_WINDOW = 20
CORRELATION_WINDOW = 60
ZSCORE_WINDOW = 120


def trailing(n: int, key: str = "symbol", order: str = "date") -> Window:
    """The row and its n - 1 predecessors within the series."""
    return Window.partitionBy(key).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)


def ordered(key: str = "symbol", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def simple_returns(df: DataFrame, price: str = "close", out: str = "returns", key: str = "symbol", order: str = "date") -> DataFrame:
    """price / previous row's price - 1; NULL on a series' first row and where undefined."""
    prev = F.lag(price).over(ordered(key, order))
    return df.withColumn(out, ratio(F.col(price), prev) - F.lit(1.0))


def log_returns(df: DataFrame, price: str = "close", out: str = "log_returns", key: str = "symbol", order: str = "date") -> DataFrame:
    """ln(price / previous row's price); NULL on the first row and where the ratio is not positive."""
    prev = F.lag(price).over(ordered(key, order))
    return df.withColumn(out, log_ratio(F.col(price), prev))


def rolling_volatility(
    df: DataFrame, window: int = VOLATILITY_WINDOW, source: str = "returns", out: str = "volatility", key: str = "symbol", order: str = "date"
) -> DataFrame:
    """Sample deviation of the non-NULL values among the row and its window - 1 predecessors.

    NULL with fewer than two values; not annualised.
    """
    return with_trailing(df, [Deviation(source, window, out)], key, order)


def rolling_correlation(
    df: DataFrame,
    window: int = CORRELATION_WINDOW,
    ret: str = "returns",
    bench: str = "bench_ret",
    out: str = "rolling_corr",
    benchmark: str = BENCHMARK,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Trailing correlation of each series' return with the benchmark's on the same dates.

    The panel is dense on the trading calendar inside each series' span, so a
    frame of `window` rows is `window` calendar slots. At least int(window / 2)
    complete pairs are needed. NULL for the benchmark itself.
    """
    return with_trailing(df, [Correlation(ret, bench, window, out, apart=benchmark)], key, order)


def rolling_zscore(
    df: DataFrame, column: str, out: str, window: int = ZSCORE_WINDOW, key: str = "symbol", order: str = "date"
) -> DataFrame:
    """(x - mean) / sample deviation over the row and its window - 1 predecessors.

    NULL values take frame slots but are skipped; NULL when x is NULL, with
    fewer than two values, or with zero deviation.
    """
    return with_trailing(df, [ZScore(column, window, out)], key, order)


def resolve_benchmark(prices: DataFrame, preferred: str = BENCHMARK) -> str:
    """The benchmark symbol: `preferred` if the panel has it, else the smallest symbol.

    The probe reads at most one matching row through a pushed-down filter.
    """
    if prices.where(F.col("symbol") == F.lit(preferred)).limit(1).count() > 0:
        return preferred
    row = prices.agg(F.min("symbol")).first()
    return row[0] if row and row[0] is not None else preferred


def benchmark_returns(prices: DataFrame, benchmark: str) -> DataFrame:
    """(date, bench_ret): the benchmark's simple return on each of its panel dates."""
    own = prices.where(F.col("symbol") == F.lit(benchmark)).select("symbol", "date", "close")
    return simple_returns(own, out="bench_ret").select("date", "bench_ret")


def index_on_calendar(calendar: DataFrame, index: DataFrame) -> DataFrame:
    """(date, vix, vix_delta) on every trading date.

    A date without an index value takes the latest earlier trading date's value;
    index values dated off the calendar are never used. The window runs over
    the per-date table only, one row per trading day.
    """
    days = calendar.select("date").join(index.select("date", nan_to_null("vix").alias("vix")), "date", "left")
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("vix", F.last("vix", ignorenulls=True).over(upto))
    return days.withColumn("vix_delta", F.col("vix") - F.lag("vix").over(Window.orderBy("date")))


def daily_inputs(prices: DataFrame, index: DataFrame, benchmark: str, calendar: DataFrame | None = None) -> DataFrame:
    """One row per trading date: the benchmark return and the carried-forward index."""
    if calendar is None:
        calendar = prices.select("date").distinct()
    days = index_on_calendar(calendar, index)
    return days.join(benchmark_returns(prices, benchmark), "date", "left")


def feature_frame(
    prices: DataFrame,
    index: DataFrame | None,
    benchmark: str | None = None,
    calendar: DataFrame | None = None,
    rows: int | None = None,
    days: DataFrame | None = None,
    keep: tuple[str, ...] = (),
    more: tuple[Statistic, ...] | list[Statistic] = (),
) -> DataFrame:
    """Every feature of every panel row, before the completeness filter.

    Columns: date, symbol, close, returns, log_returns, volatility, bench_ret,
    rolling_corr, corr_zscore, vol_zscore, vix, vix_delta. `calendar` (a table
    with a `date` column, one row per trading day) saves a pass over `prices`.
    `rows`, the panel's approximate row count when known, sizes the partitions
    of the window stage; a panel already partitioned that way is not shuffled
    again. `days`, the result of `daily_inputs`, stands in for the index and the
    benchmark's rows, so that `prices` may be a part of the panel. `keep` names
    more columns of `prices` to pass on, and `more` are statistics built on the features.
    """
    bench = resolve_benchmark(prices) if benchmark is None else benchmark
    days = bounded_broadcast(daily_inputs(prices, index, bench, calendar) if days is None else days)
    df = by_series(prices.select("date", "symbol", "close", *keep), rows=rows)
    df = simple_returns(df)
    df = log_returns(df)
    df = df.join(days, "date", "left")
    stats = [
        Deviation("returns", VOLATILITY_WINDOW, "volatility"),
        Correlation("returns", "bench_ret", CORRELATION_WINDOW, "rolling_corr", apart=bench),
        ZScore("rolling_corr", ZSCORE_WINDOW, "corr_zscore"),
        ZScore("volatility", ZSCORE_WINDOW, "vol_zscore"),
        *more,
    ]
    return with_trailing(df, stats, rows=rows)
