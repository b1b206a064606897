"""Named queries over the price panel: repair steps, returns, correlation, index and labels.

Each function takes a session and the folder holding the landed feeds and
returns a DataFrame. None of them writes; they are plans over the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoupling.operators import cleaning
from decoupling.operators.features import daily_inputs, index_on_calendar, simple_returns as add_returns, log_returns as add_log_returns
from decoupling.operators.features import rolling_volatility as add_volatility
from decoupling.plans import inputs
from decoupling.sources.quotes import fill_gaps, missing_cells
from decoupling.sources.tables import PRICE_FIELDS, PRICES
from decoupling.workspace import bounded_broadcast


def missing_count(spark: SparkSession, source: str) -> DataFrame:
    """NULL cells per price column in the panel before and after the repair."""
    raw = {c: f"raw_{c}" for c in PRICE_FIELDS}
    panel = inputs.lazy_raw_panel(spark, source).withColumns({kept: F.col(c) for c, kept in raw.items()})
    counts = missing_cells(fill_gaps(panel, PRICE_FIELDS), [*raw, *raw.values()])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(kept).alias("before"), F.col(c).alias("after")) for c, kept in raw.items()])))


def forward_fill(spark: SparkSession, source: str) -> DataFrame:
    """Each raw close, else the latest earlier known close of the same symbol."""
    raw = inputs.lazy_raw_panel(spark, source)
    return cleaning.forward_fill(raw, "close", "close_filled").select("date", "symbol", "close_filled")


def backward_fill(spark: SparkSession, source: str) -> DataFrame:
    """Each raw close, else the earliest later known close of the same symbol."""
    raw = inputs.lazy_raw_panel(spark, source)
    return cleaning.backward_fill(raw, "close", "close_filled").select("date", "symbol", "close_filled")


def interpolate_linear(spark: SparkSession, source: str) -> DataFrame:
    """Missing closes on straight lines between known neighbours, by row position."""
    raw = inputs.lazy_raw_panel(spark, source)
    return cleaning.interpolate_linear(raw, "close", "close_filled").select("date", "symbol", "close_filled")


def slice_series(spark: SparkSession, source: str, symbol: str | None = None, start=None, end=None) -> DataFrame:
    """Panel rows of one symbol with start <= date <= end.

    Defaults: the non-benchmark symbol with the most rows (ties to the smaller
    name), from its first date to 365 days later.
    """
    panel = inputs.lazy_panel(spark, source)
    bench = inputs.benchmark_of(spark, source)
    if symbol is None:
        sizes = panel.where(F.col("symbol") != F.lit(bench)).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first"))
        top = sizes.orderBy(F.desc("n"), F.asc("symbol")).limit(1).first()
        if top is None:
            return spark.createDataFrame([], PRICES)
        symbol = top["symbol"]
        start = top["first"] if start is None else start
    if start is None:
        start = panel.where(F.col("symbol") == F.lit(symbol)).agg(F.min("date")).first()[0]
    if end is None:
        end = F.date_add(F.lit(start), 365)
    else:
        end = F.lit(end)
    return panel.where((F.col("symbol") == F.lit(symbol)) & (F.col("date") >= F.lit(start)) & (F.col("date") <= end))


def simple_returns(spark: SparkSession, source: str) -> DataFrame:
    """Daily simple return of every panel row."""
    return add_returns(inputs.lazy_panel(spark, source)).select("date", "symbol", "returns")


def log_returns(spark: SparkSession, source: str) -> DataFrame:
    """Daily log return of every panel row."""
    return add_log_returns(inputs.lazy_panel(spark, source)).select("date", "symbol", "log_returns")


def rolling_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Trailing 20-row sample deviation of the simple returns of every series."""
    df = add_volatility(add_returns(inputs.lazy_panel(spark, source)))
    return df.select("date", "symbol", "volatility")


def align_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Each series' return beside the benchmark's return on the same trading date."""
    q = inputs.quotes(spark, source)
    cal = inputs.trading_calendar(q)
    panel = inputs.price_panel(q, cal)
    bench = inputs.benchmark_of(spark, source)
    days = bounded_broadcast(daily_inputs(panel, inputs.lazy_index(spark, source), bench, cal).select("date", "bench_ret"))
    df = add_returns(panel.select("date", "symbol", "close"), out="ret")
    return df.join(days, "date", "left").select("date", "symbol", "ret", "bench_ret")


def rolling_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Trailing 60-slot correlation of each series' returns with the benchmark's."""
    return inputs.lazy_feature_frame(spark, source).select("date", "symbol", "rolling_corr")


def rolling_zscore(spark: SparkSession, source: str) -> DataFrame:
    """Trailing 120-row z-scores of the correlation and of the volatility."""
    return inputs.lazy_feature_frame(spark, source).select("date", "symbol", "corr_zscore", "vol_zscore")


def attach_index(spark: SparkSession, source: str) -> DataFrame:
    """The carried-forward volatility index on every panel row."""
    q = inputs.quotes(spark, source)
    cal = inputs.trading_calendar(q)
    days = bounded_broadcast(index_on_calendar(cal, inputs.lazy_index(spark, source)).select("date", "vix"))
    return inputs.price_panel(q, cal).select("date", "symbol").join(days, "date", "left")


def index_delta(spark: SparkSession, source: str) -> DataFrame:
    """The carried-forward index and its daily change, one row per trading date."""
    return index_on_calendar(inputs.lazy_calendar(spark, source), inputs.lazy_index(spark, source))


def correlation_delta(spark: SparkSession, source: str) -> DataFrame:
    """Change of each series' rolling correlation over the last ten rows."""
    return inputs.lazy_feature_frame(spark, source).select("date", "symbol", "corr_delta")


def breakdown_trigger(spark: SparkSession, source: str) -> DataFrame:
    """1 on rows where the correlation is low and has just fallen sharply."""
    return inputs.lazy_feature_frame(spark, source).select("date", "symbol", "trigger")


def breakdown_labels(spark: SparkSession, source: str) -> DataFrame:
    """Breakdown label of every panel row, each trigger held for five rows."""
    return inputs.lazy_feature_frame(spark, source).select("date", "symbol", "label")


def breakdown_view(spark: SparkSession, source: str) -> DataFrame:
    """(date, symbol, rolling_corr, label): on which days did each series decouple?"""
    return inputs.lazy_feature_frame(spark, source).select("date", "symbol", "rolling_corr", "label")


def drop_incomplete(spark: SparkSession, source: str) -> DataFrame:
    """Panel rows in and feature rows kept, per symbol."""
    kept = F.count_if(inputs.is_complete(inputs.benchmark_of(spark, source)))
    return inputs.lazy_feature_frame(spark, source).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_in"), kept.alias("rows_kept"))


def lazy_features(spark: SparkSession, source: str) -> DataFrame:
    frame = inputs.lazy_feature_frame(spark, source)
    return inputs.complete_rows(frame, inputs.benchmark_of(spark, source))


def feature_vector(spark: SparkSession, source: str) -> DataFrame:
    """Each feature row as its key and the eight features in fixed order."""
    from decoupling.sources.tables import FEATURE_COLUMNS

    return lazy_features(spark, source).select("date", "symbol", F.array(*FEATURE_COLUMNS).alias("features"))
