"""Inputs shared by the named queries: the landed feeds and the panels derived from them.

`lazy_*` builders return a plan over the feed folder without writing anything.
`landed_*` builders run the landing and feature jobs once per session and
source folder, and return the written tables; later queries of the same session
read those tables instead of repeating the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decoupling.operators.features import resolve_benchmark
from decoupling.operators.labels import labelled_features
from decoupling.sources.index import index_table
from decoupling.sources.quotes import price_panel, raw_panel, trading_calendar, valid_keys
from decoupling.sources.tables import FEATURE_COLUMNS, read_table

COMPLETE_FEATURES = [c for c in FEATURE_COLUMNS if c != "vix_delta"]


def quotes(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "quotes")


def benchmark_of(spark: SparkSession, source: str) -> str:
    return resolve_benchmark(valid_keys(quotes(spark, source)))


def lazy_calendar(spark: SparkSession, source: str) -> DataFrame:
    return trading_calendar(quotes(spark, source))


def lazy_panel(spark: SparkSession, source: str) -> DataFrame:
    """The repaired price panel as a plan over the quote feed."""
    q = quotes(spark, source)
    return price_panel(q, trading_calendar(q))


def lazy_raw_panel(spark: SparkSession, source: str) -> DataFrame:
    """The panel before filling, missing values left NULL."""
    q = quotes(spark, source)
    return raw_panel(q, trading_calendar(q))


def lazy_index(spark: SparkSession, source: str) -> DataFrame:
    return index_table(read_table(spark, source, "vol_index"))


def lazy_feature_frame(spark: SparkSession, source: str) -> DataFrame:
    """Every feature and label column of every panel row, before rows are dropped."""
    q = quotes(spark, source)
    cal = trading_calendar(q)
    prices = price_panel(q, cal)
    return labelled_features(prices, lazy_index(spark, source), benchmark_of(spark, source), cal)


def is_complete(benchmark: str) -> Column:
    """Whether a row is a feature row: every feature except vix_delta present; the benchmark never qualifies."""
    cond = F.col("symbol") != F.lit(benchmark)
    for c in COMPLETE_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(frame: DataFrame, benchmark: str) -> DataFrame:
    """The feature rows of a frame."""
    return frame.where(is_complete(benchmark))
