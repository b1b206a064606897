"""The volatility index feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoupling.functions import nan_to_null, scalars


def index_table(vol_index: DataFrame) -> DataFrame:
    """(date, vix) for every index row with a level; nothing is filled here."""
    vix = nan_to_null("level")
    return vol_index.where(F.col("date").isNotNull() & vix.isNotNull()).select("date", vix.alias("vix"))


def missing_levels(vol_index: DataFrame) -> DataFrame:
    """Index rows left out of the table: a NULL or NaN level."""
    return vol_index.where(nan_to_null("level").isNull())


def scan_index(vol_index: DataFrame, start=None, end=None) -> DataFrame:
    """(date, vix) for start <= date < end, NULL levels kept.

    Defaults: the first date, and the last date plus one day, so every row is read.
    """
    bounds = vol_index.agg(F.min("date").alias("lo"), F.date_add(F.max("date"), 1).alias("hi"))
    rows = vol_index.select("date", F.col("level").alias("vix"))
    if start is not None and end is not None:
        return rows.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    b = scalars(bounds)
    lo = b["lo"] if start is None else F.lit(start)
    hi = b["hi"] if end is None else F.lit(end)
    return rows.where((F.col("date") >= lo) & (F.col("date") < hi))
