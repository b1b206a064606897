"""Declared schemas of the landed tables and the readers for them.

Tables are read with an explicit schema, so a file whose columns drift fails at
the scan instead of silently changing a type further down the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

VOL_INDEX = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("level", T.DoubleType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("currency", T.StringType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

MODEL_BUNDLE = T.StructType(
    [
        T.StructField("tensor", T.StringType()),
        T.StructField("shape", T.ArrayType(T.LongType())),
        T.StructField("vals", T.ArrayType(T.DoubleType())),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("p_anom", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

# The repaired daily price table (one row per symbol and trading date).
PRICES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# The daily volatility index table.
INDEX = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("vix", T.DoubleType()),
    ]
)

FEATURE_COLUMNS = [
    "returns",
    "log_returns",
    "volatility",
    "rolling_corr",
    "corr_zscore",
    "vol_zscore",
    "vix",
    "vix_delta",
]

FEATURES = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
)

LABELS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("p_anom", T.DoubleType()),
        T.StructField("post_normal", T.DoubleType()),
        T.StructField("post_anomalous", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("flag", T.IntegerType()),
    ]
)

LANDED = {
    "quotes": QUOTES,
    "vol_index": VOL_INDEX,
    "instruments": INSTRUMENTS,
    "deliveries": DELIVERIES,
    "model_bundle": MODEL_BUNDLE,
    "model_scores": MODEL_SCORES,
}

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, `<root>/<name>.parquet`, with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))
