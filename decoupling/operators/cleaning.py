"""Gap repair within each series: forward fill, backward fill, linear interpolation.

Every method looks only at rows of the same series, so a gap at the start of
one series never takes a value from the series sorted before it. The backward
direction runs over descending dates with a growing frame (linear per series)
instead of an unbounded-following frame (quadratic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _upto(key: str, order, descending: bool = False) -> Window:
    o = F.col(order).desc() if descending else F.col(order)
    return Window.partitionBy(key).orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(df: DataFrame, column: str, out: str | None = None, key: str = "symbol", order: str = "date") -> DataFrame:
    """The value, else the latest earlier non-NULL value of the series, else NULL."""
    return df.withColumn(out or column, F.last(column, ignorenulls=True).over(_upto(key, order)))


def backward_fill(df: DataFrame, column: str, out: str | None = None, key: str = "symbol", order: str = "date") -> DataFrame:
    """The value, else the earliest later non-NULL value of the series, else NULL."""
    return df.withColumn(out or column, F.last(column, ignorenulls=True).over(_upto(key, order, descending=True)))


def interpolate_linear(df: DataFrame, column: str, out: str | None = None, key: str = "symbol", order: str = "date") -> DataFrame:
    """Straight lines between known neighbours by row position within the series.

    A NULL at position i between known values at a < i < b becomes
    c_a + (c_b - c_a)(i - a)/(b - a). Leading NULLs stay NULL; trailing NULLs
    take the last known value.
    """
    pos = F.row_number().over(Window.partitionBy(key).orderBy(order))
    df = df.withColumn("_pos", pos)
    known = F.when(F.col(column).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(column).alias("v")))
    df = df.withColumn("_prev", F.last(known, ignorenulls=True).over(_upto(key, order)))
    df = df.withColumn("_next", F.last(known, ignorenulls=True).over(_upto(key, order, descending=True)))
    a, ca, b, cb = F.col("_prev.p"), F.col("_prev.v"), F.col("_next.p"), F.col("_next.v")
    line = ca + (cb - ca) * (F.col("_pos") - a) / (b - a)
    filled = (
        F.when(F.col(column).isNotNull(), F.col(column))
        .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
        .when(F.col("_next").isNull(), ca)
        .otherwise(line)
    )
    return df.withColumn(out or column, filled).drop("_pos", "_prev", "_next")
