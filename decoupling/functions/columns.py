"""Column expressions shared by the operators.

Every helper returns a JVM-side Spark expression, so the operators that use them
stay inside whole-stage code generation. Undefined arithmetic (division by zero,
log of a non-positive number, NaN) always comes out as NULL, never as an error or
an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def positive_or_null(c: str | Column) -> Column:
    """The value where it is a number above 0; NULL for NULL, NaN, 0 and below."""
    c = col(c)
    return F.when((c > 0) & ~F.isnan(c), c)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL where den is 0 or either side is NULL or NaN."""
    return F.try_divide(nan_to_null(num), nan_to_null(den))


def log_ratio(num: str | Column, den: str | Column) -> Column:
    """ln(num / den), NULL where the ratio is NULL, 0 or negative."""
    r = ratio(num, den)
    return F.when(r > 0, F.log(r))


def sigmoid(c: str | Column) -> Column:
    """Logistic function, evaluated without overflow for large |c|."""
    c = col(c)
    return F.when(c >= 0, 1.0 / (1.0 + F.exp(-c))).otherwise(F.exp(c) / (1.0 + F.exp(c)))


def softplus(c: str | Column) -> Column:
    """ln(1 + e^c) in the stable form max(c, 0) + ln(1 + e^-|c|)."""
    c = col(c)
    return F.greatest(c, F.lit(0.0)) + F.log1p(F.exp(-F.abs(c)))


def indicator(condition: Column) -> Column:
    """1 where the condition holds, 0 where it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def above(score: str | Column, cutoff: float, inclusive: bool = False) -> Column:
    """1 where score > cutoff (>= when inclusive); NULL scores give 0."""
    s = col(score)
    return indicator(s >= F.lit(cutoff) if inclusive else s > F.lit(cutoff))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def lateness_days(date: str | Column, received_at: str | Column) -> Column:
    """Whole days between a price date and the UTC date it landed, minus 1, floored at 0."""
    return F.greatest(F.datediff(utc_date(received_at), col(date)) - F.lit(1), F.lit(0))


def lateness_bucket(days: str | Column) -> Column:
    """Lateness bucket label: '0', '1-2', '3-9' or '10+'."""
    d = col(days)
    return (
        F.when(d <= 0, F.lit("0"))
        .when(d <= 2, F.lit("1-2"))
        .when(d <= 9, F.lit("3-9"))
        .otherwise(F.lit("10+"))
    )


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Bound a non-NULL value to [lo, hi]; NULL stays NULL."""
    c = col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def scalars(one_row: DataFrame) -> dict[str, Column]:
    """Each column of a one-row DataFrame as a scalar subquery column.

    Spark evaluates the row once and uses its values like literals in the
    outer plan, so attaching a global aggregate needs no join. More than one
    row is an error at run time.
    """
    return {c: one_row.select(c).scalar() for c in one_row.columns}


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """`df` with the columns of a one-row aggregate added to every row."""
    return df.withColumns(scalars(one_row))
