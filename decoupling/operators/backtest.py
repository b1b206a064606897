"""Monthly rebalancing of equally weighted portfolios, as aggregates per series and month.

A portfolio is set up at the close of the last trading day before a month and not
traded until the next. Only one row per series and month is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decoupling.workspace import bounded_broadcast


def trading_months(days: DataFrame) -> DataFrame:
    """(month, set_up_on, next_month) for every month of the calendar except the first."""
    months = days.groupBy(F.trunc("date", "month").alias("month")).agg(F.max("date").alias("last"))
    in_order = Window.orderBy("month")
    return months.select("month", F.lag("last").over(in_order).alias("set_up_on"), F.lead("month").over(in_order).alias("next_month")).where("set_up_on is not null")


def holdings(closes: DataFrame, months: DataFrame) -> DataFrame:
    """(portfolio, month, next_month, symbol, growth) of every series held in a month.

    'all' holds each series with a close on the day the month is set up, 'coupled' those
    of them with label 0. A series without further closes in the month keeps its value.
    """
    ends = closes.groupBy("symbol", F.trunc("date", "month").alias("own_month")).agg(
        F.max("date").alias("set_up_on"), F.max_by(F.struct("close", "label"), "date").alias("end")
    )
    following = F.lead(F.struct("own_month", "end.close")).over(Window.partitionBy("symbol").orderBy("own_month"))
    held = ends.withColumn("later", following).join(bounded_broadcast(months), "set_up_on")
    growth = F.when(F.col("later.own_month") == F.col("month"), F.col("later.close") / F.col("end.close")).otherwise(1.0)
    portfolio = F.explode(F.when(F.col("end.label") == 0, F.array(F.lit("all"), F.lit("coupled"))).otherwise(F.array(F.lit("all"))))
    return held.select(portfolio.alias("portfolio"), "month", "next_month", "symbol", growth.alias("growth"))


def rebalanced(closes: DataFrame, days: DataFrame) -> DataFrame:
    """One row per month and portfolio: n_held, month_return, value, drawdown and turnover.

    `closes` has date, symbol, close (above 0) and label, one row per key; `days` has every
    trading date. A month without holdings returns 0. Turnover is the share of the portfolio
    that is traded when the month is set up, null in the first month.
    """
    months = trading_months(days)
    held = holdings(closes, months)
    key = ["portfolio", "month"]
    totals = held.groupBy(*key).agg(F.count(F.lit(1)).alias("n_held"), F.sum("growth").alias("grown"))
    weighted = held.join(bounded_broadcast(totals), key)
    moves = F.inline(F.array(
        F.struct("month", (1 / F.col("n_held")).alias("weight")),
        F.struct(F.col("next_month").alias("month"), (-F.col("growth") / F.col("grown")).alias("weight")),
    ))
    changes = weighted.select("portfolio", "symbol", moves).groupBy(*key, "symbol").agg(F.sum("weight").alias("change"))
    traded = changes.groupBy(*key).agg((F.sum(F.abs("change")) / 2).alias("traded"))

    every = months.select("month", F.explode(F.array(F.lit("all"), F.lit("coupled"))).alias("portfolio"))
    rows = every.join(totals, key, "left").join(traded, key, "left")
    so_far = Window.partitionBy("portfolio").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("month_return", F.coalesce(F.col("grown") / F.col("n_held") - 1, F.lit(0.0)))
    rows = rows.withColumn("value", F.product(1 + F.col("month_return")).over(so_far))
    first = F.min("month").over(so_far) == F.col("month")
    return rows.select(
        "month", "portfolio", F.coalesce("n_held", F.lit(0)).cast("long").alias("n_held"), "month_return", "value",
        (F.col("value") / F.greatest(F.max("value").over(so_far), F.lit(1.0)) - 1).alias("drawdown"),
        F.when(~first, F.coalesce("traded", F.lit(0.0))).alias("turnover"),
    )
