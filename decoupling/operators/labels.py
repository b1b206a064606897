"""Breakdown labels: days on which a series decouples from the benchmark.

A trigger fires when the rolling correlation is low and has just fallen
sharply; each trigger is held for a dwell of rows. A second rule, based on a
global volatility quantile, is offered for comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoupling.functions import indicator, scalars
from decoupling.operators.features import feature_frame, ordered, trailing
from decoupling.operators.rolling import BothBelow, Change

CORR_THRESHOLD = 0.1
DELTA_THRESHOLD = -0.3
DELTA_WINDOW = 10
DWELL_WINDOW = 5


def correlation_delta(df: DataFrame, lag: int = DELTA_WINDOW, source: str = "rolling_corr", out: str = "corr_delta", key: str = "symbol", order: str = "date") -> DataFrame:
    """The value minus the same series' value `lag` rows earlier."""
    return df.withColumn(out, F.col(source) - F.lag(source, lag).over(ordered(key, order)))


def breakdown_trigger(
    df: DataFrame, corr_threshold: float = CORR_THRESHOLD, delta_threshold: float = DELTA_THRESHOLD, corr: str = "rolling_corr", delta: str = "corr_delta", out: str = "trigger"
) -> DataFrame:
    """1 where correlation < corr_threshold and its change < delta_threshold (both strict)."""
    cond = (F.col(corr) < F.lit(corr_threshold)) & (F.col(delta) < F.lit(delta_threshold))
    return df.withColumn(out, indicator(cond))


def breakdown_labels(df: DataFrame, dwell: int = DWELL_WINDOW, trigger: str = "trigger", out: str = "label", key: str = "symbol", order: str = "date") -> DataFrame:
    """1 where a trigger fired on the row or on any of the series' dwell - 1 preceding rows."""
    if dwell <= 1:
        return df.withColumn(out, F.col(trigger).cast("int"))
    return df.withColumn(out, F.max(trigger).over(trailing(dwell, key, order)).cast("int"))


def labelled_features(*panel, **given) -> DataFrame:
    """`feature_frame` of the same arguments with corr_delta, trigger and label, before any row is dropped.

    The labels are found in the pass that takes the trailing statistics, so the features aren't shuffled again.
    """
    limits = (("rolling_corr", CORR_THRESHOLD), ("corr_delta", DELTA_THRESHOLD))
    found = [Change("rolling_corr", DELTA_WINDOW, "corr_delta"), BothBelow(limits, DWELL_WINDOW, "label")]
    frame = breakdown_trigger(feature_frame(*panel, more=found, **given))
    return frame.withColumn("label", F.col("label").cast("int"))


def rank_values(values: DataFrame, column: str, ranks: list[int], accuracy: int = 10000, gather_limit: int = 100_000, max_passes: int = 8) -> dict[int, float]:
    """Exact order statistics (0-based ranks, ascending, NULLs left out) of a column.

    The column is never gathered: each pass asks Spark's quantile sketch for two
    values a <= b that bracket the wanted ranks (its rank error is at most
    m / accuracy over m candidate rows), then checks the bracket with exact
    counts. A rank that falls on a or b (inside a run of ties) is settled at
    once; the remaining candidates are the rows strictly between a and b, so a
    value repeated in a third of all rows never stalls the search. Each pass
    shrinks the candidates by about accuracy / 4. Once at most `gather_limit`
    candidates remain they are ranked by one small window.
    """
    v = F.col("v")
    cand = values.select(F.col(column).cast("double").alias("v")).where(v.isNotNull())
    wanted = sorted(set(ranks))
    found: dict[int, float] = {}
    offset = 0
    m = cand.count()
    for _ in range(max_passes):
        if not wanted or m <= gather_limit:
            break
        slack = 2.0 * m / accuracy + 2.0
        lo_q = min(max((wanted[0] - offset - slack) / m, 0.0), 1.0)
        hi_q = min(max((wanted[-1] - offset + slack) / m, 0.0), 1.0)
        a, b = cand.agg(F.percentile_approx(v, F.array(F.lit(lo_q), F.lit(hi_q)), F.lit(accuracy)).alias("p")).first()["p"]
        c = cand.agg(
            F.count_if(v < F.lit(a)).alias("lt_a"),
            F.count_if(v <= F.lit(a)).alias("le_a"),
            F.count_if(v < F.lit(b)).alias("lt_b"),
            F.count_if(v <= F.lit(b)).alias("le_b"),
        ).first()
        lt_a, le_a, lt_b, le_b = (offset + c[k] for k in ("lt_a", "le_a", "lt_b", "le_b"))
        for r in list(wanted):
            if lt_a <= r < le_a:
                found[r] = a
            elif lt_b <= r < le_b:
                found[r] = b
        wanted = [r for r in wanted if r not in found]
        if not wanted:
            break
        low_ok = all(r >= le_a for r in wanted)
        high_ok = all(r < lt_b for r in wanted)
        cond = F.lit(True)
        if low_ok:
            cond = cond & (v > F.lit(a))
            new_offset = le_a
        else:
            new_offset = offset
        if high_ok:
            cond = cond & (v < F.lit(b))
        upper = lt_b if high_ok else offset + m
        if not (low_ok or high_ok):
            break
        cand, offset, m = cand.where(cond), new_offset, upper - new_offset
    if wanted:
        pos = F.row_number().over(Window.orderBy("v")) - 1 + F.lit(offset)
        rows = cand.select("v", pos.alias("r")).where(F.col("r").isin(wanted)).collect()
        found.update({r["r"]: r["v"] for r in rows})
    return found


def exact_quantile(values: DataFrame, column: str, q: float, **kwargs) -> float | None:
    """The q quantile of a column by linear interpolation between order statistics at q(n - 1); NULL-free rows only."""
    n = values.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    got = rank_values(values, column, [lo, hi], **kwargs)
    return got[lo] + (got[hi] - got[lo]) * (pos - lo)


def volatility_quantile(features: DataFrame, q: float = 0.8, exact: bool = True, accuracy: int = 10000) -> Column:
    """The q quantile of volatility over all rows, as a column.

    Exact: linear interpolation between order statistics at position q(n - 1),
    found by `exact_quantile` and used as a literal. Approximate: Spark's
    quantile sketch as a scalar subquery; its rank error is at most n / accuracy.
    """
    if exact:
        return F.lit(exact_quantile(features, "volatility", q)).cast("double")
    return scalars(features.agg(F.percentile_approx(F.col("volatility"), F.lit(q), F.lit(accuracy)).alias("q")))["q"].cast("double")


def quantile_labels(features: DataFrame, q: float = 0.8, corr_below: float = 0.2, exact: bool = True) -> DataFrame:
    """1 where rolling_corr < corr_below and volatility is above its global q quantile."""
    quant = volatility_quantile(features, q, exact)
    label = indicator((F.col("rolling_corr") < F.lit(corr_below)) & (F.col("volatility") > quant))
    return features.select("date", "symbol", quant.alias("q"), label.alias("label"))


def runs(df: DataFrame, flag: str, key: str = "symbol", order: str = "date", run: str = "run_id") -> DataFrame:
    """Numbers the maximal runs of flag = 1 within each series.

    Rows outside a run get a NULL run id. A run's id is the count of non-flagged
    rows before it, which is constant along the run.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    breaks = F.sum(F.when(F.col(flag) == 1, 0).otherwise(1)).over(w)
    return df.withColumn(run, F.when(F.col(flag) == 1, breaks))
