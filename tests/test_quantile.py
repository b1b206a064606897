"""Exact quantile by sketch bracketing, against a brute-force sort of the same values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import types as T

from decoupling.operators.labels import exact_quantile, rank_values

SCHEMA = T.StructType([T.StructField("x", T.DoubleType())])


def frame(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], SCHEMA).repartition(4)


def brute(values, q):
    xs = np.sort(np.array([v for v in values if v is not None], dtype=float))
    return float(np.quantile(xs, q, method="linear"))


@pytest.mark.parametrize("q", [0.0, 0.2, 0.5, 0.8, 0.999, 1.0])
def test_matches_a_full_sort(spark, q):
    rng = np.random.default_rng(7)
    values = list(rng.lognormal(size=3000))
    # Odd rows: a value repeated in a third of all rows, NULLs, and extremes.
    values += [1.0] * 1500 + [None] * 40 + [0.0, -1e300, 1e300]
    got = exact_quantile(frame(spark, values), "x", q, accuracy=50, gather_limit=20)
    assert got == pytest.approx(brute(values, q), rel=1e-12, abs=1e-300)


def test_ranks_inside_a_run_of_ties_settle_at_once(spark):
    values = [2.0] * 2000 + [1.0, 3.0]
    got = rank_values(frame(spark, values), "x", [0, 1, 1000, 2001], accuracy=20, gather_limit=5)
    assert got == {0: 1.0, 1: 2.0, 1000: 2.0, 2001: 3.0}


def test_empty_column_has_no_quantile(spark):
    assert exact_quantile(frame(spark, [None, None]), "x", 0.8) is None


def test_sketch_quantile_rank_is_within_its_bound(spark, sf001):
    from pyspark.sql import functions as F

    from decoupling.plans import jobs

    q = jobs.quantile_labels_approx(spark, sf001).select("q").first()["q"]
    vol = jobs.landed(spark, sf001, "features").select("volatility").where(F.col("volatility").isNotNull())
    n = vol.count()
    c = vol.agg(F.count_if(F.col("volatility") < q).alias("lt"), F.count_if(F.col("volatility") <= q).alias("le")).first()
    target = 0.8 * (n - 1)
    # q sits at ranks lt .. le - 1; the nearest of them must be within 0.001 n of the target.
    nearest = min(max(target, c["lt"]), max(c["le"] - 1, c["lt"]))
    assert abs(nearest - target) <= 0.001 * n
