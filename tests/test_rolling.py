"""Trailing statistics against plain pandas frames, over made-up series with gaps, ties and a jump."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from decoupling.operators import rolling


def _series(name, n, seed):
    rng = np.random.default_rng(seed)
    x, y = rng.normal(size=(2, n)) * 0.01
    x[rng.random(n) < 0.1] = np.nan
    x[n // 3 : n // 2] = 0.1  # equal values have no deviation
    y[n // 2] = 1e6  # a jump must not blur the frames after it
    return pd.DataFrame({"symbol": name, "date": [dt.date(2020, 1, 1) + dt.timedelta(k) for k in range(n)], "x": x, "y": y})


def test_statistics_equal_those_of_each_frame_taken_alone(spark):
    given = pd.concat([_series(name, n, k) for k, (name, n) in enumerate([("A", 700), ("B", 1), ("C", 90), ("MKT", 300)])])
    rows = [tuple(None if v != v else v for v in row) for row in given.sample(frac=1, random_state=1).itertuples(index=False)]
    df = spark.createDataFrame(rows, "symbol string, date date, x double, y double")
    stats = [rolling.Deviation("x", 20, "sd"), rolling.Correlation("x", "y", 30, "corr", apart="MKT"), rolling.ZScore("x", 40, "z")]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "64")  # series reach over several batches
    try:
        plan = rolling.with_trailing(df, stats)
        found = {(r.symbol, r.date): r for r in plan.collect()}
    finally:
        spark.conf.set(batch, before)
    assert len(found) == len(given) and "rowframe" not in plan._jdf.queryExecution().executedPlan().toString().lower()
    for name, own in given.groupby("symbol"):
        for k in range(len(own)):
            got, frame = found[name, own["date"].iloc[k]], lambda w: own.iloc[max(0, k - w + 1) : k + 1]
            x, z, pairs = frame(20)["x"].dropna(), frame(40)["x"].dropna(), frame(30).dropna()
            assert (got.sd is None) == (len(x) < 2) and (got.sd is None or np.isclose(got.sd, x.std() if x.nunique() > 1 else 0, rtol=1e-9, atol=0))
            has_z = own["x"].iloc[k] == own["x"].iloc[k] and z.nunique() > 1
            assert (got.z is not None) == has_z and (not has_z or np.isclose(got.z, (own["x"].iloc[k] - z.mean()) / z.std(), rtol=1e-8, atol=1e-12))
            has_corr = name != "MKT" and len(pairs) >= 15 and pairs["x"].nunique() > 1
            assert (got.corr is not None) == has_corr
            if has_corr:
                assert np.isclose(got.corr, np.corrcoef(pairs["x"], pairs["y"])[0, 1], rtol=1e-7, atol=1e-9)
