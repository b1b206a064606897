"""Worked values of the formulas on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from decoupling.operators import dataset, features, labels, metrics


def days(n, start=dt.date(2020, 1, 1)):
    return [start + dt.timedelta(days=i) for i in range(n)]


def test_returns_of_five_closes(spark):
    rows = [(d, "A", c) for d, c in zip(days(5), [100.0, 102.0, 101.0, 103.0, 102.0])]
    df = spark.createDataFrame(rows, "date date, symbol string, close double")
    out = features.log_returns(features.simple_returns(df)).orderBy("date").collect()
    assert out[0]["returns"] is None and out[0]["log_returns"] is None
    assert [round(r["returns"], 6) for r in out[1:]] == [0.02, -0.009804, 0.019802, -0.009709]
    assert [round(r["log_returns"], 6) for r in out[1:]] == [0.019803, -0.009852, 0.019608, -0.009756]


def test_undefined_returns_are_null(spark):
    rows = [(d, "A", c) for d, c in zip(days(5), [100.0, 0.0, 101.0, None, 102.0])]
    df = spark.createDataFrame(rows, "date date, symbol string, close double")
    out = features.log_returns(features.simple_returns(df)).orderBy("date").collect()
    assert out[1]["returns"] == -1.0 and out[1]["log_returns"] is None
    assert out[2]["returns"] is None and out[2]["log_returns"] is None
    assert out[3]["returns"] is None and out[4]["returns"] is None


def test_constant_series_gives_zero_volatility_and_null_correlation(spark):
    rows = [(d, s, 0.01, 0.01 if s == "A" else float(i % 3)) for i, d in enumerate(days(80)) for s in ["A", "B"]]
    df = spark.createDataFrame(rows, "date date, symbol string, returns double, bench_ret double")
    out = features.rolling_zscore(features.rolling_correlation(features.rolling_volatility(df), benchmark="MKT"), "rolling_corr", "corr_zscore")
    got = out.where(F.col("date") == days(80)[-1]).orderBy("symbol").collect()
    assert got[0]["volatility"] == 0.0
    assert got[0]["rolling_corr"] is None and got[1]["rolling_corr"] is None
    assert got[0]["corr_zscore"] is None


def test_correlation_needs_thirty_complete_pairs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i, d in enumerate(days(31)):
        ret = None if i == 0 else float(rng.normal())
        rows.append((d, "A", ret, float(rng.normal())))
    df = spark.createDataFrame(rows, "date date, symbol string, returns double, bench_ret double")
    out = features.rolling_correlation(df, benchmark="MKT").orderBy("date").collect()
    assert out[29]["rolling_corr"] is None
    assert out[30]["rolling_corr"] is not None and -1 <= out[30]["rolling_corr"] <= 1


def test_benchmark_falls_back_to_smallest_symbol(spark):
    df = spark.createDataFrame([("BBB",), ("AAA",)], "symbol string")
    assert features.resolve_benchmark(df) == "AAA"


def test_index_value_off_the_calendar_is_not_used(spark):
    cal = spark.createDataFrame([(d,) for d in [dt.date(2020, 1, 3), dt.date(2020, 1, 6)]], "date date")
    # The weekend value below is made up for the test: it lies between the two trading days.
    index = spark.createDataFrame([(dt.date(2020, 1, 4), 30.0)], "date date, vix double")
    out = features.index_on_calendar(cal, index).orderBy("date").collect()
    assert [r["vix"] for r in out] == [None, None]


def test_trigger_at_threshold_is_not_flagged(spark):
    df = spark.createDataFrame([(0.1, -0.5), (0.05, -0.3), (0.05, -0.31), (None, -1.0)], "rolling_corr double, corr_delta double")
    assert [r["trigger"] for r in labels.breakdown_trigger(df).collect()] == [0, 0, 1, 0]


def episode_rows(spark):
    y = [1 if 50 <= t < 70 or 150 <= t < 180 else 0 for t in range(200)]
    return spark.createDataFrame([("A", t, v) for t, v in enumerate(y)], "symbol string, t long, state int")


FILTER_TABLE = [
    (0.1, 0.919708, 0.080292, "N", 0),
    (0.9, 0.511775, 0.488225, "N", 0),
    (0.9, 0.128221, 0.871779, "A", 1),
    (0.9, 0.036664, 0.963336, "A", 1),
    (0.9, 0.023820, 0.976180, "A", 1),
    (0.2, 0.449510, 0.550490, "A", 0),
    (0.1, 0.906502, 0.093498, "N", 0),
]


TIED = [(0.9, 1), (0.9, 0), (0.8, 1), (0.6, 0), (0.5, 1), (0.3, 0), (0.2, 0), (0.1, 0)]


def test_metrics_on_tied_scores(spark):
    df = spark.createDataFrame(TIED, "score double, label int")
    table = metrics.score_table(df, buckets=3)
    assert round(metrics.roc_auc(table).first()[0], 6) == 0.766667
    assert round(metrics.pr_auc(table).first()[0], 6) == 0.627778
    assert round(metrics.average_precision(table).first()[0], 6) == 0.588889
    best = metrics.best_threshold(table).first()
    assert best["threshold"] == 0.5 and round(best["value"], 6) == 0.75
    assert metrics.best_threshold(table, "recall").first()["threshold"] == 0.1
    with pytest.raises(ValueError):
        metrics.best_threshold(table, "accuracy")


def test_one_class_and_no_predicted_positive(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "score double, label int")
    assert metrics.roc_auc(metrics.score_table(df)).first()[0] is None
    prf = metrics.precision_recall_f1(df).first()
    assert (prf["precision"], prf["recall"], prf["f1"]) == (0.0, 0.0, 0.0)


def test_split_of_ninety_dates(spark):
    df = spark.createDataFrame([(d,) for d in days(90)], "date date")
    counts = {r["split"]: r["count"] for r in dataset.chronological_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 62, "validation": 14, "test": 14}


def test_constant_feature_scales_by_one(spark):
    df = spark.createDataFrame([(5.0, float(i)) for i in range(4)], "a double, b double")
    stats = dataset.scaler_stats(df, ["a", "b"]).first()
    assert stats["s_a"] == 1.0 and stats["m_a"] == 5.0


def test_short_series_yields_no_sequences(spark):
    rows = [("A", d, [1.0], 0) for d in days(5)] + [("B", d, [2.0], 1) for d in days(12)]
    df = spark.createDataFrame(rows, "symbol string, date date, scaled array<double>, label int")
    out = dataset.build_sequences(df, 10).collect()
    assert len(out) == 3 and {r["symbol"] for r in out} == {"B"}
    assert all(len(r["x"]) == 10 and len(r["y"]) == 10 for r in out)
    assert dataset.build_sequences(df, 1).count() == 17
