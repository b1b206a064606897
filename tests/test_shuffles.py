"""How often prices and features are shuffled, over made-up quotes with a re-sent, a missing and an unknown value."""

from __future__ import annotations

import datetime as dt

from decoupling.operators.labels import labelled_features
from decoupling.sources import quotes
from decoupling.sources.tables import PRICE_FIELDS, QUOTES

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(4)]


def _shuffles(df) -> int:
    """Shuffles by series or key; a calendar's few rows may go to one task besides."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(symbol")


def _quote(row_id, day, close, minute):
    return (row_id, 1, DAYS[day], "A", close, close, close, close, close, 5, dt.datetime(2024, 2, 1, 0, minute))


def test_latest_quotes_are_found_and_repaired_in_one_shuffle(spark):
    rows = [_quote(1, 0, None, 0), _quote(2, 1, 10.0, 0), _quote(3, 1, 11.0, 5), _quote(4, 1, 12.0, 5), _quote(5, 3, None, 0)]
    latest = quotes.latest_quotes(spark.createDataFrame(rows, QUOTES), with_counts=True)
    assert [(r.date, r.close, r.n_rows, r.conflict) for r in latest.orderBy("date").collect()] == [
        (DAYS[0], None, 1, False), (DAYS[1], 12.0, 3, True), (DAYS[3], None, 1, False)
    ]
    filled = quotes.fill_gaps(latest, PRICE_FIELDS)
    assert [r.close for r in filled.orderBy("date").collect()] == [12.0, 12.0, 12.0]
    assert _shuffles(filled) == 1


def test_labels_need_no_shuffle_of_the_features(spark):
    prices = spark.createDataFrame([(day, s, 10.0 + k) for s in ("A", "MKT") for k, day in enumerate(DAYS)], "date date, symbol string, close double")
    days = spark.createDataFrame([(day, 0.1, 20.0, 0.0) for day in DAYS], "date date, bench_ret double, vix double, vix_delta double")
    assert _shuffles(labelled_features(prices, None, "MKT", days=days)) == 1
