"""Calibrated scores, explained scores and the rebalancing backtest against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from decoupling.operators import backtest, calibration
from decoupling.operators.dataset import with_split
from decoupling.plans import inputs, jobs, scoring


def _pooled(rows):
    """Best rising value of each distinct score, by pooling neighbours that fall."""
    blocks = []
    for score in sorted({s for s, _ in rows}):
        labels = [y for s, y in rows if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            k, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + k, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: k / n for k, n, scores in blocks for s in scores}


def _calibrated(spark, rows, later):
    curve = calibration.fit_curve(spark.createDataFrame(rows, "score double, label int"))
    asked = spark.createDataFrame([(s,) for s in later], "p_anom double")
    return {r.p_anom: r.p_calibrated for r in calibration.calibrate(asked, curve).collect()}


def test_curve_is_the_best_rising_one(spark):
    rng = np.random.default_rng(1)
    rows = [(float(s), int(rng.random() < s**3)) for s in np.round(rng.random(2000), 3)] + [(0.5, 1)] * 700
    expected = _pooled(rows)
    later = [*expected, 0.12345, 0.98765, -1.0, 2.0, None]
    found = _calibrated(spark, rows, later)
    at = sorted(expected)
    assert found.pop(None) is None
    assert found == pytest.approx({s: float(np.interp(s, at, [expected[a] for a in at])) for s in found}, abs=1e-12)
    assert np.all(np.diff([found[s] for s in sorted(found)]) >= 0)


def test_curves_of_few_rows(spark):
    assert _calibrated(spark, [], [0.3]) == {0.3: None}
    assert _calibrated(spark, [(0.4, 1)], [0.1, 0.4, 0.9]) == {0.1: 1, 0.4: 1, 0.9: 1}
    assert _calibrated(spark, [(0.2, 1), (0.6, 0), (None, 1)], [0.2, 0.4]) == {0.2: 0.5, 0.4: 0.5}


def test_calibration_job_uses_validation_rows_alone(spark, odd):
    rows = jobs.calibration_job(spark, odd).collect()
    splits = {(r.date, r.symbol): r.split for r in with_split(scoring.scored_labels(spark, odd)).collect()}
    assert {(r.date, r.symbol): r.split for r in rows} == splits and len(rows) == len(splits)
    valid = [(r.p_anom, r.label) for r in rows if r.split == "validation"]
    expected = _pooled(valid)
    at = sorted(expected)
    for row in rows:
        assert row.p_calibrated == pytest.approx(np.interp(row.p_anom, at, [expected[a] for a in at]), abs=1e-12)


def _backtest(closes, days):
    """Month by month, holding by holding."""
    months = sorted({d.replace(day=1) for d in days})
    found = {}
    for portfolio in ("all", "coupled"):
        old, value, best = None, 1.0, 1.0
        for month in months[1:]:
            day = max(d for d in days if d < month)
            held = [s for s, rows in closes.items() if day in rows and (portfolio == "all" or rows[day][1] == 0)]
            last = {s: max(d for d in closes[s] if d.replace(day=1) <= month) for s in held}
            growth = {s: closes[s][last[s]][0] / closes[s][day][0] for s in held}
            gain = np.mean(list(growth.values())) - 1 if held else 0
            value *= 1 + gain
            best = max(best, value)
            turnover = None if old is None else sum(abs((s in growth) / max(len(held), 1) - old.get(s, 0)) for s in {*growth, *old}) / 2
            old = {s: g / sum(growth.values()) for s, g in growth.items()}
            found[month, portfolio] = (len(held), gain, value, value / best - 1, turnover)
    return found


def _compare(rows, expected):
    assert {(r.month, r.portfolio) for r in rows} == expected.keys() and len(rows) == len(expected)
    for row in rows:
        assert tuple(row)[2:] == pytest.approx(expected[row.month, row.portfolio], abs=1e-9)


def test_backtest_of_series_that_end_and_months_without_holdings(spark):
    from datetime import date

    days = [date(2024, m, d) for m in (1, 2, 4, 5) for d in (3, 20)]
    closes = {
        "ENDS": {days[1]: (10.0, 0)},
        "FALLS": {d: (10.0 - k, int(k == 3)) for k, d in enumerate(days[:5])},
        "PAUSES": {days[1]: (4.0, 1), days[4]: (8.0, 0)},
    }
    rows = [(d, s, *values) for s, own in closes.items() for d, values in own.items()]
    table = spark.createDataFrame(rows, "date date, symbol string, close double, label int")
    found = backtest.rebalanced(table, spark.createDataFrame([(d,) for d in days], "date date")).collect()
    _compare(found, _backtest(closes, set(days)))
    assert {r.n_held for r in found} == {0, 1, 2, 3}
