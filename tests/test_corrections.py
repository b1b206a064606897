"""The filter of corrected scores against a plain loop over the rows, for several ways to cut the stream."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from decoupling.streaming import corrections

SCHEMA = "date date, symbol string, p_anom double, scored_at timestamp, correction boolean, id long"
FIRST = dt.date(2024, 1, 1)


def made_up_scores():
    """Daily scores of three series, with corrections up to 60 days late, repeats, ties in time and missing values."""
    rng = random.Random(5)
    rows = []
    for symbol in ("AA", "BB", "CC"):
        for day in range(120):
            date = FIRST + dt.timedelta(days=day)
            for correction in [False] + [True] * rng.choice([0, 0, 0, 1, 2]):
                late = rng.choice([2, 10, 29, 30, 31, 32, 60]) if correction else 1
                at = dt.datetime.combine(date + dt.timedelta(days=late), dt.time(6))
                rows.append((date, symbol, rng.choice([None, float("nan"), 0.0, 1.0, *[round(rng.random(), 3)] * 9]), at, correction, len(rows)))
    return sorted(rows, key=lambda r: r[3:])


def one_by_one(rows, horizon):
    latest, scores, expired = {}, {}, {}
    for date, symbol, p, *_ in rows:
        if p is None or p != p:
            continue
        expired.setdefault(symbol, 0)
        if symbol in latest and (latest[symbol] - date).days > horizon:
            expired[symbol] += 1
            continue
        latest[symbol] = max(date, latest.get(symbol, date))
        scores[symbol, date] = p
    out, before = {}, {}
    for (symbol, date), p in sorted(scores.items()):
        normal, anomalous = before.get(symbol, (0.5, 0.5))
        u = (0.97 * normal + 0.15 * anomalous) * max(1 - p, 1e-10), (0.03 * normal + 0.85 * anomalous) * max(p, 1e-10)
        before[symbol] = tuple(v / (sum(u) + 1e-10) for v in u)
        state = "A" if before[symbol][1] > before[symbol][0] else "N"
        out[symbol, date] = (p, *before[symbol], state, (latest[symbol] - date).days <= horizon)
    return out, expired


@pytest.mark.parametrize("cuts", [[], [200], [1, 90, 91, 300]])
def test_any_cut_and_restart_gives_the_result_of_a_plain_loop(spark, tmp_path, cuts):
    rows = made_up_scores()
    for i, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        # Each part is landed in several files and read by a new run that resumes from the checkpoint.
        spark.createDataFrame(rows[start:end], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/landed/part-{i}")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/landed/part-*")
        corrections.filter_corrected(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    expected, expired = one_by_one(rows, corrections.HORIZON_DAYS)
    got = {(r["symbol"], r["date"]): tuple(r)[2:] for r in corrections.read_filtered(spark, f"{tmp_path}/out").collect()}
    assert got.keys() == expected.keys()
    for key, (p, normal, anomalous, state, retained) in expected.items():
        assert got[key] == (p, pytest.approx(normal, abs=1e-12), pytest.approx(anomalous, abs=1e-12), state, retained)
    assert sum(expired.values()) > 0
    assert {r["symbol"]: r["expired"] for r in corrections.expired_scores(spark, f"{tmp_path}/out").collect()} == expired


def test_state_holds_only_the_horizon():
    import numpy as np
    import pandas as pd

    class Held:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = Held()
    step = corrections.pruning_filter(30, np.array([[0.97, 0.03], [0.15, 0.85]]))
    for first in range(0, 400, 40):
        day = np.arange(first, first + 40)
        batch = pd.DataFrame({"day": day, "p_anom": 0.2, "at": day, "correction": False, "id": day})
        list(step(("AA",), iter([batch]), state))
        assert state.get[0] == list(range(first + 9, first + 40))
