"""Reports against plain loops over the job tables, and against worked values."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from decoupling.operators import metrics
from decoupling.operators.dataset import with_split
from decoupling.plans import inputs, jobs


@pytest.fixture(scope="module")
def panel(spark, odd):
    """Rows of each symbol in date order, with features and labels."""
    rows = inputs.lazy_feature_frame(spark, odd).select("symbol", "date", "close", "rolling_corr", "vix", "label").collect()
    found = defaultdict(list)
    for row in sorted(rows):
        found[row.symbol].append(row)
    return found


def _areas(rows):
    """ROC area by comparing all pairs; precision-recall area by trapezoids."""
    pos, neg = ([s for s, label in rows if label == k] for k in (1, 0))
    roc = np.mean([(p > n) + (p == n) / 2 for p in pos for n in neg]) if pos and neg else None
    points = [(0, 1)] + [(sum(p >= t for p in pos) / len(pos), sum(p >= t for p in pos) / sum(s >= t for s, _ in rows)) for t in sorted({s for s, _ in rows}, reverse=True)] if pos else []
    return roc, sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:])) if pos else None


def test_areas_of_many_groups_at_once(spark):
    rng = np.random.default_rng(6)
    rows = [(f"g{k % 3}", round(float(rng.random() ** 8), 3), int(rng.random() < 0.3 * (k % 3))) for k in range(900)]
    table = metrics.score_table(spark.createDataFrame(rows, "g string, score double, label int"), buckets=5, groups=("g",))
    for row in metrics.curve_areas(table, ["roc_auc", "pr_auc"], ("g",)).collect():
        roc, pr = _areas([r[1:] for r in rows if r[0] == row.g])
        assert row.roc_auc == (None if roc is None else pytest.approx(roc)) and row.pr_auc == (None if pr is None else pytest.approx(pr))


def test_evaluation_by_split(spark, odd):
    rows = with_split(jobs.evaluated_rows(spark, odd)).collect()
    found = {(r.split, r.model): r for r in jobs.evaluation_by_split(spark, odd).collect()}
    assert found.keys() == {(s, m) for s in {r.split for r in rows} for m in ("lstm", "markov")}
    for (split, model), row in found.items():
        score, cutoff = {"lstm": ("p_anom", 0.5), "markov": ("post_anomalous", 0.7)}[model]
        own = [(r[score], r.label) for r in rows if r.split == split]
        hits, alerts, positives = sum(s is not None and s > cutoff and y == 1 for s, y in own), sum(s is not None and s > cutoff for s, _ in own), sum(y for _, y in own)
        assert (row.n_rows, row.anomaly_ratio) == (len(own), pytest.approx(positives / len(own)))
        assert (row.precision, row.recall) == (pytest.approx(hits / alerts if alerts else 0), pytest.approx(hits / positives if positives else 0))
        assert row.f1 == pytest.approx(2 * hits / (alerts + positives) if alerts + positives else 0)


def test_event_metrics_by_symbol_add_up(spark, odd):
    total = jobs.episode_metrics(spark, odd).first()
    rows = jobs.episode_metrics_by_symbol(spark, odd)
    assert {r.symbol for r in rows.collect()} == {r.symbol for r in jobs.landed(spark, odd, "features").select("symbol").distinct().collect()}
    assert tuple(rows.agg(*[F.sum(c) for c in jobs.EPISODE_COUNTS]).first()) == tuple(total[c] for c in jobs.EPISODE_COUNTS)


def test_three_states(spark, odd):
    rows = defaultdict(list)
    for row in sorted(jobs.three_state_job(spark, odd).collect()):
        rows[row.symbol].append(row)
    moves = np.array([[0.95, 0.03, 0.02], [0.05, 0.80, 0.15], [0.70, 0.10, 0.20]])
    for series in rows.values():
        post = np.full(3, 1 / 3)
        for row in series:
            if row.p_anom is None:
                assert row.state is None and row.flag == 0 and row.post_recovery is None
                continue
            post = post @ moves * np.clip([1 - row.p_anom, row.p_anom, 0.5], 1e-10, 1)
            post = post / (post.sum() + 1e-10)
            assert (row.post_normal, row.post_anomalous, row.post_recovery) == pytest.approx(tuple(post), abs=1e-12)
            assert row.state == "NAR"[int(np.argmax(post))]
    with pytest.raises(ValueError):
        jobs.three_state_job(spark, odd, [[0.9, 0.1], [0.1, 0.9]])


def test_absent_class_has_no_rate_on_the_roc_curve(spark):
    table = metrics.score_table(spark.createDataFrame([(0.2, 1), (0.7, 1)], "score double, label int"))
    assert [(r.fpr, r.tpr) for r in metrics.roc_curve(table).orderBy("step").collect()] == [(None, 0), (None, 0.5), (None, 1)]


def test_settings_match_jobs_and_plain_windows(spark, odd, panel):
    import pandas as pd

    from decoupling.plans.settings import settings_sweep_job

    found = {(r.setting, r.symbol): r for r in settings_sweep_job(spark, odd).collect()}
    assert len(found) == 4 * len(panel)
    kept = {r.symbol: r["count"] for r in jobs.landed(spark, odd, "features").groupBy("symbol").count().collect()}
    market = pd.Series({r.date: r.close for r in panel["MKT"]}).sort_index().pct_change()
    for symbol, rows in panel.items():
        base = np.array([r.label for r in rows])
        row = found["base", symbol]
        assert (row.n_features, row.n_labelled, row.n_shared) == (kept.get(symbol, 0), base.sum(), base.sum())
        assert row.n_episodes == sum(k for k, _ in groupby(base))
        if symbol != "MKT":
            own = pd.Series([r.close for r in rows], [r.date for r in rows], dtype=float).pct_change(fill_method=None)
            corr = own.rolling(30, min_periods=15).corr(market.reindex(own.index))
            fires = (corr < 0.1) & (corr - corr.shift(10) < -0.3)
            short = fires.rolling(5, min_periods=1).max().to_numpy()
            assert found["short", symbol].n_labelled == short.sum()
            assert found["short", symbol].n_shared == (short * base).sum()
    assert found["other_benchmark", min(s for s in panel if s != "MKT")].n_features == 0
