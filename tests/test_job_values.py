"""Values of the scoring, evaluation and view queries, worked out again in plain NumPy from the job tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from decoupling.plans import feeds, jobs, training
from decoupling.sources.tables import FEATURE_COLUMNS, read_table


def _sig(x):
    return 1 / (1 + np.exp(-x))


@pytest.fixture(scope="module")
def bundle(spark, odd):
    return {r.tensor: np.array(r.vals).reshape(r["shape"]) for r in read_table(spark, odd, "model_bundle").collect()}


@pytest.fixture(scope="module")
def rows(spark, odd):
    """Feature rows by (symbol, date), in that order."""
    return {(r.symbol, r.date): r for r in sorted(jobs.landed(spark, odd, "features").collect(), key=lambda r: (r.symbol, r.date))}


@pytest.fixture(scope="module")
def labels(spark, odd):
    return {(r.symbol, r.date): r.label for r in jobs.landed(spark, odd, "labels").collect()}


@pytest.fixture(scope="module")
def logits(rows, bundle):
    """One step of the recurrent cell for each complete row."""
    found = {}
    for key, row in rows.items():
        x = [row[c] for c in FEATURE_COLUMNS]
        if None not in x:
            x = (np.array(x) - bundle["scaler.mean"]) / bundle["scaler.scale"]
            i, _, g, o = np.split(bundle["cell.w_input"] @ x + bundle["cell.b_input"] + bundle["cell.b_hidden"], 4)
            found[key] = float((bundle["head.w"] @ (_sig(o) * np.tanh(_sig(i) * np.tanh(g))) + bundle["head.b"])[0])
    return found


def _predicted(rows, logits, bundle):
    """(p, normal, anomalous, state, flag) by key, one row after the other."""
    found, series = {}, defaultdict(list)
    for key in rows:
        series[key[0]].append(key)
    for keys in series.values():
        post, run = np.array([0.5, 0.5]), []
        for key in [*keys, None]:
            above = False
            if key in logits:
                p = _sig(logits[key])
                post = post @ bundle["filter.transition"] * np.clip([1 - p, p], 1e-10, 1)
                post = post / (post.sum() + 1e-10)
                found[key] = [p, *post, "A" if post[1] > post[0] else "N", 0]
                above = post[1] > 0.7
            elif key:
                found[key] = [None, None, None, None, 0]
            if above:
                run.append(key)
            else:
                for flagged in run if len(run) >= 3 else []:
                    found[flagged][4] = 1
                run = []
    return found


@pytest.fixture(scope="module")
def predictions(rows, logits, bundle):
    return _predicted(rows, logits, bundle)


@pytest.fixture(scope="module")
def planted(spark, odd, rows, logits, bundle):
    """Predictions of a scorer made to raise alerts on a third of all rows: as worked out here, and as a table."""
    usual = float(np.quantile(list(logits.values()), 0.67))
    scorer = jobs.stored_bundle(spark, odd)
    scorer.head_w, scorer.head_b = 20 * scorer.head_w, 20 * (scorer.head_b - usual)
    return _predicted(rows, {k: 20 * (z - usual) for k, z in logits.items()}, bundle), jobs.predict(jobs.landed(spark, odd, "features"), scorer)


def test_scores(spark, odd, rows, logits):
    found = {(r.symbol, r.date): r for r in training.lstm_score(spark, odd).collect()}
    assert found.keys() == rows.keys() and {k for k, r in found.items() if r.logit is not None} == logits.keys()
    for key, z in logits.items():
        assert (found[key].logit, found[key].p_anom) == (pytest.approx(z, abs=1e-9), pytest.approx(_sig(z), abs=1e-9))


def _same_predictions(found, expected):
    found = {(r.symbol, r.date): [r.p_anom, r.post_normal, r.post_anomalous, r.state, r.flag] for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][3:] == row[3:]
        assert found[key][:3] == (row[:3] if row[0] is None else pytest.approx(row[:3], abs=1e-9))


def test_predictions(spark, odd, predictions, planted):
    _same_predictions(jobs.prediction_job(spark, odd), predictions)
    expected, found = planted
    _same_predictions(found, expected)
    assert len({(p[2] is not None and p[2] > 0.7, p[4]) for p in expected.values()}) == 3  # alerts with and without a flag


def test_evaluation(spark, odd, planted, labels):
    predicted, table = planted
    found = {r.model: r for r in jobs.evaluate(table.join(jobs.landed(spark, odd, "labels"), ["date", "symbol"])).collect()}
    for model, at, cutoff in (("lstm", 0, 0.5), ("markov", 2, 0.7)):
        scored = [(predicted[k][at], y) for k, y in labels.items()]
        alerts = [y for s, y in scored if s is not None and s > cutoff]
        positives, row = sum(labels.values()), found[model]
        assert (row.n_rows, row.anomaly_ratio) == (len(scored), pytest.approx(positives / len(scored)))
        assert 0 < sum(alerts) and (row.precision, row.recall) == (pytest.approx(sum(alerts) / len(alerts)), pytest.approx(sum(alerts) / positives))
        pos, neg = (np.array([s for s, y in scored if y == k and s is not None]) for k in (1, 0))
        pairs = (pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2
        assert row.roc_auc == pytest.approx(pairs, abs=1e-6)
    written = {r.model: r.n_rows for r in jobs.evaluation_job(spark, odd).collect()}
    assert written == {"lstm": len(labels), "markov": len(labels)}


def test_views_and_counts(spark, odd, rows, predictions, labels):
    prices = {(r.symbol, r.date): r.close for r in jobs.landed(spark, odd, "raw_prices").collect()}
    view = {(r.symbol, r.date): r for r in jobs.analysis_view(spark, odd).collect()}
    assert view.keys() == rows.keys()
    assert all((r.close, r.rolling_corr, r.vix, r.state, r.label) == (prices[k], rows[k].rolling_corr, rows[k].vix, predictions[k][3], labels[k]) for k, r in view.items())

    counted = {r.symbol: r for r in jobs.detection_counts(spark, odd).collect()}
    for symbol, n in Counter(symbol for symbol, _ in rows).items():
        own = [p for k, p in predictions.items() if k[0] == symbol and p[0] is not None]
        assert (counted[symbol].n_rows, counted[symbol].raw_alerts, counted[symbol].smoothed_alerts) == (n, sum(p[0] > 0.5 for p in own), sum(p[2] > 0.7 for p in own))

    alerts = defaultdict(list)
    for symbol, date in sorted((k for k, p in predictions.items() if p[2] is not None and p[2] > 0.7), key=lambda k: k[1], reverse=True):
        alerts[symbol].append(date)
    latest = defaultdict(set)
    for r in jobs.latest_anomalies(spark, odd).collect():
        latest[r.symbol].add(r.date)
    assert latest == {symbol: set(dates[:20]) for symbol, dates in alerts.items()}

    timeline = [(r.date, r.symbol) for r in jobs.score_timeline(spark, odd).collect()]
    assert timeline == sorted((date, symbol) for symbol, date in rows)[:1000]
    totals = {r.table_name: r.n_rows for r in jobs.row_counts(spark, odd).collect()}
    assert (totals["raw_prices"], totals["features"], totals["predictions"]) == (len(prices), len(rows), len(rows))
    assert totals["dropped_incomplete"] == sum(symbol != "MKT" for symbol, _ in prices) - len(rows)


def test_scaled_features_and_losses(spark, odd, rows, labels, logits):
    splits = {(r.symbol, r.date): r.split for r in training.chronological_split(spark, odd).collect()}
    train = np.array([[np.nan if rows[k][c] is None else rows[k][c] for c in FEATURE_COLUMNS] for k in rows if splits[k] == "train"])
    mean, scale = np.nanmean(train, axis=0), np.nanstd(train, axis=0)
    for r in training.standardize(spark, odd).collect():
        given = rows[r.symbol, r.date]
        for k, c in enumerate(FEATURE_COLUMNS):
            assert r.scaled[k] == (None if given[c] is None else pytest.approx((given[c] - mean[k]) / scale[k], abs=1e-9))
    losses = defaultdict(list)
    for key, z in logits.items():
        loss = 5 * np.logaddexp(0, -z) if labels[key] else np.logaddexp(0, z)
        losses[splits[key]].append(loss)
        losses[None].append(loss)
    found = {r.split: (r.n_rows, r.loss) for r in training.weighted_log_loss(spark, odd).collect()}
    assert found == {split: (len(own), pytest.approx(np.mean(own))) for split, own in losses.items()}
    checked = training.lstm_validate(spark, odd).first()
    assert (checked.n_rows, checked.loss) == (found["validation"][0], pytest.approx(found["validation"][1]))


def test_logits_of_sequences(spark, odd, rows, bundle):
    scaled = {(r.symbol, r.date): r.scaled for r in training.standardize(spark, odd).collect()}
    keys = sorted(scaled)
    found = {(r.symbol, r.end_date): r.logits for r in training.lstm_logits(spark, odd).collect()}
    for at in range(9, len(keys), 997):
        run = keys[at - 9 : at + 1]
        if len({symbol for symbol, _ in run}) > 1:
            continue
        if any(None in scaled[k] for k in run):
            assert found[keys[at]] is None
            continue
        h, c, expected = np.zeros(64), np.zeros(64), []
        for key in run:
            gates = bundle["cell.w_input"] @ scaled[key] + bundle["cell.b_input"] + bundle["cell.w_hidden"] @ h + bundle["cell.b_hidden"]
            i, f, g, o = np.split(gates, 4)
            c = _sig(f) * c + _sig(i) * np.tanh(g)
            h = _sig(o) * np.tanh(c)
            expected.append(float((bundle["head.w"] @ h + bundle["head.b"])[0]))
        assert found[keys[at]] == pytest.approx(expected, abs=1e-9)


def test_scan_of_chosen_symbols(spark, odd, caplog):
    quotes = read_table(spark, odd, "quotes")
    first, last = quotes.agg(F.percentile_approx("date", [0.3, 0.6])).first()[0]
    symbol = quotes.where("symbol != 'MKT'").first().symbol
    found = feeds.scan_quotes(spark, odd, [symbol, "MISSING"], first, last)
    expected = [r.row_id for r in quotes.collect() if r.symbol == symbol and first <= r.date < last]
    assert sorted(r.row_id for r in found.collect()) == sorted(expected) and "MISSING" in caplog.text
