"""Decision-rule tuning: runs span every filtered row, labelled or not."""

from __future__ import annotations

import datetime as dt

from decoupling.plans.scoring import tune_run_rule


def test_a_run_spans_an_unlabelled_day(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 7)]
    post = [0.9, 0.9, 0.9, 0.1, 0.9, 0.9]
    filtered = spark.createDataFrame([(d, "AAA", p) for d, p in zip(days, post)], "date date, symbol string, post_anomalous double")
    # The second day has no label: the first run is still three days long.
    labels = spark.createDataFrame(
        [(days[0], "AAA", 1), (days[2], "AAA", 1), (days[3], "AAA", 0), (days[4], "AAA", 0), (days[5], "AAA", 0)],
        "date date, symbol string, label int",
    )
    best = tune_run_rule(filtered, labels).first()
    assert (best["tau"], best["k"], best["d"]) == (0.5, 3, 0)
    assert best["f1"] == 1.0
