"""Metrics and tuning where a class or all labels are missing."""

from __future__ import annotations

import pytest

from decoupling.operators import metrics


@pytest.mark.parametrize("label", [0, 1])
def test_curves_with_one_class(spark, label):
    table = metrics.score_table(spark.createDataFrame([(0.2, label), (0.7, label), (0.7, label)], "score double, label int"))
    assert metrics.roc_curve(table).count() == 3
    assert [r.recall for r in metrics.pr_curve(table).where("threshold = 0.2").collect()] == [1.0 if label else None]
    best = metrics.best_threshold(table).collect()
    assert [(r.threshold, round(r.value, 6)) for r in best] == [(0.2, float(label))]
