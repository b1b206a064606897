"""Each query against its reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import os

import pytest

from decoupling.plans import feeds, feeds_sql, jobs, jobs_sql, landing, scoring, scoring_sql, series, series_sql, training
from oracle import compare

KEY = ["date", "symbol"]

SERIES = [
    ("missing_count", ["column_name"]),
    ("forward_fill", KEY),
    ("backward_fill", KEY),
    ("interpolate_linear", KEY),
    ("slice_series", KEY),
    ("simple_returns", KEY),
    ("log_returns", KEY),
    ("rolling_volatility", KEY),
    ("align_benchmark", KEY),
    ("rolling_correlation", KEY),
    ("rolling_zscore", KEY),
    ("attach_index", KEY),
    ("index_delta", ["date"]),
    ("correlation_delta", KEY),
    ("breakdown_trigger", KEY),
    ("breakdown_labels", KEY),
    ("drop_incomplete", ["symbol"]),
    ("feature_vector", KEY),
]

SCORING = [
    ("scored_labels", KEY),
    ("threshold_scores", ["score_id"]),
    ("markov_filter", KEY),
    ("decode_state", KEY),
    ("consecutive_flags", KEY),
    ("dwell_confirmation", KEY),
    ("state_switches", ["symbol"]),
    ("transitions_from_labels", ["from_state", "to_state"]),
    ("transitions_from_scores", ["from_state", "to_state"]),
    ("tune_decision_rule", None),
    ("confusion_matrix", ["actual", "predicted"]),
    ("precision_recall_f1", None),
    ("classification_report", ["row_name"]),
    ("roc_curve", ["step"]),
    ("roc_auc", None),
    ("pr_curve", ["threshold"]),
    ("pr_auc", None),
    ("average_precision", None),
    ("best_threshold", None),
]


@pytest.mark.parametrize("name,keys", SERIES, ids=[n for n, _ in SERIES])
def test_series_queries(spark, sf001, name, keys):
    compare(getattr(series, name)(spark, sf001), sf001, getattr(series_sql, name.upper() + "_SQL"), keys)


@pytest.mark.parametrize("name,keys", SCORING, ids=[n for n, _ in SCORING])
def test_scoring_queries(spark, sf001, name, keys):
    compare(getattr(scoring, name)(spark, sf001), sf001, getattr(scoring_sql, name.upper() + "_SQL"), keys)


ODD = ["interpolate_linear", "rolling_correlation", "breakdown_labels", "missing_count"]


@pytest.mark.parametrize("name", ODD)
def test_series_queries_on_dirty_tables(spark, odd, name):
    keys = dict(SERIES)[name]
    compare(getattr(series, name)(spark, odd), odd, getattr(series_sql, name.upper() + "_SQL"), keys)


@pytest.mark.parametrize("name", ["markov_filter", "consecutive_flags", "roc_curve", "tune_decision_rule"])
def test_scoring_queries_on_dirty_tables(spark, odd, name):
    keys = dict(SCORING)[name]
    compare(getattr(scoring, name)(spark, odd), odd, getattr(scoring_sql, name.upper() + "_SQL"), keys)


def test_feature_rows_match(spark, sf001):
    from decoupling.plans import jobs

    compare(jobs.feature_job(spark, sf001), sf001, series_sql.FEATURE_JOB_SQL, KEY)


def test_staged_price_ingest_matches_the_panel(spark, odd):
    compare(feeds.ingest_prices(spark, odd), odd, series_sql.INGEST_PRICES_SQL, KEY)


def test_small_scale_panel(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    compare(series.breakdown_view(spark, src), src, series_sql.BREAKDOWN_VIEW_SQL, KEY)


OTHER = [
    (landing, feeds_sql, "load_vol_index", ["date"]),
    (feeds, feeds_sql, "ingest_index", ["date"]),
    (feeds, feeds_sql, "scan_index", ["date"]),
    (feeds, feeds_sql, "key_violations", KEY),
    (feeds, feeds_sql, "late_arrivals", ["vendor", "bucket"]),
    (feeds, feeds_sql, "delivery_reconciliation", ["batch_id"]),
    (feeds, feeds_sql, "union_series", ["row_id"]),
    (training, jobs_sql, "training_set", KEY),
    (training, jobs_sql, "chronological_split", KEY),
    (training, jobs_sql, "class_balance", ["split"]),
    (jobs, jobs_sql, "panel_extent", None),
    (jobs, jobs_sql, "correlation_timeline", ["series", "date"]),
    (jobs, jobs_sql, "quantile_labels", KEY),
]


@pytest.mark.parametrize("module,sql,name,keys", OTHER, ids=[o[2] for o in OTHER])
def test_feed_and_report_queries(spark, odd, module, sql, name, keys):
    compare(getattr(module, name)(spark, odd), odd, getattr(sql, name.upper() + "_SQL"), keys)
