"""Queries whose result must equal another table exactly: exports, reshapes, merges, rewrites."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from decoupling.plans import feeds, jobs, landing
from decoupling.sources.tables import PRICES, read_table


def same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_reads_back_unchanged(spark, sf001):
    same_rows(feeds.export_csv(spark, sf001), landing.load_quotes(spark, sf001))


def test_wide_frame_reshapes_back(spark, sf001):
    same_rows(feeds.quotes_to_long(spark, sf001), landing.load_quotes(spark, sf001))


def test_late_quotes_merge_equals_full_reload(spark, odd):
    same_rows(feeds.merge_late_quotes(spark, odd), landing.load_quotes(spark, odd))


def test_merge_with_an_early_cutoff(spark, sf001):
    quotes = read_table(spark, sf001, "quotes")
    early = quotes.agg(F.min("received_at")).first()[0]
    same_rows(feeds.merge_late_quotes(spark, sf001, cutoff=early), landing.load_quotes(spark, sf001))


def test_second_write_replaces_the_first(spark, sf001):
    out = feeds.replace_table(spark, sf001)
    full = landing.load_quotes(spark, sf001)
    dropped = full.where(F.col("symbol") != "MKT").agg(F.min("symbol")).first()[0]
    same_rows(out, full.where(F.col("symbol") != dropped))
    assert out.groupBy("date", "symbol").count().where("count > 1").count() == 0


def test_union_keeps_every_row(spark, odd):
    same_rows(feeds.union_series(spark, odd), read_table(spark, odd, "quotes"))


def test_bundle_round_trip_is_exact(spark, sf001):
    bundle = read_table(spark, sf001, "model_bundle")
    expected = bundle.select("tensor", F.posexplode("vals").alias("idx", "value")).select("tensor", F.col("idx").cast("bigint"), "value")
    same_rows(feeds.model_tables(spark, sf001), expected)


def test_metrics_document_round_trip(spark, sf001):
    same_rows(jobs.metrics_json(spark, sf001), jobs.evaluation_job(spark, sf001))
    doc = os.path.join(jobs.job_folder(spark, sf001, "evaluation_job"), "metrics")
    assert any(name.endswith(".json") for name in os.listdir(doc))


def test_unpivot_returns_match_simple_returns(spark, sf001):
    from decoupling.plans import series

    back = feeds.unpivot_series(spark, sf001)
    symbols = [r["symbol"] for r in back.select("symbol").distinct().collect()]
    same_rows(back, series.simple_returns(spark, sf001).where(F.col("symbol").isin(symbols)))


def test_load_report_counts(spark, sf001):
    folder = jobs.job_folder(spark, sf001, "load_report_test")
    _, report = landing.land_prices(read_table(spark, sf001, "quotes"), folder)
    assert report["rows_read"] == read_table(spark, sf001, "quotes").count()
    assert report["conflicting_keys"] > 0 and report["repeated_keys"] > 0
    assert all(v == 0 for v in report["missing_after"].values())


def test_wide_frame_finds_its_columns_without_testing_every_symbol(spark):
    day = datetime.date(2024, 1, 2)
    rows = [(day, s, 1.0, None, 3.0, 4.0, 5.0, k) for k, s in enumerate(["A.B", "C`D", "E"])] + [(day, "F", *[None] * 6)]
    panel = spark.createDataFrame(rows, PRICES)
    wide = feeds.wide_frame(panel, ["A.B", "C`D", "E", "F"])
    assert wide.columns[:2] == ["date", "open_A.B"] and len(wide.columns) == 1 + 4 * 6
    assert "CASE WHEN" not in wide._jdf.queryExecution().optimizedPlan().toString()
    same_rows(feeds.long_frame(wide, ["A.B", "C`D", "E", "F"]), panel.where("symbol != 'F'"))
