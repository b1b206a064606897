"""Landing jobs: the repaired price table and the index table.

Each job reads the landed feed folder, writes its table under the session's
shared folder and returns the table as read back. The load report is collected
with `observe` during the write itself, so it costs no extra pass over the feed.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from decoupling.sources.index import index_table
from decoupling.sources.quotes import densify, fill_gaps, key_violations, latest_quotes, trading_calendar
from decoupling.sources.sinks import replace_table
from decoupling.sources.tables import INDEX, PRICE_FIELDS, PRICES, read_table
from decoupling.workspace import job_folder

log = logging.getLogger("decoupling")


class LoadRejected(RuntimeError):
    """A strict load found conflicting versions of a key, or a NULL key."""


def land_prices(quotes: DataFrame, folder: str, strict: bool = False) -> tuple[DataFrame, dict]:
    """Write the repaired price table to `<folder>/raw_prices` and report on the load.

    In strict mode a conflicting or NULL key stops the load before anything is
    written. The report holds the rows read and rejected, the repeated and
    conflicting keys, and NULL cells per column before and after the repair.
    """
    if strict:
        bad = key_violations(quotes).where(F.col("kind") != "repeat")
        if bad.limit(1).count() > 0:
            raise LoadRejected("quotes contain conflicting versions of a key or a NULL key")
    feed_obs, key_obs, before_obs, after_obs = (Observation(n) for n in ("feed", "keys", "before", "after"))
    observed = quotes.observe(
        feed_obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("date").isNull() | F.col("symbol").isNull()).alias("rows_rejected"),
    )
    latest = latest_quotes(observed, with_counts=True).observe(
        key_obs,
        F.count(F.lit(1)).alias("keys"),
        F.count_if((F.col("n_rows") > 1) & ~F.col("conflict")).alias("repeated_keys"),
        F.count_if(F.col("conflict")).alias("conflicting_keys"),
    )
    raw = densify(latest, trading_calendar(quotes), PRICE_FIELDS)
    raw = raw.observe(before_obs, *[F.count_if(F.col(c).isNull()).alias(c) for c in PRICE_FIELDS])
    filled = fill_gaps(raw, PRICE_FIELDS).select(*PRICES.fieldNames())
    filled = filled.observe(after_obs, *[F.count_if(F.col(c).isNull()).alias(c) for c in PRICE_FIELDS])
    table = replace_table(filled, f"{folder}/raw_prices", PRICES)
    report = {
        **feed_obs.get,
        **key_obs.get,
        "missing_before": before_obs.get,
        "missing_after": after_obs.get,
    }
    log.info("price load report: %s", json.dumps(report, default=str))
    return table, report


def land_index(vol_index: DataFrame, folder: str) -> tuple[DataFrame, dict]:
    """Write the (date, vix) table to `<folder>/raw_vix`; report the rows left out."""
    obs = Observation("index")
    observed = vol_index.observe(obs, F.count(F.lit(1)).alias("rows_read"), F.count_if(F.isnan("level") | F.col("level").isNull()).alias("missing_level"))
    table = replace_table(index_table(observed), f"{folder}/raw_vix", INDEX)
    report = obs.get
    log.info("index load report: %s", json.dumps(report, default=str))
    return table, report


def load_quotes(spark: SparkSession, source: str) -> DataFrame:
    """The repaired daily price table, landed from the quote feed in `source`."""
    table, _ = land_prices(read_table(spark, source, "quotes"), job_folder(spark, source, "load_quotes"))
    return table


def load_vol_index(spark: SparkSession, source: str) -> DataFrame:
    """The daily (date, vix) table, landed from the index feed in `source`."""
    vol = read_table(spark, source, "vol_index")
    table, report = land_index(vol, job_folder(spark, source, "load_vol_index"))
    if report.get("missing_level"):
        log.warning("%d index rows have no level and were left out", report["missing_level"])
    return table
