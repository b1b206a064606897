"""Named queries over the landed feeds: scans, checks, exports, reshapes and merges."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoupling.functions import lateness_bucket, lateness_days
from decoupling.operators import lstm
from decoupling.operators.features import simple_returns as add_returns
from decoupling.plans import inputs
from decoupling.plans.landing import land_index, land_prices
from decoupling.sources import index as index_source
from decoupling.sources import quotes as q
from decoupling.sources.sinks import export_csv as write_csv, ingest_csv, read_csv, read_current, replace_table as write_table
from decoupling.sources.tables import INDEX, MODEL_BUNDLE, PRICE_FIELDS, PRICES, QUOTES, read_table
from decoupling.workspace import bounded_broadcast, job_folder

log = logging.getLogger("decoupling")

SCAN_COLUMNS = ["row_id", "date", "symbol", *PRICE_FIELDS]


def most_quoted(quotes: DataFrame, n: int, exclude: list[str]) -> list[str]:
    """The n symbols with the most quote rows (ties to the smaller name), leaving out `exclude`."""
    counts = quotes.where(~F.col("symbol").isin(exclude)).groupBy("symbol").count()
    return [r["symbol"] for r in counts.orderBy(F.desc("count"), F.asc("symbol")).limit(n).collect()]


def scan_quotes(spark: SparkSession, source: str, symbols: list[str] | None = None, start=None, end=None) -> DataFrame:
    """Quote rows of a symbol list with start <= date < end, values unchanged and duplicates kept.

    Defaults: the three most quoted non-benchmark symbols, the benchmark and one
    symbol the feed does not have; dates between the 2nd and 98th percentile
    (nearest rank). A requested symbol without rows is reported as a warning.
    """
    quotes = read_table(spark, source, "quotes")
    if symbols is None:
        top = most_quoted(quotes, 3, [q.BENCHMARK])
        symbols = top + [q.BENCHMARK, "NO.SUCH.SYMBOL"]
    if start is None or end is None:
        bounds = quotes.agg(
            F.expr("percentile_disc(0.02) WITHIN GROUP (ORDER BY unix_date(date))").alias("lo"),
            F.expr("percentile_disc(0.98) WITHIN GROUP (ORDER BY unix_date(date))").alias("hi"),
        ).select(F.date_from_unix_date(F.col("lo").cast("int")).alias("lo"), F.date_from_unix_date(F.col("hi").cast("int")).alias("hi")).first()
        start = bounds["lo"] if start is None else start
        end = bounds["hi"] if end is None else end
    rows = quotes.where(F.col("symbol").isin(list(symbols)) & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    found = {r["symbol"] for r in rows.select("symbol").distinct().collect()}
    for s in symbols:
        if s not in found:
            log.warning("requested symbol %s has no quote rows in [%s, %s)", s, start, end)
    return rows.select(*SCAN_COLUMNS)


def scan_index(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Index rows with start <= date < end as (date, vix); by default every row."""
    return index_source.scan_index(read_table(spark, source, "vol_index"), start, end)


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Quote keys that are NULL or repeated, with row and version counts."""
    return q.key_violations(read_table(spark, source, "quotes"))


def late_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Rows and distinct symbols per delivery vendor and lateness bucket."""
    quotes = read_table(spark, source, "quotes").select("batch_id", "symbol", "date", "received_at")
    feeds = bounded_broadcast(read_table(spark, source, "deliveries").select("batch_id", "vendor"))
    rows = quotes.join(feeds, "batch_id", "left").select(
        F.coalesce(F.col("vendor"), F.lit("unknown")).alias("vendor"), lateness_bucket(lateness_days("date", "received_at")).alias("bucket"), "symbol"
    )
    return rows.groupBy("vendor", "bucket").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("symbol").alias("n_symbols"))


def delivery_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Declared against landed rows per delivery feed, with the late rows and a status."""
    quotes = read_table(spark, source, "quotes")
    landed = quotes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_if(lateness_days("date", "received_at") >= 1).alias("late_rows")
    )
    feeds = read_table(spark, source, "deliveries").select("batch_id", "declared_rows", F.lit(True).alias("_known"))
    both = feeds.join(landed, "batch_id", "full_outer")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0))
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_batch"))
        .when(F.col("declared_rows") == landed_rows, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "batch_id", "declared_rows", landed_rows.cast("bigint").alias("landed_rows"), F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"), status.alias("status")
    )


def export_csv(spark: SparkSession, source: str) -> DataFrame:
    """Write the price table and the index as CSV with a header; return the price file read back."""
    folder = job_folder(spark, source, "export_csv")
    prices, _ = land_prices(read_table(spark, source, "quotes"), folder)
    index, _ = land_index(read_table(spark, source, "vol_index"), folder)
    write_csv(prices, f"{folder}/csv/prices")
    write_csv(index, f"{folder}/csv/vix")
    return read_csv(spark, f"{folder}/csv/prices", PRICES)


def ingest_prices(spark: SparkSession, source: str) -> DataFrame:
    """Two-step landing of prices: stage the repaired panel as CSV, then ingest that file into the table.

    The ingest takes the eight columns by name from the staged file's header,
    parses dates and casts every value to the table's type, then replaces the
    table's rows. The staged file is the hand-off point between the feed
    download and the load, so either step can be rerun alone.
    """
    folder = job_folder(spark, source, "ingest_prices")
    prices, _ = land_prices(read_table(spark, source, "quotes"), folder)
    staged = f"{folder}/staged/prices"
    write_csv(prices, staged)
    return ingest_csv(spark, staged, PRICES, f"{folder}/raw_prices")


def ingest_index(spark: SparkSession, source: str) -> DataFrame:
    """Two-step landing of the index: stage (date, vix) as CSV, then ingest it into the table by column name."""
    folder = job_folder(spark, source, "ingest_index")
    index, _ = land_index(read_table(spark, source, "vol_index"), folder)
    staged = f"{folder}/staged/vix"
    write_csv(index, staged)
    return ingest_csv(spark, staged, INDEX, f"{folder}/raw_vix")


def replace_table(spark: SparkSession, source: str) -> DataFrame:
    """Write the price table twice, the second time without one symbol; return what the table holds."""
    panel = inputs.lazy_panel(spark, source)
    path = f"{job_folder(spark, source, 'replace_table')}/raw_prices"
    first = write_table(panel, path, PRICES)
    bench = inputs.benchmark_of(spark, source)
    dropped = first.where(F.col("symbol") != F.lit(bench)).agg(F.min("symbol")).first()[0]
    return write_table(first.where(F.col("symbol") != F.lit(dropped)), path, PRICES)


def union_series(spark: SparkSession, source: str, sets: int = 8) -> DataFrame:
    """Quotes split into symbol sets, each with its columns in another order, appended by name.

    Sets are symbol hash buckets, so their number stays fixed however many
    series there are; every row is kept once per occurrence.
    """
    quotes = read_table(spark, source, "quotes")
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(sets))
    cols = QUOTES.fieldNames()
    parts = [quotes.where(bucket == i).select(*(cols[i % len(cols):] + cols[: i % len(cols)])) for i in range(sets)]
    return reduce(lambda a, b: a.unionByName(b), parts).select(*cols)


def wide_frame(panel: DataFrame, symbols: list[str]) -> DataFrame:
    """One row per date and a `<field>_<symbol>` column per field and symbol, NULL where absent."""
    values = [F.first(f, ignorenulls=True).alias(f) for f in PRICE_FIELDS]
    # A pivot looks up where a row's values go, so its work doesn't grow with the number of symbols.
    # Dealt out by date beforehand, only long rows are shuffled, never half-filled wide ones.
    pivoted = panel.repartition("date").groupBy("date").pivot("symbol", symbols).agg(*values)
    return pivoted.toDF("date", *[f"{f}_{s}" for s in symbols for f in PRICE_FIELDS])


def long_frame(wide: DataFrame, symbols: list[str]) -> DataFrame:
    """Back to one row per (date, symbol) with at least one field present; fields mapped by name."""
    column = lambda name: F.col("`" + name.replace("`", "``") + "`")
    cells = F.array(*[F.struct(F.lit(s).alias("symbol"), *[column(f"{f}_{s}").alias(f) for f in PRICE_FIELDS]) for s in symbols])
    rows = wide.select("date", F.inline(cells))
    present = reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in PRICE_FIELDS])
    return rows.where(present).select(*PRICES.fieldNames())


def quotes_to_long(spark: SparkSession, source: str) -> DataFrame:
    """The price table reshaped to a wide vendor frame and back to long rows."""
    panel = inputs.lazy_panel(spark, source)
    # Every symbol with a valid key has rows in the panel.
    symbols = sorted(r["symbol"] for r in q.valid_keys(inputs.quotes(spark, source)).select("symbol").distinct().collect())
    return long_frame(wide_frame(panel, symbols), symbols)


def chosen_symbols(panel: DataFrame, benchmark: str, n: int = 5) -> list[str]:
    counts = panel.where(F.col("symbol") != F.lit(benchmark)).groupBy("symbol").count()
    top = [r["symbol"] for r in counts.orderBy(F.desc("count"), F.asc("symbol")).limit(n).collect()]
    return sorted(top + [benchmark])


def pivot_returns(spark: SparkSession, source: str) -> DataFrame:
    """Date by symbol matrix of daily returns for the five most quoted series and the benchmark."""
    panel = inputs.lazy_panel(spark, source)
    symbols = chosen_symbols(panel, inputs.benchmark_of(spark, source))
    rets = add_returns(panel.where(F.col("symbol").isin(symbols)).select("date", "symbol", "close"))
    return rets.groupBy("date").pivot("symbol", symbols).agg(F.first("returns")).select("date", *symbols)


def unpivot_series(spark: SparkSession, source: str) -> DataFrame:
    """The return matrix back to long rows, left-joined onto the panel rows of its symbols."""
    wide = pivot_returns(spark, source)
    symbols = [c for c in wide.columns if c != "date"]
    long_rows = wide.unpivot("date", symbols, "symbol", "returns")
    panel = inputs.lazy_panel(spark, source).where(F.col("symbol").isin(symbols)).select("date", "symbol")
    return panel.join(long_rows, ["date", "symbol"], "left").select("date", "symbol", "returns")


def model_tables(spark: SparkSession, source: str) -> DataFrame:
    """Save the stored bundle as a parameter table and reload it: (tensor, idx, value) per parameter."""
    bundle = lstm.load_bundle(read_table(spark, source, "model_bundle"))
    table = spark.createDataFrame(lstm.bundle_rows(bundle), MODEL_BUNDLE)
    path = f"{job_folder(spark, source, 'model_tables')}/bundle"
    saved = write_table(table, path, MODEL_BUNDLE)
    reloaded = lstm.load_bundle(saved)
    back = spark.createDataFrame(lstm.bundle_rows(reloaded), MODEL_BUNDLE)
    return back.select("tensor", F.posexplode("vals").alias("idx", "value")).select("tensor", F.col("idx").cast("bigint"), "value")


def merge_quotes(versions: DataFrame, late: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert late quote rows into a price table built from `versions`.

    `versions` holds the latest version of every key landed so far (with its
    received_at and row_id). Symbols touched by late rows, and symbols whose
    span covers a trading date that only late rows bring, are rebuilt from
    their merged versions on the new calendar; every other symbol keeps its
    rows. Returns (new versions, new table, rebuilt symbols).
    """
    late_versions = q.latest_per_key(
        q.valid_keys(late), ["symbol", "date"], ["received_at", "row_id"], PRICE_FIELDS, partition_by=["symbol"]
    )
    merged = q.latest_per_key(
        versions.unionByName(late_versions), ["symbol", "date"], ["received_at", "row_id"], PRICE_FIELDS, partition_by=["symbol"]
    )
    calendar = q.grown_calendar(merged, versions)
    spans = merged.groupBy("symbol").agg(F.min("date").alias("date"), F.max("date").alias("hi"))
    covered = spans.join(bounded_broadcast(q.next_new_dates(calendar)), "date").where(F.col("next_new") <= F.col("hi")).select("symbol")
    touched = late_versions.select("symbol").unionByName(covered).distinct()
    rebuilt_versions = merged.join(touched, "symbol", "left_semi")
    rebuilt = q.fill_gaps(q.densify(q.clean_prices(rebuilt_versions), calendar.select("date", "slot"), PRICE_FIELDS), PRICE_FIELDS).select(*PRICES.fieldNames())
    kept = table.join(touched, "symbol", "left_anti")
    return merged, kept.unionByName(rebuilt), touched


def merge_late_quotes(spark: SparkSession, source: str, cutoff=None) -> DataFrame:
    """Land the quotes received up to a cut-off, then upsert the later ones into the same table.

    The default cut-off is the midpoint of the first and last receipt time.
    The result equals a full reload, and merging the same late rows again
    changes nothing.
    """
    quotes = read_table(spark, source, "quotes")
    if cutoff is None:
        cutoff = quotes.agg(F.timestamp_seconds((F.unix_micros(F.min("received_at")) + F.unix_micros(F.max("received_at"))) / 2e6).alias("c")).first()["c"]
    early = quotes.where(F.col("received_at") <= F.lit(cutoff))
    late = quotes.where(F.col("received_at") > F.lit(cutoff))
    folder = job_folder(spark, source, "merge_late_quotes")
    table, _ = land_prices(early, folder)
    version_cols = ["symbol", "date", *PRICE_FIELDS, "received_at", "row_id"]
    versions = write_table(
        q.latest_per_key(q.valid_keys(early), ["symbol", "date"], ["received_at", "row_id"], PRICE_FIELDS, partition_by=["symbol"]).select(*version_cols),
        f"{folder}/versions",
    )
    for _ in range(2):
        new_versions, new_table, _ = merge_quotes(versions, late, table)
        versions = write_table(new_versions.select(*version_cols), f"{folder}/versions")
        table = write_table(new_table, f"{folder}/raw_prices", PRICES)
    return read_current(spark, f"{folder}/raw_prices", PRICES)
