"""Landing of the vendor quote feed: key checks, de-duplication and the dense panel.

The feed delivers each series day by day, and the benchmark comes in every feed,
so one (date, symbol) key can repeat once per feed. De-duplication deals the rows
out by symbol and sorts them once; every per-series window afterwards reuses that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoupling.functions import nan_to_null, positive_or_null
from decoupling.sources.tables import PRICE_FIELDS, PRICES
from decoupling.workspace import bounded_broadcast, series_partitions

SALT_BUCKETS = 64
BENCHMARK = "MKT"


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    rank: list[str],
    values: list[str],
    partition_by: list[str] | None = None,
    count_as: str | None = None,
    conflict_as: str | None = None,
) -> DataFrame:
    """One row per key: the values of the row with the largest `rank` tuple.

    Rows are shuffled once and sorted by key, then rank. With `partition_by`, some of the
    keys, they are dealt out by these (with the partition count of a per-series window stage)
    and the result keeps that partitioning. `count_as` adds the number of input rows of each key; `conflict_as`
    adds whether the key's rows carry more than one distinct tuple of `values`
    (compared through a 64-bit hash in which NULL, NaN and each value differ).
    """
    newest_first = Window.partitionBy(*keys).orderBy(*[F.desc(r) for r in rank])
    whole_key = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = {"_place": F.row_number().over(newest_first)}
    if count_as:
        found[count_as] = F.count(F.lit(1)).over(whole_key)
    if conflict_as:
        h = F.xxhash64(*[F.col(v) for v in values], *[F.col(v).isNull() for v in values])
        found[conflict_as] = F.min(h).over(whole_key) != F.max(h).over(whole_key)
    rows = df.select(*keys, *values, *rank)
    if partition_by:
        rows = rows.repartition(series_partitions(df.sparkSession), *partition_by)
    return rows.withColumns(found).where(F.col("_place") == 1).drop("_place")


def valid_keys(quotes: DataFrame) -> DataFrame:
    """Quote rows whose date and symbol are both present."""
    return quotes.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())


def clean_prices(df: DataFrame) -> DataFrame:
    """Missing values become NULL: NaN in any price, and a close that is not above 0."""
    cleaned = {c: nan_to_null(c) for c in ["open", "high", "low", "adj_close"]}
    cleaned["close"] = positive_or_null("close")
    return df.withColumns(cleaned)


def latest_quotes(quotes: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per (symbol, date): the latest received version, then the larger row id.

    Exact re-sends carry the same values, so keeping the latest version also
    counts equal rows once. The result is hash-partitioned by symbol. With
    `with_counts`, each key also carries `n_rows` and `conflict`.
    """
    latest = latest_per_key(
        valid_keys(quotes),
        keys=["symbol", "date"],
        rank=["received_at", "row_id"],
        values=PRICE_FIELDS,
        partition_by=["symbol"],
        count_as="n_rows" if with_counts else None,
        conflict_as="conflict" if with_counts else None,
    )
    return clean_prices(latest)


def trading_calendar(quotes: DataFrame) -> DataFrame:
    """Every date present in the quotes, with its 0-based position `slot`.

    One row per trading day, so the table stays small however many series there
    are; the position is a window over that small table only.
    """
    dates = valid_keys(quotes).select("date").distinct()
    return dates.withColumn("slot", F.row_number().over(Window.orderBy("date")) - 1)


def grown_calendar(versions: DataFrame, old_versions: DataFrame) -> DataFrame:
    """(date, is_new, slot): the calendar of the new versions, and which of its dates the old ones lack."""
    known = old_versions.select("date").distinct().withColumn("is_new", F.lit(False))
    dates = versions.select("date").distinct().join(known, "date", "left")
    return dates.select("date", F.coalesce("is_new", F.lit(True)).alias("is_new"), (F.row_number().over(Window.orderBy("date")) - 1).alias("slot"))


def next_new_dates(calendar: DataFrame) -> DataFrame:
    """(date, next_new): for each trading date the first new one from it on."""
    following = Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.select("date", F.min(F.when(F.col("is_new"), F.col("date"))).over(following).alias("next_new"))


def series_window(key: str = "symbol", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def densify(latest: DataFrame, calendar: DataFrame, values: list[str]) -> DataFrame:
    """Add a row for every calendar date a series lacks inside its own first-to-last span.

    Each quoted row expands to itself plus the calendar slots up to the next
    quoted row of the same series, so no join with a per-series grid and no new
    shuffle is needed: the symbol partitioning of `latest` is kept.
    """
    cal = bounded_broadcast(calendar)
    nxt = F.lead("slot").over(series_window())
    rows = latest.join(cal, "date").withColumn("_next", nxt)
    rows = rows.withColumn("_slot", F.explode(F.sequence(F.col("slot"), F.coalesce(F.col("_next") - 1, F.col("slot")))))
    own = F.col("_slot") == F.col("slot")
    rows = rows.select("symbol", F.col("_slot").alias("slot"), *[F.when(own, F.col(v)).alias(v) for v in values])
    return rows.join(cal, "slot").drop("slot")


def raw_panel(quotes: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """The dense price panel before filling: missing values left NULL."""
    cal = trading_calendar(quotes) if calendar is None else calendar
    dense = densify(latest_quotes(quotes), cal, PRICE_FIELDS)
    return dense.select(*[dense[f.name].cast(f.dataType).alias(f.name) for f in PRICES.fields])


def fill_gaps(panel: DataFrame, columns: list[str], key: str = "symbol", order: str = "date") -> DataFrame:
    """Each value, else the last earlier known one of its series, else the next later one.

    A row without an earlier known value has the series' first known one next, so
    both directions need the rows in ascending order only.
    """
    series = Window.partitionBy(key).orderBy(order)
    before = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return panel.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(before), F.first(c, ignorenulls=True).over(whole)) for c in columns})


def price_panel(quotes: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """The repaired daily price table: one row per symbol and trading date in its span."""
    filled = fill_gaps(raw_panel(quotes, calendar), PRICE_FIELDS)
    return filled.select(*[F.col(f.name) for f in PRICES.fields])


def missing_cells(panel: DataFrame, columns: list[str] = PRICE_FIELDS) -> DataFrame:
    """NULL cells per column, as one row of counts."""
    return panel.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def key_violations(quotes: DataFrame, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Keys with a NULL part or more than one row, with their row and version counts.

    Distinct versions are counted with a salted two-phase distinct, so a key
    repeated in every feed is never gathered into one task. NaN and NULL compare
    equal to themselves, as in a row-wise comparison of the delivered values.
    """
    keyed = quotes.select("date", "symbol", "row_id", F.struct(*PRICE_FIELDS).alias("_tuple"))
    salt = F.pmod(F.xxhash64("row_id"), F.lit(buckets)).alias("_salt")
    per_version = (
        keyed.groupBy("date", "symbol", F.col("_tuple"), salt)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("date", "symbol", "_tuple")
        .agg(F.sum("_n").alias("_n"))
    )
    per_key = per_version.groupBy("date", "symbol").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    null_key = F.col("date").isNull() | F.col("symbol").isNull()
    kind = F.when(null_key, F.lit("null_key")).when(F.col("n_versions") == 1, F.lit("repeat")).otherwise(F.lit("conflict"))
    out = per_key.where(null_key | (F.col("n_rows") > 1))
    return out.select("date", "symbol", kind.alias("kind"), F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"))
