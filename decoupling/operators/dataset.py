"""Training data: chronological split, scaling, sequences and mini-batches.

Every step keeps the key (date, symbol) with the row, so nothing depends on
row order or partitioning. Per-date work (the split) runs on the small table of
distinct dates; the scaler is one aggregate row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decoupling.functions import scalars
from decoupling.sources.tables import FEATURE_COLUMNS
from decoupling.workspace import bounded_broadcast

TRAIN_RATIO = 0.7
VALIDATION_RATIO = 0.15
BATCH_SIZE = 32

# Sequences are dealt into at least this many shards, and into more once a shard would hold more than its share.
LEAST_SHARDS = 8
SHARD_ROWS = 1_000_000


def chronological_split(rows: DataFrame, train: float = TRAIN_RATIO, validation: float = VALIDATION_RATIO) -> DataFrame:
    """(date, split) for every distinct date: the first floor(n·train) dates train,
    those below floor(n·(train + validation)) validate, the rest test. A date never straddles splits."""
    dates = rows.select("date").distinct()
    ranked = dates.select(
        "date",
        (F.row_number().over(Window.orderBy("date")) - 1).alias("_r"),
        F.count(F.lit(1)).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    n = F.col("_n").cast("double")
    split = (
        F.when(F.col("_r") < F.floor(n * F.lit(float(train))), F.lit("train"))
        .when(F.col("_r") < F.floor(n * F.lit(float(train + validation))), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.select("date", split.alias("split"))


def with_split(rows: DataFrame, train: float = TRAIN_RATIO, validation: float = VALIDATION_RATIO) -> DataFrame:
    """Rows with their split, joined through the broadcast per-date table."""
    return rows.join(bounded_broadcast(chronological_split(rows, train, validation)), "date")


def class_balance(rows: DataFrame) -> DataFrame:
    """Rows, distinct dates and positive rate per split, plus one row (split NULL) for all."""
    return rows.rollup("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("date").alias("n_dates"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"),
    )


def scaler_stats(rows: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row: mean and population deviation of each column over the rows given (NULLs skipped); a zero deviation becomes 1."""
    aggs = []
    for c in cols:
        sd = F.stddev_pop(c)
        aggs += [F.avg(c).alias(f"m_{c}"), F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"s_{c}")]
    return rows.agg(*aggs)


def standardize(rows: DataFrame, stats: DataFrame, cols: list[str] = FEATURE_COLUMNS, out: str = "scaled") -> DataFrame:
    """Adds `out` = [(x - m)/s] in column order; NULL stays NULL. The stats are one row, read as scalars."""
    st = scalars(stats)
    scaled = F.array(*[(F.col(c) - st[f"m_{c}"]) / st[f"s_{c}"] for c in cols])
    return rows.withColumn(out, scaled)


def build_sequences(rows: DataFrame, length: int = 10, vector: str = "scaled", label: str = "label", key: str = "symbol", order: str = "date") -> DataFrame:
    """Every run of `length` consecutive rows of a series: (symbol, end_date, x, y).

    A series with fewer rows yields none, and sequences never cross series.
    With length 1 each row is its own sequence and no window is needed.
    """
    if length == 1:
        return rows.select(key, F.col(order).alias("end_date"), F.array(F.col(vector)).alias("x"), F.array(F.col(label).cast("int")).alias("y"))
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-(length - 1), Window.currentRow)
    steps = F.collect_list(F.struct(F.col(vector).alias("v"), F.col(label).cast("int").alias("l"))).over(w)
    seqs = rows.select(key, F.col(order).alias("end_date"), steps.alias("_steps"))
    seqs = seqs.where(F.size("_steps") == length)
    return seqs.select(key, "end_date", F.transform("_steps", lambda s: s["v"]).alias("x"), F.transform("_steps", lambda s: s["l"]).alias("y"))


def assign_batches(seqs: DataFrame, batch_size: int = BATCH_SIZE, shards: int | None = None, shuffle: bool = True, seed: int = 42, epoch: int = 0, key: str = "symbol", order: str = "end_date") -> DataFrame:
    """Deals sequences into shards and mini-batches of `batch_size`, keeping each shard's short last batch.

    A shard is a hash of the key, so shards stay the same across epochs; within a
    shard the order is by key (ordered) or by a hash of seed, epoch and key
    (shuffled), so every epoch has its own reproducible order. Unless `shards` is
    given, their number grows with the sequences, so that one task can sort a shard.
    """
    if shards is None:
        shards = max(LEAST_SHARDS, -(-seqs.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64(F.col(key), F.col(order)), F.lit(shards)).cast("int")
    rank = F.xxhash64(F.lit(seed), F.lit(epoch), F.col(key), F.col(order)) if shuffle else None
    dealt = seqs.withColumn("shard", shard)
    w = Window.partitionBy("shard").orderBy(rank, F.col(key), F.col(order)) if shuffle else Window.partitionBy("shard").orderBy(key, order)
    pos = F.row_number().over(w) - 1
    dealt = dealt.withColumn("position", pos)
    return dealt.withColumn("batch", F.floor(F.col("position") / batch_size).cast("int"))
