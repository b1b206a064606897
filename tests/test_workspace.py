"""Partition sizing for per-series window stages, and one-row aggregates read as scalars."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from decoupling.functions import with_scalars
from decoupling.workspace import ROWS_PER_TASK_CONF, bounded_broadcast, by_series, series_partitions


def test_partitions_follow_the_shuffle_setting_and_grow_with_rows(spark):
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert series_partitions(spark) == base
    assert series_partitions(spark, rows=10) == base
    spark.conf.set(ROWS_PER_TASK_CONF, "100")
    try:
        assert series_partitions(spark, rows=100 * base + 1) == base + 1
    finally:
        spark.conf.unset(ROWS_PER_TASK_CONF)


def test_series_stay_whole_within_a_partition(spark):
    rows = spark.range(200).select((F.col("id") % 7).cast("string").alias("symbol"), "id")
    parts = by_series(rows).select("symbol", F.spark_partition_id().alias("p")).distinct()
    assert parts.groupBy("symbol").count().where(F.col("count") > 1).count() == 0
    assert parts.select("symbol").distinct().count() == 7


def test_one_row_aggregate_is_added_to_every_row(spark):
    rows = spark.range(5)
    out = with_scalars(rows, rows.agg(F.sum("id").alias("total"), F.max("id").alias("top")))
    assert [(r["id"], r["total"], r["top"]) for r in out.orderBy("id").collect()] == [(i, 10, 4) for i in range(5)]


def test_more_than_one_row_is_refused(spark):
    rows = spark.range(3)
    with pytest.raises(Exception):
        with_scalars(rows, rows.select(F.col("id").alias("other"))).collect()


@pytest.mark.parametrize("limit", [3, 5, 100])
def test_a_broadcast_side_is_derived_once(spark, limit):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    side = spark.range(5).selectExpr("id", "if(id = 3, null, date_add(date'2024-01-01', int(id))) as day").coalesce(1)
    joined = spark.range(9).join(bounded_broadcast(side.mapInPandas(counted, side.schema), limit), "id")
    assert sorted(map(tuple, joined.collect()), key=lambda row: row[0]) == sorted(map(tuple, side.collect()), key=lambda row: row[0])
    assert limit < 5 or read.value == 5
