"""Tables that operators write between their steps, in the folder the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from decoupling.workspace import shared_root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new path, not yet written, that the driver and all executors can read."""
    return f"{shared_root(spark)}/llm/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written as a table and read back: later steps neither recompute nor lose them."""
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like `written` whose tables are deleted at the end of the block.

    Only for tables whose results are all written by then.
    """
    folders = []

    def store(df: DataFrame, purpose: str) -> DataFrame:
        folders.append(fresh_folder(spark, purpose))
        df.write.parquet(folders[-1])
        return spark.read.schema(df.schema).parquet(folders[-1])

    try:
        yield store
    finally:
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
