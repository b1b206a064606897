"""Table sinks: snapshot tables with atomic replacement, CSV export, JSON documents.

A table is a folder of snapshots. A write goes to a new snapshot folder, and
Spark's commit protocol marks it complete (`_SUCCESS`) only after every task has
committed; readers always open the newest complete snapshot. A rerun therefore
replaces all rows at once, and a failed write leaves the previous contents in
place. Superseded snapshots are left for the storage's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_PREFIX = "snapshot-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _snapshots(spark: SparkSession, path: str) -> list[str]:
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(name)
    return sorted(out)


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    snaps = _snapshots(spark, path)
    return f"{path.rstrip('/')}/{snaps[-1]}" if snaps else None


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Replace every row of the table at `path` with `df`, creating it if absent.

    Columns are matched by name to `schema` when one is given. Returns the
    table as read back from the new snapshot.
    """
    spark = df.sparkSession
    out = df.to(schema) if schema is not None else df
    version = f"{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{version}")
    return read_current(spark, path, schema if schema is not None else out.schema)


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete snapshot of a table."""
    snap = current_snapshot(spark, path)
    if snap is None:
        raise FileNotFoundError(f"no complete snapshot under {path}")
    return spark.read.schema(schema).parquet(snap)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header row; dates as yyyy-MM-dd, NULL as an empty field."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by `export_csv`, with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON documents, one per line."""
    df.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def _parsed(raw: Column, name: str, kind: T.DataType) -> Column:
    """A CSV text field as `kind`; an empty field is NULL, a field that does not parse fails the task."""
    if isinstance(kind, T.StringType):
        return raw
    if isinstance(kind, T.IntegralType):
        # Integral columns may arrive as "1234.0" when the writer held them as floats.
        num = raw.try_cast("double")
        value = F.when(num == F.floor(num), num.cast(kind))
    else:
        value = raw.try_cast(kind)
    bad = raw.isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {name}: "), raw))).otherwise(value).cast(kind)


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header, taking the schema's columns by name.

    Columns may come in any order and extra columns are ignored; a missing
    column is an error. Every field is read as text and then parsed, so a date
    with a time part (``2024-01-02 00:00:00``) is still a date, and a value
    that does not parse stops the job instead of becoming NULL.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("mode", "FAILFAST").csv(path)
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[_parsed(F.col(f"`{present[f.name.lower()]}`"), f.name, f.dataType).alias(f.name) for f in schema.fields])


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Replace the table at `table` with the rows of the CSV folder at `path`, columns taken by name.

    A field that does not parse fails the write before its snapshot commits,
    so the table keeps its previous rows.
    """
    return replace_table(read_csv_by_name(spark, path, schema), table, schema)
