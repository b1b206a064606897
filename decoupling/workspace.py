"""Where jobs write their tables, and the size guard for broadcast joins.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``;
every executor and the driver can read it, so written tables and checkpoints
survive the loss of an executor. Only a local-mode session without that setting
gets a fresh private folder (as in tests); on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("decoupling")

# Upper bound on the rows of a side that may be broadcast. Per-date tables stay
# far below it: one row per trading day.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_CONF = "decoupling.broadcast.maxRows"

# Rows of a series panel one window task handles; the windows span up to 120 rows.
DEFAULT_ROWS_PER_TASK = 2_000_000
ROWS_PER_TASK_CONF = "decoupling.window.rowsPerTask"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when it is missing in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
            "(for example an HDFS or object-store path) before running the jobs"
        )
    root = tempfile.mkdtemp(prefix="decoupling-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, source: str, job: str) -> str:
    """Folder for one job's tables over one source folder.

    Each job writes under its own name, so two jobs never replace each other's
    tables, and tables derived from different sources never mix.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/decoupling/{digest}/{job}"


def series_partitions(spark: SparkSession, rows: int | None = None) -> int:
    """Partitions for a stage of per-series windows.

    The rolling windows cost CPU in proportion to rows times frame length, far
    more than the bytes they shuffle, so the count is fixed up front rather than
    left to adaptive coalescing, which sizes partitions by shuffled bytes and
    would merge a narrow (date, symbol, close) shuffle into a few tasks. The
    floor is `spark.sql.shuffle.partitions`; with a known row count it grows to
    keep at most `decoupling.window.rowsPerTask` rows in a task.
    """
    try:
        base = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        base = spark.sparkContext.defaultParallelism
    if not rows:
        return max(base, 1)
    per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    return max(base, 1, -(-rows // per_task))


def by_series(df: DataFrame, key: str = "symbol", rows: int | None = None) -> DataFrame:
    """Hash-partition rows by series for a chain of per-series windows."""
    return df.repartition(series_partitions(df.sparkSession, rows), key)


def growing(df: DataFrame) -> DataFrame:
    """Mark a join side whose rows grow with the panel or the corpus, so that the join shuffles both sides.

    Spark would judge a stored table by its files and gather small ones on the driver.
    Keys, dates and labels take a few bits a row there, but dozens of bytes in memory.
    """
    return df.hint("merge")


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark a small side for broadcast after checking its row count.

    The rows that are counted are also the ones broadcast, so whatever the side is derived
    from is read once. They aren't cached: a cached plan would also answer for the same
    query in a later run, when its files may hold more. Beyond the limit the side is
    returned unmarked and the join shuffles both sides.
    """
    spark = df.sparkSession
    limit = broadcast_limit(spark) if max_rows is None else max_rows
    rows = df.limit(limit + 1).toArrow()
    if rows.num_rows <= limit:
        return F.broadcast(spark.createDataFrame(rows, df.schema))
    log.warning("side exceeds the broadcast limit of %d rows; joining with a shuffle", limit)
    return df
