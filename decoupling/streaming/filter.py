"""The per-series forward filter over a stream of scores, with state kept across batches.

State per series is its score history keyed by trading day: the latest
scored_at (then the larger score id) wins for a day scored more than once. A
batch that changes a day re-filters the series from the start and emits the
rows from the earliest changed day on; the sink upserts them by key, so the
table always equals the batch filter over everything seen so far. The state
is held in Spark's checkpointed state store, so a restart resumes without
losing or repeating scores. A series has at most one row per trading day, so
its state is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from decoupling.functions import nan_to_null
from decoupling.operators.markov import check_transitions, default_transitions, filter_scores
from decoupling.sources.sinks import current_snapshot, replace_table
from decoupling.workspace import growing

STATE = T.StructType(
    [
        T.StructField("days", T.ArrayType(T.IntegerType())),
        T.StructField("p", T.ArrayType(T.DoubleType())),
        T.StructField("at", T.ArrayType(T.LongType())),
        T.StructField("ids", T.ArrayType(T.LongType())),
    ]
)

EMITTED = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("p_anom", T.DoubleType()),
        T.StructField("post_normal", T.DoubleType()),
        T.StructField("post_anomalous", T.DoubleType()),
    ]
)

OUTPUT_COLUMNS = ["date", "symbol", "p_anom", "post_normal", "post_anomalous", "state"]


def filter_updates(matrix):
    """The stateful step: merge a batch into a series' history and re-filter from the earliest change."""
    m = check_transitions(default_transitions(2) if matrix is None else matrix)

    def step(key, batches, state):
        if state.exists:
            days, p, at, ids = state.get
            history = {d: (a, i, v) for d, v, a, i in zip(days, p, at, ids)}
        else:
            history = {}
        earliest = None
        for pdf in batches:
            for d, v, a, i in zip(pdf["day"].tolist(), pdf["p_anom"].tolist(), pdf["at"].tolist(), pdf["score_id"].tolist()):
                old = history.get(d)
                if old is None or (a, i) > (old[0], old[1]):
                    history[d] = (a, i, v)
                    earliest = d if earliest is None else min(earliest, d)
        order = sorted(history)
        state.update(([int(d) for d in order], [float(history[d][2]) for d in order], [int(history[d][0]) for d in order], [int(history[d][1]) for d in order]))
        if earliest is None:
            return
        post = filter_scores(np.array([history[d][2] for d in order], dtype=float), m)
        days = np.array(order)
        keep = days >= earliest
        yield pd.DataFrame(
            {
                "symbol": key[0],
                "day": days[keep].astype("int32"),
                "p_anom": [history[d][2] for d in days[keep].tolist()],
                "post_normal": post[keep, 0],
                "post_anomalous": post[keep, 1],
            }
        )

    return step


def stream_filter(scores: DataFrame, folder: str, checkpoint: str, matrix=None, available_now: bool = True) -> StreamingQuery:
    """Start filtering a stream of score rows (date, symbol, p_anom, scored_at, score_id) into `<folder>/posteriors`."""
    rows = scores.select(
        "symbol",
        F.unix_date("date").alias("day"),
        nan_to_null("p_anom").alias("p_anom"),
        F.unix_micros("scored_at").alias("at"),
        "score_id",
    ).where(F.col("p_anom").isNotNull() & F.col("symbol").isNotNull() & F.col("day").isNotNull())
    updates = rows.groupBy("symbol").applyInPandasWithState(filter_updates(matrix), EMITTED, STATE, "update", GroupStateTimeout.NoTimeout)
    path = f"{folder}/posteriors"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(
            F.date_from_unix_date("day").alias("date"),
            "symbol",
            "p_anom",
            "post_normal",
            "post_anomalous",
            F.when(F.col("post_anomalous") > F.col("post_normal"), F.lit("A")).otherwise(F.lit("N")).alias("state"),
        )
        snap = current_snapshot(spark, path)
        if snap is None:
            replace_table(fresh, path)
            return
        old = spark.read.parquet(snap)
        replace_table(old.join(growing(fresh.select("date", "symbol")), ["date", "symbol"], "left_anti").unionByName(fresh), path)

    writer = updates.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_posteriors(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(current_snapshot(spark, f"{folder}/posteriors")).select(*OUTPUT_COLUMNS)
