"""The forward filter over a stream of scores and their late corrections, holding only what can still change.

A score that is dated more than the horizon before its series' latest date has expired: it
changes nothing and is counted. So the state of a series is the scores within the horizon
and the posterior just before them, however long the stream runs. It is held in Spark's
checkpointed state store, and a restart resumes from it.

Every batch appends the rows that it changed, with its number, and readers take each row's
newest version. A batch that is repeated after a failure appends equal rows, so nothing
counts twice and no table is ever rewritten.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from decoupling.functions import nan_to_null
from decoupling.operators.markov import check_transitions, default_transitions, filter_scores

HORIZON_DAYS = 30

STATE = "days array<long>, scores array<double>, start array<double>, latest long, expired long"
# A row without a day reports how many of the series' scores have expired so far.
CHANGES = "symbol string, day int, p_anom double, post_normal double, post_anomalous double, expired long"


def pruning_filter(horizon: int, matrix: np.ndarray):
    """The stateful step: take in a series' new scores, filter again from the held posterior, and drop what has expired."""

    def step(key, batches, state):
        days, scores, start, latest, expired = state.get if state.exists else ([], [], [0.5, 0.5], None, 0)
        rows = pd.concat(list(batches)).sort_values(["at", "correction", "id"])
        arrived = rows["day"].to_numpy(dtype="int64")
        seen = np.maximum.accumulate(np.concatenate([[arrived[0] if latest is None else latest], arrived]))
        fresh = rows[arrived >= seen[:-1] - horizon]
        late = len(rows) - len(fresh)
        if late:
            yield pd.DataFrame({"symbol": [key[0]], "day": pd.array([None], "Int32"), "p_anom": [np.nan], "post_normal": [np.nan], "post_anomalous": [np.nan], "expired": [expired + late]})
        held = pd.concat([pd.Series(scores, np.array(days, dtype="int64"), dtype=float), pd.Series(fresh["p_anom"].to_numpy(dtype=float), fresh["day"].to_numpy())])
        held = held[~held.index.duplicated(keep="last")].sort_index()
        post = filter_scores(held.to_numpy(), matrix, np.array(start))
        gone = int((held.index < seen[-1] - horizon).sum())
        if gone:
            start = post[gone - 1].tolist()
        state.update(([int(d) for d in held.index[gone:]], held.iloc[gone:].tolist(), list(start), int(seen[-1]), expired + late))
        if len(fresh):
            changed = held.index >= fresh["day"].min()
            yield pd.DataFrame(
                {
                    "symbol": key[0],
                    "day": pd.array(held.index[changed], "Int32"),
                    "p_anom": held.to_numpy()[changed],
                    "post_normal": post[changed, 0],
                    "post_anomalous": post[changed, 1],
                    "expired": expired + late,
                }
            )

    return step


def filter_corrected(scores: DataFrame, folder: str, checkpoint: str, horizon: int = HORIZON_DAYS, matrix=None) -> StreamingQuery:
    """Filter all scores that have arrived since the last run into `<folder>/changes`.

    `scores` has (date, symbol, p_anom, scored_at, correction, id) and arrives in the order of
    scored_at, then first scores before corrections, then id; a batch is put into that order
    here. The last score of a day counts. Rows without a score, date or symbol are skipped.
    """
    m = check_transitions(default_transitions(2) if matrix is None else matrix)
    if len(m) != 2:
        raise ValueError("the filter of corrected scores has two states")
    rows = scores.select(
        "symbol", F.unix_date("date").alias("day"), nan_to_null("p_anom").alias("p_anom"), F.unix_micros("scored_at").alias("at"), "correction", "id"
    ).dropna(subset=["symbol", "day", "p_anom"])
    changes = rows.groupBy("symbol").applyInPandasWithState(pruning_filter(horizon, m), CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)

    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(f"{folder}/changes")

    return changes.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_filtered(spark: SparkSession, folder: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Newest posteriors of every scored day; `retained` marks the days whose score a correction can still change."""
    changes = spark.read.parquet(f"{folder}/changes").where("day IS NOT NULL")
    newest = changes.groupBy("symbol", "day").agg(F.max_by(F.struct("p_anom", "post_normal", "post_anomalous"), "batch").alias("row"))
    latest = F.max("day").over(Window.partitionBy("symbol"))
    return newest.select(
        F.date_from_unix_date("day").alias("date"),
        "symbol",
        "row.*",
        F.when(F.col("row.post_anomalous") > F.col("row.post_normal"), "A").otherwise("N").alias("state"),
        (F.col("day") >= latest - horizon).alias("retained"),
    )


def expired_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How many scores of each series came too late to count? (symbol, expired)"""
    return spark.read.parquet(f"{folder}/changes").groupBy("symbol").agg(F.max("expired").alias("expired"))
