"""Files that land between two runs in one session must show in the second."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from decoupling.plans import landing, scoring


def test_later_files_are_seen_in_the_same_session(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for table in ("vol_index", "instruments", "deliveries", "model_bundle", "model_scores"):
        os.symlink(f"{sf001}/{table}.parquet", f"{folder}/{table}.parquet")
    quotes = spark.read.parquet(f"{sf001}/quotes.parquet")
    last = quotes.agg(F.max("date")).first()[0]
    quotes.where(F.col("date") <= F.date_sub(F.lit(last), 200)).write.parquet(f"{folder}/quotes.parquet")
    early = landing.load_quotes(spark, folder).count(), scoring.scored_labels(spark, folder).count(), scoring.roc_auc(spark, folder).first()[0]
    # Written past Spark, as another program would: the session isn't told of the new file.
    given = pq.read_table(f"{sf001}/quotes.parquet")
    pq.write_table(given.filter(pc.greater(given["date"], last - dt.timedelta(days=200))), f"{folder}/quotes.parquet/later.parquet")
    late = landing.load_quotes(spark, folder).count(), scoring.scored_labels(spark, folder).count(), scoring.roc_auc(spark, folder).first()[0]
    fresh = landing.load_quotes(spark, sf001).count(), scoring.scored_labels(spark, sf001).count(), scoring.roc_auc(spark, sf001).first()[0]
    assert early[0] < late[0] and early[1] < late[1]
    assert late[:2] == fresh[:2] and abs(late[2] - fresh[2]) < 1e-12
