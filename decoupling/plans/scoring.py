"""Named queries over stored anomaly scores: smoothing, run rules, transitions and metrics.

Scores come from the `model_scores` feed; labels are the breakdown labels of
the price panel. Each function takes a session and the feed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decoupling.functions import above, indicator, nan_to_null
from decoupling.operators import markov, metrics
from decoupling.sources.quotes import latest_per_key
from decoupling.sources.tables import read_table
from decoupling.workspace import by_series, growing

TAU_GRID = [round(0.5 + 0.05 * i, 2) for i in range(9)]
K_GRID = [1, 2, 3, 4, 5]


def latest_scores(spark: SparkSession, source: str, drop_null_first: bool = False) -> DataFrame:
    """One score per (date, symbol): the latest scored_at, then the larger score_id.

    With `drop_null_first`, rows without a score are removed before choosing.
    """
    ms = read_table(spark, source, "model_scores").withColumn("p_anom", nan_to_null("p_anom"))
    ms = ms.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    if drop_null_first:
        ms = ms.where(F.col("p_anom").isNotNull())
    return latest_per_key(ms, ["symbol", "date"], ["scored_at", "score_id"], ["p_anom"], partition_by=["symbol"]).select("date", "symbol", "p_anom")


def panel_labels(spark: SparkSession, source: str) -> DataFrame:
    """Breakdown labels of every panel row, from the feature job's tables of this session."""
    from decoupling.plans import jobs

    return jobs.landed(spark, source, "panel_labels").select("date", "symbol", "label")


def scored_labels(spark: SparkSession, source: str) -> DataFrame:
    """Stored scores (NULL scores dropped first) joined to the breakdown labels."""
    scores = latest_scores(spark, source, drop_null_first=True)
    return scores.join(growing(panel_labels(spark, source)), ["date", "symbol"]).select("date", "symbol", "p_anom", "label")


def threshold_scores(spark: SparkSession, source: str, cutoff: float = 0.5, inclusive: bool = False) -> DataFrame:
    """0/1 prediction of every stored score row at a strict cut-off."""
    ms = read_table(spark, source, "model_scores")
    return ms.select("score_id", above(nan_to_null("p_anom"), cutoff, inclusive).alias("pred"))


def markov_filter(spark: SparkSession, source: str) -> DataFrame:
    """Two-state forward filter of the stored scores, per series in date order."""
    out = markov.forward_filter(latest_scores(spark, source))
    return out.select("date", "symbol", "p_anom", "post_normal", "post_anomalous")


def markov_filter_single_chain(spark: SparkSession, source: str) -> DataFrame:
    """The forward filter as one chain over all series, ordered by date then symbol."""
    out = markov.forward_filter_single_chain(latest_scores(spark, source), order=["date", "symbol"])
    return out.select("date", "symbol", "post_normal", "post_anomalous")


def markov_filter_multistate(spark: SparkSession, source: str) -> DataFrame:
    """Three-state (normal, anomalous, recovery) forward filter per series."""
    out = markov.forward_filter(latest_scores(spark, source), n_states=3)
    out = markov.decode_state(out, ["post_n", "post_a", "post_r"])
    return out.select("date", "symbol", "post_n", "post_a", "post_r", "state")


def decode_state(spark: SparkSession, source: str) -> DataFrame:
    """Most likely state of every filtered row ('N' on ties)."""
    out = markov.decode_state(markov_filter(spark, source), ["post_normal", "post_anomalous"])
    return out.select("date", "symbol", "state")


def consecutive_flags(spark: SparkSession, source: str, tau: float = markov.TAU, k: int = markov.K) -> DataFrame:
    """Flags of rows in runs of at least k rows with P(anomalous) > tau."""
    return markov.consecutive_flags(markov_filter(spark, source), tau=tau, k=k).select("date", "symbol", "flag")


def dwell_confirmation(spark: SparkSession, source: str, tau: float = markov.TAU, k: int = markov.K, d: int = 5) -> DataFrame:
    """Flags of runs that also last the dwell length d."""
    return markov.consecutive_flags(markov_filter(spark, source), tau=tau, k=k, d=d).select("date", "symbol", "flag")


def transitions_from_labels(spark: SparkSession, source: str) -> DataFrame:
    """Transition matrix fitted on the breakdown labels of the feature rows."""
    from decoupling.plans import jobs

    rows = jobs.landed(spark, source, "labels")
    return markov.fit_transitions(rows.select("date", "symbol", F.col("label").alias("state")))


def transitions_from_scores(spark: SparkSession, source: str, cutoff: float = 0.5) -> DataFrame:
    """Transition matrix fitted on scores thresholded at the cut-off."""
    scores = latest_scores(spark, source).where(F.col("p_anom").isNotNull())
    return markov.fit_transitions(scores.select("date", "symbol", above("p_anom", cutoff).alias("state")))


def state_switches(spark: SparkSession, source: str) -> DataFrame:
    """State changes per series of the raw thresholded scores and of the smoothed states."""
    decoded = markov.decode_state(markov_filter(spark, source), ["post_normal", "post_anomalous"])
    rows = decoded.where(F.col("p_anom").isNotNull()).withColumn("raw", above("p_anom", 0.5))
    w = Window.partitionBy("symbol").orderBy("date")
    rows = rows.withColumn("raw_prev", F.lag("raw").over(w)).withColumn("state_prev", F.lag("state").over(w))
    return rows.groupBy("symbol").agg(
        F.count_if(F.col("raw") != F.col("raw_prev")).alias("raw_switches"),
        F.count_if(F.col("state") != F.col("state_prev")).alias("smoothed_switches"),
    )


def tune_run_rule(filtered: DataFrame, labels: DataFrame, taus=TAU_GRID, ks=K_GRID) -> DataFrame:
    """Grid search of (tau, k) of the run rule for the best F1 against labels.

    The filter runs once. Labels (one row per key) are attached by a left
    join, so runs still span every filtered row, and the rows are partitioned
    by series once; each grid tau is then one copy of the rows made inside
    its partition, so the copies are never shuffled. Runs are numbered per
    series and tau; every k is one conditional count of the same rows. Ties
    go to the lowest tau, then the lowest k; if every F1 is 0 or no row is
    labelled, the defaults (0.7, 3, 0) are returned.
    """
    tagged = labels.select("date", "symbol", "label", F.lit(True).alias("_labelled"))
    rows = filtered.select("date", "symbol", "post_anomalous").join(growing(tagged), ["date", "symbol"], "left")
    grid = by_series(rows).select("date", "symbol", "post_anomalous", "label", "_labelled", F.explode(F.array(*[F.lit(float(t)) for t in taus])).alias("tau"))
    grid = grid.withColumn("_above", indicator(F.col("post_anomalous") > F.col("tau")))
    w = Window.partitionBy("symbol", "tau").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = grid.withColumn("_run", F.when(F.col("_above") == 1, F.sum(1 - F.col("_above")).over(w)))
    grid = grid.withColumn("_len", F.when(F.col("_above") == 1, F.count(F.lit(1)).over(Window.partitionBy("symbol", "tau", "_run"))).otherwise(0))
    joined = grid.where(F.col("_labelled"))
    y = F.col("label") == 1
    counts = joined.groupBy("tau").agg(
        *[F.count_if(y & (F.col("_len") >= k)).alias(f"tp{k}") for k in ks],
        *[F.count_if(~y & (F.col("_len") >= k)).alias(f"fp{k}") for k in ks],
        F.count_if(y).alias("pos"),
    )
    per_k = F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"tp{k}").alias("tp"), F.col(f"fp{k}").alias("fp")) for k in ks]))
    cells = counts.select("tau", "pos", per_k)
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pos").cast("double")), F.lit(0.0))
    cells = cells.select("tau", "k", prec.alias("p"), rec.alias("r"))
    cells = cells.select("tau", "k", F.coalesce(F.try_divide(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r")), F.lit(0.0)).alias("f1"))
    default = filtered.sparkSession.range(1).select(F.lit(markov.TAU).alias("tau"), F.lit(markov.K).alias("k"), F.lit(0.0).alias("f1"))
    best = cells.where("f1 > 0").unionByName(default).orderBy(F.desc("f1"), F.asc("tau"), F.asc("k")).limit(1)
    return best.select("tau", F.col("k").cast("int"), F.lit(0).alias("d"), "f1")


def tune_decision_rule(spark: SparkSession, source: str) -> DataFrame:
    """Best (tau, k) of the run rule on the filtered stored scores against the breakdown labels."""
    return tune_run_rule(markov_filter(spark, source), panel_labels(spark, source))


def _scored(spark: SparkSession, source: str) -> DataFrame:
    return scored_labels(spark, source).select(F.col("p_anom").alias("score"), "label")


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    return metrics.confusion_matrix(_scored(spark, source))


def precision_recall_f1(spark: SparkSession, source: str) -> DataFrame:
    return metrics.precision_recall_f1(_scored(spark, source))


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    return metrics.classification_report(_scored(spark, source))


def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    return metrics.roc_curve(metrics.score_table(_scored(spark, source)))


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    return metrics.roc_auc(metrics.score_table(_scored(spark, source)))


def pr_curve(spark: SparkSession, source: str) -> DataFrame:
    return metrics.pr_curve(metrics.score_table(_scored(spark, source)))


def pr_auc(spark: SparkSession, source: str) -> DataFrame:
    return metrics.pr_auc(metrics.score_table(_scored(spark, source)))


def average_precision(spark: SparkSession, source: str) -> DataFrame:
    return metrics.average_precision(metrics.score_table(_scored(spark, source)))


def best_threshold(spark: SparkSession, source: str, metric: str = "f1") -> DataFrame:
    return metrics.best_threshold(metrics.score_table(_scored(spark, source)), metric)


def roc_auc_binned(spark: SparkSession, source: str) -> DataFrame:
    return metrics.roc_auc_binned(_scored(spark, source))
