"""Exact classification metrics of scores against 0/1 labels.

The curve metrics share one *score table*: one row per distinct score with its
positives and negatives, and the cumulative true and false positives in
descending score order (a point predicts positive when score >= threshold).
Distinct scores can be as many as rows, so the running sums are never a
single-partition window: scores are range-bucketed, running sums are taken
within each bucket, and each bucket adds the totals of the buckets before it,
from a table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoupling.functions import indicator, with_scalars

SCORE_BUCKETS = 128


def _at_or_below(cuts: str, value: str) -> Column:
    """How many of the ascending cuts are at or below the value, by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(SCORE_BUCKETS.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.try_element_at(cuts, at + step) <= F.col(value), step).otherwise(0))


def score_table(
    scored: DataFrame, score: str = "score", label: str = "label", buckets: int = SCORE_BUCKETS, groups: tuple[str, ...] = ()
) -> DataFrame:
    """One row per distinct non-NULL score, in descending order.

    Columns: score, pos, neg, tp, fp (cumulative, this score included), step
    (0-based rank), next_pos, next_neg (of the next lower score, NULL at the
    end), bucket, and the totals P and N. With `groups`, a few combinations of
    these columns, each combination has a table of its own. Buckets are cut at
    quantiles of the distinct scores, so none holds much more than its share.
    """
    s = F.col(score)
    rows = scored.where(s.isNotNull() & F.col(label).isNotNull())
    rows = rows.select(*groups, s.cast("double").alias("score"), F.col(label).cast("long").alias("label"))
    st = rows.groupBy(*groups, "score").agg(F.sum("label").alias("pos"), (F.count(F.lit(1)) - F.sum("label")).alias("neg"))
    cuts = st.groupBy(*groups).agg(F.percentile_approx("score", [k / buckets for k in range(1, buckets + 1)]).alias("_cuts"))
    st = st.join(F.broadcast(cuts), list(groups)) if groups else with_scalars(st, cuts)
    st = st.withColumn("bucket", F.size("_cuts") - _at_or_below("_cuts", "score")).drop("_cuts")
    per_bucket = st.groupBy(*groups, "bucket").agg(
        F.sum("pos").alias("b_pos"),
        F.sum("neg").alias("b_neg"),
        F.count(F.lit(1)).alias("b_n"),
        F.max_by(F.struct("pos", "neg"), "score").alias("b_first"),
    )
    in_order = Window.partitionBy(*groups).orderBy("bucket")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        *groups,
        "bucket",
        F.coalesce(F.sum("b_pos").over(before), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("b_neg").over(before), F.lit(0)).alias("o_neg"),
        F.coalesce(F.sum("b_n").over(before), F.lit(0)).alias("o_n"),
        F.lead("b_first").over(in_order).alias("o_next"),
        F.sum("b_pos").over(everything).alias("P"),
        F.sum("b_neg").over(everything).alias("N"),
    )
    st = st.join(F.broadcast(offsets), [*groups, "bucket"])
    w = Window.partitionBy(*groups, "bucket").orderBy(F.desc("score"))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return st.select(
        *groups,
        "score",
        "pos",
        "neg",
        (F.col("o_pos") + F.sum("pos").over(upto)).alias("tp"),
        (F.col("o_neg") + F.sum("neg").over(upto)).alias("fp"),
        (F.col("o_n") + F.row_number().over(w) - 1).alias("step"),
        F.coalesce(F.lead("pos").over(w), F.col("o_next.pos")).alias("next_pos"),
        F.coalesce(F.lead("neg").over(w), F.col("o_next.neg")).alias("next_neg"),
        "bucket",
        "P",
        "N",
    )


def _precision(tp, fp):
    return tp.cast("double") / (tp + fp)


def roc_auc_value() -> Column:
    """Aggregate over a score table: probability that a positive scores above a negative, ties counting half; NULL for one class."""
    area = F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
    p, n = F.first("P"), F.first("N")
    return F.when((p > 0) & (n > 0), area / (p.cast("double") * n))


def pr_auc_value() -> Column:
    """Aggregate over a score table: trapezoid area under the precision-recall curve, from (recall 0, precision 1).

    A point's predecessor is the next higher score, whose counts are
    (tp - pos, fp - neg); the highest score's predecessor is the end point.
    """
    tp, fp, pos = F.col("tp"), F.col("fp"), F.col("pos")
    prev_tp, prev_fp = tp - pos, fp - F.col("neg")
    prec = _precision(tp, fp)
    prev_prec = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(_precision(prev_tp, prev_fp))
    area = F.sum(pos.cast("double") * (prec + prev_prec) / 2.0)
    p = F.first("P")
    return F.when(p > 0, area / p)


def average_precision_value() -> Column:
    """Aggregate over a score table: step-wise sum of recall increments times precision; NULL without positives."""
    area = F.sum(F.col("pos").cast("double") * _precision(F.col("tp"), F.col("fp")))
    p = F.first("P")
    return F.when(p > 0, area / p)


CURVE_AREAS = {"roc_auc": roc_auc_value, "pr_auc": pr_auc_value, "average_precision": average_precision_value}


def curve_areas(table: DataFrame, names: list[str], groups: tuple[str, ...] = ()) -> DataFrame:
    """One row, or one per group, with the named areas (roc_auc, pr_auc, average_precision), all from one pass over the score table."""
    return table.groupBy(*groups).agg(*[CURVE_AREAS[n]().alias(n) for n in names])


def roc_auc(table: DataFrame) -> DataFrame:
    """One row: the ROC-AUC of a score table."""
    return curve_areas(table, ["roc_auc"])


def pr_auc(table: DataFrame) -> DataFrame:
    """One row: the trapezoid PR-AUC of a score table."""
    return curve_areas(table, ["pr_auc"])


def average_precision(table: DataFrame) -> DataFrame:
    """One row: the step-wise average precision of a score table."""
    return curve_areas(table, ["average_precision"])


def pr_curve(table: DataFrame) -> DataFrame:
    """(threshold, precision, recall) per distinct score, plus (NULL, 1, 0); recall is NULL without positives."""
    spark = table.sparkSession
    points = table.select(
        F.col("score").alias("threshold"),
        _precision(F.col("tp"), F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
    )
    end = spark.range(1).select(F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(end)


def roc_curve(table: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """(step, threshold, fpr, tpr) starting at (NULL, 0, 0).

    An inner point whose false and true positive counts both have zero second
    difference (it lies on the segment between its neighbours) is dropped; the
    highest and lowest scores are always kept. The rate of an absent class is NULL.
    """
    last = F.col("next_pos").isNull()
    first = F.col("step") == 0
    collinear = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    kept = table.where(first | last | ~collinear) if drop_intermediate else table
    per_bucket = kept.groupBy("bucket").agg(F.count(F.lit(1)).alias("b_n"))
    offsets = per_bucket.select("bucket", F.coalesce(F.sum("b_n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("o_n"))
    kept = kept.join(F.broadcast(offsets), "bucket")
    rank = F.col("o_n") + F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("score")))
    points = kept.select(
        rank.cast("bigint").alias("step"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    totals = table.agg(F.first("P").alias("P"), F.first("N").alias("N"))
    nothing = [F.when(F.col(total) > 0, 0.0).alias(rate) for total, rate in (("N", "fpr"), ("P", "tpr"))]
    start = totals.select(F.lit(0).cast("bigint").alias("step"), F.lit(None).cast("double").alias("threshold"), *nothing)
    return start.unionByName(points)


METRICS = ("f1", "precision", "recall")


def best_threshold(table: DataFrame, metric: str = "f1") -> DataFrame:
    """The threshold maximising F1 (2PR/(P+R+1e-10)), precision or recall; ties to the lowest threshold. Recall is 0 without positives."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    prec = _precision(F.col("tp"), F.col("fp"))
    rec = _safe(F.col("tp"), F.col("P"))
    value = {"precision": prec, "recall": rec, "f1": 2 * prec * rec / (prec + rec + F.lit(1e-10))}[metric]
    scored = table.select(F.lit(metric).alias("metric"), F.col("score").alias("threshold"), value.alias("value"))
    return scored.orderBy(F.desc("value"), F.asc("threshold")).limit(1)


def confusion_counts(scored: DataFrame, score: str = "score", label: str = "label", cutoff: float = 0.5) -> DataFrame:
    """One row: tp, fp, fn, tn at score > cutoff (a NULL score predicts 0)."""
    pred = F.col(score) > F.lit(cutoff)
    y = F.col(label) == 1
    return scored.agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~F.coalesce(pred, F.lit(False)) & y).alias("fn"),
        F.count_if(~F.coalesce(pred, F.lit(False)) & ~y).alias("tn"),
    )


def _safe(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rates(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """precision, recall and f1 from counts; 0 wherever a denominator is 0."""
    return [_safe(tp, tp + fp).alias("precision"), _safe(tp, tp + fn).alias("recall"), _safe(2 * tp, 2 * tp + fp + fn).alias("f1")]


def precision_recall_f1(scored: DataFrame, score: str = "score", label: str = "label", cutoff: float = 0.5) -> DataFrame:
    """Positive-class precision, recall and F1; 0 wherever a denominator is 0."""
    c = confusion_counts(scored, score, label, cutoff)
    p = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(p.alias("precision"), r.alias("recall"), "tp", "fp", "fn").select(
        "precision", "recall", _safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"), "tp", "fp", "fn"
    )


def confusion_matrix(scored: DataFrame, score: str = "score", label: str = "label", cutoff: float = 0.5) -> DataFrame:
    """Four rows (actual, predicted, n), empty cells as 0."""
    c = confusion_counts(scored, score, label, cutoff)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    return c.select(F.inline(cells)).select("actual", "predicted", F.col("n").cast("bigint"))


def _f1(p: str, r: str):
    return _safe(2 * F.col(p) * F.col(r), F.col(p) + F.col(r))


def classification_report(scored: DataFrame, score: str = "score", label: str = "label", cutoff: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = confusion_counts(scored, score, label, cutoff)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    c = c.select(
        "*",
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"), (tp + fp + fn + tn).alias("total"),
    )
    c = c.select("*", _f1("p1", "r1").alias("f1_1"), _f1("p0", "r0").alias("f1_0"))

    def wmean(a, b):
        return _safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    def row(name, p, r, f1, support):
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", none, none, _safe(tp + tn, F.col("total")), F.col("total")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f1_0") + F.col("f1_1")) / 2, F.col("total")),
        row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f1_0", "f1_1"), F.col("total")),
    )
    return c.select(F.inline(rows)).select("row_name", "precision", "recall", "f1", F.col("support").cast("bigint"))


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 100_000) -> DataFrame:
    """ROC-AUC from equal-width score bins, for score sets too large to rank exactly.

    Pairs inside one bin count one half, so the error is at most half the share
    of positive-negative pairs that share a bin and are not tied. With scores
    in [0, 1] and 100,000 bins, scores rounded to 3 places are exact. Also
    returns the number of rows used.
    """
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins)).cast("int")
    hist = rows.groupBy(b.alias("bin")).agg(F.sum(F.col(label)).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    above = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    area = F.sum(F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2.0))
    p, n = F.sum("pos"), F.sum("neg")
    return hist.agg(F.when((p > 0) & (n > 0), area / (p.cast("double") * n)).alias("roc_auc"), (p + n).cast("bigint").alias("n_rows"))


def threshold_scores(df: DataFrame, score: str = "p_anom", cutoff: float = 0.5, inclusive: bool = False, out: str = "pred") -> DataFrame:
    """1 where the score is above the cut-off (at or above when inclusive), else 0."""
    s = F.col(score)
    return df.withColumn(out, indicator(s >= F.lit(cutoff) if inclusive else s > F.lit(cutoff)))
