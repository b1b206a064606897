"""End-to-end jobs and the report views over their tables.

The feature job lands prices and the index, derives features and labels and
writes both tables; the prediction job scores the feature rows with the stored
bundle, smooths them per series and writes predictions; the evaluation job
scores raw and smoothed outputs against the labels and writes a metrics
document. Views read the written tables. Within one session the jobs run once
per source folder for the views that need them (`landed_*`), while calling a
job by name always reruns it and replaces its tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decoupling.functions import with_scalars
from decoupling.operators import calibration, lstm, markov, metrics
from decoupling.operators.dataset import with_split
from decoupling.operators.features import resolve_benchmark
from decoupling.operators.labels import labelled_features, quantile_labels as quantile_rule, runs
from decoupling.plans import inputs
from decoupling.plans.landing import land_index, land_prices
from decoupling.sources.sinks import read_current, replace_table, write_json, read_json
from decoupling.sources.tables import FEATURES, LABELS, PREDICTIONS, INDEX, PRICES, read_table
from decoupling.workspace import growing, job_folder

log = logging.getLogger("decoupling")

_LANDED: dict = {}

PANEL_LABELS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("rolling_corr", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)


def _state(spark: SparkSession, source: str) -> tuple:
    """Number, size and newest time of the landed files that the jobs read; their contents aren't read."""
    found = []
    for table in ("quotes", "vol_index", "model_bundle"):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{source.rstrip('/')}/{table}.parquet")
        found += files.agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first()
    return tuple(found)


def _once(spark: SparkSession, source: str, job: str, build):
    """The job's folder; the job runs first if it hasn't in this session or if files have landed since."""
    key, state = (spark.sparkContext.applicationId, source.rstrip("/"), job), _state(spark, source)
    if key not in _LANDED or _LANDED[key][0] != state:
        _LANDED[key] = state, build()
    return _LANDED[key][1]


def _tables(spark: SparkSession, source: str, job: str) -> str:
    return job_folder(spark, source, job)


def feature_job(spark: SparkSession, source: str) -> DataFrame:
    """Land prices and index, derive the eight features and the labels, write both tables.

    Returns the features table: one row per non-benchmark (date, symbol) with
    every feature except vix_delta present.
    """
    state = _state(spark, source)
    folder = _tables(spark, source, "feature_job")
    prices, report = land_prices(read_table(spark, source, "quotes"), folder)
    index, _ = land_index(read_table(spark, source, "vol_index"), folder)
    bench = resolve_benchmark(prices)
    frame = labelled_features(prices, index, bench, rows=report.get("keys"))
    obs = Observation("features")
    frame = frame.observe(obs, F.count_if(F.col("symbol") != F.lit(bench)).alias("panel_rows"))
    staged = replace_table(
        frame.select(*FEATURES.fieldNames(), "label"),
        f"{folder}/panel_frame",
    )
    counts = obs.get
    kept = inputs.complete_rows(staged, bench)
    features = replace_table(kept.select(*FEATURES.fieldNames()), f"{folder}/features", FEATURES)
    replace_table(kept.select("date", "symbol", F.col("label").cast("int")), f"{folder}/labels", LABELS)
    n_kept = features.count()
    log.info("feature rows kept %d, dropped as incomplete %d", n_kept, counts["panel_rows"] - n_kept)
    _LANDED[(spark.sparkContext.applicationId, source.rstrip("/"), "feature_job")] = state, folder
    return features


def landed_folder(spark: SparkSession, source: str) -> str:
    """Folder of the feature job's tables for this source, running the job if this session has not."""
    def build():
        feature_job(spark, source)
        return _tables(spark, source, "feature_job")

    return _once(spark, source, "feature_job", build)


def landed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Rows written by the feature job: raw_prices, raw_vix, features, labels (feature rows) or panel_labels (every panel row)."""
    table, schema = {
        "raw_prices": ("raw_prices", PRICES),
        "raw_vix": ("raw_vix", INDEX),
        "features": ("features", FEATURES),
        "labels": ("labels", LABELS),
        "panel_labels": ("panel_frame", PANEL_LABELS),
    }[name]
    return read_current(spark, f"{landed_folder(spark, source)}/{table}", schema)


def stored_bundle(spark: SparkSession, source: str) -> lstm.Bundle:
    return lstm.load_bundle(read_table(spark, source, "model_bundle"))


def predict(features: DataFrame, bundle: lstm.Bundle, tau: float = markov.TAU, k: int = markov.K) -> DataFrame:
    """Score, filter per series with the bundle's matrix, decode and flag every feature row."""
    scored = lstm.score_features(features, bundle).select("date", "symbol", "p_anom")
    filtered = markov.forward_filter(scored, matrix=bundle.transition)
    decoded = markov.decode_state(filtered, ["post_normal", "post_anomalous"])
    flagged = markov.consecutive_flags(decoded, tau=tau, k=k)
    return flagged.select(*PREDICTIONS.fieldNames())


def prediction_job(spark: SparkSession, source: str) -> DataFrame:
    """Score every feature row with the stored bundle, smooth per series and write predictions."""
    features = landed(spark, source, "features")
    preds = predict(features, stored_bundle(spark, source))
    folder, state = _tables(spark, source, "prediction_job"), _state(spark, source)
    out = replace_table(preds, f"{folder}/predictions", PREDICTIONS)
    _LANDED[(spark.sparkContext.applicationId, source.rstrip("/"), "prediction_job")] = state, folder
    return out


def landed_predictions(spark: SparkSession, source: str) -> DataFrame:
    def build():
        prediction_job(spark, source)
        return _tables(spark, source, "prediction_job")

    folder = _once(spark, source, "prediction_job", build)
    return read_current(spark, f"{folder}/predictions", PREDICTIONS)


def evaluated_rows(spark: SparkSession, source: str) -> DataFrame:
    """Predictions inner-joined to the breakdown labels."""
    return landed_predictions(spark, source).join(growing(landed(spark, source, "labels")), ["date", "symbol"])


MODELS = [("lstm", "p_anom", 0.5), ("markov", "post_anomalous", 0.7)]
METRIC_NAMES = ["precision", "recall", "f1", "roc_auc", "pr_auc"]


def model_metrics(joined: DataFrame, name: str, score: str, cutoff: float) -> DataFrame:
    """One row of five metrics for one score column at its cut-off."""
    scored = joined.select(F.col(score).alias("score"), "label")
    prf = metrics.precision_recall_f1(scored, cutoff=cutoff).select("precision", "recall", "f1")
    table = metrics.score_table(scored)
    both = with_scalars(prf, metrics.curve_areas(table, ["roc_auc", "pr_auc"]))
    return both.select(F.lit(name).alias("model"), *METRIC_NAMES)


def evaluate(joined: DataFrame) -> DataFrame:
    """Two rows, lstm and markov: five metrics each, the joined row count and the anomaly ratio."""
    size = joined.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("label").cast("double")).alias("anomaly_ratio"))
    per_model = None
    for name, score, cutoff in MODELS:
        m = model_metrics(joined, name, score, cutoff)
        per_model = m if per_model is None else per_model.unionByName(m)
    return with_scalars(per_model, size)


METRICS_DOC = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [T.StructField(name, T.StructType([T.StructField(m, T.DoubleType()) for m in METRIC_NAMES])) for name, _, _ in MODELS]
    + [T.StructField("dataset_size", T.LongType()), T.StructField("anomaly_ratio", T.DoubleType())]
)


def metrics_document(rows: DataFrame) -> DataFrame:
    """The two model rows folded into one nested record with an ISO timestamp."""
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    fields = [F.first(F.when(F.col("model") == name, F.struct(*METRIC_NAMES)), ignorenulls=True).alias(name) for name, _, _ in MODELS]
    return rows.agg(
        F.lit(stamp).alias("timestamp"), *fields, F.first("n_rows").alias("dataset_size"), F.first("anomaly_ratio").alias("anomaly_ratio")
    )


def document_rows(doc: DataFrame) -> DataFrame:
    """One row per model from a metrics document."""
    cells = F.array(*[F.struct(F.lit(name).alias("model"), *[F.col(f"{name}.{m}").alias(m) for m in METRIC_NAMES]) for name, _, _ in MODELS])
    return doc.select(F.inline(cells), F.col("dataset_size").alias("n_rows"), "anomaly_ratio")


def evaluation_job(spark: SparkSession, source: str) -> DataFrame:
    """Five metrics each for raw and smoothed scores; writes the metrics document and the per-class report.

    The predictions-to-labels join runs once: its rows are cached (spilling to
    disk when they do not fit in memory) and every metric reads the cache
    instead of repeating the shuffle join.
    """
    folder = _tables(spark, source, "evaluation_job")
    keep = [*[score for _, score, _ in MODELS], "label"]
    joined = evaluated_rows(spark, source).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    rows = evaluate(joined).persist()
    write_json(metrics_document(rows), f"{folder}/metrics")
    reports = None
    for name, score, cutoff in MODELS:
        rep = metrics.classification_report(joined.select(F.col(score).alias("score"), "label"), cutoff=cutoff)
        rep = rep.select(F.concat_ws("\t", F.lit(name), "row_name", *[F.coalesce(F.format_number(c, 4), F.lit("")) for c in ("precision", "recall", "f1")], "support").alias("value"))
        reports = rep if reports is None else reports.unionByName(rep)
    reports.coalesce(1).write.mode("overwrite").text(f"{folder}/classification_report")
    rows.count()
    joined.unpersist()
    return rows.select("model", *METRIC_NAMES, F.col("n_rows").cast("bigint"), "anomaly_ratio")


def metrics_json(spark: SparkSession, source: str) -> DataFrame:
    """Write the metrics record as a JSON document and read it back, one row per model."""
    rows = evaluate(evaluated_rows(spark, source))
    path = f"{_tables(spark, source, 'metrics_json')}/metrics"
    write_json(metrics_document(rows), path)
    return document_rows(read_json(spark, path, METRICS_DOC)).select("model", *METRIC_NAMES, F.col("n_rows").cast("bigint"), "anomaly_ratio")


def analysis_view(spark: SparkSession, source: str) -> DataFrame:
    """Prices, features, predictions and labels of every scored day, one row per key in all four."""
    prices = landed(spark, source, "raw_prices").select("date", "symbol", "close")
    feats = landed(spark, source, "features").select("date", "symbol", "returns", "rolling_corr", "vix")
    preds = landed_predictions(spark, source).select("date", "symbol", "p_anom", "post_normal", "post_anomalous", "state")
    labels = landed(spark, source, "labels")
    view = prices.join(growing(feats), ["date", "symbol"]).join(growing(preds), ["date", "symbol"]).join(growing(labels), ["date", "symbol"])
    return view.select("date", "symbol", "close", "returns", "rolling_corr", "vix", "p_anom", "post_normal", "post_anomalous", "state", "label")


def row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows per produced table and the rows lost to the completeness filter."""
    prices = landed(spark, source, "raw_prices")
    bench = resolve_benchmark(prices)
    n = {
        "raw_prices": prices.count(),
        "raw_vix": landed(spark, source, "raw_vix").count(),
        "features": landed(spark, source, "features").count(),
        "labels": landed(spark, source, "labels").count(),
        "predictions": landed_predictions(spark, source).count(),
    }
    n["dropped_incomplete"] = prices.where(F.col("symbol") != F.lit(bench)).count() - n["features"]
    return spark.createDataFrame(list(n.items()), "table_name string, n_rows bigint")


def panel_extent(spark: SparkSession, source: str) -> DataFrame:
    """Distinct series and dates of the price table, first and last date."""
    prices = landed(spark, source, "raw_prices")
    return prices.agg(
        F.count_distinct("symbol").alias("n_symbols"), F.count_distinct("date").alias("n_dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def detection_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows and alerts per series, for raw scores (> 0.5) and smoothed posteriors (> 0.7)."""
    preds = landed_predictions(spark, source)
    out = preds.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("p_anom") > 0.5).alias("raw_alerts"),
        F.count_if(F.col("post_anomalous") > 0.7).alias("smoothed_alerts"),
    )
    return out.withColumn("raw_alert_rate", F.col("raw_alerts") / F.col("n_rows"))


def score_timeline(spark: SparkSession, source: str, n: int = 1000) -> DataFrame:
    """The first n evaluated rows by (date, symbol): both scores and the label."""
    rows = evaluated_rows(spark, source).select("date", "symbol", "p_anom", "post_anomalous", "label")
    return rows.orderBy("date", "symbol").limit(n)


def latest_anomalies(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    """The n most recent smoothed alerts of each series."""
    alerts = analysis_view(spark, source).where(F.col("post_anomalous") > 0.7)
    ranked = alerts.withColumn("_r", F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("date"))))
    return ranked.where(F.col("_r") <= n).select("date", "symbol", "close", "rolling_corr", "p_anom", "post_anomalous", "state")


def correlation_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Every series' correlation and one copy of the index, as (series, date, value) in date order."""
    feats = landed(spark, source, "features")
    corr = feats.select(F.col("symbol").alias("series"), "date", F.col("rolling_corr").alias("value"))
    vix = feats.groupBy("date").agg(F.first("vix").alias("value")).select(F.lit("vix").alias("series"), "date", "value")
    return corr.unionByName(vix).orderBy("date", "series")


def quantile_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label rule: correlation below 0.2 with volatility above its exact 0.8 quantile."""
    return quantile_rule(landed(spark, source, "features"), exact=True)


def quantile_labels_approx(spark: SparkSession, source: str) -> DataFrame:
    """The quantile label rule with a sketch quantile, for very large panels."""
    return quantile_rule(landed(spark, source, "features"), exact=False)


def _episode_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per symbol with feature rows: labelled episodes and alert runs, and how many share a date with one of the other kind."""
    rows = landed_predictions(spark, source).select("date", "symbol", "flag").join(growing(landed(spark, source, "labels")), ["date", "symbol"])
    rows = runs(runs(rows, "label", run="episode"), "flag", run="alert")
    ep = rows.groupBy("symbol", "episode").agg(F.max("flag").alias("hit"))
    al = rows.groupBy("symbol", "alert").agg(F.max("label").alias("hit"))
    count = lambda of, run, n, n_hit: of.groupBy("symbol").agg(
        F.count(run).alias(n), F.count_if(F.col(run).isNotNull() & (F.col("hit") == 1)).alias(n_hit)
    )
    return count(ep, "episode", "n_episodes", "n_detected").join(count(al, "alert", "n_alerts", "n_true_alerts"), "symbol")


EPISODE_COUNTS = ["n_episodes", "n_detected", "n_alerts", "n_true_alerts"]


def _with_event_rates(counts: DataFrame) -> DataFrame:
    ratio = lambda num, den: F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")), F.lit(0.0))
    return counts.select("*", ratio("n_detected", "n_episodes").alias("event_recall"), ratio("n_true_alerts", "n_alerts").alias("event_precision"))


def episode_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Labelled episodes against alert runs: detected episodes and true alerts."""
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in EPISODE_COUNTS]
    return _with_event_rates(_episode_counts(spark, source).agg(*totals))


def episode_metrics_by_symbol(spark: SparkSession, source: str) -> DataFrame:
    """Event-level recall and precision of each series: which series does the filter miss?"""
    return _with_event_rates(_episode_counts(spark, source).select("symbol", *EPISODE_COUNTS))


def evaluation_by_split(spark: SparkSession, source: str) -> DataFrame:
    """The five metrics of raw and smoothed scores, apart for training, validation and test dates."""
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.col(score).alias("score"), F.lit(cut).alias("cutoff")) for m, score, cut in MODELS])
    rows = with_split(evaluated_rows(spark, source)).select("split", "label", F.inline(models))
    groups = ("split", "model")
    predicted, actual = F.coalesce(F.col("score") > F.col("cutoff"), F.lit(False)), F.col("label") == 1
    counts = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("label").cast("double")).alias("anomaly_ratio"),
        *metrics.rates(F.count_if(predicted & actual), F.count_if(predicted & ~actual), F.count_if(~predicted & actual)),
    )
    areas = metrics.curve_areas(metrics.score_table(rows, groups=groups), ["roc_auc", "pr_auc"], groups)
    return counts.join(areas, list(groups), "left").select(*groups, "n_rows", "anomaly_ratio", *METRIC_NAMES)


def three_state_job(spark: SparkSession, source: str, matrix=None) -> DataFrame:
    """Score every feature row and smooth it with the states normal, anomalous and recovery; writes the predictions.

    `matrix` is the 3 x 3 transition matrix; one of another size, or whose rows are no
    probabilities, is an error.
    """
    matrix = markov.check_transitions(markov.THREE_STATE if matrix is None else matrix)
    if len(matrix) != 3:
        raise ValueError(f"three states need a 3 x 3 matrix, not {matrix.shape}")
    scored = lstm.score_features(landed(spark, source, "features"), stored_bundle(spark, source)).select("date", "symbol", "p_anom")
    posts = ["post_normal", "post_anomalous", "post_recovery"]
    filtered = markov.forward_filter(scored, matrix=matrix).toDF("symbol", "date", "p_anom", *posts)
    flagged = markov.consecutive_flags(markov.decode_state(filtered, posts))
    return replace_table(flagged.select("date", "symbol", "p_anom", *posts, "state", "flag"), f"{_tables(spark, source, 'three_state_job')}/predictions")


def calibration_job(spark: SparkSession, source: str) -> DataFrame:
    """Stored scores as probabilities that mean what they say; training with weighted positives inflates the scores.

    The curve is fitted on validation dates alone and written as the table `curve`, so that
    `calibration.calibrate` can apply it to later scores.
    """
    from decoupling.plans.scoring import scored_labels

    rows = with_split(scored_labels(spark, source).where(F.abs("p_anom") < float("inf")))
    fitted = calibration.fit_curve(rows.where("split = 'validation'").select(F.col("p_anom").alias("score"), "label"))
    curve = replace_table(fitted, f"{_tables(spark, source, 'calibration_job')}/curve")
    return calibration.calibrate(rows, curve).select("date", "symbol", "split", "p_anom", "label", "p_calibrated")
