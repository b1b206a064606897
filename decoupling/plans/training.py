"""Named queries for the training data, the stored scorer and model fitting."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoupling.functions import with_scalars
from decoupling.operators import dataset, lstm, markov, metrics, training
from decoupling.plans import jobs
from decoupling.sources.sinks import replace_table
from decoupling.sources.tables import FEATURE_COLUMNS, MODEL_BUNDLE, PREDICTIONS
from decoupling.workspace import growing, job_folder

log = logging.getLogger("decoupling")

# Shards that train side by side, however many rows there are. More shards use more machines, but each epoch
# then takes fewer steps between two averages.
SHARDS = 8


def training_set(spark: SparkSession, source: str) -> DataFrame:
    """Feature rows with their breakdown label."""
    return jobs.landed(spark, source, "features").join(growing(jobs.landed(spark, source, "labels")), ["date", "symbol"])


def split_rows(spark: SparkSession, source: str) -> DataFrame:
    """The training set with the split of each row's date."""
    return dataset.with_split(training_set(spark, source))


def chronological_split(spark: SparkSession, source: str) -> DataFrame:
    """train / validation / test of every training row by its date's rank."""
    return split_rows(spark, source).select("date", "symbol", "split")


def class_balance(spark: SparkSession, source: str) -> DataFrame:
    """Rows, dates and positive rate per split and overall."""
    return dataset.class_balance(split_rows(spark, source))


def _scaled(spark: SparkSession, source: str) -> DataFrame:
    rows = split_rows(spark, source)
    stats = dataset.scaler_stats(rows.where(F.col("split") == "train"))
    return dataset.standardize(rows, stats)


def standardize(spark: SparkSession, source: str) -> DataFrame:
    """Every feature scaled by the training split's mean and population deviation."""
    return _scaled(spark, source).select("date", "symbol", "scaled")


def build_sequences(spark: SparkSession, source: str, length: int = 10) -> DataFrame:
    """Every run of `length` consecutive scaled rows of a series, with per-step labels."""
    return dataset.build_sequences(_scaled(spark, source), length)


def assign_batches(spark: SparkSession, source: str) -> DataFrame:
    """Training sequences (length one) dealt into shuffled mini-batches of 32 within hash shards."""
    seqs = dataset.build_sequences(_scaled(spark, source).where(F.col("split") == "train"), 1)
    return dataset.assign_batches(seqs).select("symbol", "end_date", "shard", "batch", "position")


def lstm_score(spark: SparkSession, source: str) -> DataFrame:
    """Logit and anomaly probability of every feature row under the stored scorer."""
    scored = lstm.score_features(jobs.landed(spark, source, "features"), jobs.stored_bundle(spark, source))
    return scored.select("date", "symbol", "logit", "p_anom")


def lstm_logits(spark: SparkSession, source: str, length: int = 10) -> DataFrame:
    """Per-step logits of the stored cell over every sequence of `length` rows."""
    seqs = dataset.build_sequences(_scaled(spark, source), length)
    return lstm.score_sequences(seqs, jobs.stored_bundle(spark, source)).select("symbol", "end_date", "logits")


def _scored_split(spark: SparkSession, source: str) -> DataFrame:
    return lstm.score_features(split_rows(spark, source), jobs.stored_bundle(spark, source))


def weighted_log_loss(spark: SparkSession, source: str) -> DataFrame:
    """Mean positive-weighted logistic loss of the stored scorer, per split and overall."""
    rows = _scored_split(spark, source).where(F.col("logit").isNotNull()).withColumn("loss", lstm.weighted_log_loss_expr())
    return rows.rollup("split").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("loss").alias("loss"))


def validate(rows: DataFrame) -> DataFrame:
    """n_rows, loss, roc_auc and average precision of scored rows (logit, p_anom, label)."""
    rows = rows.where(F.col("p_anom").isNotNull())
    loss = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(lstm.weighted_log_loss_expr()).alias("loss"))
    table = metrics.score_table(rows.select(F.col("p_anom").alias("score"), "label"))
    return with_scalars(loss, metrics.curve_areas(table, ["roc_auc", "average_precision"]))


def lstm_validate(spark: SparkSession, source: str) -> DataFrame:
    """Validation loss, ROC-AUC and average precision of the stored scorer."""
    return validate(_scored_split(spark, source).where(F.col("split") == "validation"))


@dataclass
class FitInputs:
    """Sharded training rows and validation rows, both cached, and the scaler of the training split."""

    sharded: DataFrame
    valid: DataFrame
    mean: np.ndarray
    scale: np.ndarray
    shape: training.Shape

    def release(self) -> None:
        self.sharded.unpersist()
        self.valid.unpersist()


def _fit_inputs(spark: SparkSession, source: str, hidden: int = 64, shards: int = SHARDS) -> FitInputs:
    rows = split_rows(spark, source)
    train = rows.where(F.col("split") == "train")
    stats = dataset.scaler_stats(train)
    row = stats.first()
    mean, scale = (np.array([row[f"{kind}_{c}"] for c in FEATURE_COLUMNS], dtype=float) for kind in "ms")
    sharded = training.shard_rows(dataset.standardize(train, stats), shards).persist()
    valid = rows.where(F.col("split") == "validation").select(*FEATURE_COLUMNS, "label").persist()
    return FitInputs(sharded, valid, mean, scale, training.Shape(len(FEATURE_COLUMNS), hidden))


def _fresh_state(shape: training.Shape, seed: int) -> training.TrainState:
    return training.TrainState(training.init_params(shape, seed), np.zeros(shape.size()), np.zeros(shape.size()))


def lstm_train_epoch(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """One shuffled pass of mini-batch training from fresh weights; the epoch's mean loss."""
    given = _fit_inputs(spark, source)
    try:
        _, loss = training.train_epoch(given.sharded, _fresh_state(given.shape, seed), given.shape, epoch=0, seed=seed)
        n = given.sharded.count()
    finally:
        given.release()
    return spark.createDataFrame([(0, n, float(loss))], "epoch int, n_rows bigint, train_loss double")


def fit(spark: SparkSession, source: str, max_epochs: int = 100, patience: int = 10, lr: float = 1e-3, seed: int = 42, hidden: int = 64):
    """Train with early stopping on validation loss; returns (best bundle, epoch history rows)."""
    given = _fit_inputs(spark, source, hidden)
    transition = np.array(markov.TWO_STATE)
    try:
        return _epochs(given.sharded, given.valid, _fresh_state(given.shape, seed), given.shape, given.mean, given.scale, transition, max_epochs, patience, lr, seed)
    finally:
        given.release()


def _epochs(sharded, valid, state, shape, mean, scale, transition, max_epochs, patience, lr, seed):
    """Train epoch by epoch, keeping the bundle with the strictly lowest validation loss."""
    best, best_loss, stale, history = None, math.inf, 0, []
    for epoch in range(max_epochs):
        state, train_loss = training.train_epoch(sharded, state, shape, epoch, lr=lr, seed=seed)
        bundle = training.bundle_of(state.params, shape, mean, scale, transition)
        # Kept for the epoch, since the loss and the curves each read all scores.
        scored = lstm.score_features(valid, bundle).select("logit", "p_anom", "label").persist()
        try:
            val = validate(scored).first()
        finally:
            scored.unpersist()
        improved = val["loss"] is not None and val["loss"] < best_loss
        history.append((epoch, float(train_loss), val["loss"], val["roc_auc"], val["average_precision"], bool(improved)))
        log.info("epoch %d train %.5f validation %s", epoch, train_loss, val["loss"])
        if improved:
            best, best_loss, stale = bundle, val["loss"], 0
        else:
            stale += 1
            if stale >= patience:
                break
    return best, history


HISTORY = "epoch int, train_loss double, val_loss double, val_roc_auc double, val_average_precision double, best boolean"


def lstm_fit(spark: SparkSession, source: str) -> DataFrame:
    """Epoch history of a fit with early stopping on validation loss."""
    _, history = fit(spark, source)
    return spark.createDataFrame(history, HISTORY)


def _saved_bundle(spark: SparkSession, source: str, folder: str, **settings) -> DataFrame:
    """Fit scaler, network and transition matrix on the training split, and write the bundle and the losses of each epoch."""
    bundle, history = fit(spark, source, **settings)
    if bundle is None:
        raise ValueError("the validation split has no complete rows to choose weights by")
    train = split_rows(spark, source).where(F.col("split") == "train")
    bundle.transition = markov.matrix_rows(markov.fit_transitions(train.select("date", "symbol", F.col("label").alias("state"))))
    replace_table(spark.createDataFrame(history, HISTORY), f"{folder}/history")
    return replace_table(spark.createDataFrame(lstm.bundle_rows(bundle), MODEL_BUNDLE), f"{folder}/bundle", MODEL_BUNDLE)


def training_job(spark: SparkSession, source: str) -> DataFrame:
    """Fit scaler, network and a transition matrix (on the training labels) and save the bundle table."""
    return _saved_bundle(spark, source, job_folder(spark, source, "training_job"))


def train_and_predict_job(spark: SparkSession, source: str, max_epochs: int = 40, patience: int = 6, lr: float = 3e-3) -> DataFrame:
    """Train a scorer on this panel, save it, and predict every feature row with the bundle as loaded again.

    The folder of the job's tables then holds `bundle`, `history` (training and validation
    loss of each epoch) and `predictions`.
    """
    folder = job_folder(spark, source, "train_and_predict_job")
    bundle = lstm.load_bundle(_saved_bundle(spark, source, folder, max_epochs=max_epochs, patience=patience, lr=lr))
    predictions = replace_table(jobs.predict(jobs.landed(spark, source, "features"), bundle), f"{folder}/predictions", PREDICTIONS)
    return predictions.join(growing(chronological_split(spark, source)), ["date", "symbol"]).select("date", "symbol", "split", *PREDICTIONS.fieldNames()[2:])
