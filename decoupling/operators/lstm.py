"""The recurrent scorer: parameter bundle, scoring kernels and the weighted loss.

The network is a gated recurrent cell (gates input, forget, cell, output) with
a linear head: `a = W_in·x + b_in + W_h·h + b_h`, `c' = sig(f)·c + sig(i)·tanh(g)`,
`h' = sig(o)·tanh(c')`, `logit = head_w·h + head_b`. State starts at zero for
every sequence. Parameters are a few thousand numbers, broadcast to the Python
workers; rows are scored in Arrow batches with NumPy matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoupling.functions import sigmoid, softplus
from decoupling.sources.tables import FEATURE_COLUMNS

POS_WEIGHT = 5.0


@dataclass
class Bundle:
    """Weights of one cell layer and the head, the feature scaler, and the filter matrix."""

    w_input: np.ndarray
    w_hidden: np.ndarray
    b_input: np.ndarray
    b_hidden: np.ndarray
    head_w: np.ndarray
    head_b: np.ndarray
    scaler_mean: np.ndarray
    scaler_scale: np.ndarray
    transition: np.ndarray = field(default_factory=lambda: np.array([[0.97, 0.03], [0.15, 0.85]]))

    @property
    def hidden(self) -> int:
        return self.w_hidden.shape[1]

    def tensors(self) -> dict[str, np.ndarray]:
        return {
            "cell.w_input": self.w_input,
            "cell.w_hidden": self.w_hidden,
            "cell.b_input": self.b_input,
            "cell.b_hidden": self.b_hidden,
            "head.w": self.head_w,
            "head.b": self.head_b,
            "scaler.mean": self.scaler_mean,
            "scaler.scale": self.scaler_scale,
            "filter.transition": self.transition,
        }


TENSOR_FIELDS = {
    "cell.w_input": "w_input",
    "cell.w_hidden": "w_hidden",
    "cell.b_input": "b_input",
    "cell.b_hidden": "b_hidden",
    "head.w": "head_w",
    "head.b": "head_b",
    "scaler.mean": "scaler_mean",
    "scaler.scale": "scaler_scale",
    "filter.transition": "transition",
}


def bundle_from_rows(rows) -> Bundle:
    """A bundle from (tensor, shape, vals) rows; values are row-major."""
    arrays = {}
    for r in rows:
        name = r["tensor"]
        if name not in TENSOR_FIELDS:
            raise ValueError(f"the scorer has no tensor {name!r}")
        arrays[TENSOR_FIELDS[name]] = np.array(r["vals"], dtype=float).reshape([int(d) for d in r["shape"]])
    return Bundle(**arrays)


def load_bundle(bundle_table: DataFrame) -> Bundle:
    """Read a parameter table (one row per tensor, a fixed handful of rows) into a bundle."""
    return bundle_from_rows(bundle_table.collect())


def bundle_rows(bundle: Bundle) -> list[tuple]:
    return [(name, [int(d) for d in arr.shape], [float(v) for v in arr.ravel()]) for name, arr in bundle.tensors().items()]


def _sig(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass
class Layer:
    """Weights of one direction of one cell layer (gate blocks i, f, g, o)."""

    w_input: np.ndarray
    w_hidden: np.ndarray
    b_input: np.ndarray
    b_hidden: np.ndarray


@dataclass
class Network:
    """A stack of cell layers, each with one or two directions, and a linear head on the last layer's output."""

    layers: list[list[Layer]]
    head_w: np.ndarray
    head_b: np.ndarray

    @classmethod
    def of(cls, bundle: Bundle) -> "Network":
        return cls([[Layer(bundle.w_input, bundle.w_hidden, bundle.b_input, bundle.b_hidden)]], bundle.head_w, bundle.head_b)


def run_direction(x: np.ndarray, layer: Layer, reverse: bool = False) -> np.ndarray:
    """Hidden states (n, L, H) of one direction over sequences x (n, L, F); state starts at zero."""
    n, steps, _ = x.shape
    hsz = layer.w_hidden.shape[1]
    h = np.zeros((n, hsz))
    c = np.zeros((n, hsz))
    out = np.empty((n, steps, hsz))
    bias = layer.b_input + layer.b_hidden
    order = range(steps - 1, -1, -1) if reverse else range(steps)
    for t in order:
        a = x[:, t, :] @ layer.w_input.T + h @ layer.w_hidden.T + bias
        i, f, g, o = (a[:, k * hsz : (k + 1) * hsz] for k in range(4))
        c = _sig(f) * c + _sig(i) * np.tanh(g)
        h = _sig(o) * np.tanh(c)
        out[:, t, :] = h
    return out


def network_logits(x: np.ndarray, net: Network) -> np.ndarray:
    """Logits (n, L) of sequences x (n, L, F): layers in turn, directions concatenated, then the head."""
    inp = x
    for directions in net.layers:
        inp = np.concatenate([run_direction(inp, layer, reverse=k == 1) for k, layer in enumerate(directions)], axis=-1)
    return inp @ net.head_w[0] + net.head_b[0]


def cell_sequence(x: np.ndarray, bundle: Bundle) -> np.ndarray:
    """Logits (n, L) of sequences x (n, L, F) under a bundle's single layer, one per step."""
    return network_logits(x, Network.of(bundle))


def cell_single_step(x: np.ndarray, bundle: Bundle) -> np.ndarray:
    """Logits (n,) of one step from zero state: h = sig(o)·tanh(sig(i)·tanh(g))."""
    hsz = bundle.hidden
    a = x @ bundle.w_input.T + bundle.b_input + bundle.b_hidden
    i, g, o = a[:, :hsz], a[:, 2 * hsz : 3 * hsz], a[:, 3 * hsz :]
    h = _sig(o) * np.tanh(_sig(i) * np.tanh(g))
    return h @ bundle.head_w[0] + bundle.head_b[0]


def standardized(cols: list[str], mean, scale) -> list[Column]:
    """(x - mean) / scale for each column, JVM-side."""
    return [((F.col(c) - F.lit(float(m))) / F.lit(float(s))).alias(c) for c, m, s in zip(cols, mean, scale)]


def score_features(df: DataFrame, bundle: Bundle, cols: list[str] = FEATURE_COLUMNS, scale: bool = True) -> DataFrame:
    """Adds logit and p_anom: one cell step per row; a NULL feature gives NULL."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(bundle)

    @F.pandas_udf("double")
    def logit_udf(*series: pd.Series) -> pd.Series:
        x = np.column_stack([s.to_numpy(dtype=float, na_value=np.nan) for s in series])
        return pd.Series(cell_single_step(x, shared.value))

    inputs = standardized(cols, bundle.scaler_mean, bundle.scaler_scale) if scale else [F.col(c) for c in cols]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    raw = logit_udf(*inputs)
    out = df.withColumn("logit", F.when(complete, raw))
    return out.withColumn("p_anom", sigmoid("logit"))


def score_sequences(df: DataFrame, bundle: Bundle | Network, x: str = "x", out: str = "logits") -> DataFrame:
    """Adds per-step logits of each sequence; a sequence with a NULL element gives NULL.

    `bundle` may also be a stacked or bidirectional `Network`.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(Network.of(bundle) if isinstance(bundle, Bundle) else bundle)

    @F.pandas_udf("array<double>")
    def seq_udf(seqs: pd.Series) -> pd.Series:
        if len(seqs) == 0:
            return pd.Series([], dtype=object)
        arr = np.stack([np.stack([np.asarray(step, dtype=float) for step in s]) for s in seqs])
        logits = network_logits(arr, shared.value)
        return pd.Series(list(logits))

    has_null = F.exists(F.col(x), lambda step: F.exists(step, lambda v: v.isNull() | F.isnan(v)))
    safe = F.when(has_null, F.transform(F.col(x), lambda step: F.transform(step, lambda v: F.lit(0.0)))).otherwise(F.col(x))
    return df.withColumn(out, F.when(~has_null, seq_udf(safe)))


def weighted_log_loss_expr(logit: str = "logit", label: str = "label", pos_weight: float = POS_WEIGHT) -> Column:
    """pw·y·softplus(-z) + (1 - y)·softplus(z) per row."""
    z, y = F.col(logit), F.col(label).cast("double")
    return F.lit(pos_weight) * y * softplus(-z) + (F.lit(1.0) - y) * softplus(z)
