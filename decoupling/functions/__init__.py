"""Scalar column expressions used inside the operators."""

from decoupling.functions.columns import (
    above,
    clip,
    indicator,
    lateness_bucket,
    lateness_days,
    log_ratio,
    nan_to_null,
    positive_or_null,
    ratio,
    scalars,
    sigmoid,
    softplus,
    utc_date,
    with_scalars,
)

__all__ = [
    "above",
    "clip",
    "indicator",
    "lateness_bucket",
    "lateness_days",
    "log_ratio",
    "nan_to_null",
    "positive_or_null",
    "ratio",
    "scalars",
    "sigmoid",
    "softplus",
    "utc_date",
    "with_scalars",
]
