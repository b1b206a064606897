"""Breakdowns under other settings: which benchmark, windows and thresholds suit a panel?"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decoupling.operators import features, labels, rolling
from decoupling.plans import inputs, jobs
from decoupling.sources.quotes import BENCHMARK
from decoupling.workspace import bounded_broadcast, by_series


@dataclass(frozen=True)
class Settings:
    """What features and labels are computed with. `benchmark` None stands for the smallest symbol other than MKT."""

    benchmark: str | None = BENCHMARK
    volatility: int = features.VOLATILITY_WINDOW
    correlation: int = features.CORRELATION_WINDOW
    zscore: int = features.ZSCORE_WINDOW
    level: float = labels.CORR_THRESHOLD
    change: float = labels.DELTA_THRESHOLD
    change_window: int = labels.DELTA_WINDOW
    dwell: int = labels.DWELL_WINDOW


BASE = Settings()

SWEEP = {
    "base": BASE,
    "short": replace(BASE, volatility=10, correlation=30, zscore=60),
    "strict": replace(BASE, level=0.0, change=-0.5),
    "other_benchmark": replace(BASE, benchmark=None),
}


def _trailing(name: str, given: Settings, bench: str, bench_ret: str) -> list:
    """The trailing statistics of a setting's features."""
    own = lambda column: f"{name}_{column}"
    return [
        rolling.Deviation("returns", given.volatility, own("volatility")),
        rolling.Correlation("returns", bench_ret, given.correlation, own("corr"), apart=bench),
        *(rolling.ZScore(own(column), given.zscore, own(f"{column}_zscore")) for column in ("corr", "volatility")),
    ]


def _with_labels(rows: DataFrame, name: str, given: Settings, bench: str) -> DataFrame:
    """Add the setting's label and `complete`, whether all its features but the index change are there."""
    own = lambda column: f"{name}_{column}"
    rows = labels.correlation_delta(rows, given.change_window, own("corr"), own("delta"))
    rows = labels.breakdown_trigger(rows, given.level, given.change, own("corr"), own("delta"), own("trigger"))
    rows = labels.breakdown_labels(rows, given.dwell, own("trigger"), own("label"))
    complete = F.col("symbol") != F.lit(bench)
    for column in ("returns", "log_returns", "vix", *map(own, ("volatility", "corr", "corr_zscore", "volatility_zscore"))):
        complete = complete & F.col(column).isNotNull()
    return rows.withColumns({own("complete"): complete, own("starts"): F.lag(own("label")).over(features.ordered())})


def compare_settings(prices: DataFrame, index: DataFrame, sweep: dict[str, Settings], base: str = "base") -> DataFrame:
    """Feature rows, labelled rows, episodes, and labels shared with `base`, per setting and symbol.

    All settings are computed side by side on one partitioning of the panel by symbol.
    """
    other = prices.where(F.col("symbol") != BENCHMARK).agg(F.min("symbol")).first()[0]
    benches = {name: given.benchmark or other or BENCHMARK for name, given in sweep.items()}
    days = features.index_on_calendar(prices.select("date").distinct(), index)
    columns = {bench: f"bench_ret_{k}" for k, bench in enumerate(dict.fromkeys(benches.values()))}
    for bench, column in columns.items():
        days = days.join(features.benchmark_returns(prices, bench).withColumnRenamed("bench_ret", column), "date", "left")
    rows = features.log_returns(features.simple_returns(by_series(prices.select("date", "symbol", "close"))))
    stats = [stat for name, given in sweep.items() for stat in _trailing(name, given, benches[name], columns[benches[name]])]
    rows = rolling.with_trailing(rows.join(bounded_broadcast(days), "date", "left"), stats)
    for name, given in sweep.items():
        rows = _with_labels(rows, name, given, benches[name])

    def counted(name: str) -> Column:
        labelled = F.col(f"{name}_label") == 1
        begins = labelled & (F.coalesce(f"{name}_starts", F.lit(0)) != 1)
        return F.struct(
            F.lit(name).alias("setting"),
            F.count_if(f"{name}_complete").alias("n_features"),
            F.count_if(labelled).alias("n_labelled"),
            F.count_if(begins).alias("n_episodes"),
            F.count_if(labelled & (F.col(f"{base}_label") == 1)).alias("n_shared"),
        )

    found = rows.groupBy("symbol").agg(F.array(*map(counted, sweep)).alias("found"))
    return found.select("symbol", F.inline("found")).select("setting", "symbol", "n_features", "n_labelled", "n_episodes", "n_shared")


def settings_sweep_job(spark: SparkSession, source: str, sweep: dict[str, Settings] | None = None) -> DataFrame:
    """How many breakdowns does each series get under several settings? `sweep` needs one named base."""
    return compare_settings(jobs.landed(spark, source, "raw_prices"), inputs.lazy_index(spark, source), sweep or SWEEP)
