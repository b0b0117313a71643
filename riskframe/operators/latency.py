"""Scoring latency summaries over a table of timings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.quantiles import approx_percentiles, exact_percentiles
from riskframe.operators.ranking import join_on_keys


def usable_timings(timings: DataFrame, key: str = "run_id", ms: str = "latency_ms") -> DataFrame:
    """One row per run (repeated rows are copies) with a known, non-NaN latency."""
    return timings.dropDuplicates([key]).where(F.col(ms).isNotNull() & ~F.isnan(ms))


def latency_summary(timings: DataFrame, by: Sequence[str], ms: str = "latency_ms") -> DataFrame:
    """(by..., n, mean_ms, p95_ms, min_ms, max_ms); p95 interpolated at 0.95 (n - 1)."""
    by = list(by)
    moments = timings.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ms).alias("mean_ms"),
        F.min(ms).alias("min_ms"),
        F.max(ms).alias("max_ms"),
    )
    p95 = exact_percentiles(timings, [ms], [0.95], {(ms, 0.95): "p95_ms"}, by=by)
    return join_on_keys(moments, p95, by, how="left").select(*by, "n", "mean_ms", "p95_ms", "min_ms", "max_ms")


def approx_latency_p95(timings: DataFrame, by: Sequence[str], ms: str = "latency_ms", rank_error: float = 0.01) -> DataFrame:
    """(by..., n, p95_ms) with p95 within ``rank_error * n`` ranks, from one sketch pass."""
    by = list(by)
    counts = timings.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    p95 = approx_percentiles(timings, [ms], [0.95], {(ms, 0.95): "p95_ms"}, rank_error, by=by)
    return join_on_keys(counts, p95, by, how="left").select(*by, "n", "p95_ms")
