"""Exact and approximate percentiles of many columns at once.

Exact percentiles use linear interpolation at position ``p * (n - 1)`` among the sorted non-null
values (the textbook definition, also SQL's ``percentile_cont``). Spark's built-in ``percentile``
keeps every distinct value of a group in one aggregation buffer that cannot spill, which does not
survive billions of distinct values, so it is used only where a count finds few of them. Beyond that the values are first reduced to (value, count) pairs with
a partial aggregation, then ranked with bucketed running counts, and only the rows holding the
wanted ranks are kept: every step is a shuffle or a window over value ranges, none is one task.

Approximate percentiles use ``percentile_approx`` (a mergeable sketch) with a stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranking import join_on_keys, running_sums, with_range_bucket

BUFFERED_VALUES = 1_000_000


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., feature, value) with one row per non-null, non-NaN cell of ``columns``."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    return (
        df.select(*by, cells.alias("_kv"))
        .select(*by, F.col("_kv.feature").alias("feature"), F.col("_kv.value").alias("value"))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def exact_percentiles_long(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    buckets: int = 1024,
) -> DataFrame:
    """Exact interpolated percentiles as rows (by..., feature, prob, value).

    Features or groups without any value give no row.
    """
    by = list(by)
    keys = [*by, "feature"]
    counts = long_values(df, columns, by).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))
    widest = long_values(df, columns, by).groupBy(*keys).agg(F.approx_count_distinct("value").alias("n")).agg(F.max("n")).first()[0]
    if (widest or 0) <= BUFFERED_VALUES:
        values = F.percentile("value", [float(p) for p in probs], F.col("cnt")).alias("values")
        found = counts.groupBy(*keys).agg(values).select(*keys, F.posexplode("values").alias("_at", "value"))
        asked = F.array(*[F.lit(float(p)) for p in probs])
        return found.select(*keys, F.get(asked, F.col("_at")).alias("prob"), "value")
    ranked = running_sums(with_range_bucket(counts, "value", buckets), keys, ["value"], ["cnt"])
    totals = counts.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    probs_df = df.sparkSession.createDataFrame([(float(p),) for p in probs], "prob double")
    # For each prob, the 0-based positions just below and above p * (n - 1).
    targets = totals.crossJoin(F.broadcast(probs_df)).select(
        *keys,
        "prob",
        (F.col("prob") * (F.col("n") - 1)).alias("pos"),
        F.floor(F.col("prob") * (F.col("n") - 1)).alias("lo_idx"),
        F.ceil(F.col("prob") * (F.col("n") - 1)).alias("hi_idx"),
    )
    covered = (
        join_on_keys(ranked, targets, keys)
        .withColumn("first_idx", F.col("cum_cnt") - F.col("cnt"))
        .withColumn("last_idx", F.col("cum_cnt") - 1)
        .where(
            ((F.col("first_idx") <= F.col("lo_idx")) & (F.col("lo_idx") <= F.col("last_idx")))
            | ((F.col("first_idx") <= F.col("hi_idx")) & (F.col("hi_idx") <= F.col("last_idx")))
        )
    )
    lo_v = F.max(F.when((F.col("first_idx") <= F.col("lo_idx")) & (F.col("lo_idx") <= F.col("last_idx")), F.col("value")))
    hi_v = F.max(F.when((F.col("first_idx") <= F.col("hi_idx")) & (F.col("hi_idx") <= F.col("last_idx")), F.col("value")))
    return covered.groupBy(*keys, "prob").agg(
        (lo_v + (F.first("pos") - F.first("lo_idx")) * (hi_v - lo_v)).alias("value")
    )


def exact_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    names: dict[tuple[str, float], str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact percentiles in wide form: one row per ``by`` group (one row if no ``by``).

    ``names`` maps (column, prob) to the output column name. A column without values gives NULL.
    """
    long = exact_percentiles_long(df, columns, probs, by)
    aggs = [
        F.max(F.when((F.col("feature") == c) & (F.col("prob") == float(p)), F.col("value"))).alias(name)
        for (c, p), name in names.items()
    ]
    if by:
        return long.groupBy(*by).agg(*aggs)
    return long.agg(*aggs)


def accuracy_for(rank_error: float) -> int:
    """``percentile_approx`` accuracy whose guaranteed rank error is within ``rank_error``."""
    return max(int(math.ceil(1.0 / rank_error)) * 10, 100)


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    names: dict[tuple[str, float], str],
    rank_error: float = 0.001,
    by: Sequence[str] = (),
) -> DataFrame:
    """Percentiles within ``rank_error * n`` ranks, from one pass of mergeable sketches."""
    acc = accuracy_for(rank_error)
    aggs = []
    for (c, p), name in names.items():
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs.append(F.percentile_approx(x, float(p), acc).alias(name))
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)
