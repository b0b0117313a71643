"""Exact running totals and row ranks without a single-task window.

A window ordered over a whole table (or over a two-valued label) runs in one or two tasks. These
helpers cut the order key into ranges ("buckets"), total each (group, bucket) with a partial
aggregation, turn the small table of totals into offsets, and finish with a window that is
partitioned by (group, bucket). The result equals the plain global window; the work is spread over
as many tasks as there are buckets.

The offsets table has at most ``groups x buckets`` rows. It is joined with a plain equi-join, so
adaptive execution broadcasts it when its measured size is under the broadcast threshold and
shuffles it otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_BUCKETS = 1024
ROWS_PER_RANGE = 1_000_000


def quantile_splits(df: DataFrame, order_col: str, buckets: int = DEFAULT_BUCKETS) -> list[float]:
    """Ascending split points, roughly equal-frequency, for cutting ``order_col`` into ranges.

    Computed with ``percentile_approx`` in one pass. Beyond ``buckets`` times ``ROWS_PER_RANGE`` rows a
    second pass makes more ranges, so that a range does not grow with the data. Infinite values fall
    into the first and last range and are no split points themselves.
    """
    probs = [i / buckets for i in range(1, buckets)]
    quantiles = F.percentile_approx(F.col(order_col).cast("double"), probs, 10 * buckets)
    row = df.agg(quantiles.alias("q"), F.count(order_col).alias("n")).first()
    if (needed := -(-row["n"] // ROWS_PER_RANGE)) > buckets:
        return quantile_splits(df, order_col, needed)
    cuts = sorted({float(v) for v in (row["q"] or []) if v is not None and math.isfinite(v)})
    return [float("-inf"), *cuts, float("inf")]


def with_range_bucket(df: DataFrame, order_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_bucket``, an order-preserving range index of ``order_col`` (a double without NULL)."""
    splits = quantile_splits(df, order_col, buckets)
    if len(splits) < 3:
        return df.withColumn(BUCKET, F.lit(0.0))
    tmp = "_bucket_in"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET).transform(
        df.withColumn(tmp, F.col(order_col).cast("double"))
    )
    return bucketed.drop(tmp)


def hash_bits(rows: int) -> int:
    """Leading hash bits that cut ``rows`` rows into ranges of at most about ``ROWS_PER_RANGE`` each."""
    return max(10, math.ceil(math.log2(max(1, rows) / ROWS_PER_RANGE)))


def with_hash_bucket(df: DataFrame, hash_col: str, bits: int = 10) -> DataFrame:
    """Add ``_bucket`` from the leading bits of a uniform 64-bit hash (order preserving)."""
    return df.withColumn(BUCKET, F.shiftright(F.col(hash_col), 64 - bits))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating NULL as a value (a NULL group is a group of its own).

    The right side's keys are renamed first, so the two sides may come from the same plan.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    cond = [left[c].eqNullSafe(renamed[f"_k_{c}"]) for c in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"_k_{c}" for c in keys])


def _ordered(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc() if descending else c.asc() for c in cols]


def running_sums(
    bucketed: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
    descending: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``values`` per ``by`` group in ``order``.

    ``bucketed`` must carry ``_bucket`` ranges consistent with ``order`` (see
    :func:`with_range_bucket`, :func:`with_hash_bucket`). Rows that tie on every ``order`` column are
    summed in an unspecified order, so callers pass a unique order.
    """
    by = list(by)
    totals = bucketed.groupBy(*by, BUCKET).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    w_off = (
        Window.partitionBy(*by)
        .orderBy(F.col(BUCKET).desc() if descending else F.col(BUCKET).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *by,
        BUCKET,
        *[F.coalesce(F.sum(f"_tot_{v}").over(w_off), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    joined = join_on_keys(bucketed, offsets, [*by, BUCKET])
    w_in = (
        Window.partitionBy(*by, BUCKET)
        .orderBy(*_ordered(order, descending))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.sum(v).over(w_in))
    return out.drop(*[f"_off_{v}" for v in values])


def row_ranks(
    bucketed: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    rank_col: str = "rank",
) -> DataFrame:
    """1-based ``row_number`` per ``by`` group in ``order``, computed bucket by bucket."""
    by = list(by)
    counts = bucketed.groupBy(*by, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*by).orderBy(F.col(BUCKET).asc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, BUCKET, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    joined = join_on_keys(bucketed, offsets, [*by, BUCKET])
    w_in = Window.partitionBy(*by, BUCKET).orderBy(*_ordered(order, False))
    return joined.withColumn(rank_col, F.col("_off") + F.row_number().over(w_in)).drop("_off")
