"""Drift of a table's columns against a baseline, by the population stability index.

The baseline's deciles cut each column into bins. They are at most nine numbers per column, so they are
folded into the plan; both tables are then counted by bin in one pass with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.quantiles import long_values
from riskframe.operators.ranking import running_sums, with_range_bucket

PARTS = 10
EMPTY_SHARE = 0.0001


def part_edges(df: DataFrame, columns: Sequence[str], parts: int = PARTS) -> dict[str, list[float]]:
    """Per column the distinct smallest values with at least 1, 2, ... ``parts - 1`` of ``parts`` equal parts at or below.

    Null and NaN do not count. A column without values has no edges."""
    counts = long_values(df, columns).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("feature").agg(F.sum("cnt").alias("total"))  # one row per column
    ranked = running_sums(with_range_bucket(counts, "value"), ["feature"], ["value"], ["cnt"])
    reached = [F.min(F.when(F.col("cum_cnt") * parts >= F.col("total") * k, F.col("value"))) for k in range(1, parts)]
    found = ranked.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.array(*reached).alias("edges")).collect()
    edges = {r["feature"]: sorted(set(r["edges"])) for r in found}
    return {c: edges.get(c, []) for c in columns}


def _bin(column: str, edges: Sequence[float]) -> Column:
    """How many edges lie below the value; -1 for null and NaN."""
    value = F.col(column).cast("double")
    above = sum(((value > edge).cast("int") for edge in edges), F.lit(0))
    return F.when(value.isNull() | F.isnan(value), -1).otherwise(above)


def stability_index(baseline: DataFrame, new: DataFrame, columns: Sequence[str], parts: int = PARTS) -> DataFrame:
    """Per column: ``feature``, the shares of missing values ``baseline_missing`` and ``new_missing``, and ``psi``.

    ``psi`` sums (q - p) * ln(q / p) over the bins between the baseline's edges and one bin for missing
    values, p and q being a bin's shares of all baseline and all new rows; a share of 0 counts as
    ``EMPTY_SHARE``. A table without rows gives null for its share and for ``psi``.
    """
    edges = part_edges(baseline, columns, parts)
    bins = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), _bin(c, edges[c]).alias("bin")) for c in columns]))
    both = baseline.select(F.lit(0).alias("side"), bins.alias("b")).unionByName(new.select(F.lit(1).alias("side"), bins.alias("b")))
    counts = both.groupBy("b.feature", "b.bin").agg(F.count_if(F.col("side") == 0).alias("old"), F.count_if(F.col("side") == 1).alias("new"))

    whole = Window.partitionBy("feature")  # a handful of bins per column
    shares = counts.select("feature", "bin", *[F.try_divide(n, F.sum(n).over(whole)).alias(n) for n in ("old", "new")])
    p, q = (F.when(F.col(n) == 0, EMPTY_SHARE).otherwise(F.col(n)) for n in ("old", "new"))
    missing = [F.sum(F.when(F.col("bin") == -1, F.col(n)).when(F.col(n).isNotNull(), 0.0)) for n in ("old", "new")]
    found = shares.groupBy("feature").agg(
        missing[0].alias("baseline_missing"), missing[1].alias("new_missing"), F.sum((q - p) * F.ln(q / p)).alias("psi")
    )
    asked = baseline.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return asked.join(found, "feature", "left")
