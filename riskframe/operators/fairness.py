"""Group rates and their spread across groups (fairness audit).

A "positive decision" is a predicted default. Rates with an empty denominator are NULL, and a NULL
group is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.metrics import positive


def group_rates(
    df: DataFrame,
    by: Sequence[str],
    group: str,
    label: str = "label",
    score: str = "score",
    threshold: float | Column = 0.5,
    inclusive: bool = True,
) -> DataFrame:
    """(by..., group, n, n_pos, n_neg, selection_rate, tpr, fpr), largest group first."""
    pos = positive(score, threshold, inclusive)
    y = F.col(label) == 1
    g = df.groupBy(*by, group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y).alias("n_pos"),
        F.count_if(~y).alias("n_neg"),
        F.count_if(pos).alias("_sel"),
        F.count_if(pos & y).alias("_tp"),
        F.count_if(pos & ~y).alias("_fp"),
    )
    out = g.select(
        *by,
        group,
        "n",
        "n_pos",
        "n_neg",
        F.try_divide(F.col("_sel").cast("double"), F.col("n")).alias("selection_rate"),
        F.try_divide(F.col("_tp").cast("double"), F.col("n_pos")).alias("tpr"),
        F.try_divide(F.col("_fp").cast("double"), F.col("n_neg")).alias("fpr"),
    )
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in by], F.col("n").desc(), F.col(group).asc_nulls_last())


def disparity(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., selection_rate_diff, selection_rate_ratio, tpr_diff, fpr_diff) over the groups of a
    :func:`group_rates` table; NULL rates are skipped, the ratio is NULL when the largest rate is 0."""
    aggs = [
        (F.max("selection_rate") - F.min("selection_rate")).alias("selection_rate_diff"),
        F.when(F.max("selection_rate") > 0, F.min("selection_rate") / F.max("selection_rate")).alias(
            "selection_rate_ratio"
        ),
        (F.max("tpr") - F.min("tpr")).alias("tpr_diff"),
        (F.max("fpr") - F.min("fpr")).alias("fpr_diff"),
    ]
    return rates.groupBy(*by).agg(*aggs) if by else rates.agg(*aggs)
