"""Calibrated probabilities by isotonic regression, fitted in parts and merged.

The isotonic fit pools neighbouring scores until the share of positives never falls. Pooling can
start anywhere: fits of separate score ranges, put side by side and pooled again, give the fit of
the whole. So every range of scores is fitted in a task of its own and only the pools are merged.

The pools of one model are few: their shares are distinct fractions whose denominators add up to
the number of rows, so n rows leave at most in the order of n^(2/3) pools.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import null_if_nan
from riskframe.operators.metrics import score_counts
from riskframe.operators.ranking import BUCKET, quantile_splits, with_range_bucket

CELLS = 256
POOL = ("low", "high", "positives", "rows")


def pool(parts: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring parts, in score order, while the share of positives does not rise.

    ``parts`` has ``low``, ``high``, ``positives`` and ``rows``. Shares are compared as whole-number
    products, so the result does not depend on rounding.
    """
    pools: list[list] = []
    for part in parts.sort_values("low")[list(POOL)].itertuples(index=False):
        low, high, positives, rows = part.low, part.high, int(part.positives), int(part.rows)
        while pools and pools[-1][2] * rows >= positives * pools[-1][3]:
            low, _, before, rows_before = pools.pop()
            positives, rows = positives + before, rows + rows_before
        pools.append([low, high, positives, rows])
    return pd.DataFrame(pools, columns=list(POOL))


def fit_isotonic(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., low, high, positives, rows, probability): the non-decreasing function of the score with the
    least squared error, as one row for each range of scores that shares a value.

    Rows without a score are left out; equal scores share one value. Columns of ``by`` may be null.
    """
    by = list(by)
    keys = [df.schema[c] for c in by]
    schema = ", ".join([*[f"`{k.name}` {k.dataType.simpleString()}" for k in keys], "low double, high double, positives long, rows long"])

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        pools = pool(part)
        for place, name in enumerate(by):
            pools.insert(place, name, [part[name].iloc[0]] * len(pools))
        return pools

    usable = df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score).cast("double")))
    counts = score_counts(usable, by, label, score).withColumn("score", F.col("score").cast("double"))
    ranges = with_range_bucket(counts, "score")
    single = ranges.select(
        *by, BUCKET, F.col("score").alias("low"), F.col("score").alias("high"), F.col("p").alias("positives"), (F.col("p") + F.col("q")).alias("rows")
    )
    fitted = single.groupBy(*by, BUCKET).applyInPandas(fit, schema)
    merged = fitted.groupBy(*by).applyInPandas(fit, schema)
    return merged.withColumn("probability", F.col("positives") / F.col("rows"))


def calibrate(df: DataFrame, curve: DataFrame, by: Sequence[str], score: str = "score", out_col: str = "calibrated_probability") -> DataFrame:
    """Add the curve's probability at each row's score.

    Between two ranges of the curve it runs straight from one value to the next; outside them it keeps
    the end values. It is null for rows without a score and for groups without a curve.

    Each piece of the curve is filed under the score ranges that it touches, so a row meets only the few
    pieces of its range.
    """
    by = list(by)
    following = Window.partitionBy(*by).orderBy("low")
    first = F.row_number().over(following) == 1
    pieces = curve.select(
        *by,
        F.when(first, F.lit(float("-inf"))).otherwise(F.col("low")).alias("_from"),
        F.coalesce(F.lead("low").over(following), F.lit(float("inf"))).alias("_to"),
        F.col("high").alias("_high"),
        F.col("probability").alias("_value"),
        F.lead("probability").over(following).alias("_next"),
    )
    cells = quantile_splits(curve, "low", CELLS)
    if len(cells) == 2:
        cells.insert(1, 0.0)

    def filed(rows: DataFrame, column: str) -> DataFrame:
        return Bucketizer(splits=cells, inputCol=column, outputCol=f"{column}_cell", handleInvalid="keep").transform(rows)

    pieces = filed(filed(pieces, "_from"), "_to")
    touched = F.explode(F.sequence(F.col("_from_cell").cast("int"), F.col("_to_cell").cast("int")))
    named = pieces.select(*[F.col(c).alias(f"_by_{c}") for c in by], touched.alias("_cell"), "_from", "_to", "_high", "_value", "_next")
    scored = filed(df.withColumn("_score", null_if_nan(F.col(score).cast("double"))), "_score")
    match = [scored[c].eqNullSafe(named[f"_by_{c}"]) for c in by]
    inside = (F.col("_score") >= F.col("_from")) & ((F.col("_score") < F.col("_to")) | F.col("_next").isNull())
    joined = scored.join(named, [*match, F.col("_score_cell").cast("int") == F.col("_cell"), inside], "left")
    way = (F.col("_score") - F.col("_high")) / (F.col("_to") - F.col("_high"))
    between = F.least(F.col("_next"), F.col("_value") + (F.col("_next") - F.col("_value")) * way)
    value = F.when(F.col("_next").isNull() | (F.col("_score") <= F.col("_high")), F.col("_value")).otherwise(between)
    return joined.withColumn(out_col, value).select(*df.columns, out_col)
