"""Row filters and feature transforms of the cleaned and features layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import age_band, clamp, log1p_nonneg


def filter_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Keep rows with ``lo <= column <= hi``; NULL is dropped."""
    return df.where(F.col(column).between(lo, hi))


def filter_labels(df: DataFrame, label: str, allowed: Sequence[int] = (0, 1)) -> DataFrame:
    """Keep rows whose label is one of ``allowed``; NULL is dropped."""
    return df.where(F.col(label).isin(*allowed))


def backfill_id(df: DataFrame, id_col: str, above: int | None) -> DataFrame:
    """Give each NULL id a distinct value greater than ``above`` (the largest known id).

    The values come from ``monotonically_increasing_id``, which is unique and stable when it is
    computed straight after the scan: a retried task reads the same file split in the same order.
    """
    base = 0 if above is None else int(above)
    fresh = F.lit(base + 1) + F.monotonically_increasing_id()
    return df.withColumn(id_col, F.coalesce(F.col(id_col), fresh).cast("long"))


def flag_missing(df: DataFrame, columns: Sequence[str], prefix: str = "is_missing_") -> DataFrame:
    """Add 0/1 ``<prefix><col>`` flags, 1 where the value is NULL."""
    for c in columns:
        df = df.withColumn(f"{prefix}{c}", F.col(c).isNull().cast("int"))
    return df


def fill_values(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Replace NULL in each column with its fill value (a fitted median, for instance)."""
    for c, v in fills.items():
        if v is not None:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(float(v)).cast(df.schema[c].dataType)))
    return df


def winsorize(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clamp each column into [lo, hi]; NULL becomes ``lo`` (``greatest`` skips NULL)."""
    for c, (lo, hi) in bounds.items():
        df = df.withColumn(c, clamp(F.col(c), F.lit(lo).cast("double"), F.lit(hi).cast("double")))
    return df


def add_age_band(df: DataFrame, age_col: str = "age", out_col: str = "age_group") -> DataFrame:
    return df.withColumn(out_col, age_band(age_col))


def add_log_features(df: DataFrame, logs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``ln(1 + max(x, 0))`` columns given as (output name, source column)."""
    for out, src in logs:
        df = df.withColumn(out, log1p_nonneg(F.col(src)))
    return df
