"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it stays inside
whole-stage code generation and needs no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands used by every credit report: inclusive integer age ranges, upper band open to 120.
AGE_BANDS: tuple[tuple[str, int, int], ...] = (
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, 120),
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """NULL for NaN, the value otherwise; NULL stays NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def age_band(age: str | Column, bands: Sequence[tuple[str, int, int]] = AGE_BANDS) -> Column:
    """Band label for an integer age, NULL outside every band (and for NULL)."""
    age = col_of(age)
    expr = None
    for label, lo, hi in bands:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def safe_ratio(num: Column, den: Column, zero_value: float | None = None) -> Column:
    """num / den; ``zero_value`` (NULL by default) when den is 0 or NULL."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    if zero_value is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(zero_value)))


def sigmoid(z: Column) -> Column:
    """Logistic function written to stay finite for large |z|."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def error_codes(conditions: Iterable[tuple[Column, str]]) -> Column:
    """Sorted, de-duplicated array of the codes whose condition is true (a NULL condition adds nothing)."""
    parts = [F.when(cond, F.lit(code)) for cond, code in conditions]
    if not parts:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))


def clamp(x: Column, lo: Column, hi: Column) -> Column:
    """least(greatest(x, lo), hi); ``greatest`` skips NULL, so a NULL x becomes ``lo``."""
    return F.least(F.greatest(x, lo), hi)


def log1p_nonneg(x: Column) -> Column:
    """ln(1 + max(x, 0))."""
    return F.log1p(F.greatest(x, F.lit(0.0)))


def row_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    """64-bit seeded hash of a row's columns: a reproducible random order key."""
    return F.xxhash64(F.lit(int(seed)), *[col_of(c) for c in cols])
