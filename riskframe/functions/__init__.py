"""Column-level helpers built from Spark's built-in functions."""

from riskframe.functions.columns import (
    AGE_BANDS,
    age_band,
    clamp,
    error_codes,
    log1p_nonneg,
    null_if_nan,
    row_hash,
    safe_ratio,
    sigmoid,
)

__all__ = [
    "AGE_BANDS",
    "age_band",
    "clamp",
    "error_codes",
    "log1p_nonneg",
    "null_if_nan",
    "row_hash",
    "safe_ratio",
    "sigmoid",
]
