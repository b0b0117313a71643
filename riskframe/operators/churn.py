"""Validating, deriving, aligning and scoring churn records as table operations.

Every check is a column predicate that adds an error code, so one bad record never fails a job:
invalid rows keep their place with NULL outputs. Scoring is a narrow projection with the model
folded into one generated expression, so it runs at scan speed with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import error_codes, null_if_nan, sigmoid
from riskframe.presets import CHURN_DERIVED, CHURN_FIELDS, CHURN_RANGES, CHURN_REQUIRED
from riskframe.sources.model_store import LinearModel


def check_threshold(threshold: float) -> float:
    """Reject a decision threshold outside [0, 1] before any job starts."""
    t = float(threshold)
    if not (0.0 <= t <= 1.0):
        raise ValueError(f"threshold must lie in [0, 1], got {threshold}")
    return t


def derived_columns(values: Mapping[str, Column], supplied: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """The four engagement features from field columns; a NULL field counts as 0.

    A supplied non-null derived value is kept. ``SatisfactionComplainRatio`` is NULL when
    ``Complain`` is -1.
    """
    supplied = supplied or {}

    def z(name: str) -> Column:
        return F.coalesce(values[name], F.lit(0.0)) if name in values else F.lit(0.0)

    tenure, orders, cashback = z("Tenure"), z("OrderCount"), z("CashbackAmount")
    hours, satisfaction, complain = z("HourSpendOnApp"), z("SatisfactionScore"), z("Complain")
    formulas = {
        "AvgOrdersPerMonth": F.when(tenure > 0, orders / tenure).otherwise(F.lit(0.0)),
        "AvgCashbackPerOrder": F.when(orders > 0, cashback / orders).otherwise(F.lit(0.0)),
        "EngagementScore": hours * orders,
        "SatisfactionComplainRatio": F.when(complain != -1, F.try_divide(satisfaction, complain + 1)),
    }
    return {
        name: (F.coalesce(supplied[name], expr) if name in supplied else expr).cast("double")
        for name, expr in formulas.items()
    }


def clean_records(df: DataFrame, fields: Sequence[str] = CHURN_FIELDS + CHURN_DERIVED) -> DataFrame:
    """NaN becomes NULL in the scoring and derived fields."""
    return df.select(*[null_if_nan(c).alias(c) if c in fields else F.col(c) for c in df.columns])


def with_derived(df: DataFrame) -> DataFrame:
    """Replace the derived columns with supplied-or-computed values."""
    values = {c: F.col(c) for c in CHURN_FIELDS if c in df.columns}
    supplied = {c: F.col(c) for c in CHURN_DERIVED if c in df.columns}
    derived = derived_columns(values, supplied)
    for name, expr in derived.items():
        df = df.withColumn(name, expr)
    return df


def record_errors(
    values: Mapping[str, Column],
    required: Sequence[str] = CHURN_REQUIRED,
    ranges: Sequence[tuple[str, float, float]] = CHURN_RANGES,
    supplied_ratio: Column | None = None,
    check_complain: bool = True,
) -> Column:
    """Sorted error codes: ``missing:<f>``, ``range:<f>`` and ``complain_minus_one``."""
    conds: list[tuple[Column, str]] = [(values[f].isNull(), f"missing:{f}") for f in required]
    conds += [(~values[f].between(lo, hi), f"range:{f}") for f, lo, hi in ranges]
    if check_complain:
        ratio_missing = supplied_ratio.isNull() if supplied_ratio is not None else F.lit(True)
        conds.append(((values["Complain"] == -1) & ratio_missing, "complain_minus_one"))
    return error_codes(conds)


def validate(df: DataFrame) -> DataFrame:
    """(record_id, errors) for churn records (NaN already read as NULL)."""
    values = {c: F.col(c) for c in CHURN_REQUIRED}
    ratio = F.col("SatisfactionComplainRatio") if "SatisfactionComplainRatio" in df.columns else None
    return df.select("record_id", record_errors(values, supplied_ratio=ratio).alias("errors"))


def aligned_values(values: Mapping[str, Column], feature_names: Sequence[str]) -> list[Column]:
    """Model inputs in order; NULL or a name the record does not carry gives 0.0."""
    return [F.coalesce(values[f].cast("double"), F.lit(0.0)) if f in values else F.lit(0.0) for f in feature_names]


def term_contributions(model: LinearModel, inputs: Mapping[str, Column], use_fill: bool = False) -> list[Column]:
    """weight * (x - center) / scale of each term, in the order of ``model.terms``."""
    parts = []
    for t in model.terms:
        x = inputs.get(t.feature)
        if x is None:
            x = F.lit(t.fill if use_fill else 0.0)
        elif use_fill:
            x = F.coalesce(x, F.lit(t.fill))
        parts.append(F.lit(t.weight) * (x - F.lit(t.center)) / F.lit(t.scale))
    return parts


def linear_logit(model: LinearModel, inputs: Mapping[str, Column], use_fill: bool = False) -> Column:
    """The intercept and all term contributions, summed in one expression."""
    return sum(term_contributions(model, inputs, use_fill), F.lit(model.intercept))


def raising_terms(model: LinearModel, inputs: Mapping[str, Column], use_fill: bool = False) -> Column:
    """Names of the features that raise the probability, the largest contribution first, equal ones by position."""
    parts = [
        F.struct((-part).alias("lowered"), F.lit(t.position).alias("position"), F.lit(t.feature).alias("feature"))
        for t, part in zip(model.terms, term_contributions(model, inputs, use_fill), strict=True)
    ]
    raising = F.array_sort(F.filter(F.array(*parts), lambda part: part["lowered"] < 0))
    return F.transform(raising, lambda part: part["feature"])


def record_inputs(df: DataFrame, model: LinearModel) -> dict[str, Column]:
    """Name -> aligned value column for every model input (fields and derived features)."""
    values = {c: F.col(c) for c in (*CHURN_FIELDS, *CHURN_DERIVED) if c in df.columns}
    return dict(zip(model.feature_names, aligned_values(values, model.feature_names)))


def score_records(
    df: DataFrame,
    model: LinearModel,
    threshold: float = 0.5,
    errors_col: str = "errors",
) -> DataFrame:
    """Add churn_probability and prediction (probability > threshold, strict) for rows with an
    empty ``errors`` array; invalid rows get NULL."""
    t = check_threshold(threshold)
    valid = F.size(F.col(errors_col)) == 0
    prob = sigmoid(linear_logit(model, record_inputs(df, model)))
    return df.withColumn("churn_probability", F.when(valid, prob)).withColumn(
        "prediction", F.when(valid, F.col("churn_probability") > F.lit(t))
    )


def prepare_records(records: DataFrame) -> DataFrame:
    """NaN to NULL, errors from the supplied values, then derived features filled in."""
    clean = clean_records(records)
    ratio = F.col("SatisfactionComplainRatio") if "SatisfactionComplainRatio" in clean.columns else None
    with_errors = clean.withColumn(
        "errors", record_errors({c: F.col(c) for c in CHURN_REQUIRED}, supplied_ratio=ratio)
    )
    return with_derived(with_errors)


def score_churn(records: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """One row per record: record_id, customer_id, churn_probability, prediction, threshold,
    model_version, errors, scored_at."""
    t = check_threshold(threshold)
    scored = score_records(prepare_records(records), model, t)
    return scored.select(
        "record_id",
        "customer_id",
        "churn_probability",
        "prediction",
        F.lit(t).alias("threshold"),
        F.lit(model.version).alias("model_version"),
        "errors",
        F.current_timestamp().alias("scored_at"),
    )


def distinct_records(records: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record key; redelivered copies are identical, so any copy will do."""
    return records.dropDuplicates([key])
