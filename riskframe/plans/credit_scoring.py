"""Scoring applicants with the stored credit logistic model, and auditing it across age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import sigmoid
from riskframe.operators.churn import linear_logit
from riskframe.operators.fairness import group_rates
from riskframe.operators.prepare import add_age_band
from riskframe.plans.credit_layers import filtered, read_raw_credit
from riskframe.presets import CREDIT_COLUMNS, CREDIT_LABEL, CREDIT_MODEL_VERSION
from riskframe.sources.model_store import LinearModel, read_model


def with_probability(raw: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``probability``: a NULL (or NaN, already NULL) input takes the term's fill value."""
    inputs = {c: F.col(c).cast("double") for c in CREDIT_COLUMNS}
    return raw.withColumn("probability", sigmoid(linear_logit(model, inputs, use_fill=True)))


def score_credit_applicants(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    model = read_model(spark, source_dir, CREDIT_MODEL_VERSION)
    scored = with_probability(read_raw_credit(spark, source_dir), model)
    return scored.select("id", "probability", (F.col("probability") > F.lit(float(threshold))).alias("prediction"))


def credit_model_group_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    model = read_model(spark, source_dir, CREDIT_MODEL_VERSION)
    rows = add_age_band(with_probability(filtered(read_raw_credit(spark, source_dir)), model))
    return group_rates(rows, [], "age_group", CREDIT_LABEL, "probability", 0.5, True)
