"""Scoring-service jobs over received request bodies (``score_requests``).

A request is accepted or rejected as a whole: one bad record, a threshold outside [0, 1] or a
customer id list of the wrong length rejects it. Validation runs per request row on the parsed
record array; only accepted requests are exploded into one row per record and scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import churn as C
from riskframe.presets import CHURN_MODEL_VERSION, CHURN_REQUIRED
from riskframe.sources.model_store import LinearModel, read_model
from riskframe.sources.requests import BATCH, explode_records, parse_bodies, request_errors
from riskframe.sources.tables import read_table

SCORED_COLUMNS = (
    "request_id",
    "position",
    "customer_id",
    "churn_probability",
    "prediction",
    "threshold",
    "model_version",
    "error",
    "scored_at",
)


def validated(requests: DataFrame) -> DataFrame:
    """Requests with parsed records, ``errors`` and ``status``."""
    parsed = parse_bodies(requests)
    errors = request_errors(parsed)
    return parsed.withColumn("errors", errors).withColumn(
        "status", F.when(F.size("errors") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    )


def score_accepted(checked: DataFrame, model: LinearModel, default_threshold: float = 0.5) -> DataFrame:
    """One scored row per record of each accepted request.

    Only the validated fields reach the model; order count and cashback are absent, so the derived
    features follow the formulas with those inputs at 0. ``Complain = -1`` is a row error.
    """
    accepted = checked.where(F.col("status") == "accepted")
    records = explode_records(accepted, keep=["threshold"])
    values = {c: F.col(c) for c in CHURN_REQUIRED}
    derived = C.derived_columns(values)
    inputs = {**values, **derived}
    model_inputs = dict(zip(model.feature_names, C.aligned_values(inputs, model.feature_names)))
    prob = C.sigmoid(C.linear_logit(model, model_inputs))
    threshold = F.coalesce(F.when(~F.isnan("threshold"), F.col("threshold")), F.lit(float(default_threshold)))
    failed = F.col("Complain") == -1
    return records.select(
        "request_id",
        "position",
        "customer_id",
        F.when(~failed, prob).alias("churn_probability"),
        threshold.alias("threshold"),
        F.when(failed, F.lit("complain_minus_one")).alias("error"),
    ).select(
        "request_id",
        "position",
        "customer_id",
        "churn_probability",
        (F.col("churn_probability") > F.col("threshold")).alias("prediction"),
        "threshold",
        F.lit(model.version).alias("model_version"),
        "error",
        F.current_timestamp().alias("scored_at"),
    )


def batch_summary(checked: DataFrame, scored: DataFrame) -> DataFrame:
    """Per accepted batch request, over its error-free rows: count, churn rate, mean probability;
    0, 0.0, 0.0 when there are none (an empty batch included)."""
    batches = checked.where((F.col("status") == "accepted") & (F.col("endpoint") == BATCH)).select("request_id")
    ok = scored.where(F.col("error").isNull())
    stats = ok.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg(F.col("prediction").cast("double")).alias("churn_rate"),
        F.avg("churn_probability").alias("avg_probability"),
    )
    return batches.join(stats, on="request_id", how="left").select(
        "request_id",
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("long").alias("total_customers"),
        F.coalesce(F.col("churn_rate"), F.lit(0.0)).alias("churn_rate"),
        F.coalesce(F.col("avg_probability"), F.lit(0.0)).alias("avg_probability"),
    )


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "score_requests")


def explode_request_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return explode_records(parse_bodies(read_requests(spark, source_dir)))


def validate_score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return validated(read_requests(spark, source_dir)).select("request_id", "status", "errors")


def score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    return score_accepted(validated(read_requests(spark, source_dir)), model)


def request_batch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    checked = validated(read_requests(spark, source_dir))
    return batch_summary(checked, score_accepted(checked, model))


def validation_error_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected requests per endpoint and error code."""
    checked = validated(read_requests(spark, source_dir)).where(F.col("status") == "rejected")
    return (
        checked.select("endpoint", F.explode("errors").alias("error"))
        .groupBy("endpoint", "error")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def customer_totals(scored: DataFrame) -> DataFrame:
    """Per customer, over error-free scored records: records, requests, churn rate and mean probability.

    Requests are first totalled per customer and request, so a customer with very many records is spread out.
    """
    per_request = (
        scored.where(F.col("error").isNull())
        .groupBy("customer_id", "request_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("prediction").cast("long")).alias("churning"),
            F.sum("churn_probability").alias("probability"),
        )
    )
    return per_request.groupBy("customer_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_requests"),
        (F.sum("churning") / F.sum("n")).alias("churn_rate"),
        (F.sum("probability") / F.sum("n")).alias("avg_probability"),
    )


def score_requests_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how badly each customer came out in the scoring service's requests."""
    return customer_totals(score_requests(spark, source_dir))
