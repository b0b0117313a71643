"""Newly delivered applicant files: decisions with reasons, scores from a saved model, and drift.

Every data line of the files is either scored or written to a quarantine table with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import sigmoid
from riskframe.operators.churn import linear_logit, raising_terms
from riskframe.operators.drift import stability_index
from riskframe.operators.models import fit_logistic, predict_proba
from riskframe.plans.credit_layers import read_raw_credit
from riskframe.plans.modelling import applicants, load_pipeline, save_pipeline
from riskframe.presets import CREDIT_COLUMNS, CREDIT_LABEL, CREDIT_LABELS, CREDIT_MODEL_VERSION, CREDIT_PREDICTORS
from riskframe.session import job_root
from riskframe.sources.csv_lines import parse_raw_credit
from riskframe.sources.layers import write_and_read, write_table
from riskframe.sources.model_store import LinearModel, read_model
from riskframe.sources.tables import read_table

PLACE = ("file_name", "line_no")


def _root(spark: SparkSession, source_dir: str, *parts: str) -> str:
    return job_root(spark, source_dir, "new_applicants", *parts)


def accepted_lines(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """Typed rows of the delivered files with their place; lines that do not load go to the job's quarantine table."""
    typed, rejected = parse_raw_credit(read_table(spark, source_dir, "credit_csv_lines"), keep=PLACE)
    write_table(rejected, _root(spark, source_dir, job, "quarantine"))
    return typed


def decide(rows: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """Add ``probability``, ``prediction`` (default) and ``reasons``, the features that raise the probability."""
    inputs = {c: F.col(c).cast("double") for c in CREDIT_COLUMNS}
    scored = rows.withColumns(
        {"probability": sigmoid(linear_logit(model, inputs, use_fill=True)), "reasons": raising_terms(model, inputs, use_fill=True)}
    )
    return scored.withColumn("prediction", F.col("probability") > threshold)


def decide_new_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return a decision with reasons for each line that loads, by the stored credit model."""
    model = read_model(spark, source_dir, CREDIT_MODEL_VERSION)
    decided = decide(accepted_lines(spark, source_dir, "decisions"), model)
    decided = decided.select(*PLACE, "id", "probability", "prediction", "reasons")
    return write_and_read(decided, _root(spark, source_dir, "decisions", "decided"))


def serve_saved_credit_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the logistic model on the raw layer, save it, and score the delivered files with what was saved.

    Without applicants of both labels there is no model, and probability and prediction are null."""
    rows = accepted_lines(spark, source_dir, "served").drop(CREDIT_LABEL)
    train = applicants(spark, source_dir)
    if train.select(CREDIT_LABEL).distinct().count() < len(CREDIT_LABELS):
        scored = rows.withColumn("probability", F.lit(None).cast("double"))
    else:
        path = _root(spark, source_dir, "served", "model")
        save_pipeline(fit_logistic(train, CREDIT_LABEL, CREDIT_PREDICTORS)[0], path, CREDIT_PREDICTORS, spark)
        model, features = load_pipeline(spark, path)
        scored = predict_proba(model, rows.select(*PLACE, "id", *features)).withColumnRenamed("score", "probability")
    return scored.select(*PLACE, "id", "probability", (F.col("probability") > 0.5).alias("prediction"))


def applicant_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each predictor of the delivered files has drifted from the raw credit layer."""
    new, _ = parse_raw_credit(read_table(spark, source_dir, "credit_csv_lines"))
    return stability_index(read_raw_credit(spark, source_dir), new, CREDIT_PREDICTORS)
