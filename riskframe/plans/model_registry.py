"""Jobs over the stored model cards, model terms and inference timings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.latency import approx_latency_p95 as approx_p95
from riskframe.operators.latency import latency_summary, usable_timings
from riskframe.sources.model_store import unique_terms
from riskframe.sources.tables import read_table


def model_manifest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per model version: card fields, feature count and a metric -> value map."""
    cards = read_table(spark, source_dir, "model_cards")
    performance = F.coalesce(
        F.map_from_entries(
            F.transform(F.col("metrics"), lambda m: F.struct(m["metric"].alias("key"), m["value"].cast("double").alias("value")))
        ),
        F.create_map().cast("map<string,double>"),
    )
    return cards.select(
        "model_version",
        "model_name",
        "model_type",
        "task",
        "training_date",
        F.size("feature_names").cast("int").alias("feature_count"),
        performance.alias("performance"),
    )


def list_model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's inputs in order, whether a term backs each one, and whether the record
    tables carry it (a name no record carries is scored as 0.0)."""
    cards = read_table(spark, source_dir, "model_cards")
    terms = unique_terms(read_table(spark, source_dir, "model_terms")).select(
        "model_version", "position", F.col("feature").alias("_term_feature")
    )
    carried = sorted(
        set(read_table(spark, source_dir, "churn_records").columns) | set(read_table(spark, source_dir, "credit_raw").columns)
    )
    names = cards.select("model_version", F.posexplode("feature_names").alias("position", "feature_name"))
    joined = names.join(terms, on=["model_version", "position"], how="left")
    return joined.select(
        "model_version",
        F.col("position").cast("int").alias("position"),
        "feature_name",
        F.coalesce(F.col("_term_feature") == F.col("feature_name"), F.lit(False)).alias("has_term"),
        F.col("feature_name").isin(*carried).alias("in_records"),
    )


def inference_latency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    timings = usable_timings(read_table(spark, source_dir, "inference_timings"))
    return latency_summary(timings, ["model_version", "batch_size"])


def approx_latency_p95(spark: SparkSession, source_dir: str) -> DataFrame:
    timings = usable_timings(read_table(spark, source_dir, "inference_timings"))
    return approx_p95(timings, ["model_version", "batch_size"])
