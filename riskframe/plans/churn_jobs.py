"""Churn scoring jobs over delivered records (``churn_records``) and the stored churn models.

Records arrive with redelivered copies (same ``record_id``, identical row). Per-record outputs keep
every row; per-record-key reports first keep one copy with ``dropDuplicates``, a shuffle on a
uniformly spread key. Per-customer reports aggregate with map-side partial aggregation, so the
reseller holding a tenth of all rows costs one partial row per task, not one overloaded task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import churn as C
from riskframe.operators.quantiles import approx_percentiles, exact_percentiles, long_values
from riskframe.presets import CHURN_DERIVED, CHURN_FIELDS, CHURN_MODEL_VERSION, SWEEP_THRESHOLDS
from riskframe.session import job_root
from riskframe.sources.layers import latest_version, read_layer, write_and_read
from riskframe.sources.model_store import LinearModel, read_model
from riskframe.sources.tables import read_table

LATEST_COLUMNS = ("customer_id", "record_id", "event_time", "churn_probability", "prediction")


def read_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.clean_records(read_table(spark, source_dir, "churn_records"))


def prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record with ``errors`` and the derived features filled in."""
    return C.prepare_records(read_table(spark, source_dir, "churn_records"))


def scored_valid(spark: SparkSession, source_dir: str, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """One row per distinct valid record, with all prepared columns and the score."""
    rows = C.distinct_records(prepared(spark, source_dir)).where(F.size("errors") == 0)
    return C.score_records(rows, model, threshold)


def validate_churn_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.validate(read_records(spark, source_dir))


def derive_churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.with_derived(read_records(spark, source_dir)).select("record_id", *CHURN_DERIVED)


def align_model_features(spark: SparkSession, source_dir: str, model_version: str = CHURN_MODEL_VERSION) -> DataFrame:
    model = read_model(spark, source_dir, model_version)
    rows = C.with_derived(read_records(spark, source_dir))
    values = {c: F.col(c) for c in (*CHURN_FIELDS, *CHURN_DERIVED)}
    return rows.select("record_id", F.array(*C.aligned_values(values, model.feature_names)).alias("features"))


def score_churn_records(
    spark: SparkSession, source_dir: str, model_version: str = CHURN_MODEL_VERSION, threshold: float = 0.5
) -> DataFrame:
    t = C.check_threshold(threshold)
    model = read_model(spark, source_dir, model_version)
    return C.score_churn(read_table(spark, source_dir, "churn_records"), model, t)


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid record's decision at several thresholds, from one scoring pass."""
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    scored = scored_valid(spark, source_dir, model)
    t = F.explode(F.array(*[F.lit(float(x)) for x in SWEEP_THRESHOLDS])).alias("threshold")
    return scored.select("record_id", t, "churn_probability").withColumn(
        "prediction", F.col("churn_probability") > F.col("threshold")
    )


def scores_with_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid records' probabilities next to their delivered fields, matched by record key."""
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    return with_delivered_fields(read_table(spark, source_dir, "churn_records"), model)


def with_delivered_fields(records: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """Score valid records and return the fields as delivered, so that NaN stays NaN."""
    delivered = records.withColumns({f"_delivered_{c}": F.col(c) for c in CHURN_FIELDS})
    rows = C.distinct_records(C.prepare_records(delivered)).where(F.size("errors") == 0)
    fields = [F.col(f"_delivered_{c}").alias(c) for c in CHURN_FIELDS]
    return C.score_records(rows, model, threshold).select(
        "record_id", "customer_id", *fields, "churn_probability", "prediction"
    )


def churn_score_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    scored = scored_valid(spark, source_dir, model)
    moments = scored.agg(
        F.count("churn_probability").alias("n"),
        F.avg("churn_probability").alias("mean"),
        F.min("churn_probability").alias("min"),
        F.max("churn_probability").alias("max"),
        F.stddev_samp("churn_probability").alias("stddev"),
    )
    median = exact_percentiles(scored, ["churn_probability"], [0.5], {("churn_probability", 0.5): "median"})
    return moments.crossJoin(median).select(
        "n", "mean", "median", "min", "max", F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev")
    )


def approx_churn_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    scored = scored_valid(spark, source_dir, model)
    names = {("churn_probability", q): f"p{int(round(q * 100))}" for q in (0.50, 0.90, 0.99)}
    approx = approx_percentiles(scored, ["churn_probability"], [0.50, 0.90, 0.99], names, 0.001)
    n = scored.agg(F.count(F.lit(1)).alias("n"))
    return n.crossJoin(approx).select("n", "p50", "p90", "p99")


def score_feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each scoring and derived field with the probability."""
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    scored = scored_valid(spark, source_dir, model)
    fields = [*CHURN_FIELDS, *CHURN_DERIVED]
    cells = long_values(scored.withColumn("_y", F.col("churn_probability")), fields, ["_y"])
    g = cells.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("value", "_y").alias("_cov"),
        F.var_samp("value").alias("_vx"),
        F.var_samp("_y").alias("_vy"),
    )
    corr = F.when(
        (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")),
    )
    all_fields = spark.createDataFrame([(f,) for f in fields], "feature string")
    return all_fields.join(g, on="feature", how="left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), corr.alias("correlation")
    )


def customer_score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    scored = scored_valid(spark, source_dir, model)
    return scored.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("prediction").cast("double")).alias("churn_rate"),
        F.avg("churn_probability").alias("avg_probability"),
    )


def latest_per_customer(scored: DataFrame) -> DataFrame:
    """Per non-null customer, the row with the latest event_time (ties: larger record_id).

    ``max_by`` is an aggregate with partial aggregation, so a heavy customer is reduced on every
    task before the shuffle.
    """
    pick = F.max_by(
        F.struct(*[F.col(c) for c in LATEST_COLUMNS[1:]]), F.struct(F.col("event_time"), F.col("record_id"))
    ).alias("_latest")
    return (
        scored.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(pick)
        .select("customer_id", *[F.col(f"_latest.{c}").alias(c) for c in LATEST_COLUMNS[1:]])
    )


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge by customer: a row is replaced only by one with a later (event_time, record_id)."""
    both = updates if current is None else current.select(*LATEST_COLUMNS).unionByName(updates.select(*LATEST_COLUMNS))
    return latest_per_customer(both)


def customer_table_dir(spark: SparkSession, source_dir: str) -> str:
    return job_root(spark, source_dir, "churn", "customer_latest_score")


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table's current version, or None before its first write."""
    return read_layer(spark, table_dir) if latest_version(spark, table_dir) else None


def latest_score_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each customer's latest valid score into the customer score table; return the table."""
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    updates = latest_per_customer(scored_valid(spark, source_dir, model))
    table = customer_table_dir(spark, source_dir)
    return write_and_read(merge_latest(read_current(spark, table), updates), table)


def compare_scores(scores: DataFrame, versions: list[str], threshold: float = 0.5) -> DataFrame:
    """Agreement of each two model versions over rows that hold every version's probability.

    ``scores`` has the array ``scores`` of (``model_version``, ``churn_probability``). Each pair of versions
    gets a row, also without records: then ``n`` is 0 and the rest null.
    """
    ordered = sorted(versions)
    names = [(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1 :]]
    pairs = scores.sparkSession.createDataFrame(names, "version_a string, version_b string")
    second = scores.select("scores", F.explode("scores").alias("a")).select("a", F.explode("scores").alias("b"))
    both = second.where(F.col("a.model_version") < F.col("b.model_version"))
    a, b = F.col("a.churn_probability"), F.col("b.churn_probability")
    share = lambda condition: F.avg(condition.cast("double"))
    stats = both.groupBy(F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b")).agg(
        F.count(F.lit(1)).alias("n"),
        share((a > threshold) == (b > threshold)).alias("agreement_rate"),
        share(a > threshold).alias("churn_rate_a"),
        share(b > threshold).alias("churn_rate_b"),
        F.avg(F.abs(a - b)).alias("mean_abs_difference"),
    )
    return pairs.join(stats, ["version_a", "version_b"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def churn_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each valid record's probability under every churn model version, then compare the versions."""
    cards = read_table(spark, source_dir, "model_cards").where(F.col("task") == "churn")
    versions = [r[0] for r in cards.select("model_version").distinct().collect()]
    rows = C.distinct_records(prepared(spark, source_dir)).where(F.size("errors") == 0)
    scores = []
    for version in versions:
        model = read_model(spark, source_dir, version)
        values = C.aligned_values({c: F.col(c) for c in (*CHURN_FIELDS, *CHURN_DERIVED)}, model.feature_names)
        probability = C.sigmoid(C.linear_logit(model, dict(zip(model.feature_names, values, strict=True))))
        scores.append(F.struct(F.lit(version).alias("model_version"), probability.alias("churn_probability")))
    if not scores:
        return compare_scores(rows.select(F.expr("array(struct('' as model_version, 0D as churn_probability))").alias("scores")), [])
    table = job_root(spark, source_dir, "churn", "scores_by_version")
    return compare_scores(write_and_read(rows.select("record_id", F.array(*scores).alias("scores")), table), versions)
