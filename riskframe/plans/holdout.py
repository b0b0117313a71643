"""Evaluation and fairness jobs over stored hold-out scores (applicant, model, split, label, age, score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import age_band
from riskframe.operators import metrics as M
from riskframe.operators.calibration import calibrate, fit_isotonic
from riskframe.operators.fairness import disparity, group_rates
from riskframe.operators.ranking import join_on_keys
from riskframe.session import job_root
from riskframe.sources.layers import write_and_read
from riskframe.sources.tables import read_table

MODEL = "model_name"
TARGET_RECALL = 0.80


def holdout_rows(spark: SparkSession, source_dir: str, split: str) -> DataFrame:
    """Rows of one split with a usable score, plus the age band."""
    df = read_table(spark, source_dir, "holdout_scores").where(F.col("split") == split)
    return M.usable_scores(df).withColumn("age_group", age_band("age"))


def roc_auc_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.roc_auc(holdout_rows(spark, source_dir, "test"), [MODEL], "label", "score")


def roc_auc_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.roc_auc(holdout_rows(spark, source_dir, "test"), [MODEL, "age_group"], "label", "score")


def average_precision_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.ranking_metrics(holdout_rows(spark, source_dir, "test"), [MODEL], "label", "score").select(MODEL, "pr_auc")


def brier_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.brier(holdout_rows(spark, source_dir, "test"), [MODEL], "label", "score")


def confusion_at_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.confusion(holdout_rows(spark, source_dir, "test"), [MODEL], "label", "score", 0.5)


def evaluate_at_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.evaluate(holdout_rows(spark, source_dir, "test"), [MODEL], "label", "score", 0.5)


def precision_recall_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.pr_curve(holdout_rows(spark, source_dir, "valid"), [MODEL], "label", "score")


def threshold_for_target_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.threshold_for_recall(holdout_rows(spark, source_dir, "valid"), [MODEL], "label", "score", TARGET_RECALL)


def threshold_for_target_recall_lowest(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.threshold_lowest(holdout_rows(spark, source_dir, "valid"), [MODEL], "label", "score", TARGET_RECALL)


def group_rates_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_rates(holdout_rows(spark, source_dir, "test"), [MODEL], "age_group", "label", "score", 0.5)


def disparity_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return disparity(group_rates_by_age_band(spark, source_dir), [MODEL])


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models ranked by test ROC-AUC; a NULL ROC-AUC ranks last."""
    auc = roc_auc_by_model(spark, source_dir).select(MODEL, "roc_auc")
    w = Window.partitionBy().orderBy(F.col("roc_auc").desc_nulls_last())
    # One row per model: a handful of rows, so a global window is the right tool here.
    ranked = auc.withColumn(
        "rank",
        F.when(F.col("roc_auc").isNotNull(), F.rank().over(w)).otherwise(
            F.count(F.col("roc_auc")).over(Window.partitionBy()) + 1
        ).cast("int"),
    )
    return ranked.orderBy("rank", MODEL)


def holdout_fairness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model: threshold for 80% recall on valid, then test quality and age-band disparity."""
    thresholds = M.threshold_for_recall(holdout_rows(spark, source_dir, "valid"), [MODEL], "label", "score", TARGET_RECALL)
    test = join_on_keys(
        holdout_rows(spark, source_dir, "test"), thresholds.select(MODEL, "threshold"), [MODEL], how="left"
    ).withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(1.0)))
    rank = M.ranking_metrics(test, [MODEL], "label", "score")
    point = test.groupBy(MODEL).agg(
        F.first("threshold").alias("threshold"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"),
        *M.confusion_aggs("label", M.positive("score", F.col("threshold"), True)),
    )
    quality = M.rates_from_confusion(join_on_keys(point, rank, [MODEL], how="left"))
    spread = disparity(group_rates(test, [MODEL], "age_group", "label", "score", F.col("threshold"), True), [MODEL])
    return join_on_keys(quality, spread, [MODEL], how="left").select(
        MODEL,
        "threshold",
        "roc_auc",
        "pr_auc",
        "brier",
        "precision",
        "recall",
        "selection_rate_diff",
        "selection_rate_ratio",
        "tpr_diff",
        "fpr_diff",
    )


def approx_roc_auc_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.approx_roc_auc(holdout_rows(spark, source_dir, "test"), [MODEL], "label", "score")


def calibrate_default_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibrated default probabilities of test applicants, from each model's curve over validation applicants.

    The fitted curves are written as a table, so later scores can be calibrated without the labels."""
    curve = fit_isotonic(read_table(spark, source_dir, "holdout_scores").where(F.col("split") == "valid"), [MODEL])
    curve = write_and_read(curve, job_root(spark, source_dir, "reports", "calibration_curves"))
    test = M.usable_scores(read_table(spark, source_dir, "holdout_scores").where(F.col("split") == "test"))
    return calibrate(test, curve, [MODEL]).select("applicant_id", MODEL, "score", "calibrated_probability")


def equalize_recall_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rates of each model and age band at the band's own threshold and at the model's common one.

    Both thresholds are the highest that still catch 80% of the validation defaults they are chosen on."""
    valid, group = holdout_rows(spark, source_dir, "valid"), [MODEL, "age_group"]
    own = M.threshold_for_recall(valid, group, "label", "score", TARGET_RECALL).select(*group, F.col("threshold").alias("own"))
    common = M.threshold_for_recall(valid, [MODEL], "label", "score", TARGET_RECALL).select(MODEL, F.col("threshold").alias("common"))
    # One row per model, or per model and band: the thresholds are broadcast, and test rows are not shuffled.
    test = join_on_keys(holdout_rows(spark, source_dir, "test"), F.broadcast(own), group, how="left")
    test = join_on_keys(test, F.broadcast(common), [MODEL], how="left").fillna(1.0, ["own", "common"])
    aggs, label = [F.count(F.lit(1)).alias("n")], F.col("label")
    for name in ("own", "common"):
        hit = (F.col("score") >= F.col(name)).cast("double")
        aggs += [
            F.first(name).alias(f"{name}_threshold"),
            F.avg(hit).alias(f"{name}_selection_rate"),
            F.avg(F.when(label == 1, hit)).alias(f"{name}_tpr"),
            F.avg(F.when(label == 0, hit)).alias(f"{name}_fpr"),
        ]
    return test.groupBy(*group).agg(*aggs)


# Reference SQL (DuckDB dialect) for the exact hold-out metrics, used to test the jobs above.
ROC_AUC_BY_MODEL_SQL = """
WITH t AS (SELECT model_name, label, score FROM holdout_scores
           WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score)),
pairs AS (
  SELECT p.model_name,
         SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS s,
         COUNT(*) AS pn
  FROM t p JOIN t n ON p.model_name = n.model_name AND p.label = 1 AND n.label = 0
  GROUP BY p.model_name)
SELECT t.model_name, CAST(COUNT(*) AS BIGINT) AS n, CAST(MAX(pairs.s / pairs.pn) AS DOUBLE) AS roc_auc
FROM t LEFT JOIN pairs ON t.model_name = pairs.model_name
GROUP BY t.model_name
"""

BRIER_BY_MODEL_SQL = """
SELECT model_name, AVG((score - label) * (score - label)) AS brier
FROM holdout_scores WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score)
GROUP BY model_name
"""

CONFUSION_AT_THRESHOLD_SQL = """
SELECT model_name,
       CAST(COUNT(*) FILTER (WHERE label = 0 AND score < 0.5) AS BIGINT) AS tn,
       CAST(COUNT(*) FILTER (WHERE label = 0 AND score >= 0.5) AS BIGINT) AS fp,
       CAST(COUNT(*) FILTER (WHERE label = 1 AND score < 0.5) AS BIGINT) AS fn,
       CAST(COUNT(*) FILTER (WHERE label = 1 AND score >= 0.5) AS BIGINT) AS tp
FROM holdout_scores WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score)
GROUP BY model_name
"""

AVERAGE_PRECISION_BY_MODEL_SQL = """
WITH t AS (SELECT model_name, label, score FROM holdout_scores
           WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score)),
d AS (SELECT model_name, score, SUM(label) AS p, COUNT(*) - SUM(label) AS q FROM t GROUP BY 1, 2),
c AS (SELECT model_name, score, p,
             SUM(p) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
             SUM(q) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
             SUM(p) OVER (PARTITION BY model_name) AS pos
      FROM d)
SELECT model_name,
       CAST(CASE WHEN MAX(pos) > 0 THEN SUM(p * tp / (tp + fp)) / MAX(pos) END AS DOUBLE) AS pr_auc
FROM c GROUP BY model_name
"""

GROUP_RATES_BY_AGE_BAND_SQL = """
WITH t AS (
  SELECT model_name, label, score >= 0.5 AS pos,
         CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
              WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
              WHEN age BETWEEN 55 AND 64 THEN '55-64' WHEN age BETWEEN 65 AND 120 THEN '65+' END AS age_group
  FROM holdout_scores WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score))
SELECT model_name, age_group,
       CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS n_pos,
       CAST(COUNT(*) FILTER (WHERE label = 0) AS BIGINT) AS n_neg,
       CAST(AVG(CASE WHEN pos THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS selection_rate,
       CAST(AVG(CASE WHEN pos THEN 1.0 ELSE 0.0 END) FILTER (WHERE label = 1) AS DOUBLE) AS tpr,
       CAST(AVG(CASE WHEN pos THEN 1.0 ELSE 0.0 END) FILTER (WHERE label = 0) AS DOUBLE) AS fpr
FROM t GROUP BY model_name, age_group
"""
