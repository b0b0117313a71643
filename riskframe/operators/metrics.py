"""Ranking, calibration and threshold metrics of scored rows, per group.

Inputs are DataFrames with a 0/1 label, a score and optional group columns. Rows are first reduced
to one row per (group, distinct score) with positive and negative counts ``p`` and ``q``. Curves
need ``TP`` and ``FP``, the positives and negatives scoring at least each score: running sums from
the highest score down, computed bucket by bucket (:mod:`riskframe.operators.ranking`), so a model
with billions of distinct scores is not one task.

With ``P`` and ``N`` the class totals:

* ROC-AUC = sum_s q_s (TP_s - p_s / 2) / (P N)  (ties count one half);
* average precision = sum_s p_s TP_s / (TP_s + FP_s) / P  (a step sum, not a trapezoid).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import safe_ratio
from riskframe.operators.ranking import BUCKET, join_on_keys, running_sums, with_range_bucket


def usable_scores(df: DataFrame, score: str = "score") -> DataFrame:
    """Drop rows whose score is NULL or NaN."""
    return df.where(F.col(score).isNotNull() & ~F.isnan(score))


def score_counts(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """(by..., score, p, q): positives and negatives at each distinct score."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("p"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("q"),
    )


def curve(df: DataFrame, by: Sequence[str], label: str, score: str, buckets: int = 1024) -> DataFrame:
    """(by..., score, p, q, tp_at, fp_at, tot_pos, tot_neg) for every distinct score; ``tp_at`` and
    ``fp_at`` count the positives and negatives scoring at least that score."""
    by = list(by)
    counts = score_counts(df, by, label, score)
    cum = running_sums(
        with_range_bucket(counts, "score", buckets), by, ["score"], ["p", "q"], descending=True, prefix="cum_"
    ).drop(BUCKET)
    totals = counts.groupBy(*by).agg(F.sum("p").alias("tot_pos"), F.sum("q").alias("tot_neg"))
    joined = join_on_keys(cum, totals, by)
    return joined.select(
        *by, "score", "p", "q", F.col("cum_p").alias("tp_at"), F.col("cum_q").alias("fp_at"), "tot_pos", "tot_neg"
    )


def _ranking_aggs() -> list[Column]:
    pn = F.first("tot_pos").cast("double") * F.first("tot_neg").cast("double")
    auc_sum = F.sum(F.col("q").cast("double") * (F.col("tp_at").cast("double") - F.col("p") / 2.0))
    ap_sum = F.sum(F.col("p").cast("double") * F.col("tp_at") / (F.col("tp_at") + F.col("fp_at")))
    return [
        F.when(pn > 0, auc_sum / pn).alias("roc_auc"),
        F.when(F.first("tot_pos") > 0, ap_sum / F.first("tot_pos")).alias("pr_auc"),
    ]


def ranking_metrics(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., roc_auc, pr_auc); roc_auc is NULL when a class is absent, pr_auc when P is 0."""
    c = curve(df, by, label, score)
    if by:
        return c.groupBy(*by).agg(*_ranking_aggs())
    return c.agg(*_ranking_aggs())


def roc_auc(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., n, roc_auc): exact ROC-AUC with ties counting half."""
    n = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n")) if by else df.agg(F.count(F.lit(1)).alias("n"))
    auc = ranking_metrics(df, by, label, score).select(*by, "roc_auc")
    return join_on_keys(n, auc, by, how="left")


def brier(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., brier): mean squared error of the probability."""
    agg = F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier")
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def positive(score: str, threshold: float | Column, inclusive: bool = True) -> Column:
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.col(score) >= t if inclusive else F.col(score) > t


def confusion_aggs(label: str, pos: Column) -> list[Column]:
    y = F.col(label) == 1
    return [
        F.count_if(~y & ~pos).alias("tn"),
        F.count_if(~y & pos).alias("fp"),
        F.count_if(y & ~pos).alias("fn"),
        F.count_if(y & pos).alias("tp"),
    ]


def confusion(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    score: str = "score",
    threshold: float | Column = 0.5,
    inclusive: bool = True,
) -> DataFrame:
    """(by..., tn, fp, fn, tp); positive means score >= threshold (or > when not inclusive)."""
    aggs = confusion_aggs(label, positive(score, threshold, inclusive))
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def rates_from_confusion(df: DataFrame) -> DataFrame:
    """Add precision, recall, fpr, tnr, accuracy (0.0 for a zero denominator) and balanced accuracy."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    out = (
        df.withColumn("precision", safe_ratio(tp, tp + fp, 0.0))
        .withColumn("recall", safe_ratio(tp, tp + fn, 0.0))
        .withColumn("fpr", safe_ratio(fp, fp + tn, 0.0))
        .withColumn("tnr", safe_ratio(tn, tn + fp, 0.0))
        .withColumn("accuracy", safe_ratio(tp + tn, tp + tn + fp + fn, 0.0))
    )
    return out.withColumn("balanced_accuracy", (F.col("recall") + F.col("tnr")) / 2.0)


def evaluate(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    score: str = "score",
    threshold: float = 0.5,
    inclusive: bool = True,
) -> DataFrame:
    """Full evaluation record per group at a fixed threshold."""
    by = list(by)
    rank = ranking_metrics(df, by, label, score)
    point = df.groupBy(*by).agg(
        F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"),
        *confusion_aggs(label, positive(score, threshold, inclusive)),
    )
    joined = join_on_keys(point, rank, by, how="left")
    out = rates_from_confusion(joined).withColumn("threshold", F.lit(float(threshold)))
    return out.select(
        *by,
        "threshold",
        "roc_auc",
        "pr_auc",
        "brier",
        *[F.col(c).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")],
        "precision",
        "recall",
        "fpr",
        "tnr",
        "accuracy",
        "balanced_accuracy",
    )


def pr_curve(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., threshold, precision, recall) at every distinct score."""
    c = curve(df, by, label, score)
    return c.select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("tp_at") / (F.col("tp_at") + F.col("fp_at"))).alias("precision"),
        safe_ratio(F.col("tp_at"), F.col("tot_pos")).alias("recall"),
    )


def _meets(tp: Column, total: Column, target: float) -> Column:
    """tp / total >= target in exact integer arithmetic (never true when total is 0)."""
    frac = Fraction(str(target))
    return (total > 0) & (tp * frac.denominator >= total * frac.numerator)


def threshold_for_recall(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    score: str = "score",
    target: float = 0.80,
    fallback: float = 1.0,
) -> DataFrame:
    """(by..., threshold, recall): the highest distinct score whose recall meets ``target``;
    ``fallback`` with NULL recall when none does."""
    c = curve(df, by, label, score)
    best = F.max_by(
        F.struct(F.col("score").alias("s"), (F.col("tp_at") / F.col("tot_pos")).alias("r")),
        F.when(_meets(F.col("tp_at"), F.col("tot_pos"), target), F.col("score")),
    )
    agg = best.alias("_best")
    grouped = c.groupBy(*by).agg(agg) if by else c.agg(agg)
    return grouped.select(
        *by,
        F.coalesce(F.col("_best.s"), F.lit(float(fallback))).alias("threshold"),
        F.col("_best.r").alias("recall"),
    )


def threshold_lowest(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    score: str = "score",
    target: float = 0.80,
    fallback: float = 1.0,
) -> DataFrame:
    """The literal picker: the lowest score when dropping it still leaves recall >= target,
    else ``fallback``. Needs only the lowest score's positives, so no curve is built."""
    counts = score_counts(df, by, label, score)
    aggs = [
        F.min("score").alias("s1"),
        F.min_by("p", "score").alias("p1"),
        F.count(F.lit(1)).alias("k"),
        F.sum("p").alias("tot_pos"),
    ]
    g = counts.groupBy(*by).agg(*aggs) if by else counts.agg(*aggs)
    ok = (F.col("k") >= 2) & _meets(F.col("tot_pos") - F.col("p1"), F.col("tot_pos"), target)
    return g.select(*by, F.when(ok, F.col("s1")).otherwise(F.lit(float(fallback))).alias("threshold"))


def approx_roc_auc(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    score: str = "score",
    buckets: int = 4096,
) -> DataFrame:
    """(by..., n, roc_auc) from a histogram of equal-frequency score bins.

    Pairs in different bins are ordered exactly; pairs inside one bin count one half, so the error
    is at most sum_b p_b q_b / (2 P N), about 1 / (2 * buckets) for balanced bins. One pass over
    the rows builds the histogram; everything after works on ``groups x buckets`` rows.
    """
    by = list(by)
    hist = (
        with_range_bucket(df, score, buckets)
        .groupBy(*by, BUCKET)
        .agg(
            F.count_if(F.col(label) == 1).alias("p"),
            F.count_if(F.col(label) != 1).alias("q"),
        )
    )
    w = Window.partitionBy(*by).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = hist.withColumn("_above", F.coalesce(F.sum("p").over(w), F.lit(0)))
    aggs = [
        F.sum(F.col("p") + F.col("q")).alias("n"),
        F.sum("p").alias("tot_pos"),
        F.sum("q").alias("tot_neg"),
        F.sum(F.col("q").cast("double") * (F.col("_above") + F.col("p") / 2.0)).alias("_s"),
    ]
    g = above.groupBy(*by).agg(*aggs) if by else above.agg(*aggs)
    pn = F.col("tot_pos").cast("double") * F.col("tot_neg").cast("double")
    return g.select(*by, F.col("n").cast("long").alias("n"), F.when(pn > 0, F.col("_s") / pn).alias("roc_auc"))
