"""Metrics and fairness on a ten-row hand-worked fixture: a tie across classes, a score equal to
the threshold, a NULL group and a group without negatives."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics as M
from riskframe.operators.fairness import disparity, group_rates

LABELS = [0, 0, 1, 0, 1, 0, 1, 0, 1, 1]
SCORES = [0.1, 0.2, 0.3, 0.4, 0.4, 0.5, 0.7, 0.8, 0.9, 0.95]
GROUPS = ["A", "B", "A", "B", "A", "A", "B", "B", "A", None]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(list(zip(LABELS, SCORES, GROUPS)), "label int, score double, grp string")


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


def test_ranking_metrics(rows):
    r = M.ranking_metrics(rows, []).first()
    assert r["roc_auc"] == pytest.approx(0.74)
    assert r["pr_auc"] == pytest.approx(0.789286, abs=1e-6)
    assert M.brier(rows, []).first()["brier"] == pytest.approx(0.20525)


def test_confusion_inclusive_and_strict(rows):
    inc = M.confusion(rows, [], threshold=0.5).first()
    assert (inc.tn, inc.fp, inc.fn, inc.tp) == (3, 2, 2, 3)
    strict = M.confusion(rows, [], threshold=0.5, inclusive=False).first()
    assert (strict.tn, strict.fp, strict.fn, strict.tp) == (4, 1, 2, 3)
    ev = M.evaluate(rows, [], threshold=0.5).first()
    for name in ("precision", "recall", "tnr", "accuracy", "balanced_accuracy"):
        assert ev[name] == pytest.approx(0.6)
    assert ev["fpr"] == pytest.approx(0.4)


def test_threshold_pickers(rows):
    best = M.threshold_for_recall(rows, [], target=0.8).first()
    assert best["threshold"] == pytest.approx(0.4)
    assert best["recall"] == pytest.approx(0.8)
    assert M.threshold_lowest(rows, [], target=0.8).first()["threshold"] == pytest.approx(0.1)


def test_threshold_fallback_without_positives(spark):
    df = spark.createDataFrame([(0, 0.3), (0, 0.6)], "label int, score double")
    r = M.threshold_for_recall(df, []).first()
    assert r["threshold"] == 1.0 and r["recall"] is None


def test_group_rates_and_disparity(rows):
    rates = {r["grp"]: r for r in group_rates(rows, [], "grp", threshold=0.5).collect()}
    a, b, none = rates["A"], rates["B"], rates[None]
    assert (a.n, a.n_pos, a.n_neg) == (5, 3, 2)
    assert (a.selection_rate, a.tpr, a.fpr) == pytest.approx((0.4, 1 / 3, 0.5))
    assert (b.n, b.n_pos, b.n_neg) == (4, 1, 3)
    assert (b.selection_rate, b.tpr, b.fpr) == pytest.approx((0.5, 1.0, 1 / 3))
    assert (none.n, none.n_pos, none.n_neg, none.selection_rate, none.tpr) == (1, 1, 0, 1.0, 1.0)
    assert none.fpr is None
    d = disparity(group_rates(rows, [], "grp", threshold=0.5)).first()
    assert d["selection_rate_diff"] == pytest.approx(0.6)
    assert d["selection_rate_ratio"] == pytest.approx(0.4)
    assert d["tpr_diff"] == pytest.approx(2 / 3)
    assert d["fpr_diff"] == pytest.approx(1 / 6)


def test_auc_matches_brute_force_on_ties_and_groups(spark):
    import random

    rnd = random.Random(7)
    data = [(g, rnd.randint(0, 1), round(rnd.random(), 2)) for g in ("x", "y", "z") for _ in range(300)]
    data += [("solo", 1, 0.5), ("solo", 1, 0.7)]  # one class only: undefined AUC
    df = spark.createDataFrame(data, "g string, label int, score double")
    got = {r["g"]: r["roc_auc"] for r in M.roc_auc(df, ["g"]).collect()}
    for g in ("x", "y", "z", "solo"):
        sub = [(l, s) for gg, l, s in data if gg == g]
        want = brute_auc([l for l, _ in sub], [s for _, s in sub])
        if want is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(want, abs=1e-12)
        approx = {r["g"]: r["roc_auc"] for r in M.approx_roc_auc(df, ["g"]).collect()}[g]
        assert (approx is None) == (want is None)
        if want is not None:
            assert abs(approx - want) <= 0.005


def test_pr_curve_recall_never_rises(spark):
    df = spark.createDataFrame([(i % 3 == 0, float(i % 17) / 17) for i in range(200)], "label boolean, score double")
    df = df.withColumn("label", F.col("label").cast("int"))
    pts = sorted((r["threshold"], r["recall"]) for r in M.pr_curve(df, []).collect())
    recalls = [r for _, r in pts]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    assert not any(math.isnan(r) for r in recalls)
