"""Isotonic calibration against its definition, on scores made up for the tests."""

import random

import numpy as np
import pytest

from riskframe.operators import calibration as C
from riskframe.operators import ranking

ROWS = "applicant_id long, model_name string, label int, score double"


def least_squares(points):
    """The fit at each distinct score by its min-max formula over runs of scores."""
    scores = sorted({s for s, _ in points})
    own = [[y for s, y in points if s == x] for x in scores]
    sums, sizes = np.cumsum([0] + [sum(o) for o in own]), np.cumsum([0] + [len(o) for o in own])

    def mean(i, j):
        return (sums[j + 1] - sums[i]) / (sizes[j + 1] - sizes[i])

    return {x: max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k, x in enumerate(scores)}


@pytest.fixture
def scored():
    pick = random.Random(5)
    rows = []
    for model in ("fine", "tied", None):
        for i in range(300):
            score = pick.random() if model == "fine" else pick.randint(0, 12) / 12
            rows.append((i, model, int(pick.random() < score**2), score))
    return [*rows, (900, "fine", 1, None), (901, "fine", 1, float("nan")), (902, "tied", 0, float("nan"))]


def test_parts_merge_to_the_fit_of_the_whole(spark, scored, monkeypatch):
    monkeypatch.setattr(ranking, "DEFAULT_BUCKETS", 7)
    curve = C.fit_isotonic(spark.createDataFrame(scored, ROWS), ["model_name"]).collect()
    for model in ("fine", "tied", None):
        points = [(s, y) for _, m, y, s in scored if m == model and s is not None and s == s]
        pools = sorted((r for r in curve if r["model_name"] == model), key=lambda r: r["low"])
        assert all(a["probability"] < b["probability"] and a["high"] < b["low"] for a, b in zip(pools, pools[1:]))
        assert sum(r["rows"] for r in pools) == len(points) and sum(r["positives"] for r in pools) == sum(y for _, y in points)
        for score, value in least_squares(points).items():
            assert next(r["probability"] for r in pools if r["low"] <= score <= r["high"]) == pytest.approx(value)


def test_scores_between_and_beyond_the_curve(spark, monkeypatch):
    monkeypatch.setattr(C, "CELLS", 4)
    curve = spark.createDataFrame(
        [("a", 0.1, 0.2, 0.0), ("a", 0.4, 0.4, 0.5), ("a", 0.8, 0.9, 1.0), (None, 0.5, 0.5, 0.3)],
        "model_name string, low double, high double, probability double",
    )
    asked = [("a", s) for s in (-5.0, 0.0, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8, 0.95, float("inf"), None, float("nan"))]
    rows = spark.createDataFrame([*asked, (None, 0.1), (None, 0.9), ("new", 0.5), ("a", 0.3)], "model_name string, score double")
    got = C.calibrate(rows, curve, ["model_name"]).collect()
    value = {(r["model_name"], str(r["score"])): r["calibrated_probability"] for r in got}
    assert len(got) == 16
    assert [value["a", str(s)] for _, s in asked] == pytest.approx([0, 0, 0, 0, 0.25, 0.5, 0.75, 1, 1, 1, None, None], nan_ok=True)
    assert (value[None, "0.1"], value[None, "0.9"], value["new", "0.5"]) == (0.3, 0.3, None)


def test_calibration_of_empty_tables(spark):
    none = spark.createDataFrame([], ROWS)
    curve = C.fit_isotonic(none, ["model_name"])
    assert curve.count() == 0 and C.calibrate(none, curve, ["model_name"]).count() == 0
