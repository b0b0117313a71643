"""Decisions, drift, model challenges and per-band thresholds, on rows made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators.drift import part_edges, stability_index
from riskframe.plans import holdout, new_applicants
from riskframe.presets import CREDIT_PREDICTORS
from riskframe.session import job_root
from riskframe.sources.layers import read_layer
from riskframe.sources.model_store import LinearModel, Term


def plain_index(old, new):
    """The stability index of two lists, worked out value by value."""
    present = sorted(v for v in old if v is not None)
    edges = sorted({next(v for v in present if 10 * sum(x <= v for x in present) >= k * len(present)) for k in range(1, 10)} if present else ())

    def shares(values):
        bins = [None if v is None else sum(v > e for e in edges) for v in values]
        return [bins.count(b) / len(bins) or 0.0001 for b in (None, *range(len(edges) + 1))]

    return sum((q - p) * math.log(q / p) for p, q in zip(shares(old), shares(new), strict=True))


def test_drift_matches_a_direct_count(spark):
    pick = random.Random(5)
    old = [(pick.choice([None, pick.gauss(0, 1)]), float(pick.randint(0, 3)), None) for _ in range(137)]
    new = [(pick.choice([float("nan"), pick.gauss(1, 1)]), 3.0, 1.0) for _ in range(41)]
    schema = "a double, b double, c double"
    found = {r["feature"]: r for r in stability_index(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["a", "b", "c"]).collect()}
    for at, name in enumerate("abc"):
        left, right = [r[at] for r in old], [None if r[at] != r[at] else r[at] for r in new]
        assert found[name]["psi"] == pytest.approx(plain_index(left, right))
        assert found[name]["baseline_missing"] == pytest.approx(left.count(None) / 137)
        assert found[name]["new_missing"] == pytest.approx(right.count(None) / 41)


def test_drift_without_rows_on_one_side(spark):
    rows = spark.createDataFrame([(1.0,), (None,)], "a double")
    assert part_edges(rows, ["a"]) == {"a": [1.0]}
    assert stability_index(rows, rows.limit(0), ["a"]).first() == ("a", 0.5, None, None)
    assert stability_index(rows.limit(0), rows, ["a"]).first() == ("a", None, 0.5, None)


def test_decisions_name_what_raises_the_risk(spark):
    terms = (Term(0, "age", 50.0, 50.0, 10.0, -1.0), Term(1, "DebtRatio", 0.5, 0.5, 1.0, 2.0), Term(2, "MonthlyIncome", 10.0, 0.0, 10.0, 1.0))
    model = LinearModel("v", "n", "t", -1.0, tuple(t.feature for t in terms), terms)
    inputs = ", ".join(f"{c} double" for c in CREDIT_PREDICTORS)
    blank = dict.fromkeys(CREDIT_PREDICTORS)
    made = [blank | {"age": 40.0, "DebtRatio": 1.0}, blank | {"age": 60.0, "MonthlyIncome": 0.0}, blank | {"DebtRatio": 9.5}]
    rows = spark.createDataFrame([{"id": None, "SeriousDlqin2yrs": None} | r for r in made], f"id long, SeriousDlqin2yrs int, {inputs}")
    found = new_applicants.decide(rows, model).select("probability", "prediction", "reasons").collect()
    expected = [(2.0, ["age", "DebtRatio", "MonthlyIncome"]), (-2.0, []), (18.0, ["DebtRatio", "MonthlyIncome"])]
    for row, (logit, reasons) in zip(found, expected, strict=True):
        assert row["probability"] == pytest.approx(1 / (1 + math.exp(-logit)))
        assert row["prediction"] == (logit > 0) and row["reasons"] == reasons


def test_every_delivered_line_is_decided_or_set_aside(spark, data_root, small_dir):
    for folder in (small_dir, f"{data_root}/odd"):
        decided = new_applicants.decide_new_applications(spark, folder)
        rejected = read_layer(spark, job_root(spark, folder, "new_applicants", "decisions", "quarantine"))
        lines = spark.read.parquet(f"{folder}/credit_csv_lines.parquet")
        text = F.trim(F.regexp_replace("line", "\r$", ""))
        data = lines.where((text != "") & ~F.lower("line").rlike(r'^\s*,\s*seriousdlqin2yrs\s*,'))
        assert decided.count() + rejected.count() == data.count()
        assert decided.join(rejected, ["file_name", "line_no"], "left_semi").count() == 0


def test_saved_model_scores_delivered_lines(spark, small_dir):
    first = new_applicants.serve_saved_credit_model(spark, small_dir)
    assert first.where("probability between 0 and 1 and prediction = (probability > 0.5)").count() == first.count() > 0


def test_bands_get_their_own_threshold(spark, tmp_path):
    young = [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 1), (0.5, 1), (0.55, 0)]
    old = [(0.4, 1), (0.3, 0)]
    rows = [("m", split, label, age, score) for split in ("valid", "test") for age, part in ((30, young), (70, old)) for score, label in part]
    rows += [("m", "test", 0, None, 0.99), ("m", "valid", 1, 30, None), ("m", "test", 1, 30, float("nan"))]
    table = spark.createDataFrame(rows, "model_name string, split string, label int, age int, score double")
    table.write.parquet(f"{tmp_path}/holdout_scores.parquet")
    found = {r["age_group"]: r for r in holdout.equalize_recall_by_age_band(spark, str(tmp_path)).collect()}
    assert {g: (r["n"], r["own_threshold"], r["common_threshold"]) for g, r in found.items()} == {
        "25-34": (6, 0.6, 0.5), "65+": (2, 0.4, 0.5), None: (1, 1.0, 0.5)
    }
    assert (found["25-34"]["own_tpr"], found["25-34"]["own_fpr"], found["25-34"]["common_fpr"]) == (0.8, 0.0, 1.0)
    assert (found["65+"]["own_tpr"], found["65+"]["common_tpr"], found[None]["own_tpr"]) == (1.0, 0.0, None)
