"""Churn record checks, derived features, scoring and request parsing on small built rows.

The records and request bodies below are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from riskframe.operators import churn as C
from riskframe.plans.request_jobs import score_accepted, validated
from riskframe.presets import CHURN_DERIVED, CHURN_FIELDS
from riskframe.sources.model_store import LinearModel, Term
from riskframe.sources.requests import explode_records, parse_bodies

FIELDS = list(CHURN_FIELDS)
# Customers invented for these tests; fractions, zeros and large counts are on purpose.
RECORDS = {
    "steady": [20, 3, 14, 2.5, 4, 3, 2, 0, 12, 2, 30, 6, 96],
    "busy": [8, 1, 9, 4, 2, 4, 6, 1, 18, 5, 10, 2, 55],
    "long": [640, 2, 70, 12, 7, 2, 30, 1, 60, 40, 320, 200, 4800],
    "new": [0, 2, 3, 1, 1, 5, 1, 0, 11, 0, 4, 1, 18],
    "parts": [7.5, 2.5, 6.75, 1.25, 3, 4.5, 2, 0.5, 13.5, 1.5, 6, 4.25, 40.5],
    "idle": [16, 1, 25, 0, 1, 1, 3, 1, 14, 0, 0, 30, 0],
}
# Worked out by hand: orders per month, cashback per order, hours times orders, satisfaction over complaints plus one.
EXPECTED = {
    "steady": (1.5, 3.2, 75, 3),
    "busy": (1.25, 5.5, 40, 2),
    "long": (0.5, 15, 3840, 1),
    "new": (0, 4.5, 4, 5),
    "parts": (0.8, 6.75, 7.5, 3),
    "idle": (0, 0, 0, 0.5),
}
SCHEMA = "record_id long, customer_id long, " + ", ".join(f"{c} double" for c in FIELDS + list(CHURN_DERIVED))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_derived_features(spark):
    rows = [(i, 1, *[float(v) for v in vals], None, None, None, None) for i, vals in enumerate(RECORDS.values())]
    got = {r["record_id"]: r for r in C.with_derived(frame(spark, rows)).collect()}
    for i, name in enumerate(RECORDS):
        assert tuple(got[i][c] for c in CHURN_DERIVED) == pytest.approx(EXPECTED[name], abs=1e-6)


def test_supplied_derived_values_are_kept(spark):
    vals = [float(v) for v in RECORDS["steady"]]
    df = frame(spark, [(1, 1, *vals, 9.0, None, 1.5, None)])
    r = C.with_derived(df).first()
    assert r["AvgOrdersPerMonth"] == 9.0 and r["EngagementScore"] == 1.5
    assert r["AvgCashbackPerOrder"] == pytest.approx(3.2)


def test_validation_codes(spark):
    base = [float(v) for v in RECORDS["steady"]]

    def with_(i, value):
        v = list(base)
        v[i] = value
        return v

    rows = [
        (1, 1, *base, None, None, None, None),
        (2, 1, *with_(FIELDS.index("SatisfactionScore"), 10.0), None, None, None, None),
        (3, 1, *with_(FIELDS.index("CityTier"), 5.0), None, None, None, None),
        (4, 1, *with_(FIELDS.index("Tenure"), -5.0), None, None, None, None),
        (5, 1, *with_(FIELDS.index("Complain"), -1.0), None, None, None, None),
        (6, 1, *with_(FIELDS.index("Complain"), -1.0), None, None, None, 2.0),
        (7, 1, *with_(FIELDS.index("Tenure"), float("nan")), None, None, None, None),
        (8, 1, *with_(FIELDS.index("CityTier"), 1.5), None, None, None, None),
    ]
    got = {r["record_id"]: r["errors"] for r in C.validate(C.clean_records(frame(spark, rows))).collect()}
    assert got == {
        1: [],
        2: ["range:SatisfactionScore"],
        3: ["range:CityTier"],
        4: [],
        5: ["complain_minus_one"],
        6: [],
        7: ["missing:Tenure"],
        8: [],
    }


def test_score_matches_formula(spark):
    model = LinearModel(
        "t", "m", "LogisticRegression", -1.0, ("Tenure", "EngagementScore", "Unknown"),
        (Term(0, "Tenure", 0.0, 10.0, 5.0, 0.5), Term(1, "EngagementScore", 0.0, 50.0, 25.0, -0.2), Term(2, "Unknown", 0.0, 1.0, 2.0, 3.0)),
    )
    vals = [float(v) for v in RECORDS["steady"]]
    out = C.score_churn(frame(spark, [(1, 7, *vals, None, None, None, None)]), model, 0.5).first()
    import math

    z = -1.0 + 0.5 * (20 - 10) / 5 + -0.2 * (75 - 50) / 25 + 3.0 * (0 - 1) / 2
    assert out["churn_probability"] == pytest.approx(1 / (1 + math.exp(-z)))
    assert out["prediction"] == (out["churn_probability"] > 0.5)
    with pytest.raises(ValueError):
        C.score_churn(frame(spark, []), model, 1.1)


REQ_SCHEMA = "request_id long, received_at timestamp, endpoint string, customer_id long, threshold double, body string"
GOOD = '{"Tenure": 20, "CityTier": 3, "WarehouseToHome": 14, "HourSpendOnApp": 2.5, "NumberOfDeviceRegistered": 4, "SatisfactionScore": 3, "NumberOfAddress": 2, "Complain": 0}'


def requests(spark, rows):
    return spark.createDataFrame([(i, None, e, c, t, b) for i, e, c, t, b in rows], REQ_SCHEMA)


def test_request_validation(spark):
    rows = [
        (1, "/predict", 5, None, GOOD),
        (2, "/predict", 5, 1.1, GOOD),
        (3, "/predict", None, None, '{"Tenure": 12'),
        (4, "/predict", None, None, "null"),
        (5, "/predict/batch", None, 0.3, '{"customers": [' + GOOD + ", " + GOOD + "]}"),
        (6, "/predict/batch", None, None, '{"customers": [' + GOOD + ", " + GOOD + '], "customer_ids": [9]}'),
        (7, "/predict/batch", None, None, '{"customers": []}'),
        (8, "/predict/batch", None, None, '{"customers": [null]}'),
        (9, "/predict", None, None, GOOD.replace("20", '"twenty"')),
        (10, "/predict", None, None, GOOD.replace("20", '" 20 "').replace('"Complain": 0', '"Complain": 0, "Note": "ünïcode"')),
        (11, "/predict", None, None, '{"Tenure": 12}'),
        (12, "/predict/batch", None, None, '{"customers": [' + GOOD + '], "customer_ids": null}'),
    ]
    checked = {r["request_id"]: r for r in validated(requests(spark, rows)).collect()}
    assert checked[1]["errors"] == []
    assert checked[2]["errors"] == ["threshold_range"]
    assert checked[3]["errors"] == ["malformed_body"]
    assert checked[4]["errors"] == ["malformed_body"]
    assert checked[5]["errors"] == []
    assert checked[6]["errors"] == ["ids_length"]
    assert checked[7]["errors"] == []
    assert checked[8]["errors"] == ["invalid_record"]
    assert checked[9]["errors"] == ["invalid_record"]
    assert checked[10]["errors"] == []
    assert checked[11]["errors"] == ["invalid_record"]
    assert checked[12]["errors"] == []
    recs = {(r["request_id"], r["position"]): r for r in explode_records(parse_bodies(requests(spark, rows))).collect()}
    assert recs[(8, 0)]["record_errors"] == ["null_record"]
    assert recs[(9, 0)]["record_errors"] == ["type:Tenure"]
    assert recs[(10, 0)]["Tenure"] == 20.0
    assert "missing:Complain" in recs[(11, 0)]["record_errors"]
    assert recs[(1, 0)]["customer_id"] == 5
    assert recs[(5, 1)]["customer_id"] is None


def test_request_scoring_and_summary(spark):
    from riskframe.plans.request_jobs import batch_summary

    model = LinearModel("1.0.0", "m", "LogisticRegression", 0.0, ("Tenure",), (Term(0, "Tenure", 0.0, 0.0, 1.0, 0.0),))
    minus_one = GOOD.replace('"Complain": 0', '"Complain": -1')
    rows = [
        (1, "/predict/batch", None, None, '{"customers": [' + GOOD + ", " + minus_one + "]}"),
        (2, "/predict/batch", None, None, '{"customers": []}'),
    ]
    checked = validated(requests(spark, rows))
    scored = score_accepted(checked, model)
    got = {(r["request_id"], r["position"]): r for r in scored.collect()}
    assert got[(1, 0)]["churn_probability"] == pytest.approx(0.5) and got[(1, 0)]["prediction"] is False
    assert got[(1, 1)]["error"] == "complain_minus_one" and got[(1, 1)]["churn_probability"] is None
    summary = {r["request_id"]: r for r in batch_summary(checked, scored).collect()}
    assert summary[1]["total_customers"] == 1 and summary[1]["avg_probability"] == pytest.approx(0.5)
    assert (summary[2]["total_customers"], summary[2]["churn_rate"], summary[2]["avg_probability"]) == (0, 0.0, 0.0)


def test_bodies_with_trailing_text_or_repeated_keys(spark):
    rows = [
        (1, "/predict", 5, None, GOOD + " junk"),
        (2, "/predict", 5, None, GOOD + "}"),
        (3, "/predict", 5, None, GOOD + " " + GOOD),
        (4, "/predict", 5, None, GOOD + ", " + GOOD),
        (5, "/predict", 5, None, GOOD + "], [" + GOOD),
        (6, "/predict", 5, None, GOOD.replace('"Tenure": 20', '"Tenure": 1, "Tenure": 7')),
        (7, "/predict", 5, None, " " + GOOD + "\n"),
    ]
    parsed = parse_bodies(requests(spark, rows))
    good = {r["request_id"]: r["records"][0]["Tenure"] for r in parsed.where("parsed_ok").collect()}
    assert good == {6: 7.0, 7: 20.0}


def test_delivered_fields_keep_nan(spark):
    from riskframe.plans.churn_jobs import with_delivered_fields

    model = LinearModel("t", "m", "LogisticRegression", 0.0, ("Tenure",), (Term(0, "Tenure", 0.0, 0.0, 1.0, 0.0),))
    values = [float(v) for v in RECORDS["steady"]]
    values[FIELDS.index("CouponUsed")] = float("nan")
    row = with_delivered_fields(frame(spark, [(1, 7, *values, None, None, None, None)]), model).first()
    assert row["CouponUsed"] != row["CouponUsed"] and row["OrderCount"] == 30.0


def test_records_do_not_carry_their_whole_request(spark):
    """Made-up requests: a row per record holds its own fields and id, not a copy of the request's arrays."""
    body = '{"customers": [{"Tenure": 1}, {"Tenure": 2}], "customer_ids": [7, 8]}'
    requests = spark.createDataFrame([(1, "/predict/batch", None, body)], "request_id long, endpoint string, customer_id long, body string")
    records = explode_records(parse_bodies(requests).localCheckpoint())
    assert [(r.position, r.customer_id, r.Tenure) for r in records.orderBy("position").collect()] == [(0, 7, 1.0), (1, 8, 2.0)]
    plan = records._jdf.queryExecution().executedPlan().toString()
    beside = re.search(r"Generate (?:pos)?explode\(.*\), \[([^\]]*)\], false", plan)[1]
    assert "request_id" in beside and "records" not in beside and "ids" not in re.findall(r"\w+", re.sub(r"#\w+", "", beside))
