"""Totals per customer and agreement of model versions, on rows worked out by hand."""

import pytest

from riskframe.plans.churn_jobs import compare_scores
from riskframe.plans.request_jobs import customer_totals


def test_customer_totals(spark):
    rows = [(1, 7, True, 0.9, None), (1, 7, False, 0.3, None), (2, 7, True, 0.6, None), (2, None, False, 0.2, None), (3, 8, None, None, "complain_minus_one")]
    scored = spark.createDataFrame(rows, "request_id long, customer_id long, prediction boolean, churn_probability double, error string")
    found = {r["customer_id"]: tuple(r)[1:] for r in customer_totals(scored).collect()}
    assert found == {7: (3, 2, pytest.approx(2 / 3), pytest.approx(0.6)), None: (1, 1, 0.0, 0.2)}


def test_version_agreement(spark):
    schema = "scores array<struct<model_version string, churn_probability double>>"
    rows = [([("2", 0.7), ("1", 0.6)],), ([("2", 0.1), ("1", 0.9)],)]
    found = compare_scores(spark.createDataFrame(rows, schema), ["2", "1"]).collect()
    assert [tuple(r) for r in found] == [("1", "2", 2, 0.5, 1.0, 0.5, pytest.approx(0.45))]
    assert [tuple(r) for r in compare_scores(spark.createDataFrame([], schema), ["2", "1"]).collect()] == [("1", "2", 0, None, None, None, None)]
