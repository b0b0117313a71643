"""Cleaned and features layers, checked against rows worked out by hand. The applicants are made up."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.plans import credit_layers as L
from riskframe.presets import CREDIT_RAW_SCHEMA

COLUMNS = [name for name, _ in CREDIT_RAW_SCHEMA]


def applicant(**known):
    base = dict.fromkeys(COLUMNS, 0) | {"id": 1, "age": 40, "RevolvingUtilizationOfUnsecuredLines": 0.5, "DebtRatio": 0.1}
    row = base | {"MonthlyIncome": 1000.0, "NumberOfDependents": 2.0} | known
    return tuple(float(row[n]) if t == "double" and row[n] is not None else row[n] for n, t in CREDIT_RAW_SCHEMA)


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        applicant(id=10),
        applicant(id=None, MonthlyIncome=3000.0, NumberOfDependents=None),
        applicant(id=None, MonthlyIncome=float("nan"), NumberOfDependents=1.0),
        applicant(id=50, age=17, MonthlyIncome=9000.0, NumberOfDependents=0.0),
        applicant(id=12, SeriousDlqin2yrs=2, MonthlyIncome=2000.0, NumberOfDependents=0.0),
        applicant(id=13, age=120, SeriousDlqin2yrs=1, MonthlyIncome=None),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in CREDIT_RAW_SCHEMA))
    return L.cleaned_layer(L.typed_raw(raw)).cache()


def test_ids_flags_and_fills(cleaned):
    rows = cleaned.collect()
    assert cleaned.columns == [*COLUMNS, "is_missing_MonthlyIncome", "is_missing_NumberOfDependents", "split"]
    known = {r["id"]: r for r in rows if r["id"] <= 50}
    fresh = sorted((r for r in rows if r["id"] > 50), key=lambda r: r["is_missing_MonthlyIncome"])
    assert set(known) == {10, 13} and len({r["id"] for r in rows}) == len(rows) == 4
    # Medians over all six raw rows: incomes 1000, 2000, 3000, 9000; dependents 0, 0, 1, 2, 2.
    assert (known[13]["MonthlyIncome"], known[13]["is_missing_MonthlyIncome"]) == (2500.0, 1)
    assert (fresh[0]["NumberOfDependents"], fresh[0]["is_missing_NumberOfDependents"], fresh[0]["MonthlyIncome"]) == (1.0, 1, 3000.0)
    assert (fresh[1]["MonthlyIncome"], fresh[1]["is_missing_NumberOfDependents"]) == (2500.0, 0)


def test_bounds_clamps_bands_and_logs(spark, cleaned):
    train = cleaned.withColumn("split", F.lit("train")).withColumn("DebtRatio", F.when(F.col("id") != 10, F.col("DebtRatio")))
    bounds = L.fit_clip_bounds(train).first()
    incomes = [1000.0, 2500.0, 2500.0, 3000.0]
    assert bounds["mi_lo"] == pytest.approx(1000 + 0.015 * 1500) and bounds["mi_hi"] == pytest.approx(2500 + 0.985 * 500)
    rows = L.features_layer(train, bounds).collect()
    assert sorted(r["MonthlyIncome"] for r in rows) == pytest.approx([bounds["mi_lo"], *incomes[1:3], bounds["mi_hi"]])
    for r in rows:
        assert r["log_MonthlyIncome"] == pytest.approx(math.log(1 + r["MonthlyIncome"]))
        assert r["DebtRatio"] == 0.1  # a missing ratio takes the low bound
        assert r["age_group"] == ("65+" if r["id"] == 13 else "35-44")
