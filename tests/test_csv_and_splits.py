"""CSV line loading, exact stratified splits and exact percentiles.

The CSV lines below are made up for the tests, with deliberately broken lines."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import quantiles
from riskframe.operators.quantiles import exact_percentiles_long
from riskframe.operators.split import largest_remainder_quotas, stratified_holdout, stratified_split, stratified_three_way
from riskframe.sources.csv_lines import parse_raw_credit, profile_files, read_csv_inferred

HEADER = ",SeriousDlqin2yrs,RevolvingUtilizationOfUnsecuredLines,age,NumberOfTime30-59DaysPastDueNotWorse,DebtRatio,MonthlyIncome,NumberOfOpenCreditLinesAndLoans,NumberOfTimes90DaysLate,NumberRealEstateLoansOrLines,NumberOfTime60-89DaysPastDueNotWorse,NumberOfDependents"
LINES = [
    HEADER,
    "1,0,0.5,45,0,0.3,5000,8,0,1,0,2",
    "2,1,0.9,30,1,0.5,NA,4,0,0,0,",
    "3,0,0.1,50,0,0.2,1.234E+03,6,0,1,0,1\r",
    "",
    HEADER,
    "4,0, 0.4 ,60, 0,0.2,3000 ,5,0,1,0,0",
    "5,0,0.946",
    "6,0,0.3,40,0,0.2,5000,8,0,1,0,2,0",
    "7,0,0.3,40,0,0.2,5000,n/a,0,1,0,2",
    "8,0,12,5,0.3,40,0,0.2,5000,8,0,1,0",
    "9,0,0.3,40.5,0,0.2,5000,8,0,1,0,2",
    "1,0,0.5,45,0,0.3,5000,8,0,1,0,2",
]


def test_parse_lines(spark):
    lines = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(LINES)], "file_name string, line_no long, line string")
    typed, rejected = parse_raw_credit(lines)
    rows = typed.orderBy("id").collect()
    assert [r["id"] for r in rows] == [1, 1, 2, 3, 4]
    r2 = [r for r in rows if r["id"] == 2][0]
    assert r2["MonthlyIncome"] is None and r2["NumberOfDependents"] is None
    r3 = [r for r in rows if r["id"] == 3][0]
    assert r3["MonthlyIncome"] == 1234.0 and r3["NumberOfDependents"] == 1.0
    r4 = [r for r in rows if r["id"] == 4][0]
    assert r4["RevolvingUtilizationOfUnsecuredLines"] == 0.4 and r4["MonthlyIncome"] == 3000.0
    bad = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert bad == {8: "field_count", 9: "field_count", 10: "bad_value", 11: "field_count", 12: "bad_value"}
    assert rejected.where(F.col("line_no") == 8).first()["line"] == LINES[7]


def test_largest_remainder():
    q = largest_remainder_quotas({0: 9269, 1: 730}, 0.20)
    assert sum(q.values()) == 2000
    assert q == {0: 1854, 1: 146}
    assert largest_remainder_quotas({0: 3, 1: 3}, 0.5) == {0: 2, 1: 1} or largest_remainder_quotas({0: 3, 1: 3}, 0.5) == {0: 1, 1: 2}


def make_rows(spark, n0=997, n1=103, dup=20):
    rows = [(i, 0, float(i % 7)) for i in range(n0)] + [(n0 + i, 1, float(i % 5)) for i in range(n1)]
    rows += rows[:dup]  # repeated rows stay
    return spark.createDataFrame(rows, "id long, label int, x double")


def test_stratified_split_exact_sizes(spark):
    df = make_rows(spark)
    out = stratified_split(df, "label", 42)
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    for label, c in ((0, 1017), (1, 103)):
        assert counts[(label, "train")] == 70 * c // 100
        assert counts[(label, "valid")] == 85 * c // 100 - 70 * c // 100
        assert counts[(label, "test")] == c - 85 * c // 100
    assert out.count() == df.count()
    again = stratified_split(df.repartition(5), "label", 42)
    key = lambda d: sorted((r["id"], r["split"]) for r in d.collect())
    assert key(out) == key(again)


def test_holdout_and_three_way(spark):
    df = make_rows(spark)
    out = stratified_holdout(df, "label", 0.2, 42)
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    quotas = largest_remainder_quotas({0: 1017, 1: 103}, 0.2)
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]
    three = stratified_three_way(df, "label", 0.30, 0.50, 42)
    c3 = {(r["label"], r["split"]): r["count"] for r in three.groupBy("label", "split").count().collect()}
    held = largest_remainder_quotas({0: 1017, 1: 103}, 0.30)
    test = largest_remainder_quotas(held, 0.50)
    for k in (0, 1):
        assert c3[(k, "test")] == test[k]
        assert c3[(k, "valid")] == held[k] - test[k]


def test_cuts_among_copies_of_one_row_keep_sizes_exact(spark):
    rows = [(0, 7.0)] * 60 + [(0, float(i)) for i in range(40)] + [(None, 1.0)] * 9 + [(1, 2.0)]
    df = spark.createDataFrame(rows, "label int, x double")
    out = stratified_split(df, "label", 1)
    assert out.columns == ["label", "x", "split"] and out.drop("split").exceptAll(df).count() == 0
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert counts == {
        (0, "train"): 70, (0, "valid"): 15, (0, "test"): 15, (None, "train"): 6, (None, "valid"): 1, (None, "test"): 2, (1, "test"): 1,
    }
    assert stratified_split(df.limit(0), "label", 1).count() == 0


def test_splits_do_not_shuffle_rows(spark):
    plan = stratified_holdout(make_rows(spark, dup=0), "label", 0.2)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan


@pytest.mark.parametrize("buffered", [0, 1_000_000])
def test_exact_percentiles_match_numpy(spark, monkeypatch, buffered):
    monkeypatch.setattr(quantiles, "BUFFERED_VALUES", buffered)
    rnd = random.Random(3)
    data = [(g, float(rnd.choice([rnd.random() * 100, 5.0, 7.0]))) for g in ("a", "b") for _ in range(501)]
    data += [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(data, "g string, v double")
    got = {(r["g"], r["prob"]): r["value"] for r in exact_percentiles_long(df, ["v"], [0.005, 0.5, 0.95, 0.995], ["g"]).collect()}
    for g in ("a", "b"):
        vals = np.array([v for gg, v in data if gg == g and v is not None and v == v])
        for p in (0.005, 0.5, 0.95, 0.995):
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)


CSV_LINES = [
    ",age,ratio,note,NA_only",
    "1, 30,0.5,fine,NA",
    "2,NA,1e3,,",
    ",age,ratio,note,NA_only",
    "3,41",
    "4,50,2.5,7,NA,extra",
    "5,n/a,0.25,x,NA",
    "6,60,,12,",
]


def test_types_are_inferred_past_broken_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(CSV_LINES))
    (tmp_path / "b.csv").write_text("\r\n".join([CSV_LINES[0], "7,22,3,y,NA"]) + "\r\n")
    rows, broken = read_csv_inferred(spark, str(tmp_path))
    assert rows.schema.simpleString() == "struct<age:bigint,ratio:double,note:string,NA_only:string>"
    assert sorted(rows.collect(), key=str) == [
        (22, 3.0, "y", None), (30, 0.5, "fine", None), (60, None, "12", None), (None, 1000.0, None, None),
    ]
    assert sorted(r["line"] for r in broken.collect()) == ["3,41", "4,50,2.5,7,NA,extra", "5,n/a,0.25,x,NA"]


def test_file_profiles(spark):
    schema = (("id", "bigint"), ("label", "int"), ("income", "double"), ("word", "double"), ("none", "int"))
    lines = [",label,income,word,none", "1,1,10.5,a,NA", "2, 0,NA,b,", "3,x,7,3,", "4,9,1,2", "", "5,1,2e1,c,NA\r"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string")
    got = {r["column_name"]: (r["type"], r["n"], r["n_missing"], r["n_misfit"], r["lowest"], r["highest"]) for r in profile_files(df, schema, "label").collect()}
    assert got == {
        "label": ("long", 4, 0, 1, 0.0, 1.0),
        "income": ("double", 4, 1, 0, 7.0, 20.0),
        "word": ("string", 4, 0, 0, None, None),
        "none": (None, 4, 4, 0, None, None),
    }
