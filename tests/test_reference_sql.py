"""Jobs compared with reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from riskframe.plans import credit_layers, holdout

CASES = [
    ("credit_raw", credit_layers.class_by_split_report, credit_layers.CLASS_BY_SPLIT_REPORT_SQL),
    ("credit_raw", credit_layers.split_size_report, credit_layers.SPLIT_SIZE_REPORT_SQL),
    ("credit_raw", credit_layers.class_balance_report, credit_layers.CLASS_BALANCE_REPORT_SQL),
    ("credit_raw", credit_layers.missing_rate_report, credit_layers.MISSING_RATE_REPORT_SQL),
    ("credit_raw", credit_layers.age_group_report, credit_layers.AGE_GROUP_REPORT_SQL),
    ("credit_raw", credit_layers.fit_raw_medians, credit_layers.FIT_RAW_MEDIANS_SQL),
    ("holdout_scores", holdout.roc_auc_by_model, holdout.ROC_AUC_BY_MODEL_SQL),
    ("holdout_scores", holdout.brier_by_model, holdout.BRIER_BY_MODEL_SQL),
    ("holdout_scores", holdout.confusion_at_threshold, holdout.CONFUSION_AT_THRESHOLD_SQL),
    ("holdout_scores", holdout.average_precision_by_model, holdout.AVERAGE_PRECISION_BY_MODEL_SQL),
    ("holdout_scores", holdout.group_rates_by_age_band, holdout.GROUP_RATES_BY_AGE_BAND_SQL),
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    try:
        return round(float(v), 9) if not isinstance(v, (str, bool, int)) else v
    except (TypeError, ValueError):
        return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, table, job, sql):
    source = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}.parquet')")
    want = con.execute(sql).fetchall()
    got = job(spark, source).collect()
    assert rows_of(got) == rows_of(want)
