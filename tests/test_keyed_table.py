"""Updates of a keyed table, with rows made up for the tests."""

from riskframe.plans.churn_jobs import LATEST_COLUMNS, merge_latest
from riskframe.sources.keyed_table import merge_keyed, read_keyed

SCHEMA = "customer_id long, record_id long, event_time timestamp_ntz, churn_probability double, prediction boolean"


def test_an_update_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    from datetime import datetime

    def rows(*made):
        return spark.createDataFrame([(c, r, datetime(2024, 1, day), 0.5, False) for c, r, day in made], SCHEMA)

    table = f"{tmp_path}/latest"
    assert read_keyed(spark, table) is None
    assert merge_keyed(rows(), table, "customer_id", merge_latest, buckets=8) == []
    first = merge_keyed(rows(*[(c, c, 5) for c in range(100)]), table, "customer_id", merge_latest, buckets=8)
    assert first == list(range(8))
    later = merge_keyed(rows((7, 200, 6), (500, 201, 1)), table, "customer_id", merge_latest)
    assert 1 <= len(later) <= 2
    merge_keyed(rows((7, 300, 4), (8, 7, 5)), table, "customer_id", merge_latest)  # both are older than what is there
    found = read_keyed(spark, table)
    assert found.columns == list(LATEST_COLUMNS)
    assert {r["customer_id"]: r["record_id"] for r in found.collect()} == {c: c for c in range(100)} | {7: 200, 500: 201}
    assert found.count() == 101
