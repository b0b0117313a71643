"""Versioned tables survive a write that stops half-way."""

import pytest

from riskframe.operators.ranking import quantile_splits
from riskframe.sources import layers


def test_stopped_write_keeps_the_table(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "customers")
    assert layers.latest_version(spark, table) is None
    layers.write_table(spark.range(3), table)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            layers.write_table(spark.range(99), table)
    assert layers.read_layer(spark, table).count() == 3
    layers.write_table(spark.range(5), table)
    assert layers.read_layer(spark, table).count() == 5


def test_infinite_values_are_no_split_points(spark):
    df = spark.createDataFrame([(float(v),) for v in ("-inf", 1, 2, 3, "inf", "inf")], "x double")
    splits = quantile_splits(df, "x", 8)
    assert splits == sorted(set(splits)) and splits[0] == float("-inf") and splits[-1] == float("inf")
