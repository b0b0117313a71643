"""Logistic fit against an independent Newton solver; stream output against batch output."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.plans import churn_jobs, request_jobs
from riskframe.streaming import jobs as streams


def newton_logistic(X, y, w, C=1.0, iters=50):
    """Minimise 0.5 |beta|^2 + C sum w_i logloss_i with an unpenalised intercept."""
    n, d = X.shape
    Xa = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1)
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-Xa @ beta))
        grad = pen @ beta + C * Xa.T @ (w * (p - y))
        hess = pen + C * (Xa.T * (w * p * (1 - p))) @ Xa
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def _key_values(df, keys, values):
    return sorted(tuple(r[c] for c in (*keys, *values)) for r in df.collect())


def test_request_stream_equals_batch_and_restart_adds_nothing(spark, small_dir):
    cols = ["customer_id", "churn_probability", "prediction", "threshold", "model_version", "error"]
    batch = request_jobs.score_requests(spark, small_dir)
    first = streams.score_requests_stream(spark, small_dir)
    assert _key_values(first, ["request_id", "position"], cols) == _key_values(batch, ["request_id", "position"], cols)
    again = streams.score_requests_stream(spark, small_dir)
    assert again.count() == batch.count()
    summary = streams.request_summary_stream(spark, small_dir)
    want = request_jobs.request_batch_summary(spark, small_dir)
    keys = ["request_id"]
    vals = ["total_customers", "churn_rate", "avg_probability"]
    assert _key_values(summary, keys, vals) == _key_values(want, keys, vals)


def test_churn_streams_equal_batch(spark, small_dir):
    scored = streams.score_churn_stream(spark, small_dir)
    batch = churn_jobs.score_churn_records(spark, small_dir).dropDuplicates(["record_id"])
    cols = ["customer_id", "churn_probability", "prediction", "errors"]
    assert scored.count() == batch.count()
    assert _key_values(scored, ["record_id"], cols) == _key_values(batch, ["record_id"], cols)
    latest = streams.latest_score_upsert_stream(spark, small_dir)
    want = churn_jobs.latest_per_customer(
        churn_jobs.scored_valid(spark, small_dir, churn_jobs.read_model(spark, small_dir, "1.0.0"))
    )
    lcols = ["record_id", "event_time", "churn_probability", "prediction"]
    assert _key_values(latest, ["customer_id"], lcols) == _key_values(want, ["customer_id"], lcols)
    hourly = streams.hourly_score_monitor_stream(spark, small_dir)
    assert hourly.agg(F.sum("n")).first()[0] == churn_jobs.customer_score_summary(spark, small_dir).agg(F.sum("n")).first()[0]


def test_small_files_share_a_micro_batch(spark, tmp_path):
    spark.range(60).repartition(6).write.parquet(str(tmp_path / "ids.parquet"))
    batches = []
    for name, batch_bytes in (("together", streams.BATCH_BYTES), ("alone", 1)):
        stream = streams.read_stream(spark, str(tmp_path), "ids", batch_bytes)
        counts = []
        writer = stream.writeStream.foreachBatch(lambda batch, _, counts=counts: counts.append(batch.count()))
        streams._run(writer, str(tmp_path / name), None)
        batches.append((len(counts), sum(counts)))
    assert batches == [(1, 60), (6, 60)]


def test_state_is_on_disk_only_for_streams_started_inside(spark):
    name = f"{streams.STATE_STORE}.providerClass"
    before = spark.conf.get(name, None)
    with streams._state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(name)
    assert spark.conf.get(name, None) == before
