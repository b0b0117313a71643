"""Structured Streaming jobs: the batch scoring code applied to arriving rows.

Every job keeps a checkpoint, so a stopped job resumes where it left off. Sinks are exactly-once:

* plain appends go to Spark's file sink, whose commit log ties each file to a micro-batch;
* ``foreachBatch`` sinks write each micro-batch to a folder named by its batch id with overwrite,
  or merge into a versioned table with an idempotent rule, so replaying a batch changes nothing.

The model tables are read once as static inputs. Each job runs with ``availableNow`` by default:
it processes what has arrived, then stops; a scheduler (or ``trigger_interval``) keeps it going.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.operators import churn as C
from riskframe.plans.churn_jobs import latest_per_customer, merge_latest, read_current
from riskframe.plans.request_jobs import SCORED_COLUMNS, batch_summary, score_accepted, validated
from riskframe.presets import CHURN_MODEL_VERSION
from riskframe.session import job_root
from riskframe.sources.keyed_table import merge_keyed, read_keyed
from riskframe.sources.layers import read_if_there, write_and_read, write_table
from riskframe.sources.model_store import LinearModel, read_model
from riskframe.sources.tables import read_table, table_path

BATCH_BYTES = 512 * 1024**2
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}

SCORED_CHURN_COLUMNS = (
    "record_id",
    "customer_id",
    "churn_probability",
    "prediction",
    "threshold",
    "model_version",
    "errors",
    "scored_at",
)


def _root(spark: SparkSession, source_dir: str, *parts: str) -> str:
    return job_root(spark, source_dir, "streams", *parts)


def read_stream(spark: SparkSession, source_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table's Parquet files as a stream, in file order, about ``batch_bytes`` at a time.

    A micro-batch has fixed costs, so many small files share one; a larger file is one by itself."""
    schema = read_table(spark, source_dir, name).schema
    path = table_path(source_dir, name)
    # A glob (here a one-letter class) lets the file source take a single file as well as a folder.
    glob = path[:-1] + f"[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(glob)


def _run(writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None) -> StreamingQuery | None:
    """Start with a checkpoint: run what has arrived and stop, or keep running on an interval
    (then the running query is returned)."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_interval:
        query = writer.trigger(processingTime=trigger_interval).start()
        return query
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, as a state of every record id seen outgrows the
    executors' memory. A state store named in the session is kept."""
    added = [] if spark.conf.get(f"{STATE_STORE}.providerClass", None) else list(STATE_ON_DISK)
    for name in added:
        spark.conf.set(name, STATE_ON_DISK[name])
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def _batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, root: str, schema: str, columns) -> DataFrame:
    """All micro-batch folders under ``root`` (empty with ``schema`` before the first batch)."""
    found = read_if_there(spark, root)
    return found.select(*columns) if found is not None else spark.createDataFrame([], schema)


# ---- scoring requests -------------------------------------------------------------------------

SCORED_SCHEMA = (
    "request_id long, position int, customer_id long, churn_probability double, prediction boolean, "
    "threshold double, model_version string, error string, scored_at timestamp"
)
REJECTED_SCHEMA = "request_id long, endpoint string, errors array<string>"
SUMMARY_SCHEMA = "request_id long, total_customers long, churn_rate double, avg_probability double"


def start_request_scoring(
    spark: SparkSession, source_dir: str, model: LinearModel, trigger_interval: str | None = None
):
    """Validate and score arriving requests; scored rows and rejected requests go to two tables,
    and per-batch-request summaries to a third."""
    root = _root(spark, source_dir, "score_requests")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Bodies are costly to parse, and a small file of them would be a single task.
        checked = validated(batch.repartition(spark.sparkContext.defaultParallelism)).persist()
        try:
            scored = score_accepted(checked, model).persist()
            _batch_folder(scored, f"{root}/scored", batch_id)
            _batch_folder(
                checked.where(F.col("status") == "rejected").select("request_id", "endpoint", "errors"),
                f"{root}/rejected",
                batch_id,
            )
            _batch_folder(batch_summary(checked, scored), f"{root}/summaries", batch_id)
            scored.unpersist()
        finally:
            checked.unpersist()

    writer = read_stream(spark, source_dir, "score_requests").writeStream.foreachBatch(sink)
    return _run(writer, f"{root}/_checkpoint", trigger_interval)


def score_requests_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the request scoring stream over what has arrived; return the scored rows."""
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    start_request_scoring(spark, source_dir, model)
    return _read_batches(spark, _root(spark, source_dir, "score_requests", "scored"), SCORED_SCHEMA, SCORED_COLUMNS)


def request_summary_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the request scoring stream; return one summary row per accepted batch request."""
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    start_request_scoring(spark, source_dir, model)
    return _read_batches(
        spark,
        _root(spark, source_dir, "score_requests", "summaries"),
        SUMMARY_SCHEMA,
        ("request_id", "total_customers", "churn_rate", "avg_probability"),
    )


# ---- churn records ----------------------------------------------------------------------------

def score_churn_stream(spark: SparkSession, source_dir: str, trigger_interval: str | None = None) -> DataFrame:
    """Score arriving churn records once per record id into an append-only table."""
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    root = _root(spark, source_dir, "score_churn")
    records = read_stream(spark, source_dir, "churn_records").dropDuplicates(["record_id"])
    scored = C.score_churn(records, model, 0.5)
    writer = scored.writeStream.format("parquet").option("path", f"{root}/scored").outputMode("append")
    with _state_on_disk(spark):
        _run(writer, f"{root}/_checkpoint", trigger_interval)
    return spark.read.parquet(f"{root}/scored").select(*SCORED_CHURN_COLUMNS)


def hourly_score_monitor_stream(spark: SparkSession, source_dir: str, trigger_interval: str | None = None) -> DataFrame:
    """Per event-time hour: valid count, mean probability, churn rate and invalid count, updated
    as late records arrive. Updated hours replace their rows in a versioned table."""
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    root = _root(spark, source_dir, "hourly_monitor")
    table = f"{root}/table"
    records = read_stream(spark, source_dir, "churn_records").dropDuplicates(["record_id"])
    scored = C.score_records(C.prepare_records(records), model, 0.5)
    valid = F.size("errors") == 0
    hourly = scored.groupBy(F.window("event_time", "1 hour").start.alias("hour_start")).agg(
        F.count_if(valid).alias("n"),
        F.avg(F.when(valid, F.col("churn_probability"))).alias("avg_probability"),
        F.avg(F.when(valid, F.col("prediction").cast("double"))).alias("churn_rate"),
        F.count_if(~valid).alias("n_invalid"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = read_current(spark, table)
        updated = batch.select("hour_start", "n", "avg_probability", "churn_rate", "n_invalid")
        if current is not None:
            kept = current.join(updated.select("hour_start"), on="hour_start", how="left_anti")
            updated = kept.unionByName(updated)
        write_table(updated, table)

    writer = hourly.writeStream.outputMode("update").foreachBatch(merge)
    with _state_on_disk(spark):
        _run(writer, f"{root}/_checkpoint", trigger_interval)
    current = read_current(spark, table)
    if current is None:
        return spark.createDataFrame(
            [], "hour_start timestamp, n long, avg_probability double, churn_rate double, n_invalid long"
        )
    return current.where(F.col("n") > 0)


def latest_score_upsert_stream(spark: SparkSession, source_dir: str, trigger_interval: str | None = None) -> DataFrame:
    """Merge each micro-batch's latest valid score per customer into the customer table; a row is
    replaced only by a later event, so replays and late records are harmless. A micro-batch rewrites only
    the table's buckets that hold its customers."""
    model = read_model(spark, source_dir, CHURN_MODEL_VERSION)
    root = _root(spark, source_dir, "latest_upsert")
    table = f"{root}/table"
    records = read_stream(spark, source_dir, "churn_records")
    scored = C.score_records(C.prepare_records(records), model, 0.5).where(F.size("errors") == 0)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(write_and_read(latest_per_customer(batch), f"{root}/updates"), table, "customer_id", merge_latest)

    writer = scored.writeStream.foreachBatch(merge)
    _run(writer, f"{root}/_checkpoint", trigger_interval)
    current = read_keyed(spark, table)
    if current is None:
        return spark.createDataFrame(
            [], "customer_id long, record_id long, event_time timestamp, churn_probability double, prediction boolean"
        )
    return current
