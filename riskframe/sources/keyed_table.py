"""A table keyed by one column, cut into buckets by the key's hash, of which an update rewrites only those it touches.

Each update writes its buckets to a new folder, then lists them as one small file. A bucket's newest
listed folder is its content. Nothing is deleted, so an update that stops half-way changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.layers import read_if_there

BUCKETS = 64
BUCKET = "_key_bucket"
LISTING = "_buckets"
ENTRY = "version string, bucket int, buckets int"


def _listed(spark: SparkSession, table_dir: str) -> tuple[dict[int, str], int | None]:
    """The newest version of each bucket, and the number of buckets; at most one entry per bucket is collected."""
    listing = read_if_there(spark, f"{table_dir}/{LISTING}", ENTRY)
    if listing is None:
        return {}, None
    rows = listing.groupBy("bucket").agg(F.max("version").alias("version"), F.max("buckets").alias("buckets")).collect()
    return {r["bucket"]: r["version"] for r in rows}, rows[0]["buckets"] if rows else None


def _read(spark: SparkSession, table_dir: str, versions: dict[int, str]) -> DataFrame | None:
    paths = [f"{table_dir}/{version}/{BUCKET}={bucket}" for bucket, version in sorted(versions.items())]
    return spark.read.parquet(*paths) if paths else None


def read_keyed(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The whole table, or None before its first update."""
    return _read(spark, table_dir, _listed(spark, table_dir)[0])


def merge_keyed(
    updates: DataFrame,
    table_dir: str,
    key: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    buckets: int = BUCKETS,
) -> list[int]:
    """Merge ``updates`` into the table and return the numbers of the rewritten buckets.

    ``merge`` gets the current rows of the touched buckets, or None if there are none yet, and the
    updates; it returns their new rows. ``buckets`` counts for a new table only. One writer at a time.
    """
    spark = updates.sparkSession
    versions, known = _listed(spark, table_dir)
    buckets = known or buckets
    number = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = sorted(r[0] for r in updates.select(number).distinct().collect())
    if not touched:
        return []
    current = _read(spark, table_dir, {b: versions[b] for b in touched if b in versions})
    last = max(versions.values(), default="v0")
    stamp = max(int(time.time() * 1000), int(last[1:].split("-")[0]) + 1)
    version = f"v{stamp:013d}-{uuid.uuid4().hex[:8]}"
    merged = merge(current, updates).withColumn(BUCKET, number)
    merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{table_dir}/{version}")
    listed = spark.createDataFrame([(version, b, buckets) for b in touched], ENTRY)
    listed.coalesce(1).write.mode("append").parquet(f"{table_dir}/{LISTING}")
    return touched
