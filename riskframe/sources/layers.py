"""Versioned table writes for the layers, reports and model manifests.

Each write goes to a fresh version folder and then adds the version to a list; the newest listed
version is the table. Nothing is deleted, so a write that stops at any point leaves the table as it
was, and a reader that already listed the old version keeps working.
Old versions are left in place for a retention job to remove.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_current"


def write_table(
    df: DataFrame,
    table_dir: str,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as the new version of the table at ``table_dir``; return the version path."""
    spark = df.sparkSession
    last = latest_version(spark, table_dir)
    number = max(int(time.time() * 1000), int(last[1:14]) + 1 if last else 0)
    version = f"v{number:013d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(
        f"{table_dir.rstrip('/')}/{POINTER}"
    )
    return path


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet folder, or None if the folder does not exist; any other failure is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Name of the newest complete version, or None before the first write."""
    listed = read_if_there(spark, f"{table_dir.rstrip('/')}/{POINTER}", "version string")
    return listed.agg(F.max("version")).first()[0] if listed is not None else None


def current_version(spark: SparkSession, table_dir: str) -> str:
    version = latest_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no current version for table {table_dir}")
    return f"{table_dir.rstrip('/')}/{version}"


def read_layer(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version of a table written by :func:`write_table`."""
    return spark.read.parquet(current_version(spark, table_dir))


def write_and_read(df: DataFrame, table_dir: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a new version and return it read back, which also cuts the lineage."""
    path = write_table(df, table_dir, partition_by)
    out = df.sparkSession.read.parquet(path)
    # Partition columns come back last; keep the written column order.
    return out.select(*df.columns)

