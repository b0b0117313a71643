"""Session helpers: where jobs keep their tables, and a session builder for command-line use."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

LAKE_CONF = "riskframe.lake.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def lake_dir(spark: SparkSession) -> str:
    """Root folder for written layers, models and stream sinks.

    ``riskframe.lake.dir`` wins; otherwise a folder under ``spark.checkpoint.dir``; otherwise one
    under the session's warehouse folder. Whichever is used must be on storage every executor sees.
    """
    value = spark.conf.get(LAKE_CONF, None)
    if value:
        return value.rstrip("/")
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/riskframe-lake"


def source_namespace(source_dir: str) -> str:
    """Short stable name for a source folder, so layers built from different inputs do not mix."""
    base = os.path.basename(source_dir.rstrip("/")) or "source"
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def job_root(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for one job family's tables built from ``source_dir``."""
    return "/".join([lake_dir(spark), source_namespace(source_dir), *parts])


def build_session(app_name: str = "riskframe", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, ANSI on, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
