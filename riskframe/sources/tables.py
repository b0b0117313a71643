"""Reading the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskframe.functions.columns import null_if_nan


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating-point columns, so NULL is the only missing marker."""
    names = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)) and (names is None or field.name in names):
            exprs.append(null_if_nan(F.col(field.name)).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def read_clean(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table with NaN read as NULL in every floating-point column."""
    return nan_to_null(read_table(spark, source_dir, name))
