"""Exporting a prepared table to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Replace ``table`` with the rows of ``df``.

    Each Spark partition writes over its own connection, so ``num_partitions`` caps the number of
    concurrent connections the database sees.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url=url, table=table, mode="overwrite", properties=properties or {})
