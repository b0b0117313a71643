"""Helpers that several corpus operators use: cutting lineage, size-checked broadcasts, ranks inside hot groups."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
SLIM_ROWS = 1_000_000  # a bound for rows of a few numbers each: at most 150 MB
FREQUENT_PART = 10_000


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a new temporary folder; on a cluster the
    setting is required, as a folder local to one machine would lose data.
    """
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not named:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        named = tempfile.mkdtemp(prefix="riskframe-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(named)
    return named.rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder once, so later steps neither recompute it nor depend on one executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``cut``, but as compressed Parquet: for larger tables, of which later steps read some columns."""
    path = f"{shared_dir(df.sparkSession)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns renamed to ``in_0``, ``in_1`` and so on, which no working column is called, and the new name of each."""
    names = {name: f"in_{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equality of ``keys`` on both sides that treats null as a value."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def join_counted(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", rows: int = BROADCAST_ROWS) -> DataFrame:
    """Null-safe equi-join; ``right`` is broadcast only if a count finds at most ``rows`` rows.

    ``right`` should be cut already: it is counted, then read. Beyond the bound both sides are shuffled.
    """
    renamed = right.select(*[F.col(c).alias(f"_right_{c}" if c in keys else c) for c in right.columns])
    if right.limit(rows + 1).count() <= rows:
        renamed = F.broadcast(renamed)
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(renamed[f"_right_{key}"])
    return left.join(renamed, condition, how).drop(*[f"_right_{key}" for key in keys])


def join_frequent(left: DataFrame, counts: DataFrame, key: str, count: str) -> DataFrame:
    """Rows of ``left`` whose key is in ``counts``, which has one row per key with its number of rows in ``left``.

    A key with over a ``FREQUENT_PART``-th of the counted rows could fill one task. There are fewer than
    ``FREQUENT_PART`` such keys, so these are broadcast, and their rows stay where they are.
    """
    total = counts.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * FREQUENT_PART > total
    hot, rest = F.broadcast(counts.filter(frequent).select(key)), counts.filter(~frequent).select(key)
    return left.join(hot, key, "left_semi").unionByName(left.join(hot, key, "left_anti").join(rest, key, "left_semi"))


def rank_within(df: DataFrame, group: str, order: Sequence[str], rank: str, cell_rows: int = 100_000) -> DataFrame:
    """Add a 0-based position of each row within its group, however many rows one group holds.

    Groups are cut into cells of about ``cell_rows`` rows by a hash of the order columns. Cells are
    ranked on their own, then shifted by the rows of the cells before them.
    """
    sizes = cut(df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / cell_rows).alias("_cells")))
    celled = join_counted(df, sizes, [group]).withColumn("_cell", F.pmod(F.xxhash64(*order), F.col("_cells")))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut(
        celled.groupBy(group, "_cell")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order))
    return (
        join_counted(celled, shifts, [group, "_cell"])
        .withColumn(rank, inside - 1 + F.col("_shift"))
        .drop("_cells", "_cell", "_shift")
    )
