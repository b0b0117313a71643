"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks of bytes. Sorting the distinct blocks gives each an integer
name. Adjacent names are then paired, and the distinct pairs are sorted and named in turn, until one
name stands for the whole text. Two texts share a name exactly if they are equal byte for byte.

All steps are DataFrame operations. Text is shuffled once, when blocks are named; occurrences find
their names by the block's SHA-256, and the job stops if two different blocks ever share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.shared import cut

BLOCK_BYTES = 16_384
NO_NEIGHBOUR = -1


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """One row per block: the row's number, its id, its text's SHA-256 and block count, position, digest, bytes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        text.cast("binary").alias("bytes"),
        F.greatest(F.ceil(F.octet_length(text) / block_bytes), F.lit(1)).cast("int").alias("blocks"),
    )
    pieces = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("position"))
    block = F.substring("bytes", F.col("position") * block_bytes + 1, F.lit(block_bytes))
    return pieces.select("row", "doc_id", "text_sha256", "blocks", "position", block.alias("block")).withColumn(
        "digest", F.unhex(F.when(F.col("blocks") == 1, F.col("text_sha256")).otherwise(F.sha2("block", 256)))
    )


def _named(values: DataFrame, order: list[str]) -> DataFrame:
    """Distinct rows with an integer name each; sorting makes a repeated task give the same names."""
    return values.distinct().sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group equal texts and mark one row of each group to stay.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``. The row with the largest id stays; among rows that repeat that id,
    one stays; a null id counts as the smallest. Null text equals empty text. An empty table gives an
    empty result. Other columns are ignored.
    """
    blocks = _blocks(docs, id_col, text_col, block_bytes)
    places = cut(blocks.drop("block"))
    names = cut(_named(blocks.select("digest", "block"), ["digest", "block"]).drop("block"))
    if names.groupBy("digest").count().filter("count > 1").take(1):
        raise RuntimeError("two different blocks share a SHA-256 digest")
    named = cut(places.join(names, "digest").drop("digest"))
    whole, parts = named.filter("blocks = 1"), named.filter("blocks > 1")
    width = named.agg(F.max("blocks")).first()[0] or 1
    while width > 1:
        even = F.col("position") % 2 == 0
        pairs = cut(
            parts.groupBy("row", "doc_id", "text_sha256", "blocks", F.shiftright("position", 1).alias("position")).agg(
                F.max(F.when(even, F.col("name"))).alias("left_name"),
                F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(NO_NEIGHBOUR)).alias("right_name"),
            )
        )
        names = cut(_named(pairs.select("left_name", "right_name"), ["left_name", "right_name"]))
        parts = pairs.join(names, ["left_name", "right_name"]).drop("left_name", "right_name")
        width = (width + 1) // 2
    members = cut(whole.unionByName(parts).withColumn("long_text", F.col("blocks") > 1).drop("blocks", "position"))
    groups = cut(
        members.groupBy("long_text", "name").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
        )
    )
    return members.join(groups, ["long_text", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
