"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is made of equal blocks of words. Sources receive blocks by highest quotients: each next block
goes to the source with the largest ``target / (2 * blocks it has + 1)``. A source's blocks are shared
out to its shards in the same way, which gives every shard a whole-number quota. Each shard then lays
its documents end to end in a seeded order and takes its quota of blocks from the front, starting
over when the quota exceeds the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.shared import cut, join_counted, numbered

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
MOST_REPEATS = 3
SHARD_WORDS = 1_000_000
SHARD_ROWS = 10_000


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn, starting over at the end.

    ``sources`` has one row per source, so one ordered window over it stays small.
    """
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def capped_targets(sources: DataFrame, most_repeats: float) -> DataFrame:
    """Add ``target``: all words shared by weight, but at most ``most_repeats`` times a source's own words.

    What a capped source leaves is shared by weight among the others. Sources are taken in the order
    in which they reach their cap; the first that does not reach it fixes the words per weight.
    """
    everywhere = Window.partitionBy(F.lit(0))
    by_need = everywhere.orderBy("fills_at", F.col("source").asc_nulls_first())
    cap = F.col("source_size") * most_repeats
    ranked = (
        sources.withColumn("fills_at", cap / F.col("weight"))
        .withColumn("capped_before", F.coalesce(F.sum(cap).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("weight_from", F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(everywhere))
        .withColumn("level", (F.col("total") - F.col("capped_before")) / F.col("weight_from"))
        .withColumn("level", F.min(F.when(F.col("fills_at") >= F.col("level"), F.struct("fills_at", "level"))).over(everywhere))
        .withColumn("level", F.col("level.level"))
    )
    target = F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).cast("double")
    return ranked.withColumn("target", target).drop("fills_at", "capped_before", "weight_from", "level", "total")


def apportion(parties: DataFrame, group: Sequence[str], party: str, votes: str, seats: str, quota: str) -> DataFrame:
    """Sainte-Lague within each group: ``seats`` whole seats by highest quotients of ``votes``.

    Seats whose quotient is surely among the highest are given by a division; at most one further seat
    per party, plus its share of as many, remains open, and only for those are quotients ranked.
    """
    groups = Window.partitionBy(*group)
    total, count = F.sum(votes).over(groups), F.count(F.lit(1)).over(groups)
    counted = parties.withColumn("_share", F.when(total > 0, F.col(votes) / total).otherwise(0.0)).withColumn("_parties", count)
    sure = F.floor((F.col("_share") * F.greatest(2 * F.col(seats) - F.col("_parties"), F.lit(0)) + 1) / 2 - 1e-9)
    based = counted.withColumn("_sure", F.greatest(sure, F.lit(0))).withColumn(
        "_open", F.when(total > 0, F.col(seats) - F.sum("_sure").over(groups)).otherwise(0)
    )
    most = F.ceil(F.col("_share") * F.col("_parties")).cast("int") + 2
    offers = based.withColumn("_next", F.explode(F.sequence(F.lit(0), most)))
    quotient = F.when(F.col("_next") == 0, float("inf")).otherwise(
        F.col("_share") / (2 * (F.col("_sure") + F.col("_next")) - 1)
    )
    best = Window.partitionBy(*group).orderBy(F.col("_quotient").desc(), F.col(party).asc_nulls_last(), "_next")
    won = (
        offers.withColumn("_quotient", quotient)
        .withColumn("_place", F.row_number().over(best))
        .filter(F.col("_place") <= F.col("_parties") + F.col("_open"))
    )
    given = (F.first("_sure") + F.count(F.lit(1)) - 1).cast("long").alias(quota)
    rest = [c for c in parties.columns if c not in {*group, party}]
    return won.groupBy(*group, party).agg(*[F.first(c).alias(c) for c in rest], given)


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    size_col: str = "size",
    id_col: str = "doc_id",
    source_col: str = "source",
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents that carry their size in words.

    ``taken`` counts the words that the mix takes from a document, repeats included: at most
    ``most_repeats`` times its size. A source's taken words differ from its target by about a block.
    The same input and seed give the same mix. A null source is a source of its own; null and zero
    sizes take no words; repeated rows count each; an empty table stays empty. All input columns are
    kept, whatever their names, except that columns named like the three results are replaced.
    """
    docs, names = numbered(docs.drop("source_size", "target", "taken"))
    id_col = names[id_col]
    docs = docs.withColumn("_size", F.coalesce(F.col(names[size_col]), F.lit(0)).cast("long"))
    docs = docs.withColumn("_source", F.col(names[source_col]))
    totals = cut(
        docs.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    )
    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.ceil(F.col("rows") / SHARD_ROWS), F.lit(1))
    seated = capped_targets(cycled_weights(totals, weights), most_repeats).withColumn("shards", shards)
    seated = seated.withColumn("everything", F.lit(0)).withColumn(
        "seats", F.round(F.sum("source_size").over(Window.partitionBy("everything")) / block_words).cast("long")
    )
    sources = cut(apportion(seated, ["everything"], "source", "target", "seats", "source_blocks"))
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", "shards", "source_blocks")

    placed = join_counted(docs, sources, ["_source"])
    placed = placed.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(id_col), F.col("_size")))
    placed = placed.withColumn("_shard", F.pmod(F.col("_draw"), F.col("shards")))
    cells = placed.groupBy("_source", "_shard").agg(F.sum("_size").alias("_cell_words"), F.first("source_blocks").alias("_seats"))
    cells = cut(apportion(cells, ["_source"], "_shard", "_cell_words", "_seats", "_blocks").drop("_seats"))

    order = Window.partitionBy("_source", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "_draw"), id_col, "_size")
    before = F.coalesce(F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quota = F.least(F.col("_blocks") * block_words, F.col("_cell_words") * most_repeats)
    once_more = F.greatest(F.least(quota % F.col("_cell_words") - F.col("_before"), F.col("_size")), F.lit(0))
    taken = F.when(F.col("_size") > 0, F.floor(quota / F.col("_cell_words")) * F.col("_size") + once_more).otherwise(0)
    return (
        join_counted(placed, cells, ["_source", "_shard"])
        .withColumn("_before", before)
        .withColumn("taken", taken.cast("long"))
        .select(*[F.col(c).alias(name) for name, c in names.items()], "source_size", "target", "taken")
    )


def count_words(docs: DataFrame, text_col: str = "text", size_col: str = "size") -> DataFrame:
    """Add the number of words, runs of characters other than ASCII white space; null text has none."""
    return docs.withColumn(size_col, F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long"))
