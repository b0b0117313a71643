"""How the sources of each language differ in their words, with term counts held as bitmaps.

The divergence of two shares p and q of a term is floor((p - q)^2 / (p + q)), with shares in
billionths. Kept terms get places in blocks of 64, commonest together. Per block, each source has one
64-bit map per count that occurs, with a bit for each term of that count; terms it lacks are the
complement. Two sources' joint counts are then bitwise ANDs and bit counts, each multiplied by the
divergence of the two counts. Most terms are rare and share a few counts, so the maps are few.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.shared import cut, join_counted
from riskframe.llm.terms import terms

SHARE = 1_000_000_000
HELD_TERMS = 1_000_000
BLOCK = 64


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term per ``lang`` and ``source``, added up inside tasks first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        occurrences, documents, seen = defaultdict(Counter), defaultdict(Counter), 0

        def flush() -> Iterator[pd.DataFrame]:
            for (lang, source), found in occurrences.items():
                holding = documents[lang, source]
                names = list(found)
                for at in range(0, len(names), 50_000):
                    part = names[at : at + 50_000]
                    yield pd.DataFrame(
                        {
                            "lang": lang,
                            "source": source,
                            "term": [t.decode("utf-8", "surrogatepass") for t in part],
                            "occurrences": [found[t] for t in part],
                            "documents": [holding[t] for t in part],
                        }
                    )
            occurrences.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                words = terms(text)
                group, before = occurrences[lang, source], len(occurrences[lang, source])
                group.update(words)
                documents[lang, source].update(set(words))
                seen += len(group) - before
                if seen > HELD_TERMS:
                    yield from flush()
                    seen = 0
        yield from flush()

    counted = docs.select("lang", "source", "text").mapInPandas(
        count, "lang string, source string, term string, occurrences long, documents long"
    )
    return counted.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in billionths, from 1; in decimals, as products can pass 64 bits."""
    wide = (count + 2).cast("decimal(20,0)") * F.lit(SHARE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", wide, (total + 2 * kept).cast("decimal(20,0)"))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_sums(shares: np.ndarray, empty_shares: np.ndarray, source: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Divergence of every two sources, summed over one block of ``size`` terms.

    ``source``, ``place`` and ``shares`` give each occurring term's source, place in the block and
    share; ``empty_shares`` is each source's share of a term that it lacks.
    """
    order = np.lexsort((shares, source))
    source, shares, bits = source[order], shares[order], np.uint64(1) << place[order].astype(np.uint64)
    starts = np.flatnonzero(np.diff(source, prepend=-1) | np.diff(shares, prepend=-1)) if len(source) else np.empty(0, np.int64)
    maps = np.bitwise_or.reduceat(bits, starts) if len(starts) else bits
    owner, level = source[starts], shares[starts]

    present = np.zeros(len(empty_shares), dtype=np.uint64)
    np.bitwise_or.at(present, owner, maps)
    everything = np.uint64(2**size - 1)
    owner = np.concatenate([owner, np.arange(len(empty_shares))])
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    level = np.concatenate([level, empty_shares])[order]
    maps = np.concatenate([maps, everything & ~present])[order]

    first = np.searchsorted(owner, np.arange(len(empty_shares)))
    sums = np.empty((len(empty_shares), len(empty_shares)), dtype=np.int64)
    for one, (start, stop) in enumerate(zip(first, [*first[1:], len(owner)], strict=True)):
        joint = np.bitwise_count(maps[start:stop, None] & maps)
        p, q = np.nonzero(joint)
        gap, total = level[start + p] - level[q], level[start + p] + level[q]
        cells = joint[p, q] * (gap * gap // total)
        by_other = np.zeros(len(empty_shares), dtype=np.int64)
        np.add.at(by_other, owner[q], cells)
        sums[one] = by_other
    return sums


def _pairs(cells: DataFrame, languages: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language over its kept terms, added up inside tasks first."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        names: dict[str, list[str]] = {}
        for batch in batches:
            for row in batch.itertuples():
                names[row.lang] = list(row.sources)
                number = {name: i for i, name in enumerate(row.sources)}
                source = np.array([number[name] for name in row.source], dtype=np.int64)
                found = pair_sums(row.share, np.asarray(row.empty_shares), source, row.place - row.place.min(), row.size)
                totals[row.lang] = totals.get(row.lang, 0) + found
        for lang, found in totals.items():
            for one, name in enumerate(names[lang]):
                yield pd.DataFrame({"lang": lang, "source": name, "item": names[lang], "value": found[one]})

    lists = [F.collect_list(c).alias(c) for c in ("source", "place", "share")]
    blocks = cells.groupBy("lang", F.expr(f"place div {BLOCK}")).agg(*lists, (F.max("place") - F.min("place") + 1).alias("size"))
    return join_counted(blocks, languages, ["lang"]).mapInPandas(compare, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language with each other and with the language as a whole.

    ``docs`` has ``lang``, ``source`` and ``text``; other columns are ignored. Null counts as an empty
    string in all three. Terms count if at least ``least_documents`` rows of their language hold them,
    repeated rows included. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, with the divergence summed over all kept
      terms (0 if there are none);
    * part ``term``: up to ``top_terms`` terms that the source uses more than its language does.

    Ranks go by falling value, then by item in UTF-8 order. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_term = count_terms(docs).groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("entries"), F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")
    )
    kept = cut(by_term.filter(F.col("documents") >= least_documents).drop("documents"))
    # Terms of equal frequency share blocks: sorted within ranges, they are numbered without gaps.
    placed = kept.repartitionByRange("lang", "lang_n", "term").sortWithinPartitions("lang", "lang_n", "term")
    placed = cut(placed.withColumn("place", F.monotonically_increasing_id()))

    cells = placed.select("lang", "term", "lang_n", "place", F.explode("entries").alias("e")).select("*", "e.*").drop("e")
    used = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept_terms = placed.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept_terms, "lang", "left")
    groups = cut(groups.fillna(0, ["total", "kept", "lang_total"]))
    cells = join_counted(cells, groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("kept")))

    empty = F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0)
    listed = F.array_sort(F.collect_list(F.struct("source", empty.alias("share"))))
    languages = groups.groupBy("lang").agg(listed.alias("listed"))
    languages = cut(languages.select("lang", F.col("listed.source").alias("sources"), F.col("listed.share").alias("empty_shares")))

    every_pair = languages.select("lang", F.explode("sources").alias("source"), "sources").select(
        "lang", "source", F.explode("sources").alias("item"), F.lit(0).cast("long").alias("value")
    )
    pairs = every_pair.unionByName(_pairs(cells, languages)).filter("source != item")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    lang_share = share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    typical = cells.withColumn("lang_share", lang_share).filter("share > lang_share")
    typical = typical.select("lang", "source", F.col("term").alias("item"), _divergence(F.col("share"), F.col("lang_share")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = typical.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    both = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).unionByName(ranked)
    return both.select("lang", "source", "part", "item", "value", "rank")
