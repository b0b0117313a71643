"""Near-duplicate documents by an inverted join over keys of several minimum hashes.

Each distinct set of word shingles gets keys, each made of ``KEY_HASHES`` minimum hashes, and is posted
under every key. Two sets of the wanted similarity share a key but for a chance below one in ten million.
Unlike sets seldom do, as all hashes of a key must agree, so common words bring few of them together,
however many documents there are.

The lists are merged in two steps that avoid comparing a big group's members with one
another. First each member is compared with the smallest member of its lists. Then only lists that
still hold several components are merged across those components. There, parity bitmaps rule out
pairs before they become rows: each differing bit of two bitmaps needs a shingle that only one of
the sets has, so no link is lost. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import components
from riskframe.llm.hashing import scramble, shingle_set
from riskframe.llm.shared import SLIM_ROWS, cut, join_counted

KEY_HASHES = 4
MISSED_LINKS = 1e-7
SIMILARITY_PERCENT = 80
LOT_PAIRS = 20_000
LEAST_BYTES, MOST_BYTES = 32, 1024  # of a parity bitmap, which has two to four bits per shingle in between
CELL_ROWS = 8_192
COMPARED_WORDS = 2_000_000


def key_count(percent: int) -> int:
    """How many keys let sets of that similarity share one, but for a chance of ``MISSED_LINKS``; lower similarities need more."""
    return math.ceil(math.log(MISSED_LINKS) / math.log1p(-(min(percent / 100, 0.99) ** KEY_HASHES)))


def posting_keys(shingles: np.ndarray, count: int) -> np.ndarray:
    """Keys of a set, each mixed from the minima of ``KEY_HASHES`` hash functions over its shingles."""
    seeds = scramble(np.arange(1, count * KEY_HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    factors, shifts = (seeds >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1), seeds.astype(np.uint32)[:, None]
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(seeds), np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(values), 2048):
        hashed = factors * values[None, start : start + 2048]
        hashed += shifts
        np.minimum(least, hashed.min(axis=1), out=least)
    keys = np.arange(count, dtype=np.uint64)
    for column in least.reshape(count, KEY_HASHES).T:
        keys = scramble(keys * np.uint64(3) + column)
    return keys.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Bits that each tell whether an odd number of the set's shingles falls on them."""
    size = min(max(LEAST_BYTES, 1 << (len(shingles) // 4).bit_length()), MOST_BYTES)
    counts = np.bincount((shingles & np.uint64(8 * size - 1)).view(np.int64), minlength=8 * size)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _sign(docs: DataFrame, width: int, keys: int) -> DataFrame:
    """Per row: doc_id, the size, a 128-bit identity and the parity bitmap of its shingle set, and its posting keys."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                sets = [shingle_set(text, width) for text in part["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_a": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets],
                        "set_b": [int(scramble(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets],
                        "parity": [parity_bitmap(s) for s in sets],
                        "keys": [posting_keys(s, keys) if len(s) else np.empty(0, np.int64) for s in sets],
                    }
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, parity binary, keys array<long>"
    return docs.mapInPandas(sign, schema)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of pairs ``a``, ``b`` of document ids, those whose full shingle sets are similar enough.

    Pairs are compared in lots of bounded size. A lot receives each set once, however many of its pairs need it.
    """

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                yield pd.DataFrame(
                    {"node": part["doc_id"].to_numpy(), "shingles": [shingle_set(t, width).tobytes() for t in part["text"]]}
                )

    def compare(part: pd.DataFrame, needed: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(needed["node"], needed["shingles"], strict=True))
        good = []
        for a, b in zip(part["a"], part["b"], strict=True):
            x, y = np.frombuffer(found[a], np.uint64), np.frombuffer(found[b], np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            good.append(100 * both >= percent * (len(x) + len(y) - both))
        return part.loc[good, ["a", "b"]]

    lots = max(1, -(-pairs.count() // LOT_PAIRS))
    pairs = cut(pairs.repartitionByRange(lots, "a", "b").withColumn("lot", F.spark_partition_id()))
    wanted = cut(pairs.select("lot", F.explode(F.array("a", "b")).alias("node")).distinct())
    nodes = cut(wanted.select(F.col("node").alias("doc_id")).distinct())
    shingles = cut(join_counted(docs, nodes, ["doc_id"], "left_semi", rows=SLIM_ROWS).mapInPandas(sets, "node long, shingles binary"))
    needed = wanted.withColumnRenamed("lot", "set_lot").join(shingles, "node").groupBy("set_lot")
    return cut(pairs.groupBy("lot").cogroup(needed).applyInPandas(compare, "a long, b long"))


def _close_in_size(percent: int):
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return 100 * small >= percent * large


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    A document's set holds its distinct runs of ``width`` words, lower-cased in A to Z; fewer words
    count as one run. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own id).

    Documents without words or text are linked with nothing. Rows without an id are kept, are linked
    with nothing and have a null component. Rows that repeat an id count as one document. An empty
    table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = cut(_sign(docs, width, key_count(percent)).withColumn("row", F.monotonically_increasing_id()))
    filled = signed.filter("n_shingles > 0 and doc_id is not null")
    first = F.min(F.struct(F.col("doc_id").alias("node"), "row")).alias("first")
    classes = cut(filled.groupBy("n_shingles", "set_a", "set_b").agg(first).select("n_shingles", "set_a", "set_b", "first.*"))
    chosen = cut(classes.groupBy("node").agg(F.min("row").alias("row")).select("row"))
    nodes = join_counted(filled, chosen, ["row"], "left_semi", rows=SLIM_ROWS)
    nodes = cut(nodes.select(F.col("doc_id").alias("node"), "n_shingles", "parity", "keys"))
    postings = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    heads = postings.groupBy("key").agg(F.min(F.struct("node", "n")).alias("head"), F.count(F.lit(1)).alias("many"))
    lists = cut(postings.join(cut(heads.filter("many > 1").drop("many")), "key"))
    stars = lists.select(F.col("head.node").alias("a"), F.col("node").alias("b"), F.col("head.n").alias("n_a"), F.col("n").alias("n_b"))
    stars = cut(stars.filter("a <> b").filter(_close_in_size(percent)).select("a", "b").distinct())
    links = _confirmed(stars, docs, width, percent)
    rest = _across_components(lists.drop("head"), components(links), nodes.select("node", "parity"), percent)
    rest = cut(rest.join(stars, ["a", "b"], "left_anti"))
    links = links.unionByName(_confirmed(rest, docs, width, percent))
    groups = cut(components(links).withColumnRenamed("component", "component_id"))

    labels = cut(classes.join(groups, "node", "left").withColumn("component_id", F.coalesce("component_id", "node")).drop("node", "row"))
    found = signed.drop("keys", "parity", "row").join(labels, ["n_shingles", "set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def possible_pairs(sizes: np.ndarray, components: np.ndarray, top: np.ndarray, parities: list[bytes], percent: int) -> np.ndarray:
    """Positions of pairs of different components whose sets may be similar enough, by their parity bitmaps.

    One of a pair lies outside the ``top`` component. Bitmaps of different length are compared at the shorter length,
    to which the longer one is folded; sets of similar size differ by one fold at most.
    """
    lengths = np.array([len(p) for p in parities])
    found = [np.empty((0, 2), dtype=np.int64)]
    for length in np.unique(lengths):
        rows = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        outside = np.flatnonzero(~top[rows])
        bits = np.zeros((len(rows), length // 8), dtype=np.uint64)
        for double in (False, True):
            chosen = np.flatnonzero((lengths[rows] > length) == double)
            part = np.frombuffer(b"".join([parities[i] for i in rows[chosen]]), dtype=np.uint64)
            bits[chosen] = np.bitwise_xor.reduce(part.reshape(len(chosen), 1 + double, length // 8), axis=1)
        words, step = np.ascontiguousarray(bits.T), max(1, COMPARED_WORDS // bits.size)
        for start in range(0, len(outside), step):
            x = outside[start : start + step]
            differing = np.bitwise_count(words[:, x, None] ^ words[:, None, :]).sum(axis=0, dtype=np.int64)
            n, m = sizes[rows[x]][:, None], sizes[rows][None, :]
            near = ((100 + percent) * differing <= (100 - percent) * (n + m)) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
            near &= components[rows[x]][:, None] != components[rows][None, :]
            a, b = np.nonzero(near)
            found.append(np.stack([rows[x[a]], rows[b]], axis=1))
    return np.concatenate(found)


def _across_components(lists: DataFrame, groups: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that meet in a list and may be similar enough.

    One side leaves out the list's largest component, so its members are never paired among themselves. A long
    list is cut into cells, and each two cells are compared by themselves.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch.column(0):
                node, n, component, top, parity = members.values.flatten()
                top = top.to_numpy(zero_copy_only=False)
                pairs = possible_pairs(n.to_numpy(), component.to_numpy(), top, parity.to_pylist(), percent)
                found.append(node.to_numpy()[pairs])
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    member = lists.join(groups, "node", "left")
    member = cut(member.withColumn("component", F.coalesce("component", "node")))
    counts = member.groupBy("key", "component").agg(F.count(F.lit(1)).alias("many"))
    largest = F.max(F.struct("many", "component")).alias("largest")
    mixed = counts.groupBy("key").agg(largest, F.count(F.lit(1)).alias("groups"), F.ceil(F.sum("many") / CELL_ROWS).alias("cells"))
    mixed = cut(mixed.filter("groups > 1"))
    placed = member.join(mixed, "key").join(parities, "node").withColumn("cell", F.pmod(F.xxhash64("node"), "cells"))
    others = F.filter(F.sequence(F.lit(0), F.col("cells") - 1), lambda c: (F.col("cells") == 1) | (c != F.col("cell")))
    placed = placed.withColumn("other", F.explode(others))
    row = F.struct("node", "n", "component", (F.col("component") == F.col("largest.component")).alias("top"), "parity")
    cells = placed.groupBy("key", F.least("cell", "other").alias("one"), F.greatest("cell", "other").alias("two"))
    return cells.agg(F.collect_list(row).alias("members")).select("members").mapInArrow(compare, "a long, b long").distinct()
