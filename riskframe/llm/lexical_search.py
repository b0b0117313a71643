"""Ranked lexical search: term weights times term impacts, as dense matrix products.

Texts become rows of (term, impact) over the items' vocabulary only. A task turns some hundred
documents into a dense tile and multiplies it with the items' weights. All factors are whole numbers;
the vocabulary is cut into tiles so narrow that no sum passes 2^53, where doubles stop being exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.shared import cut
from riskframe.llm.terms import LETTERS_AND_DIGITS, terms

#: Numbers in one block of items (items times vocabulary), and in one dense tile of documents.
BLOCK_CELLS = 20_000_000
TILE_CELLS = 4_000_000
LARGEST_IMPACT = 1_000_000
FOUND = "item long, doc_id long, score long"


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[Row], dict[bytes, int]]]:
    """Items with a number for each of their terms, in blocks whose weights fit into a task's memory."""
    block: list[Row] = []
    vocabulary: dict[bytes, int] = {}
    for item in items.toLocalIterator():
        new = dict.fromkeys(t for t in terms(item["text"], LETTERS_AND_DIGITS) if t not in vocabulary)
        if block and (len(block) + 1) * (len(vocabulary) + len(new)) > BLOCK_CELLS:
            yield block, vocabulary
            block, vocabulary = [], {}
            new = dict.fromkeys(terms(item["text"], LETTERS_AND_DIGITS))
        vocabulary.update(zip(new, range(len(vocabulary), len(vocabulary) + len(new)), strict=True))
        block.append(item)
    if block:
        yield block, vocabulary


def _matches(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Per document with any term: its number of terms, and the numbers and counts of those in the vocabulary."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = terms(text, LETTERS_AND_DIGITS)
                if words:
                    counts = Counter(words)
                    shared = [t for t in counts if t in known]
                    rows.append((doc_id, len(words), [known[t] for t in shared], [counts[t] for t in shared]))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInPandas(match, "doc_id long, length long, terms array<int>, counts array<int>")


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per column of ``scores`` the ids and scores of the k highest, ties to smaller ids."""
    order = np.lexsort((ids, -scores), axis=0)[:k]
    return np.take_along_axis(ids, order, 0), np.take_along_axis(scores, order, 0)


def score_tile(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Exact whole-number product of documents x terms with terms x items, by products of doubles below 2^53."""
    width = max(1, int((2**53 - 1) // (LARGEST_IMPACT * max(1.0, weights.max(initial=0)))))
    scores = np.zeros((len(impacts), weights.shape[1]), dtype=np.int64)
    for at in range(0, len(weights), width):
        scores += (impacts[:, at : at + width] @ weights[at : at + width]).astype(np.int64)
    return scores


def _search(matches: DataFrame, weights: Broadcast, k: int) -> DataFrame:
    """The k best documents of each item within each task."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_term = weights.value
        items = by_term.shape[1]
        best_ids, best = np.zeros((0, items), dtype=np.int64), np.zeros((0, items), dtype=np.int64)
        rows = max(1, TILE_CELLS // max(by_term.shape))
        for batch in batches:
            for at in range(0, len(batch), rows):
                tile = batch.iloc[at : at + rows]
                row = np.repeat(np.arange(len(tile)), tile["terms"].str.len())
                used, column = np.unique(np.concatenate(tile["terms"].to_list()), return_inverse=True)
                counts = np.concatenate(tile["counts"].to_list()).astype(np.int64)
                impacts = np.zeros((len(tile), len(used)))
                impacts[row, column] = 1_000_000_000 * counts // (1000 * counts + 8 * tile["m"].to_numpy()[row])
                scores = score_tile(by_term[used], impacts)
                ids = np.broadcast_to(tile["doc_id"].to_numpy(np.int64)[:, None], scores.shape)
                if len(best) == k:  # most tiles hold little that reaches the results so far
                    hopeful = (scores >= best[-1]).any(axis=1)
                    ids, scores = ids[hopeful], scores[hopeful]
                best_ids, best = best_of(np.concatenate([best_ids, ids]), np.concatenate([best, scores]), k)
        item = np.broadcast_to(np.arange(items), best.shape)
        there = best > 0
        yield pd.DataFrame({"item": item[there], "doc_id": best_ids[there], "score": best[there]})

    return matches.mapInPandas(search, FOUND)


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that best match each item's words, by whole-number BM25 scores.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Terms are runs of letters and digits, A to Z lower-cased; an item's repeated terms count
    once. With N documents that have terms, L terms in all of them and df documents with a term, the
    term weighs floor(1000 ln((2N + 2) / (2 df + 1))). Occurring tf times in a document of n terms it
    scores weight * (10^9 tf div (1000 tf + 8 m)), where m = 10 + 90 n N div L.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` above 0; ties go to the smaller id.
    Documents without an id count in N, L and df, but are not found. Repeated rows count each, on both
    sides. Null and empty texts find nothing and are not found.

    Items pass the driver in blocks of bounded size, each searched in one pass over all documents.
    """
    spark: SparkSession = docs.sparkSession
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block, vocabulary in _item_blocks(items.select("item_id", "text")):
        matches = cut(_matches(docs, spark.sparkContext.broadcast(vocabulary)))
        documents, total = matches.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not documents or not vocabulary:
            continue
        weights = np.zeros((len(vocabulary), len(block)))
        for number, item in enumerate(block):
            weights[[vocabulary[t] for t in terms(item["text"], LETTERS_AND_DIGITS)], number] = 1
        holding = matches.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()
        for term, count in holding:
            weights[term] *= math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))

        wide = F.lit(90 * documents).cast("decimal(20,0)") * F.col("length").cast("decimal(18,0)")
        m = F.lit(10) + F.call_function("div", wide, F.lit(total).cast("decimal(20,0)"))
        known = matches.filter("doc_id is not null and size(terms) > 0").withColumn("m", m)
        found = _search(known, spark.sparkContext.broadcast(weights), k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], "item long, item_id long")
        results = results.unionByName(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return results
