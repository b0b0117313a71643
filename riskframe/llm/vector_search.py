"""Exact top-k search by inner product with a pivot-distance index.

Adding one component makes all indexed vectors equally long, so that a larger inner product means a
smaller distance. Each vector is filed under its nearest pivot, in order of distance to it. Blocks of
such vectors are rings around a pivot. By the triangle inequality a ring cannot hold anything closer
to a query than the difference of their distances to the pivot. A search starts with the ring nearest
to the query and leaves out every ring that cannot reach the results found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.shared import cut

PIVOTS = 64
RING_ROWS = 512
SLICE_RINGS = 16
QUERY_ROWS = 512
QUERY_BLOCKS = 16
NOTHING = -np.iinfo(np.int64).max  # the score of a missing result


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def _numbers(count: int) -> Column:
    """0 to ``count - 1`` as long, the type of the hashed numbers they meet: equal ints and longs land in different tasks."""
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def _rings(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Blocks of up to ``RING_ROWS`` vectors that lie next to each other by nearest pivot and distance to it."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = _matrix(batch["vector"])
            points = np.column_stack([points, np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))])
            squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
            yield batch.assign(pivot=squares.argmin(axis=1), distance=np.sqrt(np.maximum(squares.min(axis=1), 0)))

    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pivot, part in batch.groupby("pivot", sort=False):
                for at in range(0, len(part), RING_ROWS):
                    ring = part.iloc[at : at + RING_ROWS]
                    ids, points = ring["vec_id"].to_numpy(np.int64), _matrix(ring["vector"])
                    low, high = ring["distance"].min(), ring["distance"].max()
                    content = (pivot, low, high, ring["row"].to_numpy(np.int64).tobytes(), ids.tobytes(), points.tobytes())
                    yield pd.DataFrame([content], columns=["pivot", "low", "high", "rows", "ids", "points"])

    filed = vectors.mapInPandas(file, "row long, vec_id long, vector array<double>, pivot int, distance double")
    ordered = cut(filed).repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    return ordered.mapInPandas(block, "pivot int, low double, high double, rows binary, ids binary, points binary")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers; those beyond 64 bits become the nearest value that fits."""
    largest = np.sqrt((queries**2).sum(axis=1).max() * (points**2).sum(axis=1).max())  # of any product or partial sum
    if largest < 2**52:
        return (queries @ points.T).astype(np.int64)
    if largest < 2**62:
        return queries.astype(np.int64) @ points.astype(np.int64).T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries) @ whole(points).T, NOTHING + 1, -NOTHING).astype(np.int64)


def search_rings(
    query_rows: np.ndarray, queries: np.ndarray, rings: pd.DataFrame, pivots: np.ndarray, longest: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best vectors in the rings, without the query's own row; missing ones score ``NOTHING``."""
    lengths = (queries**2).sum(axis=1)
    squares = lengths[:, None] + (pivots**2).sum(axis=1) - 2 * queries @ pivots[:, :-1].T
    to_pivot = np.sqrt(np.maximum(squares, 0))[:, rings["pivot"]]
    bound = np.maximum(np.maximum(to_pivot - rings["high"].to_numpy(), rings["low"].to_numpy() - to_pivot), 0)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), NOTHING)
    # Squared distances are differences of numbers as large as ``longest``; this bounds the rounding of a distance.
    slack = 8 * np.sqrt((queries.shape[1] + 8) * np.finfo(np.float64).eps * longest)

    def visit(ring: int, who: np.ndarray) -> None:
        ids = np.frombuffer(rings["ids"].iloc[ring], dtype=np.int64)
        ids_in_order = ids.argsort()
        ids = ids[ids_in_order]
        points = np.frombuffer(rings["points"].iloc[ring]).reshape(len(ids), -1)[ids_in_order]
        rows = np.frombuffer(rings["rows"].iloc[ring], dtype=np.int64)[ids_in_order]
        scores = _products(queries[who], points)
        scores[query_rows[who][:, None] == rows] = NOTHING
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = np.concatenate([best[who], np.take_along_axis(scores, top, 1)], axis=1)
        found_ids = np.concatenate([best_ids[who], ids[top]], axis=1)
        best_ids[who], best[who] = _best(found_ids, found, k)

    nearest = bound.argmin(axis=1)
    for ring in np.unique(nearest):
        visit(ring, np.flatnonzero(nearest == ring))
    for ring in bound.mean(axis=0).argsort():
        least = np.where(best[:, -1] == NOTHING, -np.inf, best[:, -1])
        reach = np.sqrt(np.maximum(lengths + longest - 2 * least, 0))  # infinite while results are missing
        who = np.flatnonzero((bound[:, ring] <= reach + slack) & (nearest != ring))
        if len(who):
            visit(ring, who)
    return best_ids, best


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` that meets the SQL condition ``is_query``, the k other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector`` (array of double). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score`` (long); ties go to the smaller id, and small tables give fewer results.
    Null ids and vectors that are null or hold null or non-finite components take no part, nor do
    vectors that differ in length from the majority. Rows that repeat an id count each: only a query's own
    row is left out, and each such query gets its own ranks. Components are whole numbers, and scores are exact.

    Queries and rings meet in blocks of bounded size, so work can spread over any number of tasks.
    """
    finite = "vec_id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    sound = cut(vectors.select("vec_id", "vector").filter(finite).select(F.monotonically_increasing_id().alias("row"), "*"))
    usual = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score long"
    if usual is None:
        return sound.sparkSession.createDataFrame([], schema)
    sound = sound.filter(F.size("vector") == usual["n"])
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = sound.agg(F.max(square)).first()[0]
    sample = np.array([r[0] for r in sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()])
    pivots = np.column_stack([sample, np.sqrt(np.maximum(longest - (sample**2).sum(axis=1), 0))])

    rings = cut(_rings(sound, pivots, longest).withColumn("slice", F.monotonically_increasing_id()))
    slices = max(1, -(-rings.count() // SLICE_RINGS))
    rings = rings.withColumn("slice", F.pmod(F.xxhash64("slice"), F.lit(slices)))
    asked = cut(sound.filter(is_query))
    groups = max(1, -(-asked.count() // (QUERY_ROWS * QUERY_BLOCKS)))
    asked = asked.withColumn("lot", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def search(questions: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for at in range(0, len(questions) if len(part) else 0, QUERY_ROWS):
            block = questions.iloc[at : at + QUERY_ROWS]
            own, names = block["row"].to_numpy(np.int64), block["vec_id"].to_numpy(np.int64)
            ids, scores = search_rings(own, _matrix(block["vector"]), part, pivots, longest, k)
            there = scores != NOTHING
            asker = {"row": np.repeat(own, k)[there.ravel()], "query_id": np.repeat(names, k)[there.ravel()]}
            found.append(pd.DataFrame({**asker, "vec_id": ids[there], "score": scores[there]}))
        return pd.concat(found) if found else pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    left = asked.withColumn("slice", F.explode(_numbers(slices))).groupBy("slice", "lot")
    right = rings.withColumn("ring_lot", F.explode(_numbers(groups))).groupBy("slice", "ring_lot")
    found = left.cogroup(right).applyInPandas(search, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
