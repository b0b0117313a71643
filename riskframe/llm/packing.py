"""Packing token sequences into as few fixed-length training sequences as possible.

Bins are filled by minimum bin slack: the longest piece left goes first, then a subset-sum dynamic
programme over the available lengths, held in the bits of one integer, finds the fullest combination
for the remaining room. Pieces of equal length are alike, so a combination is used as often as the
stock of its lengths allows. The plan therefore needs only the count of each length, at most one per
token of capacity, and Spark places the pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.shared import cut, numbered, rank_within
from riskframe.llm.tokens import encoded

CAPACITY = 2048
SLOTS = "length int, first_rank long, last_rank long, each long, first_sequence long, first_offset int"


def token_pieces(docs: DataFrame, tokenizer: Broadcast, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Encode ``doc_id`` and ``text``, add ``end_id`` to each document and cut those over ``capacity``.

    Returns per piece: ``doc_id``, ``piece`` from 0, ``start`` (the document's ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). A cut document's first piece takes the
    remainder, so all others are full. Null text counts as empty; each row is encoded by itself.
    """

    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for doc_id, ids in encoded(batches, tokenizer, end_id):
            count = len(ids) // 4
            ends = range((count - 1) % capacity + 1, count + 1, capacity)
            for piece, end in enumerate(ends):
                start = ends[piece - 1] if piece else 0
                rows.append((doc_id, piece, start, end - start, ids[4 * start : 4 * end]))
            size += len(ids)
            if size > 4_000_000:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInPandas(cut_up, "doc_id long, piece int, start long, length int, ids binary")


def fullest(stock: dict[int, int], room: int) -> dict[int, int]:
    """The combination of stocked lengths with the largest sum up to ``room``."""
    reached, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(stock, reverse=True):
        left, times = min(stock[length], room // length), 1
        while left > 0 and not reached >> room:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << length * times) & within
            left, times = left - times, 2 * times
        if reached >> room:
            break
    chosen: dict[int, int] = {}
    filled = reached.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] = chosen.get(length, 0) + times
            filled -= length * times
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows for ``SLOTS``, given how many pieces have each length."""
    stock = {length: count for length, count in counts.items() if count}
    used = dict.fromkeys(stock, 0)
    slots, sequence = [], 0
    while stock:
        longest = max(stock)
        stock[longest] -= 1
        chosen = fullest({k: n for k, n in stock.items() if n}, capacity - longest)
        stock[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(stock[length] // each for length, each in chosen.items())
        offset = 0
        for length, each in chosen.items():
            slots.append((length, used[length], used[length] + each * repeats - 1, each, sequence, offset))
            used[length] += each * repeats
            stock[length] -= each * repeats
            offset += each * length
            if not stock[length]:
                del stock[length]
        sequence += repeats
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry ``doc_id``, ``piece`` and ``length``.

    Every sequence is filled without gaps from offset 0. Repeated rows are packed each. Lengths must be
    from 1 to ``capacity``; rows with another or a null length get nulls. All columns are kept, whatever
    their names, except that ones named like the results are replaced.
    """
    pieces, names = numbered(pieces.drop("sequence_id", "offset"))
    length, order = names["length"], [names["doc_id"], names["piece"]]
    counts = dict(pieces.filter(F.col(length).between(1, capacity)).groupBy(length).count().collect())
    slots = F.broadcast(pieces.sparkSession.createDataFrame(plan_bins(counts, capacity), SLOTS))
    nth = F.col("rank") - F.col("first_rank")
    place = (F.col(length) == F.col("length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    return (
        rank_within(pieces, length, order, "rank")
        .join(slots, place, "left")
        .select(
            *[F.col(c).alias(name) for name, c in names.items()],
            (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + nth % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: Broadcast, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Encode and pack documents; the result holds the ids of each piece and its place in a sequence."""
    return pack(cut(token_pieces(docs, tokenizer, end_id, capacity)), capacity)
