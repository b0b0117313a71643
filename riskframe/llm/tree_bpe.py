"""Byte-level BPE as a tree reduction: encode halves, then join them; decode by concatenating up the tree.

A row of tokens is the encoding of its bytes exactly if every two neighbours are the encoding of
theirs. So when two encoded halves meet, only tokens near the seam can change: a window around it is
encoded anew and grows until the tokens outside fit their new neighbours. Joining is associative,
and the result equals merging the whole text in rank order.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Contractions, words, numbers, signs and white space are encoded apart; the published pattern of this vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMORY = 150_000_000
LEAF_IDS = 4096


class Memo(dict):
    """Results of ``make`` by argument; of results not used for a while, those beyond ``MEMORY`` bytes are forgotten."""

    def __init__(self, make: Callable) -> None:
        super().__init__()
        self.make, self.held, self.older = make, 0, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        size = 200 + len(key) + 4 * len(value)
        if size < MEMORY // 1000:
            self.held += size
            if self.held > MEMORY // 2:
                self.older, self.held = dict(self), size
                self.clear()
            self[key] = value
        return value


class TreeEncoder:
    """Encodes and decodes with merge ranks, one per token; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("every single byte needs a rank")
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.matches = regex.compile(pattern).findall
        self.halves = Memo(self._halve)
        self.neighbours = Memo(lambda pair: self._merge(self.bytes_of[pair[0]] + self.bytes_of[pair[1]]))
        self.words = Memo(lambda match: array("i", self._halve(match.encode())).tobytes())

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the parts of a short window, lowest rank first and leftmost among equals."""
        ends, starts_before = list(range(1, len(data) + 1)), list(range(-1, len(data)))
        queue: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            middle = ends[start]
            if middle < len(data):
                rank = self.ranks.get(data[start : ends[middle]])
                if rank is not None:
                    heappush(queue, (rank, start, ends[middle]))

        for start in range(len(data) - 1):
            offer(start)
        while queue:
            _, start, stop = heappop(queue)
            middle = ends[start]
            if not 0 < middle < len(data) or ends[middle] != stop:
                continue  # one of the two parts has merged with another since
            ends[start], ends[middle] = stop, 0
            starts_before[stop] = start
            offer(start)
            if start:
                offer(starts_before[start])
        return tuple(self.ranks[data[start:stop]] for start, stop in enumerate(ends) if stop)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two encoded neighbours' joint bytes."""
        if not left or not right:
            return left or right
        reach, window = 1, self.neighbours[left[-1], right[0]]
        while True:
            before, after = left[:-reach], right[reach:]
            settled = not before or self.neighbours[before[-1], window[0]] == (before[-1], window[0])
            if settled and (not after or self.neighbours[window[-1], after[0]] == (window[-1], after[0])):
                return before + window + after
            reach *= 2
            window = self._merge(b"".join(map(self.bytes_of.__getitem__, left[-reach:] + right[:reach])))

    def _halve(self, piece: bytes) -> tuple[int, ...]:
        rank = self.ranks.get(piece)
        if rank is not None:
            return (rank,)
        half = len(piece) // 2
        return self.join(self.halves[piece[:half]], self.halves[piece[half:]])

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers; each match of the pattern is encoded apart, so their ids need no seam."""
        return b"".join(map(self.words.__getitem__, self.matches(text)))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ids: leaves of some thousand ids are concatenated in pairs up to the root."""
        level = [b"".join(map(self.bytes_of.__getitem__, ids[at : at + LEAF_IDS])) for at in range(0, len(ids), LEAF_IDS)]
        while len(level) > 1:
            level = [b"".join(level[at : at + 2]) for at in range(0, len(level), 2)]
        return level[0] if level else b""


@lru_cache(maxsize=1)
def tree_encoder(ranks: bytes) -> TreeEncoder:
    """This worker's encoder for the content of a rank file; it keeps its words from task to task."""
    return TreeEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def ship_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a rank file's content to the executors; ``path`` defaults to the 50k vocabulary in ``TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast(Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).read_bytes())


def encode_text(text: Column, ranks: Broadcast) -> Column:
    """Token ids (array of int) of whole texts; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = tree_encoder(ranks.value)
        rows = [encoder.encode(t.as_py() or "") for t in texts]
        ends = array("i", [0])
        for row in rows:
            ends.append(ends[-1] + len(row) // 4)
        ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(rows))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    return encode(text)


def decode_ids(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that token ids stand for; null gives null, an id outside the vocabulary stops the job."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        decoder = tree_encoder(ranks.value)
        values = (row.values.to_numpy().tolist() if row.is_valid else None for row in rows)
        return pa.array([None if ids is None else decoder.decode(ids) for ids in values], pa.binary())

    return decode(ids)
