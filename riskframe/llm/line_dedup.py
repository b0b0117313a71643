"""Removal of passages that repeat across a corpus, wherever they begin and end in a line.

Each text is cut into chunks whose limits depend on nearby content only: a limit lies before the word at
which a rolling hash is smaller than at the ``REACH`` words on either side. A passage that is moved,
or stands between other words, therefore keeps its inner limits. Short lines hold few limits, so each two
neighbouring lines are a chunk as well. Chunks whose hashes occur at several places point to an earlier
place; neighbouring chunks with the same distance to it form one match. The bytes of both places are then
compared, and the match is extended word by word to the true ends of what they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.hashing import range_hashes, scramble, word_limits
from riskframe.llm.shared import SLIM_ROWS, join_counted, join_frequent, stored

ROLLING_WORDS = 3
REACH = 4
PASSAGE_WORDS = 26
PAIR_WORDS = 10
WHOLE_CHUNK_WORDS = 50
CONTEXT_BYTES = 300  # text that two places share further than this around a match holds another whole chunk
SALTS = 64
KEYS = ["doc_id", "_text_key"]


def line_chunks(text: str | None) -> list[tuple[int, int]]:
    """Start and end offsets of a text's lines, each with the blank lines after it; together they cover the text."""
    starts, at = [], 0
    for line in (text or "").splitlines(keepends=True):
        if not at or line.strip():
            starts.append(at)
        at += len(line)
    return list(zip(starts, [*starts[1:], at], strict=True)) if starts else []


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def content_chunks(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end offsets in bytes, and hashes, of a text's chunks and of its pairs of neighbouring lines.

    The chunks cover the text from its first word on. Pairs have ``PAIR_WORDS`` to ``WHOLE_CHUNK_WORDS``
    words: shorter ones are no passage, longer ones hold whole chunks. A text too short for a passage has none.
    """
    codes = np.frombuffer(data, dtype=np.uint8)
    words, ends = word_limits(codes)
    if len(words) < PAIR_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    breaks = np.flatnonzero(codes == 10)
    lines = np.unique(np.concatenate(([0], np.searchsorted(words, breaks))))
    lines = np.append(lines[lines < len(words)], len(words))
    sizes = lines[2:] - lines[:-2]
    pairs = np.flatnonzero((sizes >= PAIR_WORDS) & (sizes < WHOLE_CHUNK_WORDS))
    starts, stops = words[lines[pairs]], ends[lines[pairs + 2] - 1]
    hashes = range_hashes(codes)
    if len(words) >= PASSAGE_WORDS:
        rolling = hashes(words[: 1 - ROLLING_WORDS], ends[ROLLING_WORDS - 1 :])
        least = _slide(rolling, REACH)
        middle = rolling[REACH:-REACH]
        chosen = np.flatnonzero((middle < least[: len(middle)]) & (middle <= least[REACH + 1 :])) + REACH
        limits = np.concatenate((words[:1], words[chosen], [len(data)]))
        starts, stops = np.concatenate((limits[:-1], starts)), np.concatenate((limits[1:], stops))
    return starts, stops, hashes(starts, stops)


def _chunks(texts: DataFrame) -> DataFrame:
    """One row per chunk of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                found = [content_chunks(data or b"") for data in part.column(2).to_pylist()]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(starts) for starts, _, _ in found]))
                starts, stops, hashes = (np.concatenate(column) for column in zip(*found, strict=True))
                columns = [part.column(0).take(owner), part.column(1).take(owner)]
                columns += [pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32)), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_text_key", "start", "end", "chunk"])

    return texts.mapInArrow(rows, "doc_id long, _text_key long, start int, end int, chunk long")


def _matches(chunks: DataFrame) -> DataFrame:
    """Stretches of neighbouring chunks that an earlier place holds too: that place's text and the distance to it.

    Texts fall into ``SALTS`` parts. A chunk points to its first place within its part, and only that one
    to the first of all, so no text is the model of all members of a large group of copies.
    """
    many = stored(chunks.groupBy("chunk").agg(F.count(F.lit(1)).alias("places")).filter("places > 1"))
    copies = stored(join_frequent(chunks, many, "chunk", "places").withColumn("salt", F.pmod("_text_key", F.lit(SALTS))))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEYS, "start")
    near = copies.groupBy("chunk", "salt").agg(F.min(place).alias("near"))
    firsts = near.withColumn("far", F.min("near").over(Window.partitionBy("chunk")))
    found = copies.join(firsts, ["chunk", "salt"])
    found = found.withColumn("model", F.when(place != F.col("near"), F.col("near")).when(place != F.col("far"), F.col("far")))
    found = found.filter("model is not null").select(
        *KEYS, "start", "end", F.col("model.doc_id").alias("model_id"), F.col("model._text_key").alias("model_key"),
        (F.col("start") - F.col("model.start")).alias("shift"),
    )
    group = [*KEYS, "model_id", "model_key", "shift"]
    order = Window.partitionBy(*group).orderBy("start", "end")
    begins = F.coalesce(F.lag("end").over(order) < F.col("start"), F.lit(True)).cast("int")
    runs = found.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    runs = runs.groupBy(*group, "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")
    return stored(runs.withColumn("match", F.monotonically_increasing_id()))


def shared_part(own: bytes, other: bytes, left: int, other_left: int, size: int) -> tuple[int, int] | None:
    """Start and end, in ``own``, of the passage around a match that both pieces of text hold.

    The match has ``size`` bytes and begins at ``left`` and ``other_left``. None if its bytes differ or the
    passage is too short: it needs ``PASSAGE_WORDS`` words, or two whole lines with ``PAIR_WORDS``.
    """
    end, other_end = left + size, other_left + size
    if own[left:end] != other[other_left:other_end]:
        return None
    before = min(_common(own[:left][::-1], other[:other_left][::-1]), CONTEXT_BYTES - 1)
    after = min(_common(own[end:], other[other_end:]), CONTEXT_BYTES - 1)
    start, end = left - before, end + after
    while start < left and own[start - 1 : start].strip() + other[other_left - before - 1 : other_left - before].strip():
        start, before = start + 1, before - 1
    while after and own[end - 1 : end].strip() and own[end : end + 1].strip() + other[other_end + after : other_end + after + 1].strip():
        end, after = end - 1, after - 1
    start, end = _stripped(own, start, end)
    if len(own[start:end].split(None, PASSAGE_WORDS)) >= PASSAGE_WORDS:
        return start, end
    if own[:start].rstrip(b" \t")[-1:].strip():
        start = own.find(b"\n", start, end) + 1 or end
    if own[end:].lstrip(b" \t")[:1].strip():
        end = max(start, own.rfind(b"\n", start, end))
    start, end = _stripped(own, start, end)
    part = own[start:end]
    return (start, end) if b"\n" in part and len(part.split(None, PAIR_WORDS)) >= PAIR_WORDS else None


def _stripped(data: bytes, start: int, end: int) -> tuple[int, int]:
    part = data[start:end]
    return end - len(part.lstrip()), start + len(part.rstrip())


def _common(one: bytes, two: bytes) -> int:
    """How many bytes two strings share from their start on."""
    size = min(len(one), len(two))
    differs = int.from_bytes(one[:size], "big") ^ int.from_bytes(two[:size], "big")
    return size - (differs.bit_length() + 7) // 8


def _confirmed(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Start and end in bytes of the passages around matches, after comparing the bytes of both places."""

    @F.pandas_udf("start int, end int")
    def compare(own: pd.Series, other: pd.Series, left: pd.Series, other_left: pd.Series, size: pd.Series) -> pd.DataFrame:
        found = [shared_part(*row) or (None, None) for row in zip(own, other, left, other_left, size, strict=True)]
        return pd.DataFrame(found, columns=["start", "end"], dtype="Int32")

    size = F.col("end") - F.col("start")
    sides = [
        F.struct(F.lit(own).alias("own"), id_.alias("doc_id"), key.alias("_text_key"), start.alias("start"), size.alias("size"))
        for own, id_, key, start in (
            (True, F.col("doc_id"), F.col("_text_key"), F.col("start")),
            (False, F.col("model_id"), F.col("model_key"), F.col("start") - F.col("shift")),
        )
    ]
    wanted = matches.select("match", F.explode(F.array(*sides)).alias("side")).select("match", "side.*")
    placed = join_counted(texts, wanted, KEYS, rows=SLIM_ROWS).withColumn("left", F.least("start", F.lit(CONTEXT_BYTES)))
    piece = F.substring("data", F.col("start") - F.col("left") + 1, F.col("left") + F.col("size") + CONTEXT_BYTES)
    placed = placed.select("match", "own", F.struct(*KEYS, "start", "size", "left", piece.alias("piece")).alias("place"))
    sides = [F.first(F.when(F.col("own") == own, F.col("place")), ignorenulls=True).alias(name) for own, name in ((True, "a"), (False, "b"))]
    both = placed.groupBy("match").agg(*sides)
    both = both.withColumn("part", compare("a.piece", "b.piece", "a.left", "b.left", "a.size")).filter("part.start is not null")
    offset = F.col("a.start") - F.col("a.left")
    return both.select("a.doc_id", "a._text_key", (offset + F.col("part.start")).alias("start"), (offset + F.col("part.end")).alias("end"))


def cut_out(text: str, spans: list) -> tuple[str, int]:
    """The text without the spans, and the number of separate passages removed; white space around one is not doubled."""
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    parts, at = [], 0
    for start, end in merged:
        before, after = text[at:start], text[end : end + 2]
        if after[:1] in ("\r", "\n") and before[-1:] in (" ", "\t"):
            before = before[:-1]
        elif after[:1].isspace() and (not start or text[start - 1].isspace()):
            end += 2 if after == "\r\n" else 1
        parts.append(before)
        at = end
    return "".join([*parts, text[at:]]), len(merged)


def _characters(text: str, spans: list) -> list[dict]:
    """Spans given in bytes of a text, in characters."""
    if text.isascii():
        return spans
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    before = np.concatenate(([0], np.cumsum((codes & 0xC0) != 0x80)))
    return [{"start": int(before[s["start"]]), "end": int(before[s["end"]])} for s in spans]


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of ``text``; add ``removed_chunks``, their number in each row.

    A passage is a run of 26 words or more, or two or more whole lines with 10 words or more in all. The copy in
    the smallest ``doc_id``, and there the first, stays. Runs of over 50 words are found but for a chance
    below one in ten thousand, shorter ones if they hold a whole chunk. Letter case and white space count in
    the comparison; words end at ASCII white space. Null texts stay null. Rows equal in id and text count as
    one document. All columns are kept, except that one named ``removed_chunks`` is replaced; an empty table
    stays empty.
    """

    @F.pandas_udf("text string, removed int")
    def without(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if t is None or s is None else cut_out(t, _characters(t, s)) for t, s in zip(text, spans, strict=True)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    docs = docs.drop("removed_chunks").withColumn("_text_key", F.xxhash64("text"))
    texts = docs.select(*KEYS, F.col("text").cast("binary").alias("data"))
    spans = _confirmed(_matches(stored(_chunks(texts))), texts).groupBy(*KEYS)
    removed = stored(spans.agg(F.collect_set(F.struct("start", "end")).alias("_spans")))
    found = F.col("_spans").isNotNull()
    joined = join_counted(docs, removed, KEYS, "left").withColumn("_cut", without(F.when(found, F.col("text")), "_spans"))
    joined = joined.withColumn("text", F.when(found, F.col("_cut.text")).otherwise(F.col("text")))
    joined = joined.withColumn("removed_chunks", F.col("_cut.removed"))
    return joined.drop("_cut", "_spans", "_text_key")
