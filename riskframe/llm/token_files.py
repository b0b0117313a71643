"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

A file is a run of blocks in ascending document order. A block ranks its own ids by frequency, so the
256 commonest take one byte each. Two bits per id give its length in bytes; these control bytes stand
apart from the data bytes, so a table lookup decodes a whole block at once. All numbers are
little-endian:

=============  =====================================================================
header         ``TOKENS01``, then unsigned 64-bit: documents, tokens, ranks, data bytes
ranks          unsigned 32-bit ids, commonest first
document ids   signed 64-bit each, then one byte each: 1 if the id is null
lengths        unsigned 64-bit, ids per document
control bytes  four ids per byte, the first in the lowest bits; a value of 0 to 3 means 1 to 4 bytes
data bytes     the ranks, without their leading zero bytes
=============  =====================================================================
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.shared import cut, shared_dir
from riskframe.llm.tokens import encoded

BLOCK_TOKENS = 4_000_000
HEADER = struct.Struct("<8s4Q")
MAGIC = b"TOKENS01"
#: For each control byte, how many bytes beyond the first each of its four ids takes.
EXTRA_BYTES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)
#: For each number of bytes beyond the first, which of an id's four bytes are kept; one row read as one number.
KEPT_BYTES = (np.arange(4) <= np.arange(4)[:, None]).view(np.uint32)[:, 0]
BLOCKS = "part int, block int, path string, position long, size long, documents long, tokens long"


def encode_block(doc_ids: list[int | None], sequences: list[bytes]) -> bytes:
    """One block from document ids and their token ids as little-endian unsigned 32-bit bytes."""
    ids = np.frombuffer(b"".join(sequences), dtype="<u4")
    counts = np.bincount(ids)
    commonest = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), dtype="<u4")
    rank_of[commonest] = np.arange(len(commonest), dtype="<u4")
    control, data = [], []
    for start in range(0, len(ids), 1 << 20):
        ranks = rank_of[ids[start : start + (1 << 20)]]
        extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
        data.append(ranks.view(np.uint8)[KEPT_BYTES[extra].view(bool)].tobytes())
        first, second, third, fourth = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4).T
        control.append((first | second << 2 | third << 4 | fourth << 6).tobytes())
    body = b"".join(data)
    return b"".join(
        [
            HEADER.pack(MAGIC, len(doc_ids), len(ids), len(commonest), len(body)),
            commonest.tobytes(),
            np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
            bytes(d is None for d in doc_ids),
            np.array([len(s) // 4 for s in sequences], dtype="<u8").tobytes(),
            *control,
            body,
        ]
    )


def decode_block(block: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, ids per document, and all token ids of a block."""
    magic, documents, tokens, ranks, size = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = HEADER.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(block, dtype=kind, count=count, offset=at)
        at += part.nbytes
        return part

    commonest, numbers, empty, lengths = take("<u4", ranks), take("<i8", documents), take("u1", documents), take("<u8", documents)
    control, data = take("u1", -(-tokens // 4)), take("u1", size)
    ids, read = np.empty(tokens, dtype="<u4"), 0
    for start in range(0, tokens, 1 << 20):
        stop = min(start + (1 << 20), tokens)
        extra = EXTRA_BYTES[control[start // 4 : -(-stop // 4)]].reshape(-1)[: stop - start]
        count = int(extra.sum(dtype=np.int64)) + stop - start
        wide = np.zeros(4 * (stop - start), dtype=np.uint8)
        wide[KEPT_BYTES[extra].view(bool)] = data[read : read + count]
        ids[start:stop] = commonest[wide.view("<u4")]
        read += count
    return [None if e else n for n, e in zip(numbers.tolist(), empty, strict=True)], lengths.astype(np.int64), ids


def write_token_files(
    docs: DataFrame, tokenizer: Broadcast, folder: str | None = None, end_id: int = 0, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Encode ``doc_id`` and ``text`` and write one file per task into a new folder, in ascending doc_id order.

    ``folder`` defaults to the session's shared folder and must be one that all executors reach. Null
    ids come first, null text is empty, repeated rows are written each. Returns the list of blocks with
    their files, positions and numbers of documents and tokens. Only files in that list are complete:
    a task that is run again writes a new file.
    """
    target = f"{folder or shared_dir(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(target)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:05d}-{uuid.uuid4().hex}.tokens"
        blocks, doc_ids, sequences, size = [], [], [], 0
        out, position = None, 0

        def close_block() -> None:
            nonlocal out, position, size
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path)
            block = encode_block(doc_ids, sequences)
            out.write(block)
            blocks.append((part, len(blocks), path, position, len(block), len(doc_ids), size))
            position += len(block)
            doc_ids.clear()
            sequences.clear()
            size = 0

        for doc_id, ids in encoded(batches, tokenizer, end_id):
            doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
            sequences.append(ids)
            size += len(ids) // 4
            if size >= block_tokens:
                close_block()
        if doc_ids:
            close_block()
        if out is not None:
            out.close()
        yield pd.DataFrame(blocks, columns=[c.split()[0] for c in BLOCKS.split(", ")])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = cut(ordered.mapInPandas(write, BLOCKS))
    return written.withColumn("folder", F.lit(target))


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Read back listed blocks: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. The running start needs one ordered pass over
    the list of blocks, which has one row for millions of tokens.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                store, _ = fs.FileSystem.from_uri(row.folder)
                with store.open_input_file(row.path) as file:
                    doc_ids, lengths, ids = decode_block(file.read_at(row.size, row.position))
                ends = np.cumsum(lengths)
                for at in range(0, len(doc_ids), 500):
                    span = range(at, min(at + 500, len(doc_ids)))
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array([doc_ids[i] for i in span], dtype="Int64"),
                            "start": [row.first_token + ends[i] - lengths[i] for i in span],
                            "n_tokens": [lengths[i] for i in span],
                            "ids": [ids[ends[i] - lengths[i] : ends[i]].tobytes() for i in span],
                        }
                    )

    before = Window.partitionBy(F.lit(0)).orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    spread = placed.repartition(max(1, min(blocks.count(), 10_000)))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
