"""Text quality by compression: text compresses better after a dictionary of its own kind.

One zstandard dictionary is built from text labelled good and one from text labelled bad. A document
is compressed in blocks with each. The difference of the two sizes, divided by their sum, becomes a
score between 0 and 1 by a logistic curve fitted to labelled documents that are in neither dictionary.
As a few words say little, the curve draws the scores of short texts towards the usual label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 128
DICTIONARY_BYTES = 1_048_576
SAMPLE_PER_LABEL = 6_000
SAMPLE_CHARS = 2_048
LEVEL = 3
HALF_WEIGHT_BYTES = 100


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and a logistic curve.

    With w the ``weight`` of a text's length, the curve's argument is (slope * difference + shift) * w + intercept.
    """

    good: bytes
    bad: bytes
    slope: float = 1.0
    shift: float = 0.0
    intercept: float = 0.0


def size_difference(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """(bad size - good size) / (bad size + good size) over all blocks of the text; 0 for empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    sizes = [0, 0]
    for start in range(0, len(data), BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES]
        sizes[0] += len(good.compress(block))
        sizes[1] += len(bad.compress(block))
    return (sizes[1] - sizes[0]) / max(1, sum(sizes))


def _measured(docs: DataFrame, model: QualityModel, text_col: str, result: str) -> DataFrame:
    @F.pandas_udf("double")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pair = []
        for content in (model.good, model.bad):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            pair.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False))
        for texts in parts:
            yield pd.Series([size_difference(t, *pair) for t in texts], dtype="float64")

    return docs.withColumn(result, measure(F.col(text_col)))


def weight(text_col: str) -> Column:
    """From 0 for an empty text towards 1 for a long one; one half at ``HALF_WEIGHT_BYTES``."""
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0))
    return size / (size + HALF_WEIGHT_BYTES)


def logistic(y: np.ndarray, *inputs: np.ndarray) -> list[float]:
    """A slope for each input and the intercept, by Newton steps; a small penalty keeps separable data finite."""
    scales = np.array([*(float(np.sqrt(np.mean(np.square(x)))) or 1.0 for x in inputs), 1.0])
    design, weights = np.column_stack([*inputs, np.ones(len(y))]) / scales, np.zeros(len(scales))
    penalty = np.diag([*[0.01] * len(inputs), 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + penalty, design.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
    return (weights / scales).tolist()


def fit_quality(
    labelled: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL, text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Build the dictionaries and the curve from rows with a label of 0 or 1.

    At most ``sample_per_label`` rows of each label are used, chosen by a hash of the text. Two thirds
    of them give the dictionaries a window each, at a hashed place; the others fit the curve as a whole.
    Rows with null or empty text, or another label, are ignored. If a label has no rows,
    the model gives every text the share of good labels.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.filter("text <> '' and label in (0, 1)").withColumn("draw", F.xxhash64(F.lit(5), "text"))
    windowed = F.col("draw") % 3 != 0
    start = F.pmod(F.col("draw"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    windows = rows.filter(windowed).withColumn("text", F.substring("text", start, F.lit(SAMPLE_CHARS)))
    held = []
    for label in (1, 0):
        part = windows.filter(F.col("label") == label).orderBy("draw", "text").limit(sample_per_label * 2 // 3)
        texts = [r[0].encode("utf-8", "surrogatepass") for r in part.select("text").collect()]
        each = max(512, DICTIONARY_BYTES // max(1, len(texts)))
        held.append(b"\n".join(t[:each] for t in texts)[:DICTIONARY_BYTES])
    model = QualityModel(*held)
    parts = [rows.filter(~windowed & (F.col("label") == v)).orderBy("draw", "text").limit(sample_per_label // 3) for v in (0, 1)]
    measured = _measured(parts[0].unionByName(parts[1]), model, "text", "difference").select("difference", "label", weight("text").alias("weight")).toPandas()
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2 or measured["label"].nunique() < 2:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel(*held, slope=0.0, intercept=math.log(share / (1 - share)))
    drawn = measured["label"].value_counts()
    known = measured["weight"].to_numpy()
    slope, shift, intercept = logistic(measured["label"].to_numpy(), measured["difference"].to_numpy() * known, known)
    return QualityModel(*held, slope, shift, intercept + math.log(counts[1] / counts[0] * drawn[0] / drawn[1]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add a score from 0 to 1, higher for text like that labelled good.

    The whole text counts. Null and empty texts get the usual score. Other columns are kept,
    except one already named ``score_col``, which is replaced.
    """
    measured = _measured(docs, model, text_col, score_col)
    logit = (model.slope * F.col(score_col) + model.shift) * weight(text_col) + model.intercept
    return measured.withColumn(score_col, 1 / (1 + F.exp(-F.greatest(F.least(logit, F.lit(500.0)), F.lit(-500.0)))))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row's id, as text, falls into the fold that is kept for testing; a null id does not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
