"""Toxic text by a subsequence string kernel.

Words are compared by the character triples they share in order, gaps allowed: a triple counts less
the more characters it skips. An insult with characters inserted, left out or replaced therefore stays
close to its plain form. A support vector machine over this kernel, with a fixed number of landmark
words (the Nystrom method), learns from labelled text which words are toxic. A text's score comes from
its most toxic word.

The decision function is a sum over triples, so the trained machine is a table of one weight per triple.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.quality import logistic

DECAY = 0.6
WIDEST = 7
LONGEST_WORD = 24
LANDMARKS = 512
#: Weight of all clean words against all toxic ones, as one false word spoils a long clean text; penalty on the plane.
CLEAN_COST, RIDGE = 10.0, 1e-5
SAMPLE_WORDS = 5_000
TOXIC_WORDS = 2_000
SAMPLE_DOCS = 3_000
KNOWN_WORDS = 1_000_000
EDGE, OTHER = 27, 28
TRIPLES = 32**3
#: Digits and signs that stand for letters in disguised words.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_SPELLED_OUT = re.compile(r"(?<!\S)\w([ .*_-])(?:\w\1)+\w(?!\w)")
_EDGES = ".,;:!?\"'()[]{}*_-"


class ToxicityModel(NamedTuple):
    """A weight per character triple, the machine's offset, and the logistic curve over its decision value."""

    weights: bytes
    offset: float
    slope: float
    intercept: float


def words_of(text: str | None) -> list[str]:
    """Lower-cased words without punctuation around them; letters spelled out one by one form a word."""
    text = (text or "").lower()
    return [w.strip(_EDGES) for w in _SPELLED_OUT.sub(_joined, text).split()]


def _joined(letters: re.Match) -> str:
    """Letters spelled out as one word, unless they are too many or too alike to be one."""
    word = letters[0][::2]
    return word if len(word) <= LONGEST_WORD and len(set(word)) > 2 else letters[0]


def disguised(word: str) -> list[str]:
    """The word with one character inserted, for each place inside it."""
    return [word[:i] + "xqz*."[i % 5] + word[i:] for i in range(1, len(word))]


def _codes(word: str) -> bytes:
    """A word's characters as 1 to 26 for base letters and one code for all others, between edge marks."""
    if not word.isascii():
        word = "".join(c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))
    letters = word.translate(LOOKALIKES)
    return bytes([EDGE, *(ord(c) - 96 if "a" <= c <= "z" else OTHER for c in letters), EDGE])


@lru_cache(maxsize=LONGEST_WORD + 3)
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all triples within ``WIDEST`` characters, and their weights scaled to unit length."""
    places = np.array(
        [(i, j, k) for i in range(length) for j in range(i + 1, length) for k in range(j + 1, min(length, i + WIDEST))]
    ).reshape(-1, 3)
    weights = DECAY ** (places[:, 2] - places[:, 0] - 2.0)
    return places, (weights / np.sqrt((weights**2).sum() or 1)).astype(np.float32)


def _triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words of equal length together: their indices, triple numbers and triple weights."""
    groups: dict[int, tuple[list[int], list[bytes]]] = {}
    for index, word in enumerate(words):
        for start in range(0, max(1, len(word) - 4), LONGEST_WORD - 8):  # long words in overlapping parts
            codes = _codes(word[start : start + LONGEST_WORD])[: LONGEST_WORD + 2]
            indices, rows = groups.setdefault(len(codes), ([], []))
            indices.append(index)
            rows.append(codes)
            if start + LONGEST_WORD >= len(word):
                break
    for length, (indices, rows) in groups.items():
        places, weights = _places(length)
        if len(places):
            codes = np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(-1, length).astype(np.int32)
            for at in range(0, len(rows), 2000):
                part = codes[at : at + 2000]
                numbers = (part[:, places[:, 0]] << 10) + (part[:, places[:, 1]] << 5) + part[:, places[:, 2]]
                yield np.array(indices[at : at + 2000]), numbers, weights


def decisions(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The kernel machine's value of each word, without its offset."""
    values = np.full(len(words), -np.inf, dtype=np.float32)
    for indices, numbers, scale in _triples(words):
        np.maximum.at(values, indices, weights[numbers] @ scale)
    values[np.isneginf(values)] = 0
    return values


def _vectors(words: list[str]) -> np.ndarray:
    found = np.zeros((len(words), TRIPLES), dtype=np.float32)
    for indices, numbers, scale in _triples(words):
        np.add.at(found, (indices[:, None], numbers), scale)
    return found


def train_words(toxic: dict[str, float], clean: list[str], landmarks: int = LANDMARKS) -> tuple[np.ndarray, float]:
    """Fit the machine to weighted toxic words and clean ones; return the triple weights and the offset."""
    forms = {form: value / len(word) for word, value in toxic.items() for form in disguised(word)} | toxic
    words, target = [*forms, *clean], np.array([1.0] * len(forms) + [-1.0] * len(clean))
    cost = np.concatenate([np.array(list(forms.values())) / sum(forms.values()), np.full(len(clean), CLEAN_COST / len(clean))])
    first = list(toxic)[: landmarks // 2]
    chosen = [*first, *clean[:: max(1, len(clean) // (landmarks - len(first)))]]
    marks = _vectors(chosen)
    sizes, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    strong = sizes > 1e-4 * sizes[-1]
    root = axes[:, strong] / np.sqrt(sizes[strong])
    kernel = np.concatenate([_vectors(words[i : i + 500]) @ marks.T for i in range(0, len(words), 500)])
    features = np.column_stack([kernel @ root, np.ones(len(words))])
    plane, ridge = np.zeros(features.shape[1]), np.diag([*[RIDGE] * (features.shape[1] - 1), 1e-9])

    def loss(at: np.ndarray) -> float:
        return float(cost @ np.maximum(1 - target * (features @ at), 0) ** 2 + at @ ridge @ at)

    for _ in range(100):  # Newton steps on the squared hinge loss, halved until they lower it
        inside = target * (features @ plane) < 1
        part = features[inside] * cost[inside, None]
        step = np.linalg.solve(part.T @ features[inside] + ridge, part.T @ target[inside]) - plane
        before = loss(plane)
        while (after := loss(plane + step)) > before and np.abs(step).max() > 1e-9:
            step /= 2
        if before - after < 1e-7 * before:
            break
        plane += step
    return (marks.T @ (root @ plane[:-1])).astype(np.float32), float(plane[-1])


class WordScores:
    """Decision values of words, each computed once per worker."""

    def __init__(self, weights: bytes) -> None:
        self.weights = np.frombuffer(weights, dtype=np.float32)
        self.known: dict[str, float] = {}

    def highest(self, texts: Iterable[str | None]) -> list[float]:
        """The value of each text's most toxic word; a text without words counts as one clean word."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        found = [set(words_of(text)) for text in texts]
        new = list(set().union(*found).difference(self.known))
        self.known.update(zip(new, decisions(new, self.weights).tolist(), strict=True))
        return [max(map(self.known.__getitem__, words), default=0.0) for words in found]


@lru_cache(maxsize=1)
def _word_scores(weights: bytes) -> WordScores:
    return WordScores(weights)


def _decided(docs: DataFrame, weights: bytes, text_col: str, result: str) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = _word_scores(shipped.value)
        for texts in batches:
            parts = (texts.iloc[i : i + 500] for i in range(0, len(texts), 500))
            yield pd.Series([value for part in parts for value in scores.highest(part)], dtype="float64")

    return docs.withColumn(result, decide(F.col(text_col)))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from rows labelled 1 (toxic) or 0.

    Words are counted over all labelled rows. The ``TOXIC_WORDS`` words that speak most for the toxic
    label, also with a character inserted, and ``SAMPLE_WORDS`` others by hash train the machine. It is
    trained again with as many of the clean words that it took for toxic. ``SAMPLE_DOCS`` rows of each label, by hash,
    fit the curve. Rows with null text or another label are ignored. Without both labels, or without a
    word that speaks for toxicity, every text gets the share of toxic labels.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).filter("text is not null and label in (0, 1)")
    sizes = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    flat = ToxicityModel(np.zeros(TRIPLES, np.float32).tobytes(), 0.0, 0.0, math.log(share / (1 - share)))
    if len(sizes) < 2:
        return flat

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w[:LONGEST_WORD] for w in set(words_of(t)) if len(w) > 1])

    counts = (
        rows.select("label", F.explode(distinct_words("text")).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    rate = sizes[1] / (sizes[0] + sizes[1])
    expected = rate * (F.col("toxic") + F.col("clean"))
    excess = (F.col("toxic") - expected) / F.sqrt(expected * (1 - rate) + 0.5)
    judged = counts.withColumn("excess", excess).withColumn("draw", F.xxhash64(F.lit(3), "word")).cache()
    telling = judged.filter((F.col("excess") > 4) & (F.col("toxic") > 2 * F.col("clean") + 1))
    toxic = {r["word"]: r["excess"] for r in telling.orderBy(F.desc("excess"), "word").limit(TOXIC_WORDS).collect()}
    usual = judged.filter("clean > 0 and excess < 1")
    clean = [r["word"] for r in usual.orderBy("draw", "word").limit(SAMPLE_WORDS).collect()]
    if not toxic or not clean:
        return flat
    weights, offset = train_words(toxic, clean)
    mistaken = _decided(usual, weights.tobytes(), "word", "value").orderBy(F.desc("value"), "word").limit(SAMPLE_WORDS)
    clean = list(dict.fromkeys([*(r["word"] for r in mistaken.collect()), *clean]))
    weights, offset = train_words(toxic, clean)
    judged.unpersist()
    drawn = [rows.filter(F.col("label") == v).orderBy(F.xxhash64("text"), "text").limit(SAMPLE_DOCS) for v in (0, 1)]
    measured = _decided(drawn[0].unionByName(drawn[1]), weights.tobytes(), "text", "value").select("value", "label").toPandas()
    slope, intercept = logistic(measured["label"].to_numpy(), measured["value"].to_numpy() + offset)
    balance = measured["label"].value_counts()
    return ToxicityModel(weights.tobytes(), offset, slope, intercept + math.log(sizes[1] / sizes[0] * balance[0] / balance[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add a score from 0 to 1, higher for text like that labelled toxic.

    Every word of the text counts. Null and empty texts score as clean text does. Other columns are
    kept, except one already named ``score_col``, which is replaced.
    """
    logit = F.lit(model.slope) * (F.col(score_col) + model.offset) + model.intercept
    bounded = F.greatest(F.least(logit, F.lit(500.0)), F.lit(-500.0))
    return _decided(docs, model.weights, text_col, score_col).withColumn(score_col, 1 / (1 + F.exp(-bounded)))
