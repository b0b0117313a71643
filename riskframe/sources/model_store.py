"""Stored logistic models: a card table (one row per version) and a term table (one row per input).

A model is at most a few hundred terms, so the chosen version's terms are read to the driver once
and folded into a single column expression that every executor evaluates in generated code; no
join with the term table is needed per scored row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import read_table


@dataclass(frozen=True)
class Term:
    position: int
    feature: str
    fill: float
    center: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """Logistic model: P(class 1) = sigmoid(intercept + sum weight * (x - center) / scale)."""

    version: str
    name: str
    model_type: str
    intercept: float
    feature_names: tuple[str, ...]
    terms: tuple[Term, ...]


def unique_terms(terms: DataFrame) -> DataFrame:
    """One row per (model_version, position); repeated rows are copies."""
    return terms.dropDuplicates(["model_version", "position"])


def load_linear_model(cards: DataFrame, terms: DataFrame, version: str) -> LinearModel:
    """Read one version's card and terms (a bounded, small read)."""
    card = cards.where(F.col("model_version") == version).limit(2).collect()
    if len(card) != 1:
        raise ValueError(f"model version {version!r} not found exactly once in the model cards")
    card = card[0]
    rows = (
        unique_terms(terms.where(F.col("model_version") == version))
        .orderBy("position")
        .collect()
    )
    return LinearModel(
        version=version,
        name=card["model_name"],
        model_type=card["model_type"],
        intercept=float(card["intercept"]),
        feature_names=tuple(card["feature_names"]),
        terms=tuple(
            Term(int(r["position"]), r["feature"], float(r["fill"]), float(r["center"]), float(r["scale"]), float(r["weight"]))
            for r in rows
        ),
    )


def read_model(spark: SparkSession, source_dir: str, version: str) -> LinearModel:
    return load_linear_model(read_table(spark, source_dir, "model_cards"), read_table(spark, source_dir, "model_terms"), version)
