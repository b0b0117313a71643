"""A training corpus from raw documents: drop poor text, repeated passages and near copies, then mix and pack.

``STAGES`` lists the stages in order. Each takes the session, the documents so far and the folder with
the source tables, and returns documents with the same columns; the last returns the packed sequences'
pieces. ``run`` writes each stage's result to the session's shared folder before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.line_dedup import remove_repeated_lines
from riskframe.llm.mixing import WORD, count_words, mix
from riskframe.llm.near_dedup import near_duplicates
from riskframe.llm.packing import pack, token_pieces
from riskframe.llm.quality import score_quality
from riskframe.llm.queries import GOOD_QUALITY, SOURCE_WEIGHTS, fit_document_quality
from riskframe.llm.shared import cut, join_counted, shared_dir
from riskframe.llm.tokens import ship_tokenizer
from riskframe.sources.tables import read_table

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 2_000


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose quality score reaches the usual threshold."""
    scored = score_quality(docs, fit_document_quality(spark, source_dir), score_col="_quality")
    return scored.filter(F.col("_quality") >= GOOD_QUALITY).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; ``n_chars`` follows the new text."""
    cleaned = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, and all documents without a copy or an id."""
    dropped = cut(near_duplicates(docs).filter("not kept").select("doc_id").distinct())
    return join_counted(docs, dropped, ["doc_id"], "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; the last copy ends where the taken words do."""
    mixed = mix(count_words(docs, size_col="_words"), SOURCE_WEIGHTS, size_col="_words").filter("_words > 0 and taken > 0")
    copies = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("_words")).cast("int"))))
    words = F.regexp_extract_all("text", F.lit(rf"[ \t\n\x0B\f\r]*{WORD}"), F.lit(0))
    part = F.array_join(F.slice(words, F.lit(1), F.pmod("taken", "_words").cast("int")), "")
    copies = copies.withColumn("text", F.when(F.col("_copy") * F.col("_words") <= F.col("taken"), F.col("text")).otherwise(part))
    if "n_chars" in docs.columns:
        copies = copies.withColumn("n_chars", F.length("text").cast("long"))
    return copies.select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = token_pieces(docs, ship_tokenizer(spark))
    return pack(cut(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mixing", mix_by_source),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.

    Python workers get ``BATCH_ROWS`` texts at a time: each core holds a batch in several forms, and Spark's
    usual 10,000 whole texts add up in an executor.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    usual = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return docs
