"""Corpus jobs over the tables of one folder: each reads whole tables and returns the full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.divergence import source_divergence
from riskframe.llm.exact_dedup import exact_duplicates
from riskframe.llm.lexical_search import lexical_search
from riskframe.llm.licenses import find_licenses, known_licenses
from riskframe.llm.line_dedup import remove_repeated_lines
from riskframe.llm.mixing import count_words, mix
from riskframe.llm.near_dedup import near_duplicates
from riskframe.llm.packing import pack, token_pieces
from riskframe.llm.quality import QualityModel, fit_quality, held_out, score_quality
from riskframe.llm.shared import cut
from riskframe.llm.token_files import read_token_files, write_token_files
from riskframe.llm.tokens import ship_tokenizer
from riskframe.llm.tree_bpe import decode_ids, encode_text, ship_ranks
from riskframe.llm.toxicity import fit_toxicity, score_toxicity
from riskframe.llm.vector_search import top_k
from riskframe.sources.tables import read_table

GOOD_QUALITY = 0.7
TOXIC = 0.5
LABELLED_ROWS = 50_000
SOURCE_WEIGHTS = (5, 2, 1)


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a corpus-sized mix takes from each document, with sources weighted 5, 2, 1 in turn."""
    docs = count_words(read_table(spark, source_dir, "documents")).select("doc_id", "source", "size")
    return mix(docs, SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with identical text; the largest doc_id of each stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 of 100 distinct word pairs; the smallest doc_id stays."""
    return near_duplicates(read_table(spark, source_dir, "documents"), width=2)


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of all documents' token pieces in sequences of 2,048 tokens, with a checksum of each piece."""
    pieces = token_pieces(read_table(spark, source_dir, "documents"), ship_tokenizer(spark))
    return pack(cut(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def write_and_read_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place, length and checksum, read back from token files written for the whole table."""
    blocks = write_token_files(read_table(spark, source_dir, "documents"), ship_tokenizer(spark))
    return read_token_files(blocks).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages of several lines that an earlier document already holds."""
    return remove_repeated_lines(read_table(spark, source_dir, "documents")).select("doc_id", "text", "removed_chunks")


def _labelled(spark: SparkSession, source_dir: str, label: str, folds: int, fold: int) -> DataFrame:
    """About ``LABELLED_ROWS`` labelled texts, or all if there are fewer, without those held out for testing.

    The rows are drawn from the table of labels, by a hash of their ids, so only their texts are read on
    and no other text is moved."""
    labels = read_table(spark, source_dir, "labels").select("doc_id", label).filter(F.col(label).isNotNull() & ~held_out("doc_id", folds, fold))
    share = min(1.0, LABELLED_ROWS / max(1, labels.count()))
    drawn = labels.filter(F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return cut(read_table(spark, source_dir, "documents").select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def fit_document_quality(spark: SparkSession, source_dir: str) -> QualityModel:
    """The quality model of a folder's labelled documents, without the quarter that is held out for testing."""
    return fit_quality(_labelled(spark, source_dir, "quality", 4, 2))


def score_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_document_quality(spark, source_dir))
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", _at_least("score", GOOD_QUALITY))


def score_document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the labels is held out for testing."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(_labelled(spark, source_dir, "toxic", 5, 0))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", _at_least("score", TOXIC))


def _at_least(score: str, threshold: float) -> Column:
    return (F.col(score) >= threshold).cast("int").alias("predicted")


def find_document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known licences that documents consist of or state on a line."""
    return find_licenses(read_table(spark, source_dir, "documents"), known_licenses(spark))


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector, over vectors scaled to whole numbers."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))")
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", F.when(finite, scaled).alias("vector"))
    return top_k(vectors, "vec_id % 50 = 0", k=5)


def encode_and_decode_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes decoded from them."""
    ranks = ship_ranks(spark)
    encoded = read_table(spark, source_dir, "documents").select("doc_id", encode_text(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_ids(F.col("ids"), ranks))
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest, F.sha2("decoded", 256).alias("decoded_sha256"))


def compare_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each language's sources differ in their words, and which words mark each source."""
    return source_divergence(read_table(spark, source_dir, "documents"))


def search_benchmark_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
