"""One job per operator, over the tables ``documents``, ``embeddings``, ``benchmark`` and ``labels`` of a folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame over all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.alignment import align_tokenizers
from marketlens.llm.decontaminate import contamination
from marketlens.llm.katz import score_documents
from marketlens.llm.line_dedup import without_repeated_lines
from marketlens.llm.mixing import mixed_sizes
from marketlens.llm.packing import pack
from marketlens.llm.personal_data import scan_personal_data
from marketlens.llm.quality import rank_quality
from marketlens.llm.secret_scan import scan_secrets
from marketlens.llm.simhash import near_duplicates
from marketlens.llm.tables import read_table
from marketlens.llm.topk import top_k


def _fold(n: int) -> Column:
    """Whether a document is in the held-out fold: remainder 1 of the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n == 1, F.lit(False))


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors for every 50th vector: ``(query_id, rank, vec_id, score)``."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that stand earlier in the corpus: ``(doc_id, text, n_lines, n_removed)``."""
    found = without_repeated_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc.doc_id", "text", "n_lines", "n_removed")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out third."""
    return rank_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), _fold(3))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return mixed_sizes(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return scan_personal_data(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the documents outside the held-out fifth."""
    return score_documents(read_table(spark, data_dir, "documents"), _fold(5))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048, and a checksum of the ids of each piece."""
    pieces = pack(read_table(spark, data_dir, "documents"), capacity=2048)
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and a digest of the matching groups."""
    aligned = align_tokenizers(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
