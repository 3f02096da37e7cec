"""From raw documents to a training mix: filter, clean, deduplicate, decontaminate, mix.

``run(spark, data_dir)`` applies the stages to the table ``documents`` of a
folder that also holds ``labels`` and ``benchmark``. Each stage takes what the
one before it kept; its output is written to the shared folder and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontaminate import remove_passages
from marketlens.llm.line_dedup import drop_repeated_lines
from marketlens.llm.mixing import take_mixture
from marketlens.llm.quality import keep_good
from marketlens.llm.simhash import keep_one_each
from marketlens.llm.tables import read_table, written


def _with_length(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_chars``, if they have it, brought up to date with the text."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a ranker learned from ``labels`` rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop documents of which nothing is left."""
    return _with_length(drop_repeated_lines(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_each(docs, shingle=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of ``benchmark``; drop documents that mostly consist of them."""
    return _with_length(remove_passages(docs, read_table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights; ``mix_copies`` says how often each is taken."""
    return take_mixture(docs)


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", remove_repeated_passages),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
