"""Turn raw documents into packed training sequences.

Each stage takes what the stage before it kept, as a written table, and returns documents with
the same columns; the last returns where each piece of each document goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehistory.llm import jaccard_join, quality, secret_scan, sequence_packing, suffix_dedup
from tablehistory.llm.texts import column, unused, written
from tablehistory.llm.token_cache import default_vocabulary

#: Documents with a lower score of quality are rejected.
LEAST_QUALITY = 0.3


def with_new_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier scores low; it learns from the labelled ones."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused(docs, "score")
    return quality.with_quality(docs, model, name=score).where(F.col(score) >= LEAST_QUALITY).select(*map(column, docs.columns))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.one_of_each_group(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before."""
    return with_new_length(suffix_dedup.without_repeats(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    return with_new_length(secret_scan.redacted(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return sequence_packing.packed_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", different_documents),
    ("suffix-array dedup", new_passages),
    ("secret scans", without_secrets),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
