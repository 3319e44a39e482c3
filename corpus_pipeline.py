"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before it kept. Filtering stages return the
columns of the documents; the last one returns the places of all documents'
tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowgrid.llm import contamination, jobs, quality, simhash, toxicity
from glowgrid.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return quality.keep_good(docs, quality.fit(docs, jobs.table(spark, base_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return toxicity.keep_clean(docs, toxicity.fit(docs, jobs.table(spark, base_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return contamination.remove_contaminated(docs, jobs.table(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next one reads it."""
    docs = jobs.table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name)
    return docs
