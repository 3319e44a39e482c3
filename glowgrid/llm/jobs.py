"""Ready-made jobs over a folder of tables: each is f(spark, base_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm import (alignment, bytepairs, contamination, embeddings, language, licenses, packing, phrases, quality, simhash, toxicity,
                          warc)
from glowgrid.session import materialize, scratch_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"), shingle_words=4, radius=4)


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the place and length of the overlap."""
    return contamination.find_overlaps(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of near copies of every vector and the group it belongs to."""
    return embeddings.link_vectors(table(spark, base_dir, "embeddings"), min_cosine=0.95)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, base_dir, "documents")
    model = quality.fit(docs, table(spark, base_dir, "labels"))
    return quality.score_quality(docs, model).withColumn("held_out", quality.held_out())


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, base_dir, "documents")
    model = toxicity.fit(docs, table(spark, base_dir, "labels"))
    return toxicity.score_toxicity(docs, model).withColumn("held_out", toxicity.held_out())


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = table(spark, base_dir, "documents")
    return language.identify_language(docs, language.fit(docs)).withColumn("held_out", language.held_out())


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place of every document's pieces in training sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.tokenize_pieces(docs, tokenizer("word_bpe_49k.json"), length=4096)
    # The row number, stored with the pieces, tells equal pieces apart and so spreads them.
    known = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = packing.pack_pieces(known, length=4096)
    return places.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``pack_documents`` over the documents table."""
    return pack_documents(table(spark, base_dir, "documents"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives, and return the merged index of what the archives hold."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(table(spark, base_dir, "pages"), folder)
    return warc.merge_captures(warc.read_captures(spark, folder))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document."""
    return licenses.scan_licenses(table(spark, base_dir, "documents"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return alignment.align_tokenizers(table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firmest phrases of each language."""
    return phrases.collocations(table(spark, base_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-pair tokens, and checksum of the text decoded from them."""
    decoded = bytepairs.encode_documents(table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"), decode=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
