"""Search corpus jobs over a folder of retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowgrid.operators import search as S
from glowgrid.plans.common import open_catalog
from glowgrid.session import publish


def product_corpus_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unified product search corpus; written as a table (see ``publish``)."""
    return publish(S.product_corpus(open_catalog(spark, base_dir).products), out_dir, "product_corpus")


def social_corpus_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unified social search corpus; written as a table (see ``publish``)."""
    c = open_catalog(spark, base_dir)
    return publish(S.social_corpus(c.product_reviews, c.social_mentions), out_dir, "social_corpus")
