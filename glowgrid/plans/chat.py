"""Conversation jobs over a folder of retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.operators import chat as CH
from glowgrid.plans.common import open_catalog


def chat_product_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product mentions with ids in assistant turns."""
    return CH.product_mentions(open_catalog(spark, base_dir).conversations)


def chat_mention_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions resolved against the catalog."""
    c = open_catalog(spark, base_dir)
    return CH.resolve_mentions(CH.product_mentions(c.conversations), c.products)


def shop_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turns of the chats with the shop assistant, each once."""
    return (open_catalog(spark, base_dir).chat_records.filter("kind = 'message'").dropDuplicates(["record_id"])
            .select("conv_id", "turn", "role", F.col("message_text").alias("text")))


def chat_fallback_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that the shop assistant named without an id."""
    return CH.fallback_mentions(shop_messages(spark, base_dir), open_catalog(spark, base_dir).products)


def feedback_lww(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last like or dislike of every rated assistant message; equal times are settled by record id."""
    rated = open_catalog(spark, base_dir).chat_records.filter("kind = 'feedback' and message_id is not null").select(
        "message_id", F.lower(F.trim("rating")).alias("rating"), F.col("created_at").alias("ts"), F.col("record_id").alias("seq"))
    return CH.feedback_last_write(rated.filter(F.col("rating").isin("like", "dislike")))


def chat_history_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned message history per conversation."""
    return CH.history_clean(open_catalog(spark, base_dir).conversations)
