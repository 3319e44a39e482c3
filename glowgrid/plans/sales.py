"""Sales jobs over a folder of retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.operators import chat as CH
from glowgrid.operators import sales as SA
from glowgrid.operators.cart import CartFold
from glowgrid.operators.social import latest_mentions, valid_approved_reviews
from glowgrid.plans.chat import feedback_lww
from glowgrid.plans.common import open_catalog
from glowgrid.session import publish


def product_daily_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales, mentions, reviews and price per product and day, written as a table (see ``publish``)."""
    c = open_catalog(spark, base_dir)
    fold = CartFold(c.cart_events, c.products)
    facts = SA.product_daily_facts(
        fold.orders(), fold.order_items(), latest_mentions(c.social_mentions, "product_id", "posted_at", "sentiment_score"),
        valid_approved_reviews(c.product_reviews, "product_id", "created_at", "rating"), c.price_history)
    return publish(facts, out_dir, "product_daily_facts")


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five products most often bought together with each product."""
    c = open_catalog(spark, base_dir)
    return SA.bought_together(CartFold(c.cart_events, c.products).order_items())


def chat_recommendation_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and ratings that followed the shop assistant's recommendations."""
    c = open_catalog(spark, base_dir)
    fold = CartFold(c.cart_events, c.products)
    messages = c.chat_records.filter("kind = 'message' and role = 'assistant'").dropDuplicates(["record_id"])
    mentions = CH.product_mentions(messages.select(F.col("record_id").alias("conv_id"), "turn", "role", F.col("message_text").alias("text")))
    return SA.recommendation_outcomes(
        messages.select("record_id", "customer_id", "created_at"), mentions.withColumnRenamed("conv_id", "record_id"), c.products,
        fold.orders(), fold.order_items(), feedback_lww(spark, base_dir))
