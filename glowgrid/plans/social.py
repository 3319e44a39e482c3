"""Review, mention and trend jobs over a folder of retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowgrid.operators import social as S
from glowgrid.plans.common import open_catalog
from glowgrid.session import publish


def mention_latest_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest snapshot of every mention; also writes the deduplicated mention table (see ``publish``)."""
    return publish(S.latest_mentions(open_catalog(spark, base_dir).social_mentions), out_dir, "social_mentions")


def rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per product from approved reviews."""
    return S.rating_summary(open_catalog(spark, base_dir).product_reviews)


def five_star_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with the most five-star reviews."""
    c = open_catalog(spark, base_dir)
    return S.five_star_top(c.product_reviews, c.products, 10)


def reviews_by_skin_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per product and reviewer skin segment."""
    return S.reviews_by_skin_segment(open_catalog(spark, base_dir).product_reviews)


def engagement_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement per product and platform."""
    return S.engagement_by_platform(open_catalog(spark, base_dir).social_mentions)


def trending_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly trending products."""
    return S.trending_hourly(open_catalog(spark, base_dir).social_mentions)


def hashtag_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top hashtags per product and day."""
    return S.hashtag_top(open_catalog(spark, base_dir).social_mentions)


def influencer_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Influencer posts and viral hours per product."""
    return S.influencer_metrics(open_catalog(spark, base_dir).social_mentions)


def mention_reach(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Authors reached per product in the last 7 and 28 days, from daily summaries, which are stored (see ``publish``)."""
    return S.mention_reach(publish(S.daily_authors(open_catalog(spark, base_dir).social_mentions), out_dir, "daily_authors"))
