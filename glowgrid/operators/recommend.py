"""Colour matches enriched with price, rating, stock and allergen insights.

Each insight is an aggregate per product joined to the (small) match list on
product_id; an insight is null when nothing is notable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.operators.ingredients import allergen_products
from glowgrid.operators.inventory import product_availability
from glowgrid.operators.pricing import price_low_30d
from glowgrid.operators.social import rating_summary


def enrich(matches: DataFrame, history: DataFrame, reviews: DataFrame, stock: DataFrame,
           products: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Add price, rating, stock and allergen insights to (query_id, rank, variant_id, product_id) rows."""
    low = price_low_30d(history, as_of, days).filter("is_lowest_30d").select(
        "product_id", F.lit("lowest price in 30 days").alias("price_insight"))
    rated = rating_summary(reviews).filter("highly_rated").select(
        "product_id", F.lit("highly rated").alias("rating_insight"))
    avail = product_availability(stock).select(
        "product_id", F.when(F.col("available") <= 0, "out of stock").when(F.col("available") < 10, "low stock")
        .alias("stock_insight"))
    allergen = allergen_products(products).select("product_id", F.lit("contains fragrance").alias("allergen_insight"))
    out = matches.select("query_id", "rank", "variant_id", "product_id")
    for side in (low, rated, avail, allergen):
        out = out.join(side, "product_id", "left")
    return out.select("query_id", "rank", "variant_id", "product_id", "price_insight", "rating_insight",
                      "stock_insight", "allergen_insight")
