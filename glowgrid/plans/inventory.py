"""Stock and ingredient jobs over a folder of retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowgrid.operators import ingredients as G
from glowgrid.operators import inventory as I
from glowgrid.operators import pricing as P
from glowgrid.plans.common import open_catalog
from glowgrid.session import publish


def stock_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Availability flags of every stock row."""
    return I.stock_availability(open_catalog(spark, base_dir).stock_levels)


def reorder_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder proposals at active locations."""
    c = open_catalog(spark, base_dir)
    return I.reorder_list(c.stock_levels, c.locations)


def pickup_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup stores holding available units per product."""
    c = open_catalog(spark, base_dir)
    return I.pickup_locations(c.stock_levels, c.locations)


def stock_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed movements with running change per stock row."""
    return I.stock_ledger(open_catalog(spark, base_dir).inventory_transactions)


def ingredient_flatten(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered ingredient rows per product; also writes the ingredient table (see ``publish``)."""
    return publish(G.ingredient_flatten(open_catalog(spark, base_dir).products), out_dir, "product_ingredients")


def price_chain(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilt price history chains; also writes the rebuilt price history (see ``publish``)."""
    return publish(P.price_chain(open_catalog(spark, base_dir).price_history), out_dir, "price_history")
