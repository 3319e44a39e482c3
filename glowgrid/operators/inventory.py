"""Stock availability, reorder proposals, pickup stores and the movement ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sign of a stock movement by its (lower-case) type; adjusted keeps its stored sign.
MOVEMENT_SIGN = {"received": 1, "released": 1, "returned": 1, "sold": -1, "reserved": -1}


def stock_insight(available) -> F.Column:
    a = F.col(available) if isinstance(available, str) else available
    return F.when(a <= 0, "out of stock").when(a < 10, "low stock")


def stock_availability(stock: DataFrame) -> DataFrame:
    """Every stock row with available units and in-stock, reorder and low-stock flags."""
    avail = F.col("quantity_on_hand") - F.col("quantity_reserved")
    return stock.select(
        "stock_id", "product_id", "variant_id", "location_id", avail.cast("int").alias("available"),
        (avail > 0).alias("in_stock"), (F.col("quantity_on_hand") <= F.col("reorder_point")).alias("needs_reorder"),
        stock_insight(avail).alias("stock_insight"))


def reorder_list(stock: DataFrame, locations: DataFrame) -> DataFrame:
    """Stock rows at or below their reorder point at active locations, with the quantity to order."""
    loc = locations.filter(F.col("is_active")).select("location_id", "location_type")
    s = stock.filter(F.col("reorder_point").isNotNull() & (F.col("quantity_on_hand") <= F.col("reorder_point")))
    return s.join(loc, "location_id").select(
        "stock_id", "product_id", "variant_id", "location_id", "location_type", "quantity_on_hand",
        F.col("reorder_quantity").alias("order_quantity"))


def pickup_locations(stock: DataFrame, locations: DataFrame) -> DataFrame:
    """(product, store) pairs where a pickup store holds units available now."""
    loc = locations.filter(F.col("is_active") & F.col("is_pickup_enabled")).select("location_id", "name", "city")
    s = stock.join(loc.select("location_id"), "location_id", "left_semi")
    agg = s.groupBy("product_id", "location_id").agg(
        F.sum(F.col("quantity_on_hand").cast("long") - F.col("quantity_reserved")).alias("available"))
    return agg.filter(F.col("available") > 0).join(loc, "location_id").select(
        "product_id", "location_id", "name", "city", "available")


def signed_quantity(tx_type="transaction_type", qty="quantity") -> F.Column:
    t = F.lower(F.col(tx_type))
    q = F.col(qty)
    expr = F.when(t == "adjusted", q)
    for name, sign in MOVEMENT_SIGN.items():
        expr = expr.when(t == name, q * sign)
    return expr.otherwise(F.lit(0)).cast("int")


def distinct_movements(transactions: DataFrame) -> DataFrame:
    """Stock movements with whole-row repeats removed."""
    return transactions.dropDuplicates()


def stock_ledger(transactions: DataFrame) -> DataFrame:
    """Signed movements with a running net change per stock row in (created_at, id) order.

    The running sum is computed in two levels so that a stock row with a
    very long history is not sorted in one task: running sums within each
    (stock, UTC day) slice, plus the total of the stock's earlier days from a
    window over the per-day sums (one row per stock and day).
    """
    t = distinct_movements(transactions).select(
        "transaction_id", "stock_id", "created_at", signed_quantity().alias("signed_quantity"),
        F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).alias("_day"))
    days = t.groupBy("stock_id", "_day").agg(F.sum(F.col("signed_quantity").cast("long")).alias("_day_sum"))
    before = (Window.partitionBy("stock_id").orderBy(F.col("_day").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("_offset", F.coalesce(F.sum("_day_sum").over(before), F.lit(0))).drop("_day_sum")
    within = (Window.partitionBy("stock_id", "_day").orderBy("created_at", "transaction_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = t.withColumn("_local", F.sum(F.col("signed_quantity").cast("long")).over(within))
    days = days.withColumnRenamed("stock_id", "_sid").withColumnRenamed("_day", "_d")
    j = t.join(days, (t["stock_id"] == days["_sid"]) & t["_day"].eqNullSafe(days["_d"]), "left")
    return j.select("transaction_id", "stock_id", "created_at", "signed_quantity",
                    (F.col("_offset") + F.col("_local")).cast("long").alias("running_change"))


def stock_net_change(transactions: DataFrame) -> DataFrame:
    """Net change, movement count and last movement time per stock row."""
    t = distinct_movements(transactions)
    return t.groupBy("stock_id").agg(
        F.sum(signed_quantity().cast("long")).alias("net_change"),
        F.count("*").alias("movements"), F.max("created_at").alias("last_movement_at"))


def product_availability(stock: DataFrame) -> DataFrame:
    """Total available units per product over all its stock rows."""
    return stock.groupBy("product_id").agg(
        F.sum(F.col("quantity_on_hand").cast("long") - F.col("quantity_reserved")).alias("available"))
