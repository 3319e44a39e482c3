"""Loading and data-quality jobs over a folder of retail tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.operators import quality as Q
from glowgrid.operators.cart import CartFold
from glowgrid.operators.inventory import distinct_movements, signed_quantity
from glowgrid.plans.common import open_catalog
from glowgrid.session import scratch_path
from glowgrid.sources.tables import DOMAIN_TABLES

CHECKED_TABLES = DOMAIN_TABLES + ["cart_events"]


def domain_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the eleven domain tables, quarantine incomplete rows, and count per table.

    Output goes to ``out_dir``, or a new folder under the shared checkpoint
    location when none is given.
    """
    open_catalog(spark, base_dir)
    return Q.load_domain_tables(spark, base_dir, out_dir or scratch_path(spark, "domain-load"))


def quality_keys_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate keys and required-column nulls per table."""
    open_catalog(spark, base_dir)
    return Q.keys_and_nulls(spark, base_dir, CHECKED_TABLES)


def foreign_key_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan child rows per declared relationship."""
    open_catalog(spark, base_dir)
    return Q.foreign_key_orphans(spark, base_dir)


def value_domain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows outside declared domains, ranges and identities."""
    open_catalog(spark, base_dir)
    return Q.value_domain_violations(spark, base_dir)


def csv_load_audit(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Round trip of every domain table through CSV: rows written, loaded, rejected, and equality.

    Each table is written as CSV (nested fields as JSON text) and loaded
    back with the tolerant CSV loader; ``round_trip_equal`` is true when the
    loaded rows equal the source rows (with null tokens cleared, as the
    loader does) as a multiset.
    """
    from glowgrid.sources.csv_load import read_csv_table, write_csv_table
    from glowgrid.sources.tables import read_table

    open_catalog(spark, base_dir)
    root = work_dir or scratch_path(spark, "csv-audit")
    out = None
    for t in DOMAIN_TABLES:
        src = read_table(spark, base_dir, t)
        write_csv_table(src, f"{root}/{t}")
        loaded, rejected = read_csv_table(spark, f"{root}/{t}", t)
        norm = Q.null_tokens_to_null(src)
        # One pass counts each distinct row on both sides, so that the files are not parsed again for every figure.
        both = norm.select("*", F.lit(1).alias("_side")).union(loaded.select("*", F.lit(-1).alias("_side")))
        found = (both.groupBy(*norm.columns).agg(F.sum("_side").alias("_surplus"), F.count_if(F.col("_side") < 0).alias("_loaded"))
                 .agg(F.coalesce(F.sum("_loaded"), F.lit(0)).alias("loaded"), F.count_if(F.col("_surplus") != 0).alias("unequal")).first())
        row = spark.range(1).select(
            F.lit(t).alias("table_name"), F.lit(src.count()).alias("rows_written"),
            F.lit(found.loaded).alias("rows_loaded"), F.lit(rejected.count()).alias("rows_rejected"),
            F.lit(found.unequal == 0).alias("round_trip_equal"))
        out = row if out is None else out.unionByName(row)
    return out


def constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows checked and violations per declared unique column set and per money or stock identity."""
    c = open_catalog(spark, base_dir)
    fold = CartFold(c.cart_events, c.products)
    items, col = fold.order_items(), F.col
    item_sums = items.groupBy("order_id").agg(F.sum("subtotal_cents").alias("items_cents"))
    orders = fold.orders().join(item_sums, "order_id", "left")
    moves = distinct_movements(c.inventory_transactions)
    rules = {
        "email": Q.repeated_values(c.customers, F.lower(F.trim("email"))),
        "product_sku": Q.repeated_values(c.products, col("sku")),
        "variant_sku": Q.repeated_values(c.product_variants, col("sku")),
        "location_code": Q.repeated_values(c.locations, col("location_code")),
        "stock_place": Q.repeated_values(c.stock_levels, col("product_id"), col("variant_id"), col("location_id")),
        "item_subtotal": Q.failed_identity(items, col("subtotal_cents"), col("unit_price_cents") * col("quantity")),
        "order_subtotal": Q.failed_identity(orders, col("subtotal_cents"), F.coalesce("items_cents", F.lit(0))),
        "order_total": Q.failed_identity(
            orders, col("total_cents"),
            col("subtotal_cents") + col("tax_cents") + col("shipping_cents") - col("discount_cents")),
        "movement": Q.failed_identity(moves, col("quantity_after"), col("quantity_before") + signed_quantity()),
    }
    rows = [df.select(F.lit(rule).alias("rule"), "rows_checked", "violations") for rule, df in rules.items()]
    return reduce(DataFrame.unionByName, rows)
