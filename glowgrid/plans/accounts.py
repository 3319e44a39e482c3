"""Payment, point and profile jobs over a folder of retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowgrid.operators.account_groups import account_groups
from glowgrid.operators import accounts as A
from glowgrid.operators import erasure as E
from glowgrid.operators.cart import CartFold
from glowgrid.operators.social import valid_approved_reviews
from glowgrid.plans.common import open_catalog
from glowgrid.session import publish


def payment_reconcile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders against captured payments; also writes which payment covers which order item (see ``publish``)."""
    c = open_catalog(spark, base_dir)
    fold = CartFold(c.cart_events, c.products)
    report, allocation = A.reconcile_payments(fold.orders(), fold.order_items(), fold.sessions(), c.account_records.filter("kind = 'payment'"))
    publish(allocation, out_dir, "payment_allocations")
    return report


def loyalty_points_redeem(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point redemption with its outcome and the balance after it."""
    c = open_catalog(spark, base_dir)
    return A.redeem_points(c.customers, c.account_records.filter("kind = 'redemption'"))


def profile_update_lww(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skin profile and preferences of every shopper after all changes."""
    c = open_catalog(spark, base_dir)
    return A.update_profiles(c.customers, c.account_records.filter("kind = 'profile_update'"))


def shopper_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One profile per shopper for the shop assistant, written as a table (see ``publish``)."""
    c = open_catalog(spark, base_dir)
    fold = CartFold(c.cart_events, c.products)
    records = lambda kind: c.account_records.filter(f"kind = '{kind}'")
    profiles = A.shopper_profiles(
        c.customers, records("profile_update"), records("redemption"), fold.sessions(), fold.orders(), fold.order_items(), c.products,
        valid_approved_reviews(c.product_reviews, "customer_id", "rating"), c.chat_records.filter("kind = 'message'"))
    return publish(profiles, out_dir, "shopper_profiles")


ERASED_TABLES = ["customers", "face_embeddings", "product_reviews", "cart_events", "account_records", "chat_records"]


def shopper_erasure(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase all inactive shoppers; writes the six tables without them, and the receipt (see ``publish``)."""
    c = open_catalog(spark, base_dir)
    requests = c.customers.filter("is_active = false").select("customer_id")
    new, receipt = E.erase_shoppers(requests, {name: c.table(name) for name in ERASED_TABLES})
    written = {name: publish(df, out_dir, f"{name}.parquet") for name, df in new.items()}
    if rest := E.left_behind(requests, written):
        raise ValueError(f"erased shoppers are left in {rest}")
    return publish(receipt, out_dir, "erasure_receipt")


def shopper_account_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that share an email address or a face, over any chain of links."""
    c = open_catalog(spark, base_dir)
    return account_groups(c.customers, c.face_embeddings)
