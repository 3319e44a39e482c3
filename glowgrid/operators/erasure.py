"""Right to erasure: take shoppers out of all tables, and keep sales and ratings without their identity."""

from __future__ import annotations

import hashlib
import hmac
import secrets
import uuid
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DELETED, ANONYMISED = "deleted", "anonymised"


def stand_in(customer: Column) -> Column:
    """A new id per shopper, the same wherever it is used, that can't be traced back.

    It depends on a secret that only this call's tasks ever hold; neither the
    secret nor a list of old and new ids is stored.
    """
    secret = secrets.token_bytes(32)

    @F.pandas_udf(StringType())
    def new_id(old: pd.Series) -> pd.Series:
        return old.map(lambda x: str(uuid.UUID(bytes=hmac.digest(secret, x.encode(), hashlib.sha256)[:16], version=4)), na_action="ignore")

    return new_id(customer)


def erase_shoppers(requests: DataFrame, tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Erase the shoppers in ``requests`` (customer_id) from the shop's tables.

    ``tables`` holds customers, face_embeddings, product_reviews, cart_events,
    account_records and chat_records. Profiles, faces, chats (with the ratings
    of their messages) and profile changes are deleted. Reviews and account
    records lose the customer_id, and cart events get a new one, so that a
    shopper's carts still hold together. All other rows stay as they are.

    Returns the new tables and a receipt: customer_id, table_name, action and
    row_count, for every table that held rows of the shopper.
    """
    erased = requests.select(F.col("customer_id").alias("erased")).filter("erased is not null").distinct()
    met = {name: df.join(erased, df["customer_id"] == erased["erased"], "left") for name, df in tables.items() if name != "chat_records"}
    # A rating belongs to the shopper who got the rated message.
    chats = tables["chat_records"]
    owners = chats.filter("kind = 'message'").select(F.col("record_id").alias("rated_id"), F.col("customer_id").alias("owner")).join(
        erased, F.col("owner") == F.col("erased"), "left_semi").distinct()
    rated = F.when(F.col("kind") == "feedback", F.col("message_id"))
    met["chat_records"] = chats.join(owners, rated == F.col("rated_id"), "left").join(
        erased, F.coalesce("customer_id", "owner") == F.col("erased"), "left").drop("rated_id", "owner")

    always = {"customers": DELETED, "face_embeddings": DELETED, "chat_records": DELETED, "product_reviews": ANONYMISED, "cart_events": ANONYMISED}
    action = {name: F.lit(what) for name, what in always.items()} | {
        "account_records": F.when(F.col("kind") == "profile_update", DELETED).otherwise(ANONYMISED)}
    new = {}
    for name, df in met.items():
        left = df.filter(F.col("erased").isNull() | (action[name] == ANONYMISED))
        instead = stand_in(F.col("erased")) if name == "cart_events" else F.lit(None).cast("string")
        new[name] = left.withColumn("customer_id", F.when(F.col("erased").isNull(), F.col("customer_id")).otherwise(instead)).select(*tables[name].columns)
    receipts = [df.filter("erased is not null").groupBy(F.col("erased").alias("customer_id"), F.lit(name).alias("table_name"), action[name].alias("action")).agg(
        F.count("*").alias("row_count")) for name, df in met.items()]
    return new, reduce(DataFrame.unionByName, receipts)


def left_behind(requests: DataFrame, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Number of rows per table that still hold a customer_id to erase; tables without any are left out."""
    counts = {name: df.join(requests, "customer_id", "left_semi").count() for name, df in tables.items()}
    return {name: n for name, n in counts.items() if n}
