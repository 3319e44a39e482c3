"""Erasure over the tables: nothing of the shoppers is left, and nothing else changes."""

from __future__ import annotations

from glowgrid.operators import cart as K
from glowgrid.operators import social as S
from glowgrid.plans import accounts


def rows(df):
    return sorted(map(repr, df.collect()))


def test_erasure(spark, sf001, tmp_path):
    receipt = {(r.customer_id, r.table_name, r.action): r.row_count for r in accounts.shopper_erasure(spark, sf001, str(tmp_path)).collect()}
    old = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in accounts.ERASED_TABLES}
    new = {n: spark.read.parquet(f"{tmp_path}/{n}.parquet") for n in accounts.ERASED_TABLES}
    gone = {r.customer_id for r in old["customers"].filter("not is_active").collect()}
    assert gone and {c for c, *_ in receipt} == gone
    for name in accounts.ERASED_TABLES:
        deleted = sum(n for (_, table, action), n in receipt.items() if (table, action) == (name, "deleted"))
        assert old[name].count() - new[name].count() == deleted
        assert new[name].schema == old[name].schema and not gone & {r.customer_id for r in new[name].select("customer_id").distinct().collect()}
    # Rows of all other shoppers are unchanged.
    others = lambda df: df.filter(~df.customer_id.isin(list(gone)))
    kept = {r.customer_id for r in old["cart_events"].select("customer_id").distinct().collect()} - gone - {None}
    assert rows(new["customers"]) == rows(others(old["customers"]))
    assert rows(new["cart_events"].filter(new["cart_events"].customer_id.isin(list(kept)))) == rows(others(old["cart_events"]))
    # A shopper's carts still hold together under one new id.
    carts = lambda df, who: sorted(sorted(r.ids) for r in df.filter(who).groupBy("customer_id").agg({"event_id": "collect_set"}).toDF("customer_id", "ids").collect())
    assert carts(new["cart_events"], ~new["cart_events"].customer_id.isin(list(kept))) == carts(old["cart_events"], old["cart_events"].customer_id.isin(list(gone)))
    # Ratings and sales stay the same.
    products = spark.read.parquet(f"{sf001}/products.parquet")
    assert rows(S.rating_summary(new["product_reviews"])) == rows(S.rating_summary(old["product_reviews"]))
    assert rows(K.best_sellers(K.CartFold(new["cart_events"], products), products)) == rows(K.best_sellers(K.CartFold(old["cart_events"], products), products))


def test_ratings_go_with_their_messages(spark):
    chats = spark.createDataFrame([("m1", "message", "ann", None), ("m1", "message", "ann", None), ("m2", "message", "bob", None), ("f1", "feedback", None, "m1"), ("f2", "feedback", None, "m2")],
                                  "record_id string, kind string, customer_id string, message_id string")
    other = spark.createDataFrame([("x", "ann"), ("y", None)], "kind string, customer_id string")
    tables = dict.fromkeys(accounts.ERASED_TABLES, other) | {"chat_records": chats}
    from glowgrid.operators.erasure import erase_shoppers
    new, receipt = erase_shoppers(spark.createDataFrame([("ann",), (None,)], "customer_id string"), tables)
    assert sorted(r.record_id for r in new["chat_records"].collect()) == ["f2", "m2"]
    assert receipt.filter("table_name = 'chat_records'").first().row_count == 3
