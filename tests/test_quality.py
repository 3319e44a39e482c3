"""Null tokens, quarantine, upsert and chat extraction on made-up rows."""

from __future__ import annotations

import datetime as dt

from glowgrid.operators import chat as CH
from glowgrid.operators import quality as Q


def test_null_tokens(spark):
    df = spark.createDataFrame([("", " null ", "NULL", "x", "nil")], "a string, b string, c string, d string, e string")
    assert tuple(Q.null_tokens_to_null(df).first()) == (None, None, None, "x", "nil")


def test_quarantine_names_first_missing_column(spark):
    df = spark.createDataFrame([("s1", None, "l1", 1, None), ("s2", "p", "l", 1, 2)],
                               "stock_id string, product_id string, location_id string, "
                               "quantity_on_hand int, quantity_reserved int")
    rows = Q.tag_for_load(df, "stock_levels").select("_null_column").collect()
    assert [r[0] for r in rows] == ["product_id", None]


def test_merge_upsert_latest_change_wins(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame([("a", "a@x", 1, t0), ("b", "b@x", 2, t0)],
                                   "customer_id string, email string, points_balance bigint, updated_at timestamp")
    changes = spark.createDataFrame([("a", "new@x", 5, t0 + dt.timedelta(days=2)), ("a", "old@x", 4, t0 + dt.timedelta(days=1)),
                                     ("c", "c@x", 0, t0)],
                                    "customer_id string, email string, points_balance bigint, updated_at timestamp")
    out = {r.customer_id: (r.email, r.points_balance) for r in Q.merge_upsert(target, changes, "customer_id",
                                                                               "updated_at").collect()}
    assert out == {"a": ("new@x", 5), "b": ("b@x", 2), "c": ("c@x", 0)}


def test_chat_mentions_and_fallback(spark):
    # Made-up assistant turns.
    text = ("Try **Velvet Lip** (ID: 0A1B2C3D-0000-4000-8000-00000000000F) - $19.99 and "
            "**Glow Drops**(id:0a1b2c3d-0000-4000-8000-000000000010)$1.2.3 or **Plain** (ID: 0a1b2c3d-0000-4000-8000-000000000011)")
    conv = spark.createDataFrame([(1, 2, "assistant", text), (1, 3, "user", text), (2, 1, "assistant", "   "),
                                  (3, 1, "assistant", "- **Ultra Matte  Stick** is great\n- **Nice Thing** too"),
                                  (4, 1, "assistant", "**Bold Stick**: soft\n**Bold Drops** - $12.50\n**Cheap Drops** $3\n- **Plain Drops**")],
                                 "conv_id bigint, turn bigint, role string, text string")
    m = [tuple(r) for r in CH.product_mentions(conv).orderBy("mention_seq").collect()]
    assert m == [(1, 2, 1, "Velvet Lip", "0a1b2c3d-0000-4000-8000-00000000000f", 19.99),
                 (1, 2, 2, "Glow Drops", "0a1b2c3d-0000-4000-8000-000000000010", None),
                 (1, 2, 3, "Plain", "0a1b2c3d-0000-4000-8000-000000000011", 0.0)]
    products = spark.createDataFrame([("ultra matte stick", " Zed "), ("Ultra Matte Stick", "Acme"), ("Rain Drops", "Acme")], "name string, brand string")
    fb = {(r.conv_id, r.mention_seq): (r.name, r.brand, r.price) for r in CH.fallback_mentions(conv, products).collect()}
    assert fb == {(3, 1): ("Ultra Matte  Stick", "Acme", None), (4, 1): ("Bold Drops", None, 12.5), (4, 2): ("Cheap Drops", None, 3.0)}
    hist = {r.conv_id: r.message_count for r in CH.history_clean(conv).collect()}
    assert hist == {1: 2, 3: 1, 4: 1}
