"""The cart fold equals a row-by-row replay of the cart procedures."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from glowgrid.operators import cart as K
from glowgrid.sources.tables import schema_of
from tests.cart_replay import replay


def _compare(spark, events_rows, products_rows):
    events = spark.createDataFrame(events_rows, schema_of("cart_events"))
    products = spark.createDataFrame(products_rows, "product_id string, name string, current_price decimal(10,2)")
    fold = K.CartFold(events, products)
    ev = [r.asDict() for r in events.collect()]
    carts, items, rejects, orders = replay(ev, [tuple(r) for r in products.collect()])
    assert sorted(tuple(r) for r in fold.sessions().collect()) == sorted(carts.values())
    assert sorted(map(repr, (tuple(r) for r in fold.cart_items().collect()))) == sorted(map(repr, items.values()))
    assert sorted(map(repr, (tuple(r) for r in fold.rejected().collect()))) == sorted(map(repr, rejects))
    got_orders = {r.order_id: r.idempotency_key for r in fold.orders().collect()}
    assert got_orders == {k: v[1] for k, v in orders.items()}
    return fold


def t(minutes):
    return dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def test_fold_hand_made_events(spark):
    # Made-up cart log: repeats, name references, a sessionless update, a double checkout and late events.
    products = [("P-1", "Velvet Matte Lipstick", Decimal("19.99")), ("P-2", "Glow Serum", Decimal("34.50")),
                ("P-3", "velvet matte lipstick", Decimal("21.00"))]
    E = []

    def ev(eid, minute, op, sid=None, cid=None, ref=None, item=None, qty=None, key=None):
        E.append((eid, t(minute), op, sid, cid, ref, None, item, qty, key, t(minute)))

    ev(1, 0, "create", "s1", "c1")
    ev(2, 1, "add_item", "s1", "c1", "p-1", "i1", 2)
    ev(2, 1, "add_item", "s1", "c1", "p-1", "i1", 2)
    ev(3, 2, "add_item", "s1", "c1", "VELVET MATTE LIPSTICK", "i2", 1)
    ev(4, 3, "add_item", "s1", "c1", "serum", "i3", 1)
    ev(5, 4, "add_item", "s1", "c1", "no such thing", "i4", 1)
    ev(6, 5, "update_quantity", None, "c1", None, "i2", 0)
    ev(7, 6, "remove_item", "s1", "c1", None, "i3")
    ev(8, 7, "remove_item", "s1", "c1", None, "i3")
    ev(9, 8, "checkout", "s1", "c1", key="k1")
    ev(10, 9, "checkout", "s1", "c1", key="k2")
    ev(11, 10, "add_item", "s1", "c1", "P-2", "i5", 1)
    ev(12, 0, "add_item", "s2", "c2", "P-2", "i6", 1)
    ev(13, 1, "create", "s2", "c2")
    ev(14, 2, "update_quantity", None, "c9", None, "i6", 3)
    ev(15, 3, "create", "s3", None)
    ev(16, 4, "add_item", "s3", None, "p-3", "i7", 4)
    ev(17, 4, "create", "s1", "c1")
    _compare(spark, E, products)


def test_fold_equals_replay_on_tables(spark, sf001, data_root):
    for folder in [sf001, str(data_root / "odd")]:
        ev = pq.read_table(f"{folder}/cart_events.parquet").to_pylist()
        pr = [(r["product_id"], r["name"], r["current_price"])
              for r in pq.read_table(f"{folder}/products.parquet").to_pylist()]
        events = spark.read.parquet(f"{folder}/cart_events.parquet")
        products = spark.read.parquet(f"{folder}/products.parquet")
        fold = K.CartFold(events, products)
        carts, items, rejects, orders = replay(ev, pr)
        assert sorted(tuple(r) for r in fold.sessions().collect()) == sorted(carts.values())
        assert sorted(map(repr, (tuple(r) for r in fold.rejected().collect()))) == sorted(map(repr, rejects))
        assert {r.order_id for r in fold.orders().collect()} == set(orders)


def test_order_number_is_deterministic(spark):
    products = [("P-1", "A", Decimal("1.00"))]
    E = [(1, t(0), "create", "s1", "c1", None, None, None, None, None, t(0)),
         (2, t(1), "checkout", "s1", "c1", None, None, None, None, "k", t(1))]
    fold = _compare(spark, E, products)
    o = fold.orders().first()
    import hashlib
    assert o.order_number == "ORD-20260701-" + hashlib.md5(b"s1").hexdigest()[:6]
    assert o.total_cents == 0 and str(o.total_dollars) == "0.00"


def test_fail_fast_load_names_bad_event(spark):
    rows = [(1, t(0), "create", "s1", None, None, None, None, None, None, t(0)),
            (2, t(1), "explode", "s1", None, None, None, None, None, None, t(1))]
    with pytest.raises(ValueError, match="2"):
        K.load_events_fail_fast(spark.createDataFrame(rows, schema_of("cart_events")))


def test_fold_follows_customer_only_checkouts(spark):
    # Made-up logs: few customers with many open carts, where half of the events name only the customer.
    rng = random.Random(11)
    products = [("P-1", "Velvet Lipstick", Decimal("19.99"))]
    rows, carts = [], []
    for eid in range(1, 900):
        customer, op = f"c{rng.randrange(6)}", rng.choice(["create", "add_item", "add_item", "update_quantity", "remove_item", "checkout"])
        if op == "create":
            carts.append((f"s{eid}", customer))
        session, customer = (carts[-1] if op == "create" else rng.choice(carts)) if carts and (op == "create" or rng.random() < 0.5) else (None, customer)
        item = f"i{eid}" if op == "add_item" else f"i{rng.randrange(max(1, eid - 60), eid + 1)}"
        at = t(eid // 3)
        rows.append((eid, at, op, session, customer, "P-1", None, item, rng.randrange(4), f"k{eid}", at))
    _compare(spark, rows, products)
