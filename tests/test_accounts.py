"""Payments, points and profile changes on made-up rows, against row-by-row versions."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np

from glowgrid.operators import accounts as A
from glowgrid.plans import accounts as jobs

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
PROFILE = "struct<skin_tone:string,skin_type:string,undertone:string,monk_shade:int>"


def test_payments_of_all_kinds_are_told_apart(spark):
    orders = [("split", 1000), ("twice", 500), ("failed", 700), ("unpaid", 5), ("short", 900), ("over", 100), ("exact", 60), ("free", 0)]
    items = [("split", "i1", 600), ("split", "i2", 400), *((o, f"{o}-item", c) for o, c in orders[1:])]
    pays = [("p1", "split", 700, "captured"), ("p2", "split", 300, " Captured "), ("p3", "twice", 500, "captured"), ("p4", "twice", 500, "CAPTURED"),
            ("p5", "failed", 700, "failed"), ("p6", "short", 899, "captured"), ("p7", "over", 130, "captured"), ("p8", "exact", 60, "captured"),
            ("p8", "exact", 60, "captured"), ("p9", "open", 10, "captured"), ("q1", "stray", 10, "captured"), ("q2", None, 7, "captured"), ("q3", None, 8, None),
            ("q4", "unpaid", -5, "captured")]
    report, allocation = A.reconcile_payments(
        spark.createDataFrame([(o, f"N-{o}", c) for o, c in orders], "order_id string, order_number string, total_cents bigint"),
        spark.createDataFrame(items, "order_id string, order_item_id string, subtotal_cents bigint"),
        spark.createDataFrame([(o,) for o, _ in orders] + [("open",)], "session_id string"),
        spark.createDataFrame([(*p, T0 + dt.timedelta(minutes=i)) for i, p in enumerate(pays)],
                              "record_id string, session_id string, amount_cents bigint, status string, created_at timestamp").distinct())
    got = {r.order_id: r for r in report.collect()}
    assert {k: r.status for k, r in got.items()} == {
        "split": "split", "twice": "paid_twice", "failed": "payment_failed", "unpaid": "unpaid", "short": "underpaid", "over": "overpaid",
        "exact": "matched", "free": "matched", "open": "not_checked_out", "stray": "unknown_cart", None: "unknown_cart"}
    assert (got["short"].open_cents, got["over"].surplus_cents, got["twice"].surplus_cents, got[None].captured_cents) == (1, 30, 500, 7)
    covered = {(r.bill_id, r.payment_id, r.cents) for r in allocation.filter("order_id = 'split'").collect()}
    assert covered == {("i1", "p1", 600), ("i2", "p1", 100), ("i2", "p2", 300)}


def test_reports_keep_all_money(spark, sf001):
    report = jobs.payment_reconcile(spark, sf001)
    rows = report.collect()
    captured = spark.read.parquet(f"{sf001}/account_records.parquet").filter("kind = 'payment' and lower(trim(status)) = 'captured' and amount_cents > 0")
    assert sum(r.captured_cents for r in rows) == captured.dropDuplicates(["record_id"]).selectExpr("sum(amount_cents)").first()[0]
    for r in rows:
        assert r.captured_cents - r.surplus_cents == (r.total_cents or 0) - r.open_cents
    assert {"matched", "split", "paid_twice", "unpaid"} <= {r.status for r in rows}


def redeemed_plainly(balances, rows):
    out, left = {}, {c: max(0, b or 0) for c, b in balances}
    for record, customer, at, points in sorted(set(rows), key=lambda r: (r[2], r[0])):
        if customer not in left:
            out[record] = (None, "unknown_shopper")
        elif points is None or points <= 0:
            out[record] = (None, "invalid_points")
        else:
            fits = points <= left[customer]
            left[customer] -= points if fits else 0
            out[record] = (left[customer], "redeemed" if fits else "not_enough_points")
    return out


def test_points_equal_a_row_by_row_replay(spark):
    rng = random.Random(1)
    balances = [("shared", 9000), ("a", 100), ("b", None), ("c", -5)]
    rows = [(f"r{i:04}", rng.choice(["shared"] * 6 + ["a", "b", "c", "x", None]), T0 + dt.timedelta(hours=rng.randrange(300)), rng.choice([None, 0, -1, *range(1, 400, 7)]))
            for i in range(600)]
    rows += rows[:20]
    got = A.redeem_points(spark.createDataFrame(balances, "customer_id string, points_balance bigint"),
                          spark.createDataFrame([(r, c, None, t, p) for r, c, t, p in rows], "record_id string, customer_id string, session_id string, created_at timestamp, points bigint"),
                          block=16)
    got = [(r.record_id, (r.balance_after, r.outcome)) for r in got.collect()]
    assert len(got) == 600 and dict(got) == redeemed_plainly(balances, rows)


def test_points_of_the_tables_equal_a_replay(spark, sf001):
    got = {r.record_id: (r.balance_after, r.outcome) for r in jobs.loyalty_points_redeem(spark, sf001).collect()}
    customers = spark.read.parquet(f"{sf001}/customers.parquet").select("customer_id", "points_balance").collect()
    rows = spark.read.parquet(f"{sf001}/account_records.parquet").filter("kind = 'redemption'").select("record_id", "customer_id", "created_at", "points").collect()
    assert got == redeemed_plainly([tuple(c) for c in customers], [tuple(r) for r in rows])


def test_balance_map_equals_redemptions_one_by_one():
    rng = np.random.default_rng(2)
    for _ in range(30):
        points = rng.integers(1, 40, 25)
        floors, spent = A.balance_map(points, 200)
        for balance in range(201):
            left = balance
            for p in points:
                left -= p if p <= left else 0
            assert balance - spent[np.searchsorted(floors, balance, side="right") - 1] == left


def merge(base, change):
    for name, value in change.items():
        if isinstance(value, dict) and isinstance(base.get(name), dict):
            merge(base[name], value)
        else:
            base[name] = value
    return base


def test_profiles_equal_deep_merges_one_by_one(spark):
    rng = random.Random(3)

    def settings(depth):
        value = lambda: rng.choice([1, True, None, "x", [1, {"a": 2}], {}, 2.5]) if depth == 0 or rng.random() < 0.5 else settings(depth - 1)
        return {rng.choice("abc"): value() for _ in range(rng.randrange(3))}

    customers = [(f"c{i}", ("fair", None, "warm", 3), rng.choice([None, json.dumps(settings(2))])) for i in range(40)]
    updates = [(f"u{i:04}", f"c{rng.randrange(42)}", T0 + dt.timedelta(hours=rng.randrange(50)), rng.choice([None, (None, "dry", None, rng.randrange(9))]),
                rng.choice([None, "{broken", "[1]", *[json.dumps(settings(3)) for _ in range(9)]])) for i in range(400)]
    got = A.update_profiles(spark.createDataFrame(customers, f"customer_id string, skin_profile {PROFILE}, preferences string"),
                            spark.createDataFrame(updates + updates[:9], f"record_id string, customer_id string, created_at timestamp, skin_profile {PROFILE}, preferences string"))
    rows = {r.customer_id: r for r in got.collect()}
    assert len(rows) == len(customers)
    for customer, skin, stored in customers:
        own = sorted((u for u in updates if u[1] == customer), key=lambda u: (u[2], u[0]))
        want, skin, broken = json.loads(stored or "{}"), list(skin), 0
        for *_, change, text in own:
            skin = [new if new is not None else old for old, new in zip(skin, change or [None] * 4)]
            if text in ("{broken", "[1]"):
                broken += 1
            elif text:
                merge(want, json.loads(text))
        r = rows[customer]
        assert json.loads(r.preferences or "{}") == want and [r[f] for f in A.SKIN_FIELDS] == skin
        assert (r.changes, r.broken_preferences) == (len(own), broken)
