"""Daily facts, baskets and recommendations on made-up rows, and their sums over the tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import permutations

from glowgrid.operators import sales as SA
from glowgrid.plans import sales

DAY = lambda n, hour=12: dt.datetime(2026, 7, n, hour, tzinfo=dt.timezone.utc)


def test_daily_facts_do_not_multiply(spark):
    orders = spark.createDataFrame([("o1", DAY(1)), ("o2", DAY(1, 23)), ("o3", None)], "order_id string, checkout_ts timestamp")
    items = spark.createDataFrame([("o1", "a", 2, 200), ("o2", "a", 1, 90), ("o3", "a", 9, 900)], "order_id string, product_id string, quantity int, subtotal_cents bigint")
    mentions = spark.createDataFrame([("a", DAY(1), 0.5), ("a", DAY(1), None), ("a", DAY(3), None), ("b", None, 1.0)], "product_id string, posted_at timestamp, sentiment_score double")
    reviews = spark.createDataFrame([("a", DAY(1), 5), ("a", DAY(1), 2), ("b", DAY(2), 4)], "product_id string, created_at timestamp, rating int")
    history = spark.createDataFrame(
        [("h1", "a", None, Decimal(10), dt.date(2026, 6, 1), DAY(1)), ("h2", "a", None, Decimal(8), dt.date(2026, 7, 2), DAY(1)), ("h3", "a", None, Decimal(7), dt.date(2026, 7, 2), DAY(2)),
         ("h4", "a", "v", Decimal(1), dt.date(2026, 7, 1), DAY(1)), ("h5", "b", None, Decimal(3), dt.date(2026, 7, 3), DAY(1))],
        "history_id string, product_id string, variant_id string, price decimal(10,2), effective_date date, created_at timestamp")
    got = {(r.product_id, r.day.day): tuple(r)[2:] for r in SA.product_daily_facts(orders, items, mentions, reviews, history).collect()}
    assert got == {("a", 1): (3, 290, 2, 0.5, 2, 3.5, Decimal(10)), ("a", 3): (0, 0, 1, None, 0, None, Decimal(7)), ("b", 2): (0, 0, 0, None, 1, 4.0, None)}


def test_partners_equal_counting_all_pairs(spark):
    rng = random.Random(1)
    rows = [(f"o{rng.randrange(60)}", rng.choice("abcdefgh"), rng.choice([0, 1, 1, 2])) for _ in range(220)]
    got = {(r.product_id, r.rank): (r.partner_id, r.orders_together, round(r.share, 9)) for r in
           SA.bought_together(spark.createDataFrame(rows, "order_id string, product_id string, quantity int"), 3).collect()}
    baskets: dict[str, set] = {}
    for order, product, quantity in rows:
        if quantity:
            baskets.setdefault(order, set()).add(product)
    alone = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(x for b in baskets.values() for x in permutations(b, 2))
    want = {(a, i): (b, n, round(n / alone[a], 9)) for a in alone
            for i, (n, b) in enumerate(sorted(((n, b) for (x, b), n in pairs.items() if x == a), key=lambda x: (-x[0], x[1]))[:3], 1)}
    assert got == want


def test_recommendations_count_each_shopper_once(spark):
    messages = spark.createDataFrame([("m1", "ann", DAY(1)), ("m2", "ann", DAY(2)), ("m3", "bob", DAY(1)), ("m4", None, DAY(1)), ("m5", "cyd", DAY(1))],
                                     "record_id string, customer_id string, created_at timestamp")
    mentions = spark.createDataFrame([("m1", "a"), ("m1", "a"), ("m2", "a"), ("m3", "a"), ("m4", "a"), ("m4", "b"), ("m5", "a"), ("m5", "gone")], "record_id string, product_id string")
    orders = spark.createDataFrame([("o1", "ann", DAY(3)), ("o2", "ann", DAY(4)), ("o3", "bob", DAY(1)), ("o4", "cyd", DAY(8)), ("o5", "cyd", DAY(8, 13))], "order_id string, customer_id string, checkout_ts timestamp")
    items = spark.createDataFrame([("o1", "a", 1), ("o2", "a", 2), ("o3", "a", 1), ("o4", "a", 1), ("o5", "a", 1)], "order_id string, product_id string, quantity int")
    ratings = spark.createDataFrame([("m1", "like"), ("m4", "dislike"), ("m9", "like")], "message_id string, rating string")
    products = spark.createDataFrame([("a",), ("b",)], "product_id string")
    got = {r.product_id: tuple(r)[1:] for r in SA.recommendation_outcomes(messages, mentions, products, orders, items, ratings).collect()}
    # Bob bought at the very time of the answer, and Cyd exactly seven days later.
    assert got == {"a": (5, 3, 2, 2 / 3, 1, 1), "b": (1, 0, 0, None, 0, 1)}


def test_recommendations_over_the_tables(spark, sf001):
    rows = sales.chat_recommendation_outcomes(spark, sf001).collect()
    assert rows and all(r.buyers <= r.shoppers and r.likes + r.dislikes <= r.messages for r in rows) and any(r.buyers for r in rows)
