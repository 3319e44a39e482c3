"""Cart event log folded into carts, items, rejected events and orders.

The cart procedures of a transactional store are replayed for all carts at
once. Instead of a per-cart loop, every rule becomes a join or aggregate on
the event order key ``(event_ts, event_id)``:

* a cart exists from its first ``create`` and is completed at the first
  checkout after it (``k_ord``); later events on it are rejected;
* events without a session go to the customer's latest-created cart that is
  active at their time;
* an item lives from its applied ``add_item`` (``a_ord``) until the first
  applied removal (``r_ord``); updates in between set its quantity, the last
  one wins.

All steps are keyed by session, customer, item or product reference, so they
partition across the cluster. Only customers with events that name no cart are
followed one after the other, as a stream of sorted rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowgrid.operators.indexing import number_within
from glowgrid.session import materialize

OPS = ["create", "add_item", "update_quantity", "remove_item", "checkout"]


def _ord(ts="event_ts", eid="event_id"):
    return F.struct(F.col(ts).alias("ts"), F.col(eid).alias("id"))


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event once (repeated deliveries share their event_id and are equal)."""
    return events.dropDuplicates(["event_id"])


# ---------------------------------------------------------------- products

def resolve_product_refs(refs: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve free-text product references to one product each.

    Tiers: product_id equal ignoring case; else name equal ignoring case;
    else name containing the reference (literally, ignoring case). Within a
    tier the smallest name, then product_id, wins. The containment tier is an
    equi-join on the reference's first three characters against a character
    n-gram index of names, restricted to the n-grams that references need.

    ``refs``: one column ``ref`` (distinct values). Returns (ref, product_id).
    """
    refs = refs.select("ref").filter(F.col("ref").isNotNull()).distinct()
    p = products.select("product_id", "name").filter(F.col("name").isNotNull() | F.col("product_id").isNotNull())
    p = p.withColumn("lname", F.lower("name"))
    lref = refs.withColumn("lref", F.lower("ref"))
    t1 = lref.join(p.withColumn("lref", F.lower("product_id")), "lref").select(
        "ref", F.lit(1).alias("tier"), "name", "product_id")
    t2 = lref.join(p.withColumn("lref", F.col("lname")), "lref").select(
        "ref", F.lit(2).alias("tier"), "name", "product_id")
    exact = t1.unionByName(t2)
    rest = lref.join(exact.select("ref").distinct(), "ref", "left_anti")
    rest = rest.withColumn("gram", F.substring("lref", 1, 3))
    needed = rest.select("gram").distinct()
    # n-gram index of names: every substring of length 1..3 plus the empty string.
    n = F.length("lname")
    idx = p.filter(F.col("lname").isNotNull()).select(
        "product_id", "name", "lname",
        F.explode(F.array_union(
            F.array(F.lit("")),
            F.flatten(F.transform(F.array(F.lit(1), F.lit(2), F.lit(3)), lambda ln: F.transform(
                F.sequence(F.lit(1), F.greatest(n - ln + 1, F.lit(1))), lambda i: F.substring("lname", i, ln)))),
        )).alias("gram"))
    idx = idx.filter(F.length("gram") <= n).join(needed, "gram", "left_semi")
    t3 = (rest.join(idx, "gram").filter(F.col("lname").contains(F.col("lref")))
          .select("ref", F.lit(3).alias("tier"), "name", "product_id"))
    allc = exact.unionByName(t3)
    best = allc.groupBy("ref").agg(F.min(F.struct("tier", "name", "product_id")).alias("b"))
    return best.select("ref", F.col("b.product_id").alias("product_id"))


# ---------------------------------------------------------------- fold

def _creates(ev: DataFrame) -> DataFrame:
    c = ev.filter((F.col("op") == "create") & F.col("session_id").isNotNull())
    return c.groupBy("session_id").agg(
        F.min_by(F.struct("customer_id", F.col("event_ts").alias("created_ts")), _ord()).alias("c"),
        F.min(_ord()).alias("c_ord")).select("session_id", "c.customer_id", "c.created_ts", "c_ord")


def _completions(checkouts: DataFrame, carts: DataFrame) -> DataFrame:
    """First checkout after each cart's create: the applied one.

    ``checkouts``: (session_id, ord, idempotency_key, event_ts) with the cart
    each checkout was resolved to.
    """
    ck = checkouts.join(carts.select("session_id", "c_ord"), "session_id").filter(F.col("ord") > F.col("c_ord"))
    return ck.groupBy("session_id").agg(
        F.min_by(F.struct("ord", "idempotency_key", "event_ts"), F.col("ord")).alias("k")
    ).select("session_id", F.col("k.ord").alias("k_ord"), F.col("k.idempotency_key").alias("checkout_key"),
             F.col("k.event_ts").alias("checkout_ts"))


def _resolve_sessionless(ev: DataFrame, carts: DataFrame) -> DataFrame:
    """Cart of events naming only a customer: the latest-created cart active at the event.

    A checkout of this kind completes the cart it finds, which decides what
    the customer's next event finds, so these customers' creates, checkouts
    and events are followed in time order. Rows stream through sorted; only
    the open carts of the customer at hand are held.
    """
    need = ev.filter(F.col("session_id").isNull() & F.col("customer_id").isNotNull() & (F.col("op") != "create")) \
        .select("customer_id", "ord", "op", F.lit(None).cast("string").alias("cart"), "event_id")
    known = carts.join(need.select("customer_id").distinct(), "customer_id", "left_semi")
    no_event = F.lit(None).cast("long").alias("event_id")
    opened = known.select("customer_id", F.col("c_ord").alias("ord"), F.lit("create").alias("op"),
                          F.col("session_id").alias("cart"), no_event)
    closed = known.filter(F.col("k_ord").isNotNull()).select(
        "customer_id", F.col("k_ord").alias("ord"), F.lit("completed").alias("op"),
        F.col("session_id").alias("cart"), no_event)
    timeline = need.unionByName(opened).unionByName(closed)
    return (timeline.repartition("customer_id").sortWithinPartitions("customer_id", "ord")
            .select("customer_id", "op", "cart", "event_id").mapInPandas(_follow_customers, "event_id long, cart string"))


def _follow_customers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay sorted customer timelines; yields the cart each customer-only event finds."""
    customer, active, completed = None, [], set()
    for batch in batches:
        found = []
        for who, op, cart, event in zip(batch["customer_id"], batch["op"], batch["cart"], batch["event_id"]):
            if who != customer:
                customer, active, completed = who, [], set()
            if op == "create":
                active.append(cart)
            elif op == "completed":
                completed.add(cart)
            else:
                while active and active[-1] in completed:
                    active.pop()
                if active:
                    found.append((int(event), active[-1]))
                    if op == "checkout":
                        active.pop()
        yield pd.DataFrame(found, columns=["event_id", "cart"])


class CartFold:
    """The folded state of a cart event log; each attribute is a DataFrame."""

    def __init__(self, events: DataFrame, products: DataFrame):
        ev = materialize(distinct_events(events).withColumn("ord", _ord()))
        created = _creates(ev)
        ck_cols = ["ord", "idempotency_key", "event_ts"]
        named_ck = ev.filter((F.col("op") == "checkout") & F.col("session_id").isNotNull()).select(
            "session_id", *ck_cols)
        carts0 = created.join(_completions(named_ck, created), "session_id", "left")
        acts = ev.filter(F.col("op").isin(OPS[1:]))
        sessionless = _resolve_sessionless(acts, carts0)
        acts = materialize(acts.join(sessionless, "event_id", "left").withColumn(
            "cart", F.coalesce(F.col("session_id"), F.col("cart"))))
        # Checkouts that named only a customer complete the cart they resolved to.
        all_ck = named_ck.unionByName(acts.filter((F.col("op") == "checkout") & F.col("session_id").isNull()
                                                  & F.col("cart").isNotNull())
                                      .select(F.col("cart").alias("session_id"), *ck_cols))
        carts = materialize(created.join(_completions(all_ck, created), "session_id", "left"))
        acts = acts.join(carts.select(F.col("session_id").alias("cart"), "c_ord", "k_ord"), "cart", "left")
        exists = F.col("c_ord").isNotNull() & (F.col("c_ord") < F.col("ord"))
        after = exists & F.col("k_ord").isNotNull() & (F.col("k_ord") < F.col("ord"))
        acts = acts.withColumn("pre_reason", F.when(after, "after_checkout").when(~exists, "session_not_found"))
        live = acts.filter(F.col("pre_reason").isNull())

        adds = live.filter(F.col("op") == "add_item")
        resolved = resolve_product_refs(adds.select(F.col("product_ref").alias("ref")), products)
        prices = products.select("product_id", F.round(F.col("current_price") * 100).cast("long").alias("unit_cents"))
        adds = materialize(adds.join(resolved.withColumnRenamed("ref", "product_ref"), "product_ref", "left")
                           .join(prices, "product_id", "left"))
        items = adds.filter(F.col("product_id").isNotNull()).select(
            "item_id", "cart", F.col("ord").alias("a_ord"), "product_id", "variant_id",
            F.col("quantity").alias("add_qty"), "unit_cents")

        changes = live.filter(F.col("op").isin("update_quantity", "remove_item")).select(
            "event_id", "op", "item_id", "cart", "ord", "quantity")
        matched = changes.join(items.select("item_id", F.col("cart").alias("i_cart"), "a_ord"), "item_id", "left") \
            .withColumn("hit", F.col("a_ord").isNotNull() & (F.col("i_cart") == F.col("cart"))
                        & (F.col("a_ord") < F.col("ord")))
        first_remove = (matched.filter(F.col("hit") & (F.col("op") == "remove_item"))
                        .groupBy("item_id").agg(F.min("ord").alias("r_ord")))
        matched = materialize(matched.join(first_remove, "item_id", "left").withColumn(
            "applied", F.col("hit") & (F.col("r_ord").isNull() | (F.col("ord") <= F.col("r_ord")))))
        last_qty = (matched.filter(F.col("applied") & (F.col("op") == "update_quantity"))
                    .groupBy("item_id").agg(F.max_by(F.struct("quantity"), "ord").alias("upd")))
        items = (items.join(first_remove, "item_id", "left").join(last_qty, "item_id", "left")
                 .withColumn("quantity", F.when(F.col("upd").isNotNull(), F.col("upd.quantity"))
                             .otherwise(F.col("add_qty"))))
        self.items = materialize(items.filter(F.col("r_ord").isNull()).select(
            F.col("cart").alias("session_id"), "item_id", "product_id", "variant_id",
            F.col("quantity").cast("int"), F.col("unit_cents").alias("unit_price_cents"),
            (F.col("unit_cents") * F.col("quantity")).alias("subtotal_cents")))

        rej_pre = acts.filter(F.col("pre_reason").isNotNull()).select(
            "event_id", "op", "session_id", "customer_id", F.col("pre_reason").alias("reason"))
        rej_prod = adds.filter(F.col("product_id").isNull()).select(
            "event_id", "op", "session_id", "customer_id", F.lit("product_not_found").alias("reason"))
        rej_item = (matched.filter(~F.col("applied")).select("event_id")
                    .join(live.select("event_id", "op", "session_id", "customer_id"), "event_id")
                    .select("event_id", "op", "session_id", "customer_id", F.lit("item_not_found").alias("reason")))
        self.rejects = rej_pre.unionByName(rej_prod).unionByName(rej_item)

        totals = self.items.groupBy("session_id").agg(
            F.count("*").alias("item_count"), F.sum(F.col("quantity").cast("long")).alias("total_units"),
            F.sum("subtotal_cents").alias("subtotal_cents"))
        cs = carts.join(totals, "session_id", "left")
        self.carts = (cs.select(
            "session_id", "customer_id",
            F.when(F.col("k_ord").isNotNull(), "completed").otherwise("active").alias("status"),
            F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
            F.coalesce("total_units", F.lit(0)).cast("long").alias("total_units"),
            F.coalesce("subtotal_cents", F.lit(0)).cast("long").alias("subtotal_cents"),
            F.coalesce("subtotal_cents", F.lit(0)).cast("long").alias("total_cents"),
            "created_ts", "checkout_ts", "checkout_key"))

    def sessions(self) -> DataFrame:
        return self.carts.select("session_id", "customer_id", "status", "item_count", "total_units",
                                 "subtotal_cents", "total_cents")

    def cart_items(self) -> DataFrame:
        return self.items

    def rejected(self) -> DataFrame:
        return self.rejects

    def get_carts(self) -> DataFrame:
        """Each cart with its items nested and sorted by item_id (empty array, never null)."""
        nested = self.items.groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct(
            "item_id", "product_id", "quantity", "unit_price_cents", "subtotal_cents"))).alias("items"))
        empty = F.array().cast("array<struct<item_id:string,product_id:string,quantity:int,"
                               "unit_price_cents:bigint,subtotal_cents:bigint>>")
        return self.carts.join(nested, "session_id", "left").select(
            "session_id", "customer_id", "status", F.coalesce("items", empty).alias("items"),
            F.col("item_count").cast("int"), "subtotal_cents", "total_cents")

    def orders(self) -> DataFrame:
        """One confirmed order per completed cart, with a deterministic order number."""
        c = self.carts.filter(F.col("status") == "completed")
        day = F.date_format(F.date_from_unix_date(
            F.floor(F.unix_micros("checkout_ts") / F.lit(86_400_000_000)).cast("int")), "yyyyMMdd")
        number = F.concat(F.lit("ORD-"), day, F.lit("-"), F.substring(F.md5("session_id"), 1, 6))
        zero = F.lit(0).cast("long")
        return c.select(
            F.col("session_id").alias("order_id"), number.alias("order_number"), "customer_id",
            F.lit("confirmed").alias("status"), "subtotal_cents", zero.alias("tax_cents"),
            zero.alias("shipping_cents"), zero.alias("discount_cents"), "total_cents",
            (F.col("total_cents").cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("total_dollars"),
            "checkout_ts", F.col("checkout_key").alias("idempotency_key"))

    def order_items(self) -> DataFrame:
        done = self.carts.filter(F.col("status") == "completed").select("session_id")
        return self.items.join(done, "session_id", "left_semi").select(
            F.col("session_id").alias("order_id"), F.col("item_id").alias("order_item_id"), "product_id",
            "variant_id", "quantity", "unit_price_cents", "subtotal_cents")


# ---------------------------------------------------------------- reports

def metrics_by_status(fold: CartFold) -> DataFrame:
    """Cart metric view per cart status."""
    carts = fold.sessions()
    items = fold.cart_items().groupBy("session_id").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    orders = fold.orders().select(F.col("order_id"), F.col("order_id").alias("session_id"),
                                  F.col("total_cents").alias("order_cents"))
    j = carts.join(items, "session_id", "left").join(orders, "session_id", "left")
    return j.groupBy("status").agg(
        F.countDistinct("session_id").alias("cart_count"),
        F.countDistinct(F.when(F.col("status") == "completed", F.col("session_id"))).alias("completed_cart_count"),
        F.avg(F.col("total_cents") / 100.0).alias("avg_cart_value"),
        F.sum("units").alias("total_items"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum(F.col("order_cents") / 100.0).alias("total_revenue"))


def best_sellers(fold: CartFold, products: DataFrame, k: int = 20) -> DataFrame:
    """Top-k products by units sold, with order counts."""
    oi = fold.order_items().groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.countDistinct("order_id").alias("orders"))
    order = [F.col("units").desc(), F.col("product_id")]
    top = oi.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    p = products.select("product_id", "name", "brand")
    return top.join(p, "product_id", "left").select(
        F.col("rank").cast("int"), "product_id", "name", "brand", "units", "orders")


def purchase_history(fold: CartFold) -> DataFrame:
    """Each known shopper's orders in time order with totals and item counts."""
    o = fold.orders().filter(F.col("customer_id").isNotNull())
    it = fold.order_items().groupBy("order_id").agg(
        F.count("*").alias("item_count"), F.sum(F.col("quantity").cast("long")).alias("units"))
    day = F.floor(F.unix_micros("checkout_ts") / F.lit(86_400_000_000))
    o = number_within(o, "customer_id", day, ["checkout_ts", "order_id"], "order_seq")
    return o.join(it, "order_id", "left").select(
        "customer_id", "order_seq", "order_id", "order_number",
        "checkout_ts", "total_cents", F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"))


def checkout_conversion(events: DataFrame, within_hours: int = 24) -> DataFrame:
    """Whether each created cart checked out within ``within_hours`` of its creation."""
    ev = distinct_events(events)
    created = ev.filter((F.col("op") == "create") & F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("event_ts").alias("created_ts"))
    ck = ev.filter((F.col("op") == "checkout") & F.col("session_id").isNotNull()).select("session_id", "event_ts")
    first = (ck.join(created, "session_id").filter(F.col("event_ts") >= F.col("created_ts"))
             .groupBy("session_id").agg(F.min("event_ts").alias("first_checkout_ts")))
    j = created.join(first, "session_id", "left")
    conv = F.coalesce(F.col("first_checkout_ts") <= F.col("created_ts") + F.expr(f"INTERVAL {within_hours} HOURS"),
                      F.lit(False))
    return j.select("session_id", "created_ts", "first_checkout_ts", conv.alias("converted"))


def cart_abandonment(events: DataFrame, as_of: dt.datetime, gap_minutes: int = 30) -> DataFrame:
    """Carts without checkout as of ``as_of``: abandoned after ``gap_minutes`` idle, else active."""
    ts = F.lit(as_of).cast("timestamp")
    ev = distinct_events(events.filter(F.col("event_ts") < ts))
    named = ev.filter(F.col("session_id").isNotNull())
    created = named.filter(F.col("op") == "create").groupBy("session_id").agg(
        F.min_by("customer_id", _ord()).alias("customer_id"))
    checked = named.filter(F.col("op") == "checkout").select("session_id").distinct()
    last = named.groupBy("session_id").agg(F.max("event_ts").alias("last_event_ts"))
    open_carts = created.join(checked, "session_id", "left_anti").join(last, "session_id")
    idle = F.floor((F.unix_micros(ts) - F.unix_micros("last_event_ts")) / F.lit(60_000_000)).cast("long")
    return open_carts.select(
        "session_id", "customer_id", "last_event_ts", idle.alias("idle_minutes"),
        F.when(idle >= gap_minutes, "abandoned").otherwise("active").alias("status"))


def checkout_submit_dedup(events: DataFrame) -> DataFrame:
    """Checkout submits collapsed by (session, idempotency key), with repeat indicators."""
    ck = distinct_events(events.filter(F.col("op") == "checkout"))
    pairs = ck.groupBy("session_id", "idempotency_key").agg(
        F.min(_ord()).alias("first"), F.countDistinct("event_id").alias("deliveries"))
    keys = ck.groupBy("session_id").agg(F.countDistinct("idempotency_key").alias("keys_for_session"))
    return pairs.join(keys, pairs["session_id"].eqNullSafe(keys["session_id"]), "left").select(
        pairs["session_id"], "idempotency_key", F.col("first.id").alias("first_event_id"),
        F.col("first.ts").alias("first_ts"), "deliveries", "keys_for_session")


def shopper_activity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Known shoppers' events grouped into sessions split by ``gap_minutes`` of inactivity.

    Two levels keep a very active shopper from landing in one task: events
    are first sessionised within (shopper, UTC day) slices in parallel; the
    much smaller slice sessions are then chained across day boundaries, and
    each event takes its global session start through an equi-join.
    """
    gap = gap_minutes * 60_000_000
    ev = distinct_events(events.filter(F.col("customer_id").isNotNull())).select(
        "event_id", "customer_id", "session_id", "op", "event_ts",
        F.unix_micros("event_ts").alias("us"))
    ev = ev.withColumn("day", F.floor(F.col("us") / F.lit(86_400_000_000)))
    w = Window.partitionBy("customer_id", "day").orderBy("us", "event_id")
    ev = ev.withColumn("new", F.coalesce(F.col("us") - F.lag("us").over(w) >= gap, F.lit(True)))
    ev = ev.withColumn("local", F.sum(F.col("new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = ev.groupBy("customer_id", "day", "local").agg(F.min("us").alias("start"), F.max("us").alias("last"))
    w2 = Window.partitionBy("customer_id").orderBy("start")
    local = local.withColumn("prev_last", F.max("last").over(w2.rowsBetween(Window.unboundedPreceding, -1)))
    local = local.withColumn("new", F.coalesce(F.col("start") - F.col("prev_last") >= gap, F.lit(True)))
    local = local.withColumn("gstart", F.max(F.when(F.col("new"), F.col("start"))).over(
        w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    tagged = ev.join(local.select("customer_id", "day", "local", "gstart"), ["customer_id", "day", "local"])
    s = tagged.groupBy("customer_id", "gstart").agg(
        F.max("us").alias("last"), F.count("*").alias("events"),
        F.countDistinct("session_id").alias("carts"), F.max(F.col("op") == "checkout").alias("checked_out"))
    return s.select("customer_id", F.timestamp_micros("gstart").alias("session_start"),
                    F.timestamp_micros(F.col("last") + gap).alias("session_end"), "events", "carts",
                    "checked_out")


def validate_events(events: DataFrame) -> DataFrame:
    """Malformed cart events: a required field is null or the op is unknown."""
    bad = (F.col("event_id").isNull() | F.col("event_ts").isNull() | F.col("op").isNull()
           | ~F.col("op").isin(*OPS))
    return events.filter(bad)


def load_events_fail_fast(events: DataFrame) -> DataFrame:
    """Every event once, or an error naming the first malformed event (nothing is returned then)."""
    row = validate_events(events).agg(F.min("event_id").alias("e"), F.count("*").alias("n")).first()
    if row and row["n"]:
        raise ValueError(f"malformed cart event {row['e']}; batch rejected")
    return distinct_events(events)
