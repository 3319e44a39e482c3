"""Payments, loyalty points and profile changes of shopper accounts.

Each job reads records that may come repeated, late or broken, and reports
what it could not use.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from glowgrid.operators.indexing import number_within

# ---------------------------------------------------------------- payments


def allocate(bills: DataFrame, payments: DataFrame, key: str) -> DataFrame:
    """Which payment covers which bill, in order, per ``key``.

    ``bills``: (key, bill_id, cents); ``payments``: (key, payment_id,
    created_at, cents). Bills stand end to end by id, and so do payments by
    time; a payment covers the bills that it lies over. Returns
    (key, bill_id, payment_id, cents): without a payment, that part of the
    bill is open, and without a bill, that part of the payment is surplus.

    The ends of all bills and payments are sorted together, so the work grows
    with their number, not with their pairs. Amounts of 0 or less cover nothing.
    """

    def ends(rows: DataFrame, name: str, *order: str) -> DataFrame:
        so_far = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return rows.filter("cents > 0").select(key, F.sum("cents").over(so_far).alias("end"), F.col(name))

    cuts = ends(bills, "bill_id", "bill_id").unionByName(ends(payments, "payment_id", "created_at", "payment_id"), allowMissingColumns=True)
    cuts = cuts.groupBy(key, "end").agg(F.max("bill_id").alias("bill_id"), F.max("payment_id").alias("payment_id"))
    back = Window.partitionBy(key).orderBy(F.desc("end"))
    # The stretch before a cut belongs to the bill and the payment that end next.
    owner = lambda name: F.last(name, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    return cuts.select(key, owner("bill_id").alias("bill_id"), owner("payment_id").alias("payment_id"),
                       (F.col("end") - F.lead("end", 1, 0).over(back)).alias("cents"))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Payments once each, with their status in lower case and without blanks."""
    return payments.dropDuplicates(["record_id"]).withColumn("status", F.lower(F.trim("status")))


def reconcile_payments(orders: DataFrame, items: DataFrame, carts: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare captured payments with the orders they pay for.

    ``orders``: (order_id, order_number, total_cents), where an order has the
    id of its cart; ``items``: (order_id, order_item_id, subtotal_cents);
    ``carts``: (session_id) of all carts; ``payments``: (record_id,
    session_id, amount_cents, status, created_at).

    Returns a report and the allocation of payments to order items. The
    report has one row per order and per other cart that was paid for, with
    a status: matched, split (several payments make up the total), underpaid,
    overpaid, paid_twice (a payment came when nothing was open), unpaid,
    payment_failed (nothing but failed or open payments), not_checked_out, or
    unknown_cart. Payments that name no cart share one row.
    """
    p = clean_payments(payments)
    captured = p.filter("status = 'captured'").select(
        F.col("session_id").alias("order_id"), F.col("record_id").alias("payment_id"), "created_at", F.col("amount_cents").alias("cents"))
    bills = items.select("order_id", F.col("order_item_id").alias("bill_id"), F.col("subtotal_cents").alias("cents"))
    allocation = allocate(bills, captured, "order_id")
    sums = allocation.groupBy("order_id").agg(
        F.sum(F.when(F.col("payment_id").isNull(), F.col("cents"))).alias("open_cents"),
        F.sum(F.when(F.col("bill_id").isNull(), F.col("cents"))).alias("surplus_cents"),
        F.countDistinct(F.when(F.col("bill_id").isNotNull(), F.col("payment_id"))).alias("useful"))
    tried = p.groupBy(F.col("session_id").alias("order_id")).agg(
        F.count_if(F.expr("status = 'captured' and amount_cents > 0")).alias("captures"),
        F.count_if(F.expr("status is distinct from 'captured'")).alias("other_payments"),
        F.sum(F.expr("if(status = 'captured' and amount_cents > 0, amount_cents, 0)")).alias("captured_cents"))
    known = carts.select(F.col("session_id").alias("order_id"), F.lit(True).alias("known"))
    ordered = orders.select("order_id", "order_number", "total_cents")
    same = F.col("o.order_id").eqNullSafe(F.col("t.order_id"))
    both = ordered.alias("o").join(tried.alias("t"), same, "full_outer").select(
        F.coalesce("o.order_id", "t.order_id").alias("order_id"), "order_number", "total_cents", "captures", "other_payments", "captured_cents")
    both = both.join(sums, "order_id", "left").join(known, "order_id", "left").na.fill(
        0, ["captures", "other_payments", "captured_cents", "open_cents", "surplus_cents", "useful"])
    status = (
        F.when(F.col("total_cents").isNull(), F.when(F.col("known"), "not_checked_out").otherwise("unknown_cart"))
        .when((F.col("captures") == 0) & (F.col("total_cents") > 0), F.when(F.col("other_payments") > 0, "payment_failed").otherwise("unpaid"))
        .when(F.col("open_cents") > 0, "underpaid")
        .when(F.col("useful") < F.col("captures"), "paid_twice")
        .when(F.col("surplus_cents") > 0, "overpaid")
        .when(F.col("captures") > 1, "split").otherwise("matched"))
    report = both.select("order_id", "order_number", "total_cents", "captures", "other_payments", "captured_cents", "open_cents", "surplus_cents", status.alias("status"))
    return report, allocation


# ---------------------------------------------------------------- points

# Redemptions of one shopper that a task follows one after the other.
POINT_BLOCK = 2048
REDEMPTION = "record_id string, customer_id string, session_id string, created_at timestamp, points bigint, balance_after bigint, outcome string"


def balance_map(points: np.ndarray, highest: int) -> tuple[np.ndarray, np.ndarray]:
    """What a run of redemptions does to any balance from 0 to ``highest``: (floors, spent).

    A balance from floors[i] on, but below floors[i + 1], is lowered by
    spent[i]. A redemption above the balance is left out, so each one splits
    the ranges where it is affordable only in part.
    """
    floors, spent = np.array([0]), np.array([0])
    for p in points[(points > 0) & (points <= highest)].tolist():
        ends = np.append(floors[1:], highest + 1)
        # From this balance on, the redemption is affordable within each range.
        bar = np.clip(p + spent, floors, ends)
        floors, spent = np.column_stack((floors, bar)).ravel(), np.column_stack((spent, spent + p)).ravel()
        keep = np.append(floors[1:], highest + 1) > floors
        floors, spent = floors[keep], spent[keep]
        new = np.append(True, spent[1:] != spent[:-1])
        floors, spent = floors[new], spent[new]
    return floors, spent


def _map_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        maps = [balance_map(np.asarray(p), int(h)) for p, h in zip(b["points"], b["points_balance"])]
        yield pd.DataFrame({"customer_id": b["customer_id"], "block": b["block"], "points_balance": b["points_balance"],
                            "floors": [m[0].tolist() for m in maps], "spent": [m[1].tolist() for m in maps]})


def _follow_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    balance, starts = int(rows["points_balance"].iloc[0]), []
    rows = rows.sort_values("block")
    for floors, spent in zip(rows["floors"], rows["spent"]):
        starts.append(balance)
        balance -= int(spent[np.searchsorted(floors, balance, side="right") - 1])
    return pd.DataFrame({"customer_id": rows["customer_id"], "block": rows["block"], "start": starts})


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply redemptions, sorted by shopper, block and number, one after the other."""
    at, balance = None, 0
    for b in batches:
        after, outcome = [], []
        for customer, block, start, points in zip(b["customer_id"], b["block"], b["start"], b["points"]):
            if (customer, block) != at:
                at, balance = (customer, block), start
            fits = points <= balance
            balance -= points if fits else 0
            after.append(balance)
            outcome.append("redeemed" if fits else "not_enough_points")
        yield b.assign(balance_after=after, outcome=outcome)[[c.split()[0] for c in REDEMPTION.split(", ")]]


def redeem_points(customers: DataFrame, redemptions: DataFrame, block: int = POINT_BLOCK) -> DataFrame:
    """Apply point redemptions to shopper balances in time order; one above the balance changes nothing.

    ``redemptions``: (record_id, customer_id, session_id, created_at,
    points); equal record ids are copies. Returns each once with
    ``balance_after`` and ``outcome``: redeemed, not_enough_points,
    invalid_points (null, 0 or negative) or unknown_shopper (also null), the
    last two without a balance. A missing balance counts as 0.

    A shopper's redemptions are followed in blocks of ``block`` rows. What a
    block does to any start balance is worked out for all blocks at once, and
    then only these results are followed, so that a shared account with very
    many redemptions is spread over tasks.
    """
    balances = customers.select("customer_id", F.greatest(F.coalesce("points_balance", F.lit(0)), F.lit(0)).cast("bigint").alias("points_balance"))
    rows = redemptions.select("record_id", "customer_id", "session_id", "created_at", F.col("points").cast("bigint").alias("points")).dropDuplicates(["record_id"])
    rows = rows.join(balances, "customer_id", "left")
    reason = F.when(F.col("points_balance").isNull(), "unknown_shopper").when(F.coalesce(F.col("points") <= 0, F.lit(True)), "invalid_points")
    rows = rows.withColumn("outcome", reason)
    refused = rows.filter("outcome is not null").withColumn("balance_after", F.lit(None).cast("bigint"))
    day = F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000))
    valid = number_within(rows.filter("outcome is null"), "customer_id", day, ["created_at", "record_id"], "n")
    valid = valid.withColumn("block", F.floor((F.col("n") - 1) / block).cast("int"))
    crowded = valid.filter("block > 0").select("customer_id").distinct()
    blocks = valid.join(crowded, "customer_id", "left_semi").groupBy("customer_id", "block", "points_balance").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "points"))), lambda x: x["points"]).alias("points"))  # at most ``block`` of them
    maps = blocks.mapInPandas(_map_blocks, "customer_id string, block int, points_balance bigint, floors array<bigint>, spent array<bigint>")
    starts = maps.groupBy("customer_id").applyInPandas(_follow_blocks, "customer_id string, block int, start bigint")
    ready = valid.join(starts, ["customer_id", "block"], "left").withColumn("start", F.coalesce("start", "points_balance"))
    followed = ready.repartition("customer_id", "block").sortWithinPartitions("customer_id", "block", "n").mapInPandas(_replay, REDEMPTION)
    return followed.unionByName(refused.select(followed.columns))


# ---------------------------------------------------------------- profiles

SKIN_FIELDS = ["skin_tone", "skin_type", "undertone", "monk_shade"]
SETTINGS = ArrayType(StructType().add("path", ArrayType(StringType())).add("value", StringType()))


@F.pandas_udf(SETTINGS)
def settings_of(texts: pd.Series) -> pd.Series:
    """Settings of JSON objects: the path of names to each value, and the value as JSON. Null if a text is no JSON object."""

    def walk(value: object, path: list[str]) -> Iterator[dict]:
        if isinstance(value, dict) and value:
            for name, inner in value.items():
                yield from walk(inner, [*path, name])
        else:
            yield {"path": path, "value": json.dumps(value, ensure_ascii=False)}

    def settings(text: str | None) -> list[dict] | None:
        try:
            value = json.loads(text)
        except (TypeError, ValueError, RecursionError):
            return None
        return list(walk(value, [])) if isinstance(value, dict) else None

    return texts.map(settings)


@F.pandas_udf(StringType())
def settings_text(settings: pd.Series) -> pd.Series:
    """The JSON object that has these settings."""

    def nest(rows: list[dict]) -> str:
        out: dict = {}
        for row in rows:
            *above, name = row["path"]
            place = out
            for step in above:
                place = place.setdefault(step, {})
            place[name] = json.loads(row["value"])
        return json.dumps(out, ensure_ascii=False)

    return settings.map(nest, na_action="ignore")


def merge_settings(writes: DataFrame, key: str, order: Column) -> DataFrame:
    """Merge JSON objects (``key``, ``preferences``) deeply, the latest by ``order`` winning: (key, preferences).

    Objects within objects are merged name by name; any other value, null
    and lists included, takes the place of what was there. Each write is
    taken apart into settings. A setting stays if no later write has set the
    same path, a path above it, or, for a plain value, one below it. Texts that
    are no JSON objects are left out.
    """
    one = writes.select(key, order.alias("at"), F.explode(settings_of("preferences")).alias("s")).select(key, "at", "s.path", "s.value").filter("size(path) > 0")
    steps = one.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("path")))).select(
        key, "at", "value", F.slice("path", F.lit(1), F.col("depth")).alias("path"), (F.col("depth") < F.size("path")).alias("above"), (F.col("value") == "{}").alias("bare"))
    nodes = steps.groupBy(key, "path").agg(
        F.max(F.when(~F.col("above") & ~F.col("bare"), F.col("at"))).alias("plain_at"),
        F.max(F.when(F.col("above") | F.col("bare"), F.col("at"))).alias("object_at"),
        F.max_by("value", F.when(~F.col("above"), F.col("at"))).alias("value"))
    # The last time that a plain value wiped out everything below a path.
    plain = nodes.filter("plain_at is not null").select(key, F.col("path").alias("upper"), F.col("plain_at").alias("wiped_at"))
    last = F.greatest("plain_at", "object_at")
    upper = nodes.select(key, "path", F.explode(F.sequence(F.lit(0), F.size("path") - 1)).alias("depth")).filter("depth > 0").select(
        key, "path", F.slice("path", F.lit(1), F.col("depth")).alias("upper"))
    wiped = upper.join(plain, [key, "upper"]).groupBy(key, "path").agg(F.max("wiped_at").alias("wiped_at"))
    alive = nodes.join(wiped, [key, "path"], "left").filter(F.col("wiped_at").isNull() | (F.col("wiped_at") < last))
    is_plain = F.col("plain_at").isNotNull() & (F.col("object_at").isNull() | (F.col("plain_at") > F.col("object_at")))
    kept = alive.select(key, "path", F.when(is_plain, F.col("value")).otherwise(F.lit("{}")).alias("value"))
    # Upper objects come first, so that the settings within them find their place.
    return kept.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.size("path").alias("depth"), "path", "value"))).alias("s")).select(
        key, settings_text(F.transform("s", lambda s: F.struct(s["path"].alias("path"), s["value"].alias("value")))).alias("preferences"))


def update_profiles(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply changes of skin profile and preferences to shoppers, the last write winning.

    ``updates``: (record_id, customer_id, created_at, skin_profile,
    preferences); equal record ids are copies, and of two changes at one time
    the one with the larger id is later. Skin fields that a change leaves null
    keep their value; preferences are merged as in :func:`merge_settings`.

    Returns every shopper once: customer_id, the four skin fields,
    ``preferences``, and the numbers of changes applied and of those with
    broken preferences. Changes of unknown shoppers are left out.
    """
    u = updates.select("record_id", "customer_id", "created_at", "skin_profile", "preferences").dropDuplicates(["record_id"]).join(
        customers.select("customer_id"), "customer_id", "left_semi")
    at = F.struct("created_at", "record_id")
    skin = u.groupBy("customer_id").agg(
        *[F.max_by(f"skin_profile.{f}", F.when(F.col(f"skin_profile.{f}").isNotNull(), at)).alias(f"new_{f}") for f in SKIN_FIELDS],
        F.count("*").alias("changes"),
        F.count_if(F.col("preferences").isNotNull() & F.coalesce(F.schema_of_variant(F.try_parse_json("preferences")).startswith("OBJECT") == F.lit(False), F.lit(True))).alias("broken_preferences"))
    changed = u.filter("preferences is not null").select("customer_id").distinct()
    stored = customers.join(changed, "customer_id", "left_semi").select(
        "customer_id", F.lit(None).cast("timestamp").alias("created_at"), F.lit("").alias("record_id"), "preferences")
    merged = merge_settings(stored.unionByName(u.select(stored.columns)), "customer_id", at)
    new = customers.join(skin, "customer_id", "left").join(merged.withColumnRenamed("preferences", "new_preferences"), "customer_id", "left")
    return new.select("customer_id", *[F.coalesce(f"new_{f}", f"skin_profile.{f}").alias(f) for f in SKIN_FIELDS],
                      F.coalesce("new_preferences", "preferences").alias("preferences"),
                      F.coalesce("changes", F.lit(0)).alias("changes"), F.coalesce("broken_preferences", F.lit(0)).alias("broken_preferences"))


def shopper_profiles(customers: DataFrame, updates: DataFrame, redemptions: DataFrame, carts: DataFrame, orders: DataFrame, items: DataFrame,
                     products: DataFrame, reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """What the shop knows of each shopper, one row each.

    Skin and points are those after all changes and redemptions. ``carts``,
    ``orders`` and ``items`` are those of a folded cart log; ``reviews`` and
    ``messages`` hold one row each. Every side is summed up per shopper before
    it is joined. Without data, numbers and sums are 0 and the rest is null.
    """
    spent_points = redeem_points(customers, redemptions).filter("outcome = 'redeemed'").groupBy("customer_id").agg(F.sum("points").alias("redeemed"))
    bought = orders.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("total_cents").alias("spent_cents"), F.max("checkout_ts").alias("last_order_ts"))
    brands = (items.filter("quantity > 0").join(orders.select("order_id", "customer_id"), "order_id")
              .join(products.select("product_id", F.lower(F.trim("brand")).alias("brand")), "product_id")
              .groupBy("customer_id", "brand").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
              .groupBy("customer_id").agg(F.min_by("brand", F.struct(-F.col("units"), "brand")).alias("favorite_brand")))
    open_carts = carts.filter("status = 'active'").groupBy("customer_id").agg(F.count("*").alias("open_carts"))
    rated = reviews.groupBy("customer_id").agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"))
    chats = messages.groupBy("customer_id").agg(F.countDistinct("conv_id").alias("chats"))
    out = update_profiles(customers, updates).select("customer_id", *SKIN_FIELDS).join(
        customers.select("customer_id", F.coalesce("points_balance", F.lit(0)).alias("balance")), "customer_id")
    for side in (spent_points, bought, brands, open_carts, rated, chats):
        out = out.join(side, "customer_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return out.select("customer_id", *SKIN_FIELDS, (F.col("balance") - F.coalesce("redeemed", F.lit(0))).alias("points"), count("orders"), count("spent_cents"),
                      "last_order_ts", "favorite_brand", count("open_carts"), count("reviews"), "avg_rating", count("chats"))
