"""What sells: daily facts per product, products bought together, and sales after a recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowgrid.operators.social import utc_date
from glowgrid.operators.topk import top_k_per_group

FACTS = ["units_sold", "revenue_cents", "mentions", "sentiment_sum", "sentiments", "reviews", "rating_sum"]


def with_price(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the product's price on each ``day``: the last one that took effect by then, or null before the first.

    Price changes and days are merged in order, and the last price is carried
    on, so no product is paired with a calendar. Only prices of whole products
    count; of several on one date, the one entered last (then the greatest id).
    """
    changes = history.filter("variant_id is null").groupBy("product_id", F.col("effective_date").alias("day")).agg(
        F.max_by("price", F.struct("created_at", "history_id")).alias("new_price"))
    in_order = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    both = facts.withColumn("is_fact", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    return both.withColumn("price", F.last("new_price", ignorenulls=True).over(in_order)).filter("is_fact").drop("is_fact", "new_price")


def product_daily_facts(orders: DataFrame, items: DataFrame, mentions: DataFrame, reviews: DataFrame, history: DataFrame) -> DataFrame:
    """One row per product and UTC day with a sale, mention or review.

    ``orders``: (order_id, checkout_ts); ``items``: (order_id, product_id,
    quantity, subtotal_cents); ``mentions``: one row each (product_id,
    posted_at, sentiment_score); ``reviews``: one row each (product_id,
    created_at, rating). Each side is summed up by itself before they meet.
    """
    sold = items.join(orders.select("order_id", "checkout_ts"), "order_id").select(
        "product_id", utc_date("checkout_ts").alias("day"), F.col("quantity").cast("bigint").alias("units_sold"), F.col("subtotal_cents").alias("revenue_cents"))
    said = mentions.select("product_id", utc_date("posted_at").alias("day"), F.lit(1).alias("mentions"), F.col("sentiment_score").alias("sentiment_sum"),
                           F.col("sentiment_score").isNotNull().cast("int").alias("sentiments"))
    rated = reviews.select("product_id", utc_date("created_at").alias("day"), F.lit(1).alias("reviews"), F.col("rating").alias("rating_sum"))
    sides = [side.filter("day is not null").groupBy("product_id", "day").agg(*[F.sum(c).alias(c) for c in side.columns[2:]]) for side in (sold, said, rated)]
    met = sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2], allowMissingColumns=True)
    facts = met.groupBy("product_id", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FACTS])
    return with_price(facts, history).select(
        "product_id", "day", "units_sold", "revenue_cents", "mentions", F.try_divide("sentiment_sum", "sentiments").cast("double").alias("mean_sentiment"),
        "reviews", F.try_divide("rating_sum", "reviews").cast("double").alias("avg_rating"), "price")


def bought_together(items: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most orders hold as well.

    ``items``: (order_id, product_id, quantity); items without quantity don't
    count, and a product counts once per order. Ties go to the smaller id.
    """
    bought = items.filter("quantity > 0").select("order_id", "product_id").distinct()
    baskets = bought.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket")).filter("size(basket) > 1")
    # Each pair of an order is counted once, and then seen from both sides.
    first = baskets.select(F.posexplode("basket").alias("at", "product_id"), "basket")
    pairs = first.select("product_id", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("partner_id"))
    counted = pairs.groupBy("product_id", "partner_id").agg(F.count("*").alias("orders_together"))
    seen = counted.unionByName(counted.select(F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id"), "orders_together"))
    top = top_k_per_group(seen, ["product_id"], [F.desc("orders_together"), "partner_id"], k)
    orders = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    return top.join(orders, "product_id").select("product_id", "rank", "partner_id", "orders_together", (F.col("orders_together") / F.col("orders")).alias("share"))


def recommendation_outcomes(messages: DataFrame, mentions: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame, ratings: DataFrame, days: int = 7) -> DataFrame:
    """For each product that the assistant recommended, who bought it within ``days`` days, and how the answers were rated.

    ``messages``: one row each (record_id, customer_id, created_at);
    ``mentions``: (record_id, product_id); ``ratings``: (message_id, rating).
    Only mentions of products in ``products`` count.
    """
    named = mentions.select("record_id", "product_id").distinct().join(products.select("product_id"), "product_id", "left_semi").join(messages, "record_id")
    rated = ratings.select(F.col("message_id").alias("record_id"), "rating")
    told = named.join(rated, "record_id", "left").groupBy("product_id").agg(
        F.count("*").alias("messages"), F.countDistinct("customer_id").alias("shoppers"),
        F.count_if(F.col("rating") == "like").alias("likes"), F.count_if(F.col("rating") == "dislike").alias("dislikes"))
    bought = items.filter("quantity > 0").join(orders.filter("customer_id is not null").select("order_id", "customer_id", "checkout_ts"), "order_id").select(
        "customer_id", "product_id", "checkout_ts")
    delay = F.unix_micros("checkout_ts") - F.unix_micros("created_at")
    buyers = named.join(bought, ["customer_id", "product_id"]).filter((delay > 0) & (delay <= days * 86_400_000_000)).groupBy("product_id").agg(
        F.countDistinct("customer_id").alias("buyers"))
    return told.join(buyers, "product_id", "left").withColumn("buyers", F.coalesce("buyers", F.lit(0))).select(
        "product_id", "messages", "shoppers", "buyers", F.try_divide("buyers", "shoppers").alias("buyer_share"), "likes", "dislikes")
