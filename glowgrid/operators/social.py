"""Reviews and social mentions: snapshots, ratings, engagement and trends.

Mentions are re-ingested with grown counts, so most jobs first reduce the
feed to the latest snapshot per ``mention_id``. That reduction is a
``max_by`` aggregate, which Spark combines map-side: a hot product (one
product holds about a tenth of the feed) never funnels whole into one task,
because the grouping key is the mention, not the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowgrid.operators.topk import top_k_per_group

HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"


def latest_mentions(mentions: DataFrame, *columns: str) -> DataFrame:
    """One row per mention_id: the copy with the greatest ``ingested_at``.

    With ``columns``, only these and mention_id are kept, so that no other is read.
    """
    cols = ["mention_id", *columns] if columns else mentions.columns
    return (mentions.groupBy("mention_id")
            .agg(F.max_by(F.struct(*cols), F.col("ingested_at")).alias("m"))
            .select("m.*"))


def distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Reviews without repeated copies; with ``columns``, only these and review_id are kept and read."""
    return (reviews.select("review_id", *columns) if columns else reviews).dropDuplicates()


def valid_approved_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    return distinct_reviews(reviews.filter(F.col("is_approved") & F.col("rating").between(1, 5)), *columns)


def rating_summary(reviews: DataFrame, min_reviews: int = 100, min_avg: float = 4.0) -> DataFrame:
    """Average rating, review count and five-star count per product from approved reviews."""
    r = valid_approved_reviews(reviews, "product_id", "rating")
    agg = r.groupBy("product_id").agg(
        F.countDistinct("review_id").alias("review_count"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(F.col("rating") == 5, True)).alias("five_star_count"))
    return agg.withColumn("highly_rated", (F.col("avg_rating") >= min_avg) & (F.col("review_count") >= min_reviews))


def five_star_top(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most five-star approved reviews, with name and brand."""
    s = rating_summary(reviews)
    top = s.orderBy(F.col("five_star_count").desc(), F.col("product_id")).limit(k)
    top = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("five_star_count").desc(), F.col("product_id"))))
    p = products.select("product_id", "name", "brand")
    return (top.join(p, "product_id", "left")
            .select(F.col("rank").cast("int"), "product_id", "name", "brand", "five_star_count", "avg_rating"))


def reviews_by_skin_segment(reviews: DataFrame) -> DataFrame:
    """Ratings per product and reviewer skin tone, type and undertone (lower-cased, trimmed)."""
    r = valid_approved_reviews(
        reviews, "product_id", "rating", "reviewer_skin_tone", "reviewer_skin_type", "reviewer_undertone").filter(
        F.col("reviewer_skin_tone").isNotNull() & F.col("reviewer_skin_type").isNotNull()
        & F.col("reviewer_undertone").isNotNull())
    r = r.select("product_id", "review_id", "rating",
                 F.lower(F.trim("reviewer_skin_tone")).alias("skin_tone"),
                 F.lower(F.trim("reviewer_skin_type")).alias("skin_type"),
                 F.lower(F.trim("reviewer_undertone")).alias("undertone"))
    return r.groupBy("product_id", "skin_tone", "skin_type", "undertone").agg(
        F.countDistinct("review_id").alias("review_count"), F.avg("rating").alias("avg_rating"))


def engagement_by_platform(mentions: DataFrame) -> DataFrame:
    """Engagement totals per product and normalised platform from the latest snapshots."""
    m = latest_mentions(
        mentions, "product_id", "platform", "likes", "comments", "shares", "views").withColumn("platform", F.lower(F.trim("platform")))
    return m.groupBy("product_id", "platform").agg(
        F.countDistinct("mention_id").alias("mentions"),
        F.sum("likes").alias("likes"), F.sum("comments").alias("comments"),
        F.sum("shares").alias("shares"), F.sum("views").alias("views"),
        F.sum(F.col("likes") + F.col("comments") + F.col("shares")).alias("engagement"))


def approx_distinct_authors(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per product (relative error ``rsd``)."""
    return mentions.groupBy("product_id").agg(
        F.approx_count_distinct("author_handle", rsd).cast("long").alias("approx_authors"))


def daily_authors(mentions: DataFrame) -> DataFrame:
    """One mergeable sketch of the authors per product and UTC day: (product_id, day, authors).

    Sketches of any days can be merged with ``hll_union_agg``; the estimate
    of a merged sketch has a standard error of 1.6 percent.
    """
    known = mentions.filter("posted_at is not null and author_handle is not null")
    return known.groupBy("product_id", utc_date("posted_at").alias("day")).agg(F.hll_sketch_agg("author_handle", F.lit(12)).alias("authors"))


def mention_reach(daily: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """About how many different authors mentioned each product in the days up to each day, from daily sketches."""
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("day"))
    reach = [F.hll_sketch_estimate(F.hll_union_agg("authors").over(by_day.rangeBetween(1 - n, 0))).alias(f"authors_{n}d") for n in spans]
    return daily.select("product_id", "day", *reach)


def hour_start(ts) -> F.Column:
    """Start of the UTC clock hour holding ``ts`` (independent of the session time zone)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_micros(col) / F.lit(3_600_000_000)) * 3600)


def utc_date(ts) -> F.Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def hourly_mentions(snapshots: DataFrame) -> DataFrame:
    """Per (UTC hour, product): distinct mentions and mean sentiment."""
    m = snapshots.filter(F.col("posted_at").isNotNull()).withColumn("window_start", hour_start("posted_at"))
    return m.groupBy("window_start", "product_id").agg(
        F.countDistinct("mention_id").alias("velocity"),
        F.avg("sentiment_score").alias("mean_sentiment"),
        F.array_sort(F.collect_set(F.lower(F.trim("platform")))).alias("platforms"),
    ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))


def trending_hourly(mentions: DataFrame, viral_factor: float = 3.0) -> DataFrame:
    """Trending products per hour: velocity, sentiment, platforms, score, rank and viral flag.

    Score = velocity * (1 + mean sentiment); viral = velocity at least
    ``viral_factor`` times the product's mean velocity over its earlier
    windows. Both windows run on the hourly aggregate, whose size is bounded
    by products x hours, not by mentions.
    """
    h = hourly_mentions(latest_mentions(mentions, "posted_at", "product_id", "sentiment_score", "platform"))
    h = h.withColumn("score", F.col("velocity") * (1 + F.coalesce(F.col("mean_sentiment"), F.lit(0.0))))
    h = h.withColumn("trend_rank", F.rank().over(
        Window.partitionBy("window_start").orderBy(F.col("score").desc())))
    earlier = (Window.partitionBy("product_id").orderBy("window_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    h = h.withColumn("prior_mean", F.avg("velocity").over(earlier))
    h = h.withColumn("is_viral", F.coalesce(F.col("velocity") >= viral_factor * F.col("prior_mean"), F.lit(False)))
    return h.select("window_start", "window_end", "product_id", "velocity", "mean_sentiment", "platforms",
                    F.col("score").cast("double"), F.col("trend_rank").cast("int"), "is_viral")


def hashtag_top(mentions: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` hashtags per product and UTC day, with the day's total occurrences."""
    m = latest_mentions(mentions, "product_id", "posted_at", "content_text").filter(F.col("content_text").isNotNull() & F.col("posted_at").isNotNull())
    tags = m.select("product_id", utc_date("posted_at").alias("day"),
                    F.explode(F.regexp_extract_all("content_text", F.lit(HASHTAG_PATTERN), 1)).alias("tag"))
    counts = tags.groupBy("product_id", "day", F.lower("tag").alias("tag")).count()
    counts = counts.withColumn("hashtag_count", F.sum("count").over(Window.partitionBy("product_id", "day")))
    top = top_k_per_group(counts, ["product_id", "day"], [F.col("count").desc(), F.col("tag")], k, "rn")
    return top.groupBy("product_id", "day").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "tag"))), lambda x: x["tag"]).alias("top_hashtags"),
        F.first("hashtag_count").cast("long").alias("hashtag_count"))


def social_metrics_by_product(reviews: DataFrame, mentions: DataFrame) -> DataFrame:
    """Review and mention metrics per product, each aggregated on its own table first."""
    r = distinct_reviews(reviews, "product_id", "rating").groupBy("product_id").agg(
        F.countDistinct("review_id").alias("review_count"), F.avg("rating").alias("avg_rating"))
    m = latest_mentions(mentions, "product_id", "likes", "comments", "shares").groupBy("product_id").agg(
        F.countDistinct("mention_id").alias("mention_count"),
        F.sum(F.col("likes") + F.col("comments") + F.col("shares")).alias("total_engagement"))
    j = r.join(m, "product_id", "full_outer")
    return j.select("product_id", F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
                    "avg_rating", F.coalesce("mention_count", F.lit(0)).cast("long").alias("mention_count"),
                    F.col("total_engagement").cast("long"))


INFLUENCER_MIN_FOLLOWERS = 10_000


def influencer_metrics(mentions: DataFrame, min_followers: int = INFLUENCER_MIN_FOLLOWERS) -> DataFrame:
    """Per product: posts and authors among high-follower authors, their engagement, and viral hours.

    Influencer posts are the latest snapshots whose author has at least
    ``min_followers`` followers. Viral hours come from :func:`trending_hourly`
    over all mentions, so a product counts as viral from its whole feed.
    """
    snaps = latest_mentions(
        mentions, "product_id", "author_handle", "author_follower_count", "likes", "comments", "shares")
    inf = snaps.filter(F.col("author_follower_count") >= min_followers)
    per = inf.groupBy("product_id").agg(
        F.countDistinct("mention_id").alias("influencer_mention_count"),
        F.countDistinct("author_handle").alias("influencers"),
        F.sum(F.col("likes") + F.col("comments") + F.col("shares")).alias("influencer_engagement"))
    viral = trending_hourly(mentions).groupBy("product_id").agg(
        F.count(F.when(F.col("is_viral"), True)).alias("viral_hours"))
    j = per.join(viral, "product_id", "full_outer")
    return j.select("product_id", F.coalesce("influencer_mention_count", F.lit(0)).alias("influencer_mention_count"),
                    F.coalesce("influencers", F.lit(0)).alias("influencers"), "influencer_engagement",
                    F.coalesce("viral_hours", F.lit(0)).alias("viral_hours"),
                    (F.coalesce("viral_hours", F.lit(0)) > 0).alias("is_viral"))
