"""Conversation jobs: product mentions in assistant text, history rebuild, feedback.

All text work is regular-expression extraction with Spark built-ins
(``regexp_extract_all`` + ``arrays_zip`` + ``posexplode``), so it runs per
row in the JVM and scales with the number of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A mention: **name** (ID: uuid) - $price, case-insensitive; the price run is optional.
MENTION_PATTERN = (r"(?i)\*\*([^*]+)\*\*\s*\(ID:\s*([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\)"
                   r"\s*-?\s*\$?([0-9.]*)")
NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# A bold name without an id behind it: list mark if any, name, and the rest up to the next bold text or line end.
BOLD_NAME = r"(?m)(^\s*[-*•]\s+)?\*\*([^*\n]+)\*\*(?!\s*\(ID:)([^*\n]*)"
PRICE_BEHIND = r"^\s*[-–:]?\s*\$\s*([0-9]+(?:\.[0-9]+)?)"
TEXT_BEHIND = r"^\s*[-–:]\s*\p{L}"
MAX_FALLBACK = 8


def _number_or(run: Column, empty_value, bad_value) -> Column:
    return (F.when(run == "", F.lit(empty_value)).when(run.rlike(NUMBER), run.cast("double"))
            .otherwise(F.lit(bad_value)).cast("double"))


def product_mentions(conversations: DataFrame) -> DataFrame:
    """Mentions written as bold name, product id and optional price in assistant turns."""
    a = conversations.filter((F.col("role") == "assistant") & F.col("text").isNotNull())

    def ex(group):
        return F.regexp_extract_all("text", F.lit(MENTION_PATTERN), group)

    m = a.select("conv_id", "turn", F.posexplode(F.arrays_zip(ex(1).alias("n"), ex(2).alias("i"), ex(3).alias("p")))
                 .alias("pos", "m"))
    return m.select(
        "conv_id", "turn", (F.col("pos") + 1).cast("int").alias("mention_seq"), F.trim("m.n").alias("name"),
        F.lower("m.i").alias("product_id"), _number_or(F.col("m.p"), 0.0, None).alias("price"))


def resolve_mentions(mentions: DataFrame, products: DataFrame) -> DataFrame:
    """Mentions joined to the catalog by exact product_id, with a minimal row from the text otherwise."""
    p = products.select("product_id", F.col("name").alias("c_name"), "brand", "current_price",
                        F.lit(True).alias("_hit"))
    j = mentions.join(p, "product_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("conv_id", "turn", "mention_seq", "product_id", hit.alias("in_catalog"),
                    F.when(hit, F.col("c_name")).otherwise(F.col("name")).alias("name"),
                    F.when(hit, F.col("brand")).alias("brand"),
                    F.when(hit, F.col("current_price").cast("double")).otherwise(F.col("price")).alias("price"))


def _plain(name) -> Column:
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def fallback_mentions(conversations: DataFrame, products: DataFrame) -> DataFrame:
    """Products that assistant turns name in bold without an id.

    A bold name counts if it holds a word that ends some catalog name (such as
    "lipstick"). Names with a price behind them are taken first; a turn
    without any gives names with a description, else names in a list, at
    most eight. The brand is a guess: the first (by name) that sells a
    product so named, else null. Returns conv_id, turn, mention_seq, name,
    brand and price.
    """
    text = conversations.filter((F.col("role") == "assistant") & F.col("text").isNotNull())
    found = F.arrays_zip(*[F.regexp_extract_all("text", F.lit(BOLD_NAME), i).alias(n) for i, n in enumerate(("mark", "name", "rest"), 1)])
    rows = text.select("conv_id", "turn", F.posexplode(found).alias("pos", "m")).select(
        "conv_id", "turn", "pos", F.trim("m.name").alias("name"), _plain("m.name").alias("plain"),
        F.nullif(F.regexp_extract("m.rest", PRICE_BEHIND, 1), F.lit("")).cast("double").alias("price"),
        F.col("m.rest").rlike(TEXT_BEHIND).alias("described"), (F.col("m.mark") != "").alias("listed"))
    kind = F.when(F.col("price").isNotNull(), 1).when(F.col("described"), 2).when(F.col("listed"), 3)
    catalog = products.filter(F.col("name").isNotNull()).select(_plain("name").alias("plain"), F.trim("brand").alias("brand"))
    nouns = catalog.select(F.element_at(F.split("plain", " "), -1).alias("word")).distinct()
    named = (rows.withColumn("kind", kind).filter("kind is not null")
             .withColumn("word", F.explode(F.array_distinct(F.split("plain", " ")))).join(nouns, "word", "left_semi")
             .drop("word").distinct())
    # A turn's names come from one text, so they fit in one row.
    per_turn = named.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(F.struct("kind", "pos", "name", "plain", "price"))).alias("all"))
    chosen = F.slice(F.filter("all", lambda m: m["kind"] == F.col("all")[0]["kind"]), 1, MAX_FALLBACK)
    return (per_turn.select("conv_id", "turn", F.posexplode(chosen).alias("seq", "m"))
            .select("conv_id", "turn", (F.col("seq") + 1).cast("int").alias("mention_seq"), "m.name", "m.plain", "m.price")
            .join(catalog.groupBy("plain").agg(F.min("brand").alias("brand")), "plain", "left")
            .select("conv_id", "turn", "mention_seq", "name", "brand", "price"))


def history_clean(conversations: DataFrame) -> DataFrame:
    """Each conversation's kept turns (non-blank text) as an array sorted by turn, role, text."""
    kept = conversations.filter(F.col("text").isNotNull() & ~F.col("text").rlike(r"(?U)^\s*$"))
    g = kept.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    return g.select("conv_id", "messages", F.size("messages").cast("int").alias("message_count"))


def feedback_last_write(feedback: DataFrame) -> DataFrame:
    """Last rating per message: (message_id, rating, ts) -> latest by ts, then arrival order column ``seq``."""
    return feedback.groupBy("message_id").agg(
        F.max_by(F.struct("rating", "ts"), F.struct("ts", "seq")).alias("last")).select(
        "message_id", F.col("last.rating").alias("rating"), F.col("last.ts").alias("rated_at"))
