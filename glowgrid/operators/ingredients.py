"""Ingredient lists flattened into ordered, normalised rows, and ingredient lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that mark a fragrance allergen in an ingredient name.
ALLERGEN_WORDS = ["fragrance", "parfum"]


def ingredient_flatten(products: DataFrame) -> DataFrame:
    """One row per (product, position) of its comma-separated ingredient list.

    Pieces are trimmed and empty pieces dropped before positions are counted;
    the normalised name is the lower-case text before the first ``(``.
    """
    pieces = F.filter(F.transform(F.split("ingredients", ","), lambda x: F.trim(x)), lambda x: x != "")
    p = products.filter(F.col("ingredients").isNotNull()).select("product_id", F.posexplode(pieces).alias("pos", "name"))
    return describe_ingredients(p, "product_id")


def describe_ingredients(named: DataFrame, *keys: str) -> DataFrame:
    """Describe ingredients (keys, ``pos`` from 0, ``name``): normalised name, active flag and allergen."""
    low = F.lower("name")
    allergen = None
    for word in ALLERGEN_WORDS:
        allergen = low.contains(word) if allergen is None else allergen | low.contains(word)
    return named.select(
        *keys, (F.col("pos") + 1).cast("int").alias("position"), F.col("name").alias("ingredient_name"),
        F.trim(F.lower(F.substring_index("name", "(", 1))).alias("normalized_name"),
        (F.col("pos") < 3).alias("is_active"), allergen.alias("is_allergen"),
        F.when(low.contains("fragrance"), F.lit("fragrance")).alias("allergen_type"))


def ingredient_product_search(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Products holding each requested ingredient (normalised-name equality).

    ``requests``: (request_id, name). The request list is joined on the
    normalised name, an equi-join that partitions by ingredient.
    """
    flat = ingredient_flatten(products).select("product_id", "position", "normalized_name")
    req = requests.select("request_id", F.lower(F.trim("name")).alias("normalized_name"))
    hits = flat.join(req, "normalized_name").groupBy("request_id", "product_id").agg(
        F.min("position").alias("position"))
    active = products.select("product_id", F.col("is_active").alias("is_active_product"))
    return hits.join(active, "product_id").select(
        F.col("request_id").cast("int"), "product_id", F.col("position").cast("int"), "is_active_product")


def allergen_products(products: DataFrame) -> DataFrame:
    """Products whose ingredient list holds an allergen."""
    return ingredient_flatten(products).filter(F.col("is_allergen")).select("product_id").distinct()
