"""Declared schemas of the retail tables and a reader for them.

Each table lives at ``{base_dir}/{name}.parquet``. Reading with the declared
schema keeps column types fixed even when a writer drifts, and lets Spark
prune columns and push filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column types per table, in table column order.
SCHEMAS_DDL: dict[str, str] = {
    "products": (
        "product_id string, sku string, name string, brand string, category string, subcategory string, "
        "description string, base_price decimal(10,2), current_price decimal(10,2), cost decimal(10,2), "
        "color_hex string, color_name string, finish string, skin_tone_compatibility array<string>, "
        "undertone_compatibility array<string>, monk_scale_min int, monk_scale_max int, ingredients string, "
        "is_vegan boolean, is_cruelty_free boolean, spf_value int, is_active boolean, launch_date date, "
        "created_at timestamp, updated_at timestamp"),
    "product_variants": (
        "variant_id string, product_id string, sku string, shade_name string, shade_code string, "
        "color_hex string, price_modifier decimal(10,2), is_available boolean, is_default boolean, "
        "display_order int, created_at timestamp"),
    "customers": (
        "customer_id string, email string, first_name string, last_name string, phone string, "
        "loyalty_tier string, points_balance bigint, lifetime_points bigint, "
        "skin_profile struct<skin_tone:string,skin_type:string,undertone:string,monk_shade:int>, "
        "preferences string, is_active boolean, created_at timestamp, updated_at timestamp, "
        "last_login_at timestamp"),
    "face_embeddings": (
        "embedding_id string, customer_id string, embedding array<float>, quality_score double, "
        "lighting_condition string, face_angle string, is_active boolean, is_primary boolean, "
        "created_at timestamp, source string"),
    "price_history": (
        "history_id string, product_id string, variant_id string, price decimal(10,2), "
        "previous_price decimal(10,2), effective_date date, end_date date, change_reason string, "
        "created_at timestamp"),
    "promotions": (
        "promotion_id string, name string, description string, promo_code string, discount_type string, "
        "discount_value decimal(10,2), applies_to string, product_ids array<string>, "
        "category_ids array<string>, brand_names array<string>, min_purchase_amount decimal(10,2), "
        "max_uses int, current_uses int, start_date timestamp, end_date timestamp, is_active boolean, "
        "created_at timestamp"),
    "locations": (
        "location_id string, name string, location_type string, location_code string, address_line1 string, "
        "city string, state string, postal_code string, country string, latitude double, longitude double, "
        "operating_hours string, is_active boolean, is_pickup_enabled boolean, created_at timestamp"),
    "stock_levels": (
        "stock_id string, product_id string, variant_id string, location_id string, quantity_on_hand int, "
        "quantity_reserved int, reorder_point int, reorder_quantity int, last_restock_date date, "
        "last_updated timestamp"),
    "inventory_transactions": (
        "transaction_id string, stock_id string, transaction_type string, quantity int, quantity_before int, "
        "quantity_after int, reference_type string, reference_id string, notes string, "
        "created_at timestamp, created_by string"),
    "product_reviews": (
        "review_id string, product_id string, customer_id string, platform string, rating int, title string, "
        "review_text string, review_url string, helpful_votes int, not_helpful_votes int, "
        "verified_purchase boolean, reviewer_skin_tone string, reviewer_skin_type string, "
        "reviewer_undertone string, reviewer_age_range string, is_approved boolean, "
        "moderation_status string, created_at timestamp, updated_at timestamp"),
    "social_mentions": (
        "mention_id string, product_id string, platform string, post_url string, content_text string, "
        "author_handle string, author_follower_count bigint, likes bigint, comments bigint, shares bigint, "
        "views bigint, sentiment_score double, sentiment_label string, posted_at timestamp, "
        "ingested_at timestamp"),
    "cart_events": (
        "event_id bigint, event_ts timestamp, op string, session_id string, customer_id string, "
        "product_ref string, variant_id string, item_id string, quantity int, idempotency_key string, "
        "ingested_at timestamp"),
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Columns a row must hold to be loaded (the tables' NOT NULL declarations).
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "products": ["product_id", "name", "brand", "category", "base_price", "current_price"],
    "product_variants": ["variant_id", "product_id"],
    "customers": ["customer_id"],
    "face_embeddings": ["embedding_id", "customer_id", "embedding"],
    "price_history": ["history_id", "product_id", "price", "effective_date"],
    "promotions": ["promotion_id", "name", "discount_type", "start_date", "end_date"],
    "locations": ["location_id", "name", "location_type"],
    "stock_levels": ["stock_id", "product_id", "location_id", "quantity_on_hand", "quantity_reserved"],
    "inventory_transactions": ["transaction_id", "stock_id", "transaction_type", "quantity"],
    "product_reviews": ["review_id", "product_id", "platform", "rating"],
    "social_mentions": ["mention_id", "product_id", "platform", "post_url"],
    "cart_events": ["event_id", "event_ts", "op"],
}

DOMAIN_TABLES = [
    "products", "product_variants", "customers", "face_embeddings", "price_history", "promotions",
    "locations", "stock_levels", "inventory_transactions", "product_reviews", "social_mentions",
]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS_DDL[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; declared tables get their declared schema."""
    path = table_path(base_dir, name)
    if name in SCHEMAS_DDL:
        return spark.read.schema(schema_of(name)).parquet(path)
    return spark.read.parquet(path)


class Catalog:
    """Lazily reads tables of one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
