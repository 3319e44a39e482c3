"""Constraint checks and tolerant loading for the retail tables.

Each check is one aggregate pass per table (all columns' counts computed
together with ``sum(when(...))``), or one anti-join per relationship, so a
check never collects rows to the driver and grows linearly with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from glowgrid.sources.tables import DOMAIN_TABLES, REQUIRED_COLUMNS, read_table

# Relationships: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("product_variants", "product_id", "products", "product_id"),
    ("price_history", "product_id", "products", "product_id"),
    ("stock_levels", "product_id", "products", "product_id"),
    ("product_reviews", "product_id", "products", "product_id"),
    ("social_mentions", "product_id", "products", "product_id"),
    ("price_history", "variant_id", "product_variants", "variant_id"),
    ("stock_levels", "variant_id", "product_variants", "variant_id"),
    ("face_embeddings", "customer_id", "customers", "customer_id"),
    ("product_reviews", "customer_id", "customers", "customer_id"),
    ("cart_events", "customer_id", "customers", "customer_id"),
    ("stock_levels", "location_id", "locations", "location_id"),
    ("inventory_transactions", "stock_id", "stock_levels", "stock_id"),
]

# Value domains as declared for the tables.
PLATFORMS = ["instagram", "tiktok", "twitter", "youtube", "pinterest"]
TIERS = ["Bronze", "Silver", "Gold", "Platinum"]
DISCOUNT_TYPES = ["percentage", "fixed", "bogo", "free_shipping"]


def _outside(col: str, lo, hi) -> Column:
    return (F.col(col) < lo) | (F.col(col) > hi)


# Rules: (rule name, table, condition that marks a violation). Null values never violate.
VALUE_RULES = [
    ("rating_range", "product_reviews", lambda: _outside("rating", 1, 5)),
    ("sentiment_range", "social_mentions", lambda: _outside("sentiment_score", -1, 1)),
    ("quality_range", "face_embeddings", lambda: _outside("quality_score", 0, 1)),
    ("monk_range", "products", lambda: _outside("monk_scale_min", 1, 10) | _outside("monk_scale_max", 1, 10)
     | (F.col("monk_scale_min") > F.col("monk_scale_max"))),
    ("reserved_le_on_hand", "stock_levels", lambda: F.col("quantity_reserved") > F.col("quantity_on_hand")),
    ("negative_stock", "stock_levels", lambda: F.col("quantity_on_hand") < 0),
    ("promo_dates", "promotions", lambda: F.col("end_date") < F.col("start_date")),
    ("platform_domain", "social_mentions", lambda: ~F.col("platform").isin(*PLATFORMS)),
    ("tier_domain", "customers", lambda: ~F.col("loyalty_tier").isin(*TIERS)),
    ("discount_domain", "promotions", lambda: ~F.col("discount_type").isin(*DISCOUNT_TYPES)),
]

NULL_TOKENS = ["NULL", "null"]


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    """In string columns, '' and values that trim to NULL or null become null; nothing else changes."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when((c == "") | F.trim(c).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def first_null_required(required: list[str]) -> Column:
    expr = None
    for c in required:
        expr = F.when(F.col(c).isNull(), F.lit(c)) if expr is None else expr.when(F.col(c).isNull(), F.lit(c))
    return expr if expr is not None else F.lit(None).cast("string")


def tag_for_load(df: DataFrame, table: str) -> DataFrame:
    """Rows with null tokens cleared and ``_null_column`` naming the first missing required field."""
    clean = null_tokens_to_null(df)
    return clean.withColumn("_null_column", first_null_required(REQUIRED_COLUMNS.get(table, [])))


def load_domain_tables(spark: SparkSession, base_dir: str, out_dir: str,
                       tables: list[str] = DOMAIN_TABLES) -> DataFrame:
    """Load each table with its declared schema, write clean and quarantined rows, report counts.

    Each table is read once and written once, partitioned by outcome:
    ``{out_dir}/{table}/_outcome=loaded`` holds the clean table and
    ``_outcome=quarantined`` the rejected rows with the table name and the
    first null required column. Counts come from the written files.
    """
    for t in tables:
        tagged = tag_for_load(read_table(spark, base_dir, t), t)
        out = tagged.withColumn("_outcome", F.when(F.col("_null_column").isNull(), "loaded").otherwise("quarantined"))
        out = out.withColumn("_table", F.lit(t))
        out.write.mode("overwrite").partitionBy("_outcome").parquet(f"{out_dir}/{t}")
    counts = None
    for t in tables:
        written = spark.read.parquet(f"{out_dir}/{t}")
        c = written.agg(F.lit(t).alias("table_name"), F.count("*").alias("rows_read"),
                        F.count(F.when(F.col("_outcome") == "loaded", True)).alias("rows_loaded"),
                        F.count(F.when(F.col("_outcome") == "quarantined", True)).alias("rows_quarantined"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def keys_and_nulls(spark: SparkSession, base_dir: str, tables: list[str]) -> DataFrame:
    """Duplicate first-column keys and nulls in required columns, one row per table and check."""
    out = None
    for t in tables:
        df = read_table(spark, base_dir, t)
        key = df.columns[0]
        dup = (df.groupBy(key).count().filter(F.col("count") >= 2)
               .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations"))
               .select(F.lit(t).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                       F.lit(key).alias("column_name"), "violations"))
        req = REQUIRED_COLUMNS.get(t, [])
        if req:
            counts = df.agg(*[F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in req])
            stack = ", ".join(f"'{c}', `{c}`" for c in req)
            nn = counts.selectExpr(f"stack({len(req)}, {stack}) as (column_name, violations)").select(
                F.lit(t).alias("table_name"), F.lit("not_null").alias("check_name"), "column_name",
                F.col("violations").cast("long"))
            dup = dup.unionByName(nn)
        out = dup if out is None else out.unionByName(dup)
    return out


def foreign_key_orphans(spark: SparkSession, base_dir: str, edges=FOREIGN_KEYS) -> DataFrame:
    """Per relationship: child rows and distinct values with no parent (exact comparison)."""
    out = None
    for child, ccol, parent, pcol in edges:
        c = read_table(spark, base_dir, child).select(F.col(ccol).alias("v")).filter(F.col("v").isNotNull())
        p = read_table(spark, base_dir, parent).select(F.col(pcol).alias("v")).distinct()
        o = c.join(p, "v", "left_anti").agg(F.count("*").alias("orphan_rows"),
                                             F.countDistinct("v").alias("orphan_values"))
        o = o.select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                     F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_values")
        out = o if out is None else out.unionByName(o)
    return out


def value_domain_violations(spark: SparkSession, base_dir: str, rules=VALUE_RULES) -> DataFrame:
    """Rows breaking each declared domain, range or identity; one aggregate pass per table."""
    by_table: dict[str, list] = {}
    for name, table, cond in rules:
        by_table.setdefault(table, []).append((name, cond))
    out = None
    for table, rs in by_table.items():
        df = read_table(spark, base_dir, table)
        counts = df.agg(*[F.count(F.when(cond(), True)).alias(name) for name, cond in rs])
        stack = ", ".join(f"'{n}', `{n}`" for n, _ in rs)
        r = counts.selectExpr(f"stack({len(rs)}, {stack}) as (rule, violations)").select(
            "rule", F.lit(table).alias("table_name"), F.col("violations").cast("long"))
        out = r if out is None else out.unionByName(r)
    return out


def merge_upsert(target: DataFrame, changes: DataFrame, key: str, order_col: str) -> DataFrame:
    """MERGE: latest change per key wins; matched rows take the change's columns, new keys are inserted.

    Columns of ``changes`` replace the target's for matched keys; target rows
    without a change stay as they are. One full outer join on the key.
    """
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*changes.columns), F.col(order_col)).alias("c")).select("c.*")
    cols = [c for c in target.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_t"))
    ch = latest.select(key, *[F.col(c).alias(f"c_{c}") for c in changes.columns if c != key], F.lit(True).alias("_c"))
    j = t.join(ch, key, "full_outer")
    out = [F.col(key)]
    for c in cols:
        if c in changes.columns:
            out.append(F.when(F.col("_c"), F.col(f"c_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.col(f"t_{c}").alias(c))
    return j.select(*out)


def repeated_values(df: DataFrame, *columns: Column) -> DataFrame:
    """One row: rows_checked, those with no null in ``columns``, and violations, those whose values other rows have too."""
    counts = df.select(*[c.alias(f"k{i}") for i, c in enumerate(columns)]).dropna().groupBy(
        *[f"k{i}" for i in range(len(columns))]).count()
    n, repeated = F.sum("count"), F.sum(F.when(F.col("count") > 1, F.col("count")))
    return counts.agg(F.coalesce(n, F.lit(0)).alias("rows_checked"), F.coalesce(repeated, F.lit(0)).alias("violations"))


def failed_identity(df: DataFrame, left: Column, right: Column) -> DataFrame:
    """One row: rows_checked, those with both sides known, and violations, those whose sides differ."""
    return df.agg(F.count(left == right).alias("rows_checked"), F.count_if(left != right).alias("violations"))
