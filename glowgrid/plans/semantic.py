"""Declared metric views and a planner that answers metric requests without double counting.

A view declares logical tables, many-to-one relationships (child -> parent),
dimensions and metrics, each with synonyms. A request names metrics,
dimensions, filters, an order and a limit. Filters are conditions (equality,
ranges, lists) that must all hold; any of several is a nested list. The planner:

* resolves every name through the view's names and synonyms (an unknown or
  ambiguous name is an error);
* computes each metric at the grain of its own table, joining only the
  parents its dimensions and filters need, along child -> parent edges, so
  joins never multiply the metric's rows;
* aggregates each metric table separately and joins the aggregates on the
  dimensions (null-safe), so metrics of unrelated tables never multiply each
  other;
* filters before aggregating, then orders and limits.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.plans.common import open_catalog
from glowgrid.sources.tables import Catalog


@dataclass
class LogicalTable:
    name: str
    load: Callable[[Catalog], DataFrame]
    key: str
    synonyms: list[str] = field(default_factory=list)


@dataclass
class Relationship:
    child: str
    child_col: str
    parent: str
    parent_col: str


@dataclass
class Dimension:
    name: str
    table: str
    expr: Callable[[], Column]
    synonyms: list[str] = field(default_factory=list)


@dataclass
class Metric:
    name: str
    table: str
    agg: Callable[[], Column]
    synonyms: list[str] = field(default_factory=list)


@dataclass
class View:
    name: str
    tables: list[LogicalTable]
    relationships: list[Relationship]
    dimensions: list[Dimension]
    metrics: list[Metric]

    def table(self, name: str) -> LogicalTable:
        return next(t for t in self.tables if t.name == name)


@dataclass
class Condition:
    """A test of one dimension, which null never passes.

    ``op`` is one of ``=``, ``<``, ``<=``, ``>``, ``>=``, ``in`` (a list) and
    ``between`` (two bounds, both included).
    """

    dimension: str
    op: str
    value: object

    def holds(self, column: Column) -> Column:
        match self.op:
            case "=":
                return column == F.lit(self.value)
            case "<":
                return column < F.lit(self.value)
            case "<=":
                return column <= F.lit(self.value)
            case ">":
                return column > F.lit(self.value)
            case ">=":
                return column >= F.lit(self.value)
            case "in":
                return column.isin(list(self.value))
            case "between":
                return column.between(*self.value)
        raise ValueError(f"unknown condition {self.op!r}")


@dataclass
class Request:
    """``filters``: values by dimension, or conditions of which all must hold; in a list within the list, one is enough."""

    metrics: list[str]
    dimensions: list[str] = field(default_factory=list)
    filters: dict[str, object] | list[Condition | list[Condition]] = field(default_factory=list)
    order_by: list[tuple[str, bool]] = field(default_factory=list)
    limit: int | None = None


def _resolve(name: str, items: list, kind: str):
    hits = [i for i in items if name.lower() == i.name.lower() or name.lower() in [s.lower() for s in i.synonyms]]
    if not hits:
        raise ValueError(f"unknown {kind} {name!r}")
    if len(hits) > 1:
        raise ValueError(f"ambiguous {kind} {name!r}: {[h.name for h in hits]}; qualify it")
    return hits[0]


def _path(view: View, start: str, goal: str) -> list[Relationship]:
    """Child -> parent edges from ``start`` to ``goal`` (breadth first), or an error."""
    if start == goal:
        return []
    seen, queue = {start}, deque([(start, [])])
    while queue:
        node, path = queue.popleft()
        for r in view.relationships:
            if r.child == node and r.parent not in seen:
                if r.parent == goal:
                    return path + [r]
                seen.add(r.parent)
                queue.append((r.parent, path + [r]))
    raise ValueError(f"{goal} is not reachable from {start} through many-to-one relationships")


def _table_frame(view: View, catalog: Catalog, table: str, dims: list[Dimension]) -> DataFrame:
    """The metric table with the parents that ``dims`` need, joined child -> parent."""
    df = view.table(table).load(catalog).alias(table)
    joined = {table}
    for d in dims:
        for r in _path(view, table, d.table):
            if r.parent in joined:
                continue
            parent = view.table(r.parent).load(catalog).alias(r.parent)
            df = df.join(parent, F.col(f"{r.child}.{r.child_col}") == F.col(f"{r.parent}.{r.parent_col}"), "left")
            joined.add(r.parent)
    return df


def answer(view: View, catalog: Catalog, request: Request) -> DataFrame:
    """Plan and run one metric request over ``view``."""
    metrics = [_resolve(m, view.metrics, "metric") for m in request.metrics]
    dims = [_resolve(d, view.dimensions, "dimension") for d in request.dimensions]
    given = [Condition(k, "=", v) for k, v in request.filters.items()] if isinstance(request.filters, dict) else request.filters
    filters = [[(_resolve(c.dimension, view.dimensions, "dimension"), c) for c in (f if isinstance(f, list) else [f])] for f in given]
    dim_names = [d.name for d in dims]
    parts = []
    for table in dict.fromkeys(m.table for m in metrics):
        needed = dims + [d for f in filters for d, _ in f]
        df = _table_frame(view, catalog, table, needed)
        for f in filters:
            df = df.filter(reduce(or_, [c.holds(d.expr()) for d, c in f]))
        mine = [m for m in metrics if m.table == table]
        aggs = [m.agg().alias(m.name) for m in mine]
        part = df.groupBy(*[d.expr().alias(d.name) for d in dims]).agg(*aggs) if dims else df.agg(*aggs)
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        if not dim_names:
            # Grand totals: one row on each side, joined on a constant key.
            out = out.withColumn("_one", F.lit(1)).join(p.withColumn("_one", F.lit(1)), "_one").drop("_one")
            continue
        right = p.select(*[F.col(n).alias(f"_r_{n}") for n in dim_names],
                         *[c for c in p.columns if c not in dim_names])
        cond = None
        for n in dim_names:
            c = F.col(n).eqNullSafe(F.col(f"_r_{n}"))
            cond = c if cond is None else cond & c
        j = out.join(right, cond, "full_outer")
        out = j.select(*[F.coalesce(F.col(n), F.col(f"_r_{n}")).alias(n) for n in dim_names],
                       *[c for c in j.columns if c not in dim_names and not c.startswith("_r_")])
    # A limit without an order keeps the first groups, so that the result is always the same.
    if request.order_by or request.limit is not None:
        cols = []
        for name, desc in request.order_by:
            target = _resolve(name, metrics + dims, "order column").name
            cols.append(F.col(target).desc_nulls_last() if desc else F.col(target).asc_nulls_first())
        out = out.orderBy(*cols, *[F.col(n) for n in dim_names])
    if request.limit is not None:
        out = out.limit(request.limit)
    return out


def _count_distinct(col: str) -> Callable[[], Column]:
    return lambda: F.countDistinct(col)


def inventory_view() -> View:
    """Stock levels by product and location."""
    return View(
        "inventory",
        tables=[LogicalTable("stock", lambda c: c.stock_levels, "stock_id", ["inventory", "stock_levels"]),
                LogicalTable("location", lambda c: c.locations, "location_id", ["store", "warehouse"]),
                LogicalTable("product", lambda c: c.products, "product_id", ["item"])],
        relationships=[Relationship("stock", "location_id", "location", "location_id"),
                       Relationship("stock", "product_id", "product", "product_id")],
        dimensions=[
            Dimension("location_id", "location", lambda: F.col("location.location_id")),
            Dimension("location_type", "location", lambda: F.col("location.location_type"), ["store_type"]),
            Dimension("state", "location", lambda: F.col("location.state"), ["region"]),
            Dimension("city", "location", lambda: F.col("location.city")),
            Dimension("category", "product", lambda: F.col("product.category"), ["product_category"]),
            Dimension("brand", "product", lambda: F.col("product.brand"), ["maker"]),
            Dimension("product_id", "stock", lambda: F.col("stock.product_id")),
            Dimension("quantity_on_hand", "stock", lambda: F.col("stock.quantity_on_hand")),
        ],
        metrics=[
            Metric("total_on_hand", "stock", lambda: F.sum(F.col("stock.quantity_on_hand").cast("long")), ["on_hand"]),
            Metric("total_reserved", "stock", lambda: F.sum(F.col("stock.quantity_reserved").cast("long")),
                   ["reserved"]),
            Metric("total_available", "stock", lambda: F.sum(
                F.col("stock.quantity_on_hand").cast("long") - F.col("stock.quantity_reserved")), ["available"]),
            Metric("location_count", "location", _count_distinct("location.location_id"), ["locations"]),
            Metric("low_stock_count", "stock", lambda: F.countDistinct(F.when(
                F.col("stock.quantity_on_hand") <= F.col("stock.reorder_point"), F.col("stock.stock_id"))),
                ["low_stock"]),
        ])


def social_view() -> View:
    """Reviews and social mentions per product; the two share product_id but are not related."""
    from glowgrid.operators.social import distinct_reviews, latest_mentions
    return View(
        "social",
        tables=[LogicalTable("review", lambda c: distinct_reviews(c.product_reviews), "review_id", ["reviews"]),
                LogicalTable("mention", lambda c: latest_mentions(c.social_mentions), "mention_id", ["mentions"]),
                LogicalTable("product", lambda c: c.products, "product_id", ["item"])],
        relationships=[Relationship("review", "product_id", "product", "product_id"),
                       Relationship("mention", "product_id", "product", "product_id")],
        dimensions=[
            Dimension("product_id", "product", lambda: F.col("product.product_id")),
            Dimension("brand", "product", lambda: F.col("product.brand"), ["maker"]),
            Dimension("category", "product", lambda: F.col("product.category")),
            Dimension("platform", "mention", lambda: F.col("mention.platform"), ["network"]),
            Dimension("likes", "mention", lambda: F.col("mention.likes")),
        ],
        metrics=[
            Metric("review_count", "review", _count_distinct("review.review_id"), ["reviews"]),
            Metric("avg_rating", "review", lambda: F.avg("review.rating"), ["rating", "stars"]),
            Metric("mention_count", "mention", _count_distinct("mention.mention_id"), ["mentions"]),
            Metric("total_engagement", "mention", lambda: F.sum(
                F.col("mention.likes") + F.col("mention.comments") + F.col("mention.shares")), ["engagement"]),
        ])


def customer_view() -> View:
    """Shoppers and loyalty points."""
    return View(
        "customers",
        tables=[LogicalTable("customer", lambda c: c.customers, "customer_id", ["shopper", "member"])],
        relationships=[],
        dimensions=[
            Dimension("loyalty_tier", "customer", lambda: F.col("customer.loyalty_tier"), ["tier"]),
            Dimension("skin_tone", "customer", lambda: F.col("customer.skin_profile.skin_tone")),
            Dimension("skin_type", "customer", lambda: F.col("customer.skin_profile.skin_type")),
            Dimension("is_active", "customer", lambda: F.col("customer.is_active"), ["active"]),
            Dimension("points_balance", "customer", lambda: F.col("customer.points_balance"), ["balance"]),
        ],
        metrics=[
            Metric("customer_count", "customer", _count_distinct("customer.customer_id"), ["shoppers"]),
            Metric("avg_points", "customer", lambda: F.avg("customer.points_balance"), ["average_points"]),
            Metric("total_points", "customer", lambda: F.sum("customer.points_balance"), ["points"]),
        ])


def product_view() -> View:
    """Products and their shades."""
    return View(
        "products",
        tables=[LogicalTable("product", lambda c: c.products, "product_id", ["item"]),
                LogicalTable("variant", lambda c: c.product_variants, "variant_id", ["shade"])],
        relationships=[Relationship("variant", "product_id", "product", "product_id")],
        dimensions=[
            Dimension("brand", "product", lambda: F.col("product.brand"), ["maker"]),
            Dimension("category", "product", lambda: F.col("product.category"), ["product_category"]),
            Dimension("subcategory", "product", lambda: F.col("product.subcategory"), ["product_type"]),
            Dimension("finish", "product", lambda: F.col("product.finish")),
            Dimension("current_price", "product", lambda: F.col("product.current_price"), ["price"]),
            Dimension("is_vegan", "product", lambda: F.col("product.is_vegan"), ["vegan"]),
        ],
        metrics=[
            Metric("product_count", "product", _count_distinct("product.product_id"), ["products"]),
            Metric("avg_price", "product", lambda: F.avg("product.current_price").cast("decimal(16,6)"), ["average_price"]),
            Metric("min_price", "product", lambda: F.min("product.current_price"), ["lowest_price"]),
            Metric("max_price", "product", lambda: F.max("product.current_price"), ["highest_price"]),
            Metric("variant_count", "variant", _count_distinct("variant.variant_id"), ["shades"]),
        ])


def cart_view() -> View:
    """Carts, as the cart event log leaves them; a completed cart is an order."""
    from glowgrid.operators.cart import CartFold
    return View(
        "carts",
        tables=[LogicalTable("cart", lambda c: CartFold(c.cart_events, c.products).sessions(), "session_id", ["order"])],
        relationships=[],
        dimensions=[
            Dimension("status", "cart", lambda: F.col("cart.status"), ["cart_status"]),
            Dimension("total_cents", "cart", lambda: F.col("cart.total_cents"), ["cart_total"]),
        ],
        metrics=[
            Metric("cart_count", "cart", _count_distinct("cart.session_id"), ["carts"]),
            Metric("avg_cart_value", "cart", lambda: F.avg(F.col("cart.total_cents") / 100.0), ["cart_value"]),
            Metric("total_items", "cart", lambda: F.sum("cart.total_units"), ["units"]),
            Metric("order_count", "cart", lambda: F.count_if(F.col("cart.status") == "completed"), ["orders"]),
            Metric("total_revenue", "cart", lambda: F.sum(F.when(F.col("cart.status") == "completed", F.col("cart.total_cents") / 100.0)), ["revenue"]),
        ])


VIEWS = {"products": product_view, "inventory": inventory_view, "social": social_view, "carts": cart_view, "customers": customer_view}


def semantic_query(spark: SparkSession, base_dir: str, view: str, request: Request) -> DataFrame:
    """Answer ``request`` over the named view on the tables in ``base_dir``."""
    return answer(VIEWS[view](), open_catalog(spark, base_dir), request)


def answers_by_metric(spark: SparkSession, base_dir: str, requests: dict[int, tuple[str, Request]]) -> DataFrame:
    """Answer several requests of one dimension each, by id: one row per request, group and metric.

    Returns (request_id, group_value, metric, metric_value).
    """
    parts = []
    for number, (view, request) in requests.items():
        out = semantic_query(spark, base_dir, view, request)
        group, *metrics = out.columns
        values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("metric_value")) for m in metrics])
        parts.append(out.select(F.lit(number).alias("request_id"), F.col(group).cast("string").alias("group_value"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)
