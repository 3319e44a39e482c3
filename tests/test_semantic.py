"""Metric view planner: name resolution, reachability and no double counting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from glowgrid.plans.semantic import Condition, Dimension, LogicalTable, Metric, Relationship, Request, View, answer


class _Tables:
    def __init__(self, **frames):
        self.__dict__.update(frames)


def _view():
    return View(
        "shop",
        tables=[LogicalTable("order", lambda c: c.orders, "order_id"),
                LogicalTable("item", lambda c: c.items, "item_id"),
                LogicalTable("store", lambda c: c.stores, "store_id")],
        relationships=[Relationship("item", "order_id", "order", "order_id"),
                       Relationship("order", "store_id", "store", "store_id")],
        dimensions=[Dimension("city", "store", lambda: F.col("store.city"), ["town"]),
                    Dimension("status", "order", lambda: F.col("order.status"))],
        metrics=[Metric("order_total", "order", lambda: F.sum("order.total"), ["revenue", "total"]),
                 Metric("units", "item", lambda: F.sum("item.qty"), ["total"]),
                 Metric("stores", "store", lambda: F.countDistinct("store.store_id"))])


def _tables(spark):
    # Made-up orders with two items each: joining items to orders would double the order totals.
    orders = spark.createDataFrame([("o1", "s1", "done", 10), ("o2", "s1", "open", 5), ("o3", "s2", "done", 7)],
                                   "order_id string, store_id string, status string, total long")
    items = spark.createDataFrame([("i1", "o1", 1), ("i2", "o1", 2), ("i3", "o2", 1), ("i4", "o3", 4), ("i5", "o3", 1)],
                                  "item_id string, order_id string, qty long")
    stores = spark.createDataFrame([("s1", "Lyon"), ("s2", "Nice")], "store_id string, city string")
    return _Tables(orders=orders, items=items, stores=stores)


def test_metrics_of_two_tables_do_not_multiply(spark):
    out = answer(_view(), _tables(spark), Request(metrics=["revenue", "units"], dimensions=["town"],
                                                 order_by=[("city", False)]))
    assert [tuple(r) for r in out.collect()] == [("Lyon", 15, 4), ("Nice", 7, 5)]


def test_filters_and_limit(spark):
    out = answer(_view(), _tables(spark), Request(metrics=["order_total"], dimensions=["city"],
                                                 filters={"status": "done"}, order_by=[("order_total", True)], limit=1))
    assert [tuple(r) for r in out.collect()] == [("Lyon", 10)]


def test_name_errors(spark):
    with pytest.raises(ValueError, match="ambiguous"):
        answer(_view(), _tables(spark), Request(metrics=["total"]))
    with pytest.raises(ValueError, match="unknown"):
        answer(_view(), _tables(spark), Request(metrics=["nope"]))
    with pytest.raises(ValueError, match="not reachable"):
        answer(_view(), _tables(spark), Request(metrics=["stores"], dimensions=["status"]))


def test_grand_totals_without_dimensions(spark):
    out = answer(_view(), _tables(spark), Request(metrics=["revenue", "units", "stores"]))
    assert [tuple(r) for r in out.collect()] == [(22, 9, 2)]


def test_ranges_lists_and_alternatives(spark):
    view, tables = _view(), _tables(spark)
    view.dimensions += [Dimension("total", "order", lambda: F.col("order.total"))]
    groups = lambda filters, limit=None: [r.city for r in answer(view, tables, Request(["order_total"], ["city"], filters, limit=limit)).orderBy("city").collect()]
    assert groups([Condition("total", ">", 7)]) == ["Lyon"]
    assert groups([Condition("total", "between", (6, 7))]) == ["Nice"]
    assert groups([Condition("town", "in", ["Nice", "Oslo"]), Condition("total", "<=", 7)]) == ["Nice"]
    assert groups([[Condition("total", "<", 6), Condition("city", "=", "Nice")]]) == ["Lyon", "Nice"]
    assert groups([], limit=1) == ["Lyon"]
    with pytest.raises(ValueError, match="unknown condition"):
        groups([Condition("total", "~", 7)])
