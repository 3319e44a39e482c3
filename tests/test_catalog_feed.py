"""Product cards and the constraint audit on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from glowgrid.operators import quality as Q
from glowgrid.plans.quality import constraint_audit
from glowgrid.sources.tables import schema_of


def _rows(spark, table, *rows):
    """Rows given by some of their columns; the others are null."""
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_repeated_values_and_failed_identities(spark):
    df = spark.createDataFrame([("a", 1, 1), ("A ", 1, 2), ("b", 2, None), (None, 3, 3)], "x string, y int, z int")
    assert tuple(Q.repeated_values(df, F.lower(F.trim("x"))).first()) == (3, 2)
    assert tuple(Q.repeated_values(df, F.col("x"), F.col("y")).first()) == (3, 0)
    assert tuple(Q.repeated_values(df.limit(0), F.col("x")).first()) == (0, 0)
    assert tuple(Q.failed_identity(df, F.col("y"), F.col("z")).first()) == (3, 1)


def test_orders_keep_their_money_identities(spark, sf0001):
    found = {r.rule: (r.rows_checked, r.violations) for r in constraint_audit(spark, sf0001).collect()}
    assert len(found) == 9
    for rule in ("item_subtotal", "order_subtotal", "order_total"):
        assert found[rule][0] > 0 and found[rule][1] == 0
