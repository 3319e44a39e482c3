"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: numbers or texts) with the smallest node it can reach.

    Returns (node, component) for nodes that have a link to another node;
    self links and repeated links are ignored, an empty table gives none.

    Every round hangs each node under the smallest node seen among its
    neighbours, first for the larger ends of its links, then for the smaller
    ones, until nothing moves. Rounds grow with the logarithm of the longest
    chain. Links stay distributed; only two totals per round reach the
    driver, to tell whether anything moved. Joins are merge joins, because
    the tables grow with the links, and a broadcast would hold one whole in
    the driver's memory.
    """
    edges = materialize(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = materialize(_pull_small(_pull_large(edges)), "links")
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def _pull_large(edges: DataFrame) -> DataFrame:
    """Relink the larger end of each link to the smallest neighbour of its smaller end.

    A node that is already the smallest of its neighbourhood moves nothing,
    so hubs drop out of the lookup table.
    """
    lower = edges.groupBy("hi").agg(F.min("lo").alias("least")).withColumnRenamed("hi", "lo")
    return edges.join(lower.hint("merge"), "lo", "left").select("hi", F.coalesce("least", "lo").alias("lo"))


def _pull_small(edges: DataFrame) -> DataFrame:
    """Relink the smaller neighbours of each node, and the node itself, to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    return (
        edges.join(least.hint("merge"), "hi")
        .select(F.explode(F.array(F.struct("hi", F.col("least").alias("lo")),
                                  F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e"))
        .select("e.hi", "e.lo").filter("hi <> lo").distinct()
    )


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component label (smallest position) of each of ``n`` positions linked by pairs (a[i], b[i])."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        if np.array_equal(la, lb):
            return label
        low = np.minimum(la, lb)
        np.minimum.at(label, la, low)
        np.minimum.at(label, lb, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
