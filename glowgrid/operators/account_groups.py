"""Groups of shopper accounts that seem to belong to one person, by email address or face."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.operators.components import connected_components, local_components
from glowgrid.operators.faces import DIM, usable_faces
from glowgrid.session import materialize

# Least number of tiles that the faces are dealt to, and most faces in one (8 MB of vectors).
TILES = 8
TILE_FACES = 8192


def email_links(customers: DataFrame) -> DataFrame:
    """Link (a, b) every account to the smallest one with the same email address, trimmed and lower-cased."""
    known = customers.select("customer_id", F.lower(F.trim("email")).alias("email")).filter("email <> '' and customer_id is not null")
    first = known.groupBy("email").agg(F.min("customer_id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return known.join(first, "email").select("a", F.col("customer_id").alias("b"))


def account_faces(customers: DataFrame, faces: DataFrame, dim: int = DIM) -> DataFrame:
    """One vector per account: its active primary one, of several that with the smallest id."""
    primary = usable_faces(faces, dim).filter("is_primary and is_active").join(customers, "customer_id", "left_semi")
    return primary.groupBy("customer_id").agg(F.min_by(F.col("embedding").cast("array<double>"), "embedding_id").alias("vec"))


def face_links(accounts: DataFrame, max_distance: float, tile_faces: int = TILE_FACES) -> DataFrame:
    """Links (a, b) that hold together all accounts whose faces are less than ``max_distance`` apart.

    ``accounts``: (customer_id, vec). Faces of different people lie about
    equally far apart in all directions, so no exact index can leave out many
    pairs. Instead, faces are dealt to tiles, and every two tiles are compared
    in one task with matrix products. A group of m faces gives at most m links
    per pair of tiles, not one per pair of faces.
    """
    stored = materialize(accounts, "account_faces")
    tiles = max(TILES, math.ceil(stored.count() / tile_faces))
    tile = F.pmod(F.xxhash64("customer_id"), F.lit(tiles)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    sent = stored.withColumn("tile", tile).withColumn("other", other).withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        left = rows[rows["tile"] == key[0]]
        right = rows[rows["tile"] == key[1]]
        ids = np.concatenate((left["customer_id"].to_numpy(), right["customer_id"].to_numpy()))
        label = np.arange(len(ids))
        if len(left) and len(right):
            x, y = np.array(left["vec"].tolist()), np.array(right["vec"].tolist())
            for start in range(0, len(x), 512):
                i, j = _close(x[start : start + 512], y, max_distance)
                label = local_components(len(ids), label[i + start], label[j + len(x)])[label]
            if key[0] == key[1]:
                # Both halves hold the same accounts.
                label = local_components(len(ids), label[: len(x)], label[len(x) :])[label]
        linked = ids[label] != ids
        return pd.DataFrame({"a": ids[label[linked]], "b": ids[linked]}, dtype=object)

    return sent.select("customer_id", "vec", "tile", "low", "high").groupBy("low", "high").applyInPandas(compare, "a string, b string")


def _close(x: np.ndarray, y: np.ndarray, max_distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``x`` and ``y`` of all pairs less than ``max_distance`` apart; pairs near the limit are measured directly."""
    squares = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T
    i, j = np.nonzero(squares < max_distance**2 + 1e-6)
    sure = squares[i, j] < max_distance**2 - 1e-6
    doubtful = np.flatnonzero(~sure)
    sure[doubtful] = np.sqrt(((x[i[doubtful]] - y[j[doubtful]]) ** 2).sum(axis=1)) < max_distance
    return i[sure], j[sure]


def account_groups(customers: DataFrame, faces: DataFrame, max_distance: float = 0.55, dim: int = DIM) -> DataFrame:
    """Accounts that are linked by email or face, over any chain of links: (customer_id, group_id, group_size).

    ``group_id`` is the smallest customer_id of the group. Accounts without a
    link are left out, and so are rows without an id; inactive accounts count.
    """
    links = email_links(customers).unionByName(face_links(account_faces(customers, faces, dim), max_distance))
    groups = materialize(connected_components(links), "account_groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")
