"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors with cosine c lie sqrt(2 - 2c) apart. A grid on the leading
principal dimensions orders all vectors, so that those of one cell stand
together. The ordered sequence is cut into blocks, and runs of blocks into
tiles. Every two tiles that come near enough are joined in one task, to which
only their blocks within reach of the other tile are sent. There the two
sequences are halved again and again: halves whose boxes lie further apart
than the distance are skipped, the rest are compared vector by vector.

A vector is sent once per tile in reach. As long as a tile may hold 1/16 of
the vectors, that is at most 16 times, so the data sent grows with the input.
Beyond that it grows faster, the more so the less the leading dimensions
tell vectors apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowgrid.llm.session import prepare
from glowgrid.operators.components import connected_components, local_components
from glowgrid.session import materialize

# Vectors of one block, of the smallest run that is still halved, and leading
# principal dimensions of the grid. Cells are a part of the linking distance
# wide, so that distant ones can be told apart early.
BLOCK = 1024
LEAF = 256
GRID_DIMS = 6
CELLS_PER_REACH = 2
# Least number of tiles, to share the work, and most bytes of vectors in one, to bound a task's memory.
TILES = 16
TILE_BYTES = 16 << 20
BLOCK_TYPE = ("part int, start bigint, size int, low array<double>, high array<double>, ids binary, copies binary, vectors binary, "
              "places binary")
LINK_TYPE = "node bigint, n bigint, least bigint"


def usable(vector: Column) -> Column:
    """Whether a vector can have a cosine: no null, NaN or infinite component, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def link_vectors(vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all pairs of vectors with a cosine of at least ``min_cosine`` (in double precision).

    Returns one row per input row: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable over links,
    itself included) and ``kept`` (whether it is that smallest id). Vectors
    that are null, empty, all zero, or hold a null or non-finite component
    link with nothing; vectors of different length never link. Equal vectors
    are compared once and counted as often as they occur. Rows with a null id
    link like others; a group without any id has a null ``component_id``, and
    all its rows are kept. Other columns are ignored; an empty table gives an
    empty result.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).withColumn("fine", usable(F.col("v")))
    distinct = materialize(
        rows.filter("fine").groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("unit", F.pandas_udf(_unit, "array<double>")("v")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    links = materialize(_join_tiles(distinct, min_cosine), "vector_links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    known = materialize(
        distinct.join(counts, "node", "left").join(groups, "node", "left")
        .select("v", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("group")), "vector_groups")
    named = known.groupBy("group").agg(F.min("first").alias("component"))
    out = rows.filter("fine").join(known.join(named, "group"), "v").select("id", "n", "component").unionAll(
        rows.filter(~F.col("fine")).select("id", F.lit(0).cast("bigint"), "id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_links"), F.col("component").alias("component_id"),
                      F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def _unit(vectors: pd.Series) -> pd.Series:
    """Vectors scaled to length 1; first by their largest component, so that squares neither overflow nor vanish."""

    def scale(v: np.ndarray) -> np.ndarray:
        v = v / np.abs(v).max()
        return v / np.sqrt(v @ v)

    return vectors.map(scale)


def _join_tiles(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Links among distinct vectors: (node, n: rows linked to it, least: a node that stands for its links), per pair of tiles."""
    total, longest = distinct.agg(F.count("*"), F.max(F.size("v"))).first()
    if not total:
        return distinct.sparkSession.createDataFrame([], LINK_TYPE)
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-9
    blocks = _blocks(distinct, longest, reach)
    # Rows before each partition: a running sum over one row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy("part").agg(F.sum("size").alias("rows")).select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    rows = max(1, min(TILE_BYTES // (8 * longest), math.ceil(total / TILES)))
    blocks = blocks.join(before, "part").withColumn("tile", F.floor((F.col("before") + F.col("start")) / rows)).drop("before", "size")

    places = range(1 + min(GRID_DIMS, longest))
    tiles = blocks.groupBy("tile").agg(F.array(*[F.min(F.col("low")[i]) for i in places]).alias("low"),
                                       F.array(*[F.max(F.col("high")[i]) for i in places]).alias("high"))
    # Tiles meet on the cells they cover in the first principal dimension (each reaches one cell further).
    tiles = tiles.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low")[1] / reach), F.floor(F.col("high")[1] / reach) + 1)))
    other = tiles.select(F.col("tile").alias("tile2"), F.col("low").alias("low2"), F.col("high").alias("high2"), "cell")
    pairs = tiles.join(other, "cell").filter(_near(reach)).select("tile", "tile2", "low2", "high2").distinct()
    # Both tiles' blocks go to the task of their pair, if they are near the other tile.
    sent = blocks.join(pairs, "tile").filter(_near(reach)).select(
        F.least("tile", "tile2").alias("left"), F.greatest("tile", "tile2").alias("right"), "tile", "part", "start", "ids", "copies", "vectors", "places")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "start"])
        sides = [rows[rows["tile"] == tile] for tile in dict.fromkeys(key)]
        if any(side.empty for side in sides):
            return pd.DataFrame({"node": [], "n": [], "least": []}, dtype=np.int64)
        return _link_sequences([_Sequence(side) for side in sides], min_cosine, reach)

    return sent.groupBy("left", "right").applyInPandas(compare, LINK_TYPE)


def _near(reach: float) -> Column:
    """Whether the boxes (low, high) and (low2, high2) are at most ``reach`` apart."""
    gap = F.zip_with(F.zip_with("low2", "high", lambda a, b: a - b), F.zip_with("low", "high2", lambda a, b: a - b), lambda a, b: F.greatest(a, b))
    return F.aggregate(gap, F.lit(0.0), lambda a, x: a + F.when(x > 0, x * x).otherwise(0.0)) <= reach * reach


def _blocks(distinct: DataFrame, longest: int, reach: float) -> DataFrame:
    """Blocks of the grid order: packed vectors with the box they span in the leading principal dimensions.

    Vectors shorter than the longest are filled up with zeros; their length
    is one more grid dimension, so that only equal lengths meet.
    """
    unit = distinct.select("node", "copies", F.size("v").alias("length"), F.concat(
        "unit", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("v"))).alias("u"))
    dims = min(GRID_DIMS, longest)
    framed = unit.withColumn("features", array_to_vector("u"))
    # One pass adds up the covariance matrix on the executors; its size is that of a vector squared.
    axes = PCA(k=dims, inputCol="features", outputCol="axes").fit(framed) if longest > 1 else None
    placed = (axes.transform(framed).withColumn("p", vector_to_array("axes")) if axes else framed.withColumn("p", F.col("u"))).select(
        "node", "copies", "length", "u", "p")
    order = ["length", *[F.floor(F.col("p")[i] * CELLS_PER_REACH / reach) for i in range(dims)], F.col("p")[0], "node"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = 0
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat((held, batch), ignore_index=True)
            while len(held) >= BLOCK:
                yield one(start, held.iloc[:BLOCK])
                start, held = start + BLOCK, held.iloc[BLOCK:]
        if len(held):
            yield one(start, held)

    def one(start: int, rows: pd.DataFrame) -> pd.DataFrame:
        p = np.column_stack((rows["length"] * 4.0, np.array(rows["p"].tolist())))
        return pd.DataFrame([{
            "part": TaskContext.get().partitionId(), "start": start, "size": len(rows), "low": p.min(axis=0), "high": p.max(axis=0),
            "ids": rows["node"].to_numpy(np.int64).tobytes(), "copies": rows["copies"].to_numpy(np.int64).tobytes(),
            "vectors": np.array(rows["u"].tolist(), np.float64).tobytes(), "places": p.tobytes(),
        }])

    return materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pack, BLOCK_TYPE), "vector_blocks")


class _Sequence:
    """Vectors of consecutive blocks, with the links found for each."""

    def __init__(self, blocks: pd.DataFrame) -> None:
        self.ids, self.copies = (np.frombuffer(b"".join(blocks[c]), np.int64) for c in ("ids", "copies"))
        self.unit, self.place = (np.frombuffer(b"".join(blocks[c])).reshape(len(self.ids), -1) for c in ("vectors", "places"))
        self.n = np.zeros(len(self.ids), np.int64)


def _link_sequences(sides: list[_Sequence], min_cosine: float, reach: float) -> pd.DataFrame:
    """Links between the vectors of two sequences, or within a single one."""
    left, right = sides[0], sides[-1]
    same = left is right
    shift = 0 if same else len(left.ids)
    ends: list[tuple[np.ndarray, np.ndarray]] = []

    def join(a: slice, b: slice) -> None:
        p, q = left.place[a], right.place[b]
        gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
        if gap @ gap > reach * reach:
            return
        if max(len(p), len(q)) > LEAF:
            for x in _halves(a):
                for y in _halves(b):
                    if not same or x.start <= y.start:
                        join(x, y)
            return
        near = left.unit[a] @ right.unit[b].T >= min_cosine
        within = same and a == b
        if within:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        left.n[a] += near @ right.copies[b]
        if not within:
            right.n[b] += left.copies[a] @ near
        # At most one link per vector is kept to tell the groups.
        i, j = np.nonzero(near)
        label = local_components(len(p) + len(q), i, j + (0 if within else len(p)))
        place = np.arange(a.start, a.stop) if within else np.concatenate((np.arange(a.start, a.stop), np.arange(b.start, b.stop) + shift))
        ends.append((place, place[label[:len(place)]]))

    join(slice(0, len(left.ids)), slice(0, len(right.ids)))
    node, count = (np.concatenate([getattr(s, c) for s in sides]) for c in ("ids", "n"))
    a, b = (np.concatenate(x) for x in zip(*ends)) if ends else (np.zeros(0, np.int64),) * 2
    linked = count > 0
    return pd.DataFrame({"node": node[linked], "n": count[linked], "least": node[local_components(len(node), a, b)[linked]]})


def _halves(s: slice) -> list[slice]:
    middle = (s.start + s.stop) // 2
    return [s] if s.stop - s.start <= LEAF else [slice(s.start, middle), slice(middle, s.stop)]
