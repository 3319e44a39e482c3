"""Exact nearest-neighbour search over vectors without comparing every pair.

Gallery vectors are grouped around pivots (a bounded sample of the gallery
itself). Each cluster keeps its radius R, the largest distance of a member to
its pivot. By the triangle inequality a probe q can only be within distance t
of a member of cluster c when d(q, pivot_c) - R_c <= t, so a probe is joined
only with the clusters that pass this test, through an equi-join on the
cluster id. The result is exact; how much is pruned depends on how clustered
the data is (face vectors of one shopper lie close together).

Cosine search uses the same pruning on unit vectors, where cosine s and
Euclidean distance d are tied by d = sqrt(2 - 2s).

Vector maths runs on Arrow batches with numpy: distances of a batch of
vectors to all pivots are one matrix product, far cheaper than
element-by-element expressions. Final scores are recomputed per pair in
double precision.

The join key is salted, so a cluster holding a large share of the gallery is
spread over many tasks instead of one. Pivots are collected to the driver:
at most ``max_pivots`` vectors, a bound independent of the gallery size.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

# Ship this module's functions with the UDFs themselves, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PIVOTS = 1024
SLACK = 1e-6
# Groups of a search over few vectors; with more, groups grow until their
# blocks have BLOCK_ROWS rows, and then their number does.
GROUPS = 64
BLOCK_ROWS = 49152
# Scores of one matrix product, and pairs scored again or vectors scaled at once.
SCORES_AT_ONCE = 1 << 21
PAIRS_AT_ONCE = 1 << 13


def _matrix(vecs: pd.Series) -> np.ndarray:
    if len(vecs) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in vecs.to_numpy()])


def _unit(x: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(x, axis=1, keepdims=True)
    with np.errstate(invalid="ignore", divide="ignore"):
        return x / n


def pivot_distance_udf(pivots: np.ndarray, metric: str):
    """pandas UDF: distances of each vector to every pivot (unit vectors for cosine)."""
    piv = _unit(pivots) if metric == "cosine" else pivots
    pn = (piv * piv).sum(axis=1)

    @F.pandas_udf(ArrayType(DoubleType()))
    def dist(vecs: pd.Series) -> pd.Series:
        x = _matrix(vecs)
        if len(x) == 0:
            return pd.Series([], dtype=object)
        if metric == "cosine":
            x = _unit(x)
        d2 = (x * x).sum(axis=1)[:, None] - 2.0 * (x @ piv.T) + pn[None, :]
        d = np.sqrt(np.maximum(d2, 0.0))
        return pd.Series(list(d))

    return dist


def nearest_pivots_udf(pivots: np.ndarray, count: int = 1, sizes: np.ndarray | None = None, at_least: int = 0):
    """pandas UDF: the ``count`` pivots nearest to each vector in direction, the nearest first.

    With the ``sizes`` of their clusters, more follow until these hold ``at_least`` vectors.
    """
    piv = np.nan_to_num(_unit(pivots))

    @F.pandas_udf(ArrayType(IntegerType()))
    def order(vecs: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype=object)
        near = np.argsort(-(_matrix(vecs) @ piv.T), axis=1, kind="stable")
        counts = np.full(len(near), count)
        if sizes is not None:
            counts = np.maximum(counts, (np.cumsum(sizes[near], axis=1) < at_least).sum(axis=1) + 1)
        return pd.Series([row[:n] for row, n in zip(near, counts)])

    return order


@F.pandas_udf(DoubleType())
def pair_l2(a: pd.Series, b: pd.Series) -> pd.Series:
    """Euclidean distance of paired vectors in double precision."""
    x, y = _matrix(a), _matrix(b)
    if len(x) == 0:
        return pd.Series([], dtype="float64")
    return pd.Series(np.sqrt(((x - y) ** 2).sum(axis=1)))


@F.pandas_udf(DoubleType())
def pair_cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine similarity of paired vectors in double precision."""
    x, y = _matrix(a), _matrix(b)
    if len(x) == 0:
        return pd.Series([], dtype="float64")
    with np.errstate(invalid="ignore", divide="ignore"):
        s = (x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
    return pd.Series(s)


def choose_pivots(gallery: DataFrame, count: int, vec: str = "vec") -> tuple[list, np.ndarray]:
    """A deterministic sample of ``count`` gallery vectors (ids and matrix)."""
    rows = (gallery.select("embedding_id", vec).orderBy(F.xxhash64("embedding_id"), "embedding_id")
            .limit(count).collect())
    if not rows:
        return [], np.zeros((0, 0))
    return [r["embedding_id"] for r in rows], np.array([list(r[vec]) for r in rows], dtype=np.float64)


KNN_SCHEMA = "probe_id string, embedding_id string, customer_id string, score double"


def _sides(batches: Iterator[pa.RecordBatch]) -> list[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Ids, owners and vectors (as a matrix) of a group's probes and of its gallery rows.

    Each batch is let go once its rows are sorted out, so the group is held once.
    """
    parts = [], []
    for batch in batches:
        for side, rows in enumerate(parts):
            rows.append(batch.filter(pc.equal(batch["side"], side)))
    sides = []
    for rows in parts:
        ids, owners, vecs = (pa.concat_arrays([r[name] for r in rows]) for name in ("row_id", "owner", "vec"))
        rows.clear()
        sides.append((ids, owners, vecs.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1 if len(ids) else 0)))
    return sides


def _unit_single(x: np.ndarray) -> np.ndarray:
    """Unit vectors in single precision, scaled in double precision a slice at a time."""
    out = np.empty(x.shape, dtype=np.float32)
    for at in range(0, len(x), PAIRS_AT_ONCE):
        out[at:at + PAIRS_AT_ONCE] = _unit(x[at:at + PAIRS_AT_ONCE].astype(np.float64))
    return out


def _pair_scores(metric: str, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Scores of paired rows in double precision; equal pairs get equal scores wherever they stand."""
    x, y = x.astype(np.float64), y.astype(np.float64)
    if metric == "cosine":
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.sqrt(((x - y) ** 2).sum(axis=1))


def _equal_keys(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all equal values a[i] = b[j], in the order of i."""
    left = pd.DataFrame({"key": a.to_pandas(), "i": np.arange(len(a))})
    both = left.merge(pd.DataFrame({"key": b.to_pandas(), "j": np.arange(len(b))}), on="key")
    both = both.sort_values("i", kind="stable")
    return both["i"].to_numpy(), both["j"].to_numpy()


def _block_scorer(metric: str, k: int, threshold: float | None, exclude_self: bool, exclude_owner: bool):
    """Score every probe of a group against the group's gallery vectors, and keep the k best of each.

    A matrix product rates a slice of the probes against all vectors at a
    time (``nearness``: cosine, or the probe's squared length minus the
    squared distance). What can be among the k best, allowing for the
    product's rounding, is scored again pair by pair in double precision;
    ties go to the smaller embedding_id.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (probe_ids, probe_owners, p), (ids, owners, g) = _sides(batches)
        if not len(p) or not len(g):
            return
        place = np.empty(len(g), dtype=np.int64)
        place[pc.sort_indices(ids).to_numpy()] = np.arange(len(g))
        # Single precision halves time and memory of the product.
        rounding = (p.shape[1] + 8) * 2.0 ** -23
        if metric == "cosine":
            right = _unit_single(g)
            slack, least = rounding, threshold
        else:
            p2, g2 = (np.einsum("ij,ij->i", x, x, dtype=np.float64) for x in (p, g))
            single = threshold is not None and rounding * (p2.max() + g2.max()) < 0.01 * threshold * threshold
            if not single:  # Its rounding would hide which of such long vectors are near.
                rounding = 1e-12
            right = g.astype(np.float32 if single else np.float64, copy=False)
            lengths = g2.astype(right.dtype)
        excluded = [_equal_keys(*keys) for keys, wanted in (((probe_ids, ids), exclude_self), ((probe_owners, owners), exclude_owner)) if wanted]
        found = []
        step = max(1, SCORES_AT_ONCE // len(g))
        for at in range(0, len(p), step):
            left = p[at:at + step].astype(np.float64)
            if metric == "cosine":
                nearness = _unit(left).astype(np.float32) @ right.T
            else:
                nearness = (2.0 * left).astype(right.dtype, copy=False) @ right.T
                nearness -= lengths
                slack = rounding * (p2[at:at + step] + g2.max())
                least = None if threshold is None else p2[at:at + step] - threshold * threshold
            for i, j in excluded:
                here = slice(*np.searchsorted(i, (at, at + step)))
                nearness[i[here] - at, j[here]] = -np.inf
            low = np.broadcast_to(-np.inf if least is None else least - slack, len(left))
            near = nearness >= low[:, None].astype(nearness.dtype)
            if np.count_nonzero(near) > 8 * k * len(left):
                n = min(k, len(g))
                kth = nearness.max(axis=1) if n == 1 else np.partition(nearness, -n, axis=1)[:, -n]
                near = nearness >= np.maximum(low, kth - 2 * slack)[:, None].astype(nearness.dtype)
            i, j = np.divmod(np.flatnonzero(near), len(g))
            real = nearness[i, j] > -np.inf
            i, j = i[real], j[real]
            exact = np.concatenate([np.zeros(0), *(_pair_scores(metric, left[i[x:x + PAIRS_AT_ONCE]], g[j[x:x + PAIRS_AT_ONCE]])
                                                   for x in range(0, len(i), PAIRS_AT_ONCE))])
            order = np.lexsort((place[j], -exact if metric == "cosine" else exact, i))
            first = np.searchsorted(i, i)  # i is in order, and stays so
            order = order[np.arange(len(i)) - first < k]
            found.append((i[order] + at, j[order], exact[order]))
        i, j, exact = (np.concatenate(x) for x in zip(*found))
        yield pa.record_batch({"probe_id": probe_ids.take(pa.array(i)), "embedding_id": ids.take(pa.array(j)),
                               "customer_id": owners.take(pa.array(j)), "score": pa.array(exact)})

    return score


def nearest(probes: DataFrame, gallery: DataFrame, metric: str = "l2", k: int = 5,
            threshold: float | None = None, exclude_self: bool = False, exclude_owner: bool = False,
            block_rows: int = BLOCK_ROWS, max_pivots: int = MAX_PIVOTS) -> DataFrame | None:
    """Exact k nearest gallery vectors per probe: (probe_id, embedding_id, customer_id, score).

    ``metric`` "l2" (score = distance, keep < threshold) or "cosine" (score
    = similarity, keep >= threshold). ``probes``: probe_id, vec and, with
    ``exclude_owner``, ``owner`` (a customer whose vectors are skipped);
    ``gallery``: embedding_id, customer_id, vec. ``exclude_self`` skips the
    gallery row whose embedding_id equals the probe_id.

    Plan: pivots split the gallery into clusters, about one per block of
    gallery rows; larger clusters are cut into blocks (salts sized from the
    cluster counts), and probes into blocks of the same size. Probes visit
    only the clusters the triangle inequality allows; each (gallery block,
    probe block) pair is one group, scored by itself, that keeps the best k
    per probe. Blocks grow with the work up to ``block_rows`` rows, which
    bounds the memory of a group; each vector is sent once per block of the
    other side.
    """
    if metric == "cosine":
        gallery = gallery.filter(F.exists("vec", lambda x: x != 0))
        probes = probes.filter(F.exists("vec", lambda x: x != 0))
    n_gallery, n_probes = gallery.count(), probes.count()
    block_rows = min(block_rows, max(4096, math.isqrt(n_gallery * n_probes // GROUPS)))
    ids, pivots = choose_pivots(gallery, min(max_pivots, math.ceil(n_gallery / block_rows)))
    if not ids:
        return None
    pdist = pivot_distance_udf(pivots, metric)
    g = (gallery.withColumn("_pd", pdist("vec")).withColumn("_dmin", F.array_min("_pd"))
         .withColumn("cluster", F.array_position("_pd", F.col("_dmin")) - 1).drop("_pd"))
    stats = g.groupBy("cluster").agg(F.max("_dmin").alias("radius"), F.count("*").alias("n")).collect()
    radius = {r["cluster"]: float(r["radius"]) for r in stats}
    rad_map = F.create_map(*[x for c, r in radius.items() for x in (F.lit(c), F.lit(r))])
    q = probes.withColumn("_pd", pdist("vec"))
    if metric == "cosine":
        bound = None if threshold is None else math.sqrt(max(0.0, 2 - 2 * threshold))
    else:
        bound = threshold
    if bound is None and not exclude_owner:
        # Without a threshold, the k-th nearest pivot (other than the probe
        # itself) bounds the k-th nearest valid candidate.
        others = F.filter(F.arrays_zip(F.col("_pd").alias("d"), F.lit(ids).alias("pid")),
                          lambda z: z["pid"] != F.col("probe_id"))
        kth = F.try_element_at(F.array_sort(F.transform(others, lambda z: z["d"])), F.lit(k))
        q = q.withColumn("_bound", F.coalesce(kth, F.lit(float("inf"))))
    elif bound is None:
        q = q.withColumn("_bound", F.lit(float("inf")))
    else:
        q = q.withColumn("_bound", F.lit(float(bound)))
    keep = ["probe_id", "vec"] + (["owner"] if exclude_owner else [])
    # The outer form, as Spark checks the array of the plain one beforehand, and
    # computes all distances a second time for it, in a second Python worker.
    visits = (q.select(*keep, "_bound", F.posexplode_outer("_pd").alias("cluster", "_dq"))
              .filter(F.col("_dq") - rad_map[F.col("cluster")] <= F.col("_bound") + SLACK)
              .select(*keep, "cluster"))
    if not exclude_owner:
        visits = visits.withColumn("owner", F.lit(None).cast("string"))
    scorer = _block_scorer(metric, k, threshold, exclude_self, exclude_owner)
    return _score_in_blocks(scorer, visits, g, {r["cluster"]: r["n"] for r in stats}, n_probes, block_rows)


def nearest_in_clusters(probes: DataFrame, gallery: DataFrame, k: int = 5, threshold: float | None = None,
                        visits: int = 16, candidates: int = 10, block_rows: int = BLOCK_ROWS,
                        max_pivots: int = 256) -> DataFrame | None:
    """The k nearest of each probe's candidates by distance: (probe_id, embedding_id, customer_id, score).

    A probe's candidates are the gallery vectors of the ``visits`` clusters
    that lie nearest to its direction, and of further ones until there are
    ``candidates``. Nearby vectors in other clusters are missed, so unlike
    :func:`nearest` this is not exact; scores are.
    """
    n_gallery, n_probes = gallery.count(), probes.count()
    ids, pivots = choose_pivots(gallery, min(max_pivots, math.isqrt(n_gallery) + 1))
    if not ids:
        return None
    g = gallery.withColumn("cluster", nearest_pivots_udf(pivots)("vec")[0])
    sizes = {r["cluster"]: r["count"] for r in g.groupBy("cluster").count().collect()}
    near = nearest_pivots_udf(pivots, visits, np.array([sizes.get(c, 0) for c in range(len(ids))]), candidates)
    visited = probes.select("probe_id", "vec", F.lit(None).cast("string").alias("owner"), F.explode(near("vec")).alias("cluster"))
    return _score_in_blocks(_block_scorer("l2", k, threshold, False, False), visited, g, sizes, n_probes, block_rows)


def _score_in_blocks(scorer, visits: DataFrame, g: DataFrame, sizes: dict[int, int], n_probes: int,
                     block_rows: int) -> DataFrame:
    """Score every probe against the gallery vectors ``g`` of the clusters it visits, by blocks of both sides."""
    salt_map = F.create_map(*[x for c, n in sizes.items() for x in (F.lit(c), F.lit(max(1, math.ceil(n / block_rows))))])
    g = g.withColumn("salt", F.pmod(F.xxhash64("embedding_id"), salt_map[F.col("cluster")]))
    visits = visits.withColumn("salt", F.explode(F.sequence(F.lit(0), salt_map[F.col("cluster")] - 1)))
    # Probes are cut into blocks too, so a group never holds more than about
    # block_rows probes and block_rows gallery rows: gallery blocks are sent to
    # every probe block, probe rows to the gallery blocks they may match.
    n_pb = max(1, math.ceil(n_probes / block_rows))
    visits = visits.withColumn("pblock", F.pmod(F.xxhash64("probe_id"), F.lit(n_pb)))
    g = g.withColumn("pblock", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_pb - 1).cast("long"))))
    # Probe visits and gallery rows of a block travel together, tagged by side.
    both = (visits.select("cluster", F.col("salt").cast("long").alias("salt"), "pblock", F.lit(0).alias("side"),
                          F.col("probe_id").alias("row_id"), "owner", "vec")
            .unionByName(g.select("cluster", F.col("salt").cast("long").alias("salt"), "pblock",
                                  F.lit(1).alias("side"), F.col("embedding_id").alias("row_id"),
                                  F.col("customer_id").alias("owner"), "vec")))

    return both.groupBy("cluster", "salt", "pblock").applyInArrow(scorer, KNN_SCHEMA)
