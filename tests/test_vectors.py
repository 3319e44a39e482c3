"""Exact neighbour search against numpy brute force on made-up vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from glowgrid.operators import faces as FA
from glowgrid.operators.knn import _block_scorer, nearest, nearest_in_clusters


def _frames(spark, n=300, dim=16, seed=3):
    # Made-up gallery: clustered unit-ish vectors, one cluster much larger than the rest.
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, dim))
    sizes = [150, 30, 30, 30, 30, 30]
    rows = []
    k = 0
    for c, s in zip(centers, sizes):
        for _ in range(s):
            v = c + 0.3 * rng.normal(size=dim)
            v = v / np.linalg.norm(v)
            rows.append((f"e{k:04d}", f"c{k % 97:03d}", [float(x) for x in v]))
            k += 1
    gallery = spark.createDataFrame(rows, "embedding_id string, customer_id string, vec array<double>")
    probes = spark.createDataFrame([(r[0], r[2]) for r in rows[::7]],
                                   "probe_id string, vec array<double>")
    return rows, gallery, probes


@pytest.mark.parametrize("bound", [0.3, 0.6, 1.2])
def test_l2_neighbours_within_bound_equal_brute_force(spark, bound):
    rows, gallery, probes = _frames(spark)
    k = 400
    found = nearest(probes, gallery, "l2", k, bound, block_rows=20)
    got = {(r.probe_id, r.embedding_id) for r in found.filter(f"score < {bound}").collect()}
    mat = np.array([r[2] for r in rows])
    want = set()
    for r in rows[::7]:
        d = np.linalg.norm(mat - np.array(r[2]), axis=1)
        want |= {(r[0], rows[j][0]) for j in np.nonzero(d < bound)[0]}
    assert got == want


def test_best_match_bound_keeps_true_nearest(spark):
    rows, gallery, probes = _frames(spark)
    found = nearest(probes, gallery, "cosine", 1, None, exclude_self=True, block_rows=25)
    best = {}
    for r in found.collect():
        if r.probe_id not in best or (-r.score, r.embedding_id) < (-best[r.probe_id][0], best[r.probe_id][1]):
            best[r.probe_id] = (r.score, r.embedding_id)
    mat = np.array([r[2] for r in rows])
    for i, r in enumerate(rows[::7]):
        v = np.array(r[2])
        sims = mat @ v / (np.linalg.norm(mat, axis=1) * np.linalg.norm(v))
        sims[i * 7] = -9
        j = int(np.argmax(sims))
        assert best[r[0]][1] == rows[j][0]


def test_privacy_gate_reveals_only_on_matching_email(spark):
    matches = spark.createDataFrame([("q1", "c1"), ("q2", "c1"), ("q3", "c2")], "probe_id string, customer_id string")
    # Made-up shoppers and supplied emails.
    supplied = spark.createDataFrame([("q1", "ANA@EXAMPLE.COM"), ("q2", "other@example.com"), ("q3", "x@y.z")],
                                     "probe_id string, email string")
    customers = spark.createDataFrame([("c1", "Ana", "Lee", "ana@example.com", "Gold", 10),
                                       ("c2", "Bo", "Ng", None, "Silver", 5)],
                                      "customer_id string, first_name string, last_name string, email string, "
                                      "loyalty_tier string, points_balance bigint")
    out = {r.probe_id: r for r in FA.privacy_gate(matches, supplied, customers).collect()}
    assert out["q1"].verified and out["q1"].last_name == "Lee" and not out["q1"].treat_as_new
    assert not out["q2"].verified and out["q2"].email is None and out["q2"].first_name == "Ana"
    assert not out["q3"].verified and out["q3"].treat_as_new


def test_two_stage_identification_returns_what_the_exact_one_does(spark):
    # Made-up faces: every shopper has a primary vector, and a probe close to it.
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = base + 0.05 * rng.normal(size=base.shape)
    faces = spark.createDataFrame([(f"e{i}", f"c{i}", v.tolist(), True, True) for i, v in enumerate(base)],
                                  "embedding_id string, customer_id string, embedding array<float>, is_primary boolean, is_active boolean")
    customers = spark.createDataFrame([(f"c{i}", f"Name {i}", True) for i in range(40)], "customer_id string, first_name string, is_active boolean")
    probes = spark.createDataFrame([(f"q{i}", v.tolist()) for i, v in enumerate(near)], "probe_id string, vec array<float>")
    for scale in ({}, {"no_confidence_at": 1.5}):
        exact = FA.identify(probes, faces, customers, dim=16, **scale)
        found = FA.identify_approx(probes, faces, customers, dim=16, **scale)
        assert sorted(found.collect()) == sorted(exact.collect())


def test_two_stage_search_compares_a_probe_with_nearby_clusters_only(spark):
    # Made-up gallery: 20 vectors around each of 20 axes; every 40th is a probe too.
    rng = np.random.default_rng(4)
    base = np.repeat(np.eye(20), 20, axis=0) + 0.05 * rng.normal(size=(400, 20))
    gallery = spark.createDataFrame([(f"e{i:03d}", f"c{i}", v.tolist()) for i, v in enumerate(base)], "embedding_id string, customer_id string, vec array<float>")
    probes = spark.createDataFrame([(f"q{i}", base[i].tolist()) for i in range(0, 400, 40)], "probe_id string, vec array<float>")
    compared = {}
    for r in nearest_in_clusters(probes, gallery, k=400, visits=1, candidates=10).collect():
        compared.setdefault(r.probe_id, []).append((r.score, r.embedding_id))
    assert {p: min(found)[1] for p, found in compared.items()} == {f"q{i}": f"e{i:03d}" for i in range(0, 400, 40)}
    assert all(10 <= len(found) <= 200 for found in compared.values())


def test_recall_counts_the_exact_pairs_that_were_found(spark):
    pairs = "probe_id string, embedding_id string"
    exact = spark.createDataFrame([("q1", "e1"), ("q1", "e2"), ("q2", "e1"), ("q3", "e3")], pairs)
    found = spark.createDataFrame([("q1", "e1"), ("q2", "e1"), ("q3", "e3"), ("q3", "e9")], pairs)
    assert tuple(FA.pair_recall(found, exact).first()) == (4, 3, 0.75)


def test_neighbours_of_many_equal_vectors_are_the_first_by_id_and_sent_once_per_block(spark):
    # Made-up gallery: each of 12 vectors stands in it 25 times, every time for another shopper.
    rng = np.random.default_rng(2)
    kinds = rng.normal(size=(12, 16)).astype(np.float32)
    rows = [(f"e{i:03d}", f"c{i:03d}", kinds[i % 12].tolist()) for i in range(300)]
    gallery = spark.createDataFrame(rows, "embedding_id string, customer_id string, vec array<float>")
    probes = gallery.select(gallery.customer_id.alias("probe_id"), "vec", gallery.customer_id.alias("owner"))
    found = nearest(probes, gallery, "cosine", 3, 0.999, exclude_owner=True).collect()
    got = sorted((r.probe_id, r.embedding_id) for r in found)
    want = [(f"c{i:03d}", f"e{j:03d}") for i in range(300) for j in [j for j in range(i % 12, 300, 12) if j != i][:3]]
    assert got == want


def test_best_match_without_threshold_when_pivots_are_fewer_than_matches(spark):
    # Made-up gallery so small that its only pivot is one of the probes.
    gallery = spark.createDataFrame([(f"e{i}", f"c{i}", [1.0, i / 10]) for i in range(5)], "embedding_id string, customer_id string, vec array<double>")
    probes = gallery.select(gallery.embedding_id.alias("probe_id"), "vec")
    found = nearest(probes, gallery, "cosine", 1, None, exclude_self=True).collect()
    assert {r.probe_id: r.embedding_id for r in found} == {"e0": "e1", "e1": "e2", "e2": "e3", "e3": "e4", "e4": "e3"}


@pytest.mark.parametrize("metric, threshold", [("cosine", 0.1), ("l2", 9.0)])
def test_vectors_of_each_side_are_compared_with_the_pivots_once(spark, metric, threshold):
    gallery = spark.createDataFrame([(f"e{i}", f"c{i}", [1.0, i / 10]) for i in range(5)], "embedding_id string, customer_id string, vec array<double>")
    found = nearest(gallery.select(gallery.embedding_id.alias("probe_id"), "vec"), gallery, metric, 2, threshold)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 2


def _group(probes, gallery):
    """A group of the search as it reaches the scorer: probes (side 0) and gallery rows (side 1) in one batch."""
    vecs = np.concatenate([probes, gallery]).astype(np.float32)
    names = [f"q{i}" for i in range(len(probes))] + [f"e{i:06d}" for i in range(len(gallery))]
    return pa.record_batch({"side": pa.array([0] * len(probes) + [1] * len(gallery)), "row_id": pa.array(names), "owner": pa.array(names),
                            "vec": pa.ListArray.from_arrays(np.arange(len(vecs) + 1, dtype=np.int32) * vecs.shape[1], vecs.ravel())})


def test_distance_search_takes_less_memory_than_a_copy_of_the_gallery_vectors():
    # Made-up gallery of unit vectors; the probes are 40 of them, slightly moved.
    rng = np.random.default_rng(6)
    gallery = rng.normal(size=(48000, 128)).astype(np.float32)
    gallery /= np.linalg.norm(gallery, axis=1, keepdims=True)
    group = _group(gallery[:40] + np.float32(0.01), gallery)
    tracemalloc.start()
    found = pa.Table.from_batches(_block_scorer("l2", 5, 0.55, False, False)(iter([group])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["embedding_id"].to_pylist() == [f"e{i:06d}" for i in range(40)]
    assert peak < gallery.nbytes


@pytest.mark.parametrize("offset", [0, 3, 1000, 1e18])
@pytest.mark.parametrize("threshold", [None, 0.55])
def test_distance_search_is_exact_for_short_and_long_vectors(offset, threshold):
    # Made-up vectors around one point: the farther it lies from zero, the more digits a distance needs.
    rng = np.random.default_rng(7)
    gallery = (offset + 0.12 * rng.normal(size=(500, 16))).astype(np.float32)
    probes = (offset + 0.12 * rng.normal(size=(30, 16))).astype(np.float32)
    found = pa.Table.from_batches(_block_scorer("l2", 7, threshold, False, False)(iter([_group(probes, gallery)]))).to_pylist()
    want = []
    for i, v in enumerate(probes.astype(np.float64)):
        d = np.sqrt(((gallery.astype(np.float64) - v) ** 2).sum(axis=1))
        near = [j for j in np.argsort(d, kind="stable")[:7] if threshold is None or d[j] < threshold]
        want += [(f"q{i}", f"e{j:06d}", d[j]) for j in near]
    assert [(r["probe_id"], r["embedding_id"], r["score"]) for r in found if threshold is None or r["score"] < threshold] == want
