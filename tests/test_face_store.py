"""Changes to the face store, read back from the written tables."""

from __future__ import annotations

import pytest

from glowgrid.operators import faces as FA

FACE = "embedding_id string, customer_id string, embedding array<float>, is_active boolean, is_primary boolean"
GOOD, SHORT = [0.5, 0.5], [0.5]


@pytest.fixture
def store(spark):
    # Made-up vectors of two components.
    return spark.createDataFrame([
        ("e1", "c1", GOOD, True, True), ("e2", "c1", GOOD, True, True), ("e3", "c1", GOOD, True, False),
        ("e4", "c2", SHORT, True, True), ("e5", "c2", GOOD, True, True), ("e6", "c3", None, False, True),
        ("e7", "c3", GOOD, None, None), ("e8", "c4", GOOD, True, None)], FACE)


def test_cleanup_leaves_one_primary_and_settles(spark, store):
    chosen = FA.vectors_to_deactivate(store, dim=2)
    assert {tuple(r) for r in chosen.collect()} == {("e2", "c1", "extra_primary"), ("e4", "c2", "unusable")}
    after = FA.with_deactivated(store, chosen)
    assert after.columns == store.columns and after.count() == 8
    assert {r.embedding_id for r in after.filter("is_active").collect()} == {"e1", "e3", "e5", "e8"}
    assert FA.vectors_to_deactivate(after, dim=2).count() == 0


def test_registered_vectors_are_stored_and_rejected_ones_listed(spark, store, tmp_path):
    customers = spark.createDataFrame([("c1", True), ("c2", False)], "customer_id string, is_active boolean")
    requests = spark.createDataFrame(
        [("n1", "c1", GOOD), ("n2", "c2", GOOD), ("n3", "nobody", GOOD), ("n4", "c1", SHORT), ("e1", "c1", GOOD)],
        "embedding_id string, customer_id string, embedding array<float>")
    decisions = FA.register(requests, store, customers, str(tmp_path), dim=2)
    reasons = {"n1": "ok", "n2": "customer_inactive", "n3": "customer_not_found", "n4": "invalid_vector", "e1": "ok"}
    assert {r.embedding_id: r.reason for r in decisions.collect()} == reasons
    stored = {r.embedding_id: r for r in spark.read.parquet(f"{tmp_path}/face_embeddings").collect()}
    assert len(stored) == 9 and stored["n1"].is_active and not stored["n1"].is_primary
    assert not stored["e1"].is_primary and stored["e2"].is_primary
    rejected = spark.read.parquet(f"{tmp_path}/rejected_requests").collect()
    assert {r.embedding_id: r.reason for r in rejected} == {k: v for k, v in reasons.items() if v != "ok"}


def test_no_requests_keep_the_store(spark, store, tmp_path):
    customers = spark.createDataFrame([("c1", True)], "customer_id string, is_active boolean")
    FA.register(store.limit(0).select("embedding_id", "customer_id", "embedding"), store, customers, str(tmp_path), dim=2)
    assert spark.read.parquet(f"{tmp_path}/face_embeddings").count() == 8
    assert spark.read.parquet(f"{tmp_path}/rejected_requests").count() == 0
