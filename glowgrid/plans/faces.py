"""Face-store jobs over a folder of retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowgrid.operators import faces as FA
from glowgrid.plans.common import open_catalog
from glowgrid.session import materialize, publish, scratch_path


def vector_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usability status of every stored face vector."""
    return FA.vector_check(open_catalog(spark, base_dir).face_embeddings)


def face_lookalikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most similar other shoppers per shopper with a primary vector."""
    c = open_catalog(spark, base_dir)
    return FA.lookalikes(c.face_embeddings, c.customers, 0.80, 10)


def primary_embedding_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Primary vector chosen for shoppers lacking a usable one; also writes the updated face store (see ``publish``)."""
    c = open_catalog(spark, base_dir)
    chosen = FA.primary_backfill(c.face_embeddings, c.customers)
    publish(FA.with_backfilled_primary(c.face_embeddings, chosen), out_dir, "face_embeddings")
    return chosen


def deactivate_faces_of_inactive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vectors deactivated per inactive shopper; also writes the updated face store (see ``publish``)."""
    c = open_catalog(spark, base_dir)
    publish(FA.with_inactive_deactivated(c.face_embeddings, c.customers), out_dir, "face_embeddings")
    return FA.deactivate_inactive_counts(c.face_embeddings, c.customers)


def face_store_cleanup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vectors that can't serve, with the reason; writes the face store with them inactive.

    The store goes to ``out_dir``, or to a new folder beside the checkpoints when none is given.
    """
    store = open_catalog(spark, base_dir).face_embeddings
    chosen = materialize(FA.vectors_to_deactivate(store), "face-cleanup")
    publish(FA.with_deactivated(store, chosen), out_dir or scratch_path(spark, "face-store"), "face_embeddings")
    return chosen
