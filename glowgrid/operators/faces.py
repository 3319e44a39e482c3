"""Face vectors: checks, identity lookup, similarity search and face-store upkeep.

Identity lookups compare probe vectors with a gallery through
:mod:`glowgrid.operators.knn`, which joins each probe only with the gallery
clusters that can hold a match, and returns exact results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.functions.vectors import vector_status
from glowgrid.operators.knn import nearest, nearest_in_clusters
from glowgrid.operators.topk import top_k_per_group
from glowgrid.session import materialize, publish

DIM = 128


def vector_check(faces: DataFrame, dim: int = DIM) -> DataFrame:
    """Status of every stored vector: null_vector, wrong_length, non_finite or ok."""
    return faces.select("embedding_id", "customer_id", vector_status("embedding", dim).alias("status"))


def usable_faces(faces: DataFrame, dim: int = DIM) -> DataFrame:
    return faces.filter(vector_status("embedding", dim) == "ok")


def _active_customers(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("is_active")).select("customer_id")


def identify_gallery(faces: DataFrame, customers: DataFrame, dim: int = DIM) -> DataFrame:
    """Primary, active, usable vectors of active shoppers."""
    g = usable_faces(faces, dim).filter(F.col("is_primary") & F.col("is_active"))
    return g.join(_active_customers(customers), "customer_id", "left_semi").select(
        "embedding_id", "customer_id", F.col("embedding").alias("vec"))


def active_gallery(faces: DataFrame, customers: DataFrame, dim: int = DIM) -> DataFrame:
    """Active, usable vectors of active shoppers, primary or not."""
    g = usable_faces(faces, dim).filter(F.col("is_active"))
    return g.join(_active_customers(customers), "customer_id", "left_semi").select(
        "embedding_id", "customer_id", F.col("embedding").alias("vec"))


def identify(probes: DataFrame, faces: DataFrame, customers: DataFrame, threshold: float = 0.55,
             k: int = 5, dim: int = DIM, no_confidence_at: float = 1.0) -> DataFrame:
    """Up to k nearest primary vectors per probe with L2 distance below ``threshold``.

    ``probes``: (probe_id, vec). match_level high below 0.40, else medium;
    confidence falls from 1 at distance 0 to 0 at ``no_confidence_at`` (an
    older scale of the shop ends at 1.5).
    """
    gallery = identify_gallery(faces, customers, dim)
    found = nearest(probes.select("probe_id", "vec"), gallery, "l2", k, threshold)
    return _identified(found, probes, customers, threshold, k, no_confidence_at)


def _identified(found: DataFrame | None, probes: DataFrame, customers: DataFrame, threshold: float, k: int,
                no_confidence_at: float) -> DataFrame:
    """Ranked matches with name, match level and confidence, from the nearest vectors found."""
    if found is None:
        return _empty_identify(probes)
    d = found.withColumnRenamed("score", "dist").filter(F.col("dist") < threshold)
    top = top_k_per_group(d, ["probe_id"], [F.col("dist"), F.col("embedding_id")], k)
    names = customers.select("customer_id", "first_name")
    return top.join(names, "customer_id", "left").select(
        "probe_id", F.col("rank").cast("int"), "customer_id", "embedding_id", "first_name",
        F.round("dist", 4).alias("distance"),
        F.when(F.col("dist") < 0.40, "high").otherwise("medium").alias("match_level"),
        F.round(F.greatest(F.lit(0.0), 1 - F.col("dist") / no_confidence_at), 4).alias("confidence"))


def _empty_identify(probes: DataFrame) -> DataFrame:
    return probes.sparkSession.createDataFrame(
        [], "probe_id string, rank int, customer_id string, embedding_id string, first_name string, "
            "distance double, match_level string, confidence double")


def cosine_confidence(sim, with_none: bool = False) -> F.Column:
    s = F.col(sim) if isinstance(sim, str) else sim
    c = F.when(s >= 0.95, "HIGH").when(s >= 0.85, "MEDIUM")
    return c.when(s >= 0.70, "LOW").otherwise("NONE") if with_none else c.otherwise("LOW")


def find_by_cosine(probes: DataFrame, faces: DataFrame, customers: DataFrame, min_similarity: float = 0.70,
                   k: int = 5, dim: int = DIM) -> DataFrame:
    """Most similar active vectors of active shoppers per probe, the probe row itself excluded."""
    found = nearest(probes.select("probe_id", "vec"), active_gallery(faces, customers, dim), "cosine", k,
                    min_similarity, exclude_self=True)
    if found is None:
        return probes.sparkSession.createDataFrame(
            [], "probe_id string, rank int, customer_id string, embedding_id string, similarity double, "
                "confidence string")
    s = found.withColumnRenamed("score", "sim").filter(F.col("sim") >= min_similarity)
    top = top_k_per_group(s, ["probe_id"], [F.col("sim").desc(), F.col("embedding_id")], k)
    return top.select("probe_id", F.col("rank").cast("int"), "customer_id", "embedding_id",
                      F.round("sim", 6).alias("similarity"), cosine_confidence("sim").alias("confidence"))


def check_exists(probes: DataFrame, faces: DataFrame, customers: DataFrame, threshold: float = 0.85,
                 dim: int = DIM) -> DataFrame:
    """Best match per probe (ties to the smaller embedding_id), found when at least ``threshold``."""
    found = nearest(probes.select("probe_id", "vec"), active_gallery(faces, customers, dim), "cosine", 1, None,
                    exclude_self=True)
    best = None
    if found is not None:
        s = found.withColumnRenamed("score", "sim")
        best = (top_k_per_group(s, ["probe_id"], [F.col("sim").desc(), F.col("embedding_id")], 1)
                .select("probe_id", F.col("customer_id").alias("best_customer_id"), "sim"))
    base = probes.select("probe_id")
    j = base.join(best, "probe_id", "left") if best is not None else base.withColumn(
        "best_customer_id", F.lit(None).cast("string")).withColumn("sim", F.lit(None).cast("double"))
    return j.select("probe_id", "best_customer_id", F.round("sim", 6).alias("best_similarity"),
                    F.coalesce(F.col("sim") >= threshold, F.lit(False)).alias("found"),
                    F.when(F.col("sim").isNotNull(), cosine_confidence("sim", True)).alias("confidence"))


def lookalikes(faces: DataFrame, customers: DataFrame, min_similarity: float = 0.80, k: int = 10,
               dim: int = DIM) -> DataFrame:
    """Per shopper with a primary vector, the most similar vectors of other shoppers."""
    act = _active_customers(customers)
    src = (usable_faces(faces, dim).filter(F.col("is_primary") & F.col("is_active"))
           .join(act, "customer_id", "left_semi")
           .groupBy("customer_id").agg(F.min_by("embedding", "embedding_id").alias("vec"))
           .select(F.col("customer_id").alias("probe_id"), "vec", F.col("customer_id").alias("owner")))
    found = nearest(src, active_gallery(faces, customers, dim), "cosine", k, min_similarity, exclude_owner=True)
    if found is None:
        return faces.sparkSession.createDataFrame(
            [], "customer_id string, rank int, similar_customer_id string, embedding_id string, similarity double")
    s = found.withColumnRenamed("score", "sim").filter(F.col("sim") >= min_similarity)
    top = top_k_per_group(s, ["probe_id"], [F.col("sim").desc(), F.col("embedding_id")], k)
    return top.select(F.col("probe_id").alias("customer_id"), F.col("rank").cast("int"),
                      F.col("customer_id").alias("similar_customer_id"), "embedding_id",
                      F.round("sim", 6).alias("similarity"))


def privacy_gate(matches: DataFrame, supplied: DataFrame, customers: DataFrame) -> DataFrame:
    """Reveal a matched shopper's details only when the supplied email equals theirs (ignoring case).

    ``matches``: (probe_id, customer_id); ``supplied``: (probe_id, email).
    """
    c = customers.select("customer_id", "first_name", "last_name", F.col("email").alias("stored_email"),
                         "loyalty_tier", "points_balance")
    j = matches.join(supplied.withColumnRenamed("email", "given"), "probe_id", "left").join(c, "customer_id", "left")
    ok = F.coalesce(F.lower("given") == F.lower("stored_email"), F.lit(False))
    j = j.withColumn("verified", ok)

    def reveal(col):
        return F.when(F.col("verified"), F.col(col))

    return j.select("probe_id", "customer_id", "first_name", reveal("last_name").alias("last_name"),
                    reveal("stored_email").alias("email"), reveal("loyalty_tier").alias("loyalty_tier"),
                    reveal("points_balance").alias("points_balance"), "verified",
                    (~F.col("verified")).alias("treat_as_new"))


def register_requests(requests: DataFrame, customers: DataFrame, dim: int = DIM) -> DataFrame:
    """Accept or reject new vectors: customer_not_found, customer_inactive, invalid_vector, else ok.

    ``requests``: (embedding_id, customer_id, embedding).
    """
    c = customers.select("customer_id", F.lit(True).alias("_known"), F.col("is_active").alias("_active"))
    j = requests.join(c, "customer_id", "left")
    reason = (F.when(F.col("_known").isNull(), "customer_not_found")
              .when(~F.coalesce(F.col("_active"), F.lit(False)), "customer_inactive")
              .when(vector_status("embedding", dim) != "ok", "invalid_vector").otherwise("ok"))
    return j.select("embedding_id", "customer_id", "embedding", reason.alias("reason")).withColumn(
        "accepted", F.col("reason") == "ok")


def register(requests: DataFrame, faces: DataFrame, customers: DataFrame, out_dir: str, dim: int = DIM) -> DataFrame:
    """Decide on new vectors, and write the face store with the accepted ones and the table of rejected requests.

    ``out_dir`` gets ``face_embeddings`` and ``rejected_requests``. Accepted
    vectors are stored active and not primary. One whose id is in the store
    already replaces that row, so a repeated request changes nothing.
    """
    decisions = materialize(register_requests(requests, customers, dim), "face-requests")
    accepted = decisions.filter("accepted").select(
        "embedding_id", "customer_id", "embedding", F.lit(True).alias("is_active"), F.lit(False).alias("is_primary"))
    others = faces.join(accepted.select("embedding_id"), "embedding_id", "left_anti")
    publish(others.unionByName(accepted, allowMissingColumns=True), out_dir, "face_embeddings")
    publish(decisions.filter(~F.col("accepted")).select("embedding_id", "customer_id", "reason"), out_dir, "rejected_requests")
    return decisions.select("embedding_id", "customer_id", "accepted", "reason")


def vectors_to_deactivate(faces: DataFrame, dim: int = DIM) -> DataFrame:
    """Active vectors that can't serve: unusable ones, and all but the first of a shopper's usable primaries."""
    active = faces.filter(F.col("is_active")).select(
        "embedding_id", "customer_id", F.col("is_primary"), (vector_status("embedding", dim) == "ok").alias("ok"))
    first = active.filter(F.col("ok") & F.col("is_primary")).groupBy("customer_id").agg(
        F.min("embedding_id").alias("first_primary"))
    reason = (F.when(~F.col("ok"), "unusable")
              .when(F.col("is_primary") & (F.col("embedding_id") > F.col("first_primary")), "extra_primary"))
    return (active.join(first, "customer_id", "left").select("embedding_id", "customer_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def with_deactivated(faces: DataFrame, vectors: DataFrame) -> DataFrame:
    """The face store with the given vectors set inactive and all others unchanged."""
    off = vectors.select("embedding_id", F.lit(True).alias("_off"))
    return faces.join(off, "embedding_id", "left").withColumn(
        "is_active", F.when(F.col("_off"), False).otherwise(F.col("is_active"))).select(faces.columns)


def primary_backfill(faces: DataFrame, customers: DataFrame, dim: int = DIM) -> DataFrame:
    """Chosen primary vector for each active shopper that has usable vectors but no usable primary."""
    usable = usable_faces(faces, dim).filter(F.col("is_active")).join(
        _active_customers(customers), "customer_id", "left_semi")
    per = usable.groupBy("customer_id").agg(
        F.max(F.col("is_primary")).alias("has_primary"),
        F.min_by("embedding_id", F.struct(
            F.col("created_at").isNull(), -F.unix_micros("created_at"), F.col("embedding_id"))).alias("chosen"))
    return per.filter(~F.coalesce(F.col("has_primary"), F.lit(False))).select(
        "customer_id", F.col("chosen").alias("embedding_id"))


def with_backfilled_primary(faces: DataFrame, chosen: DataFrame) -> DataFrame:
    """The face store with the chosen rows marked primary."""
    mark = chosen.select("embedding_id", F.lit(True).alias("_mark"))
    return faces.join(mark, "embedding_id", "left").withColumn(
        "is_primary", F.when(F.col("_mark"), True).otherwise(F.col("is_primary"))).drop("_mark")


def deactivate_inactive_counts(faces: DataFrame, customers: DataFrame) -> DataFrame:
    """Per inactive shopper with vectors: how many vectors get deactivated (already inactive included)."""
    inactive = customers.filter(F.col("is_active") == F.lit(False)).select("customer_id")
    return faces.join(inactive, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count("*").alias("vectors_deactivated"))


def with_inactive_deactivated(faces: DataFrame, customers: DataFrame) -> DataFrame:
    """The face store with every vector of an inactive shopper set inactive."""
    inactive = customers.filter(F.col("is_active") == F.lit(False)).select("customer_id", F.lit(True).alias("_off"))
    return faces.join(inactive, "customer_id", "left").withColumn(
        "is_active", F.when(F.col("_off"), False).otherwise(F.col("is_active"))).drop("_off")


def identify_approx(probes: DataFrame, faces: DataFrame, customers: DataFrame, threshold: float = 0.55,
                    k: int = 5, dim: int = DIM, visits: int = 16, no_confidence_at: float = 1.0) -> DataFrame:
    """Two-stage identification: candidates from nearby clusters, then exact distance and the rules of :func:`identify`.

    Stage one groups the gallery by direction and picks, per probe, the
    vectors of the ``visits`` nearest groups; stage two computes the exact
    double-precision distance to those alone.
    """
    gallery = materialize(identify_gallery(faces, customers, dim).distinct(), "face-gallery")
    found = nearest_in_clusters(probes.select("probe_id", "vec").distinct(), gallery, k, threshold, visits)
    return _identified(found, probes, customers, threshold, k, no_confidence_at)


def pair_recall(found: DataFrame, exact: DataFrame) -> DataFrame:
    """Share of exact (probe_id, embedding_id) pairs that ``found`` also returns (one row)."""
    e = exact.select("probe_id", "embedding_id").withColumn("_e", F.lit(1))
    f = found.select("probe_id", "embedding_id").withColumn("_f", F.lit(1))
    j = e.join(f, ["probe_id", "embedding_id"], "left")
    return j.agg(F.count("*").alias("exact_pairs"), F.count("_f").alias("found_pairs"),
                 (F.count("_f") / F.greatest(F.count("*"), F.lit(1))).alias("recall"))


def probe_rows(faces: DataFrame, dim: int = DIM) -> DataFrame:
    """Non-primary usable vectors as probes (probe_id = embedding_id)."""
    return usable_faces(faces, dim).filter(F.col("is_primary") == F.lit(False)).select(
        F.col("embedding_id").alias("probe_id"), F.col("embedding").alias("vec"),
        F.col("customer_id").alias("p_customer_id"))

