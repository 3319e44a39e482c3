"""Shared start of every job: session settings and the table catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from glowgrid.session import apply_job_conf
from glowgrid.sources.tables import Catalog


def open_catalog(spark: SparkSession, base_dir: str) -> Catalog:
    """Apply the job SQL settings (UTC clock, adaptive execution) and open ``base_dir``."""
    apply_job_conf(spark)
    return Catalog(spark, base_dir)
