"""Spark session defaults and shared-storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# Runtime SQL settings the jobs apply to whatever session runs them: a UTC
# clock for date and hour boundaries, adaptive execution, and no constraint
# propagation (it grows super-linearly on the wide CASE expressions of the
# colour and text jobs and can dominate planning time). Batches sent to Python
# are bounded by size, as ten thousand rows with pictures fill its memory.
JOB_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def apply_job_conf(spark: SparkSession) -> None:
    for k, v in JOB_SQL_CONF.items():
        spark.conf.set(k, v)


def build_session(master: str | None = None, app_name: str = "glowgrid",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **JOB_SQL_CONF}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` when set. Only when it is
    unset and Spark runs in local mode (a laptop or a test) a fresh local
    folder is made and registered; on a cluster an unset value is an error,
    because a machine-local folder is not visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    local = tempfile.mkdtemp(prefix="glowgrid-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def publish(df, out_dir: str | None, name: str):
    """Write ``df`` as the table ``{out_dir}/{name}`` and return the written table.

    Without an output folder, it goes to a new one under the shared
    checkpoint folder. A table that is there already is never replaced: that
    is an error.
    """
    path = f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df, name: str = "stage"):
    """Write ``df`` as parquet under the shared checkpoint folder and continue from the written copy.

    Cuts the lineage of multi-stage jobs: later stages plan against the
    stored rows (with column pruning and filter pushdown) instead of
    re-deriving them, and a lost executor recomputes nothing before this
    point. Unlike ``DataFrame.checkpoint``, the rows are computed once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
