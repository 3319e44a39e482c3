"""Session settings that the text and vector operators rely on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from glowgrid.session import apply_job_conf

# Bytes and rows that one Arrow batch hands to Python at most (a single longer
# text makes a batch of its own). A batch is held in memory whole.
BATCH_BYTES = "4m"
BATCH_ROWS = 2048
PART_ROWS = 512
PART_BYTES = 1 << 20


def prepare(spark: SparkSession) -> None:
    """Apply the library's session settings and bound the size of an Arrow batch."""
    apply_job_conf(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a column ``text`` so that no part has over ``PART_ROWS`` rows or much more than ``PART_BYTES`` of text.

    Memory for arrays of this size is used again and again, which is faster than asking for new memory.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
    group = np.maximum.accumulate(ends // PART_BYTES + np.arange(len(ends)) // PART_ROWS)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for x, y in zip(starts, [*starts[1:], len(ends)]):
        yield batch.slice(x, y - x)
