"""Top-k per group.

``row_number() <= k`` over a partitioned window lets Spark plan a
``WindowGroupLimit`` that keeps only k rows per group in each partition
before the shuffle, so a hot group never ships more than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every group by ``order_cols``; number them 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
