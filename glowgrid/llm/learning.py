"""Labelled samples and a logistic fit for models that are trained on the driver."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether crc32 of the id, written as text, leaves remainder ``part`` when divided by ``parts``; rows without id are held out too."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(True))


def labelled_sample(docs: DataFrame, label: str, texts: int, max_chars: int, per_class: bool = False) -> pd.DataFrame:
    """About ``texts`` labelled texts (of each class, if ``per_class``), cut to ``max_chars`` characters, for training only.

    Rows with a null label or text are left out. Classes are counted first
    and then thinned by a hash of the text, so the sample is the same on
    every run and its size on the driver does not depend on the table.
    Returns columns text and label, ordered by text.
    """
    known = docs.select("text", F.col(label).alias("label")).filter("text is not null and label is not null")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    keep = F.lit(False)
    for value, n in sizes.items():
        keep = keep | ((F.col("label") == F.lit(value)) & (chance < texts / (n if per_class else sum(sizes.values()))))
    return (
        known.filter(keep).select(F.substring("text", 1, max_chars).alias("text"), "label").distinct()
        .toPandas().sort_values(["text", "label"], ignore_index=True)
    )


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression of labels on ``x``, whose last column is constant (Newton's method, ridge)."""
    w = np.zeros(x.shape[1])
    ridge = np.array([0.5] * (len(w) - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-4)) @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return w
