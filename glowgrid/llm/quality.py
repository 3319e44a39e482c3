"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines next to it
speak for either label, and neighbouring lines tend to share one. The
forward-backward algorithm gives each line's probability of being good; the
mean of these, weighted by line length, is the quality of the document.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.learning import fit_logistic, is_held_out, labelled_sample
from glowgrid.llm.session import prepare

# Classes of bytes whose share of a line is a feature. Bytes from 128 up belong
# to letters outside ASCII.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b".,;:'\"?()-", b"!#$%&*+/<=>@[\\]^_`{|}~")
IN_CLASS = [np.isin(np.arange(256), list(c)).astype(np.uint8) for c in CLASSES]


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every non-blank line of the texts, its length in bytes, and the number of lines of each text.

    A text without such a line counts as one empty line.
    """
    lines, count, words = [], [], []
    for text in texts:
        own = [x for x in text.encode("utf-8", "surrogatepass").split(b"\n") if x and not x.isspace()] or [b" "]
        seen: set[bytes] = set()
        for line in own:
            w = line.split()
            same = sum(map(operator.eq, w, w[1:]))
            words.append((len(w), len(set(w)), same, line in seen))
            seen.add(line)
        lines += own
        count.append(len(own))
    length = np.array([len(x) for x in lines])
    data = np.frombuffer(b"".join(lines), np.uint8)
    start = np.cumsum(length) - length
    shares = np.column_stack([np.add.reduceat(c[data], start, dtype=np.int64) for c in IN_CLASS]) / length[:, None]
    n, distinct, same, repeated = np.array(words, float).T
    n = np.maximum(n, 1)
    x = np.column_stack((
        shares, shares > 0.1, shares > 0.5, distinct / n, (distinct / n < 0.35) & (n > 8), same / n, same / n > 0.2,
        repeated, np.log1p(length) / 5, length / n > 12, n < 4, np.ones(len(n)),
    ))
    return x, length, np.array(count)


def with_neighbours(x: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it in the same text (zeros at the ends)."""
    first = np.zeros(len(x), bool)
    first[np.cumsum(count) - count] = True
    before = np.where(first[:, None], 0, np.roll(x, 1, axis=0))
    after = np.where(np.roll(first, -1)[:, None], 0, np.roll(x, -1, axis=0))
    return np.hstack((x, before, after))


def marginals(scores: np.ndarray, stay: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` has the log potentials (bad, good) of all lines, chain after
    chain; ``stay`` those of the four transitions; ``count`` the chain
    lengths. Returns each line's label probabilities and, summed over all
    neighbouring pairs, the expected transitions.
    """
    order = np.argsort(-count, kind="stable")
    begin = (np.cumsum(count) - count)[order]
    size = count[order]
    node, move = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(stay - stay.max())
    ahead, back = node.copy(), np.ones_like(node)
    # How many chains, longest first, still have a line at each step.
    open_at = np.searchsorted(-size, -np.arange(size[0]), side="left")
    ahead[begin] /= ahead[begin].sum(axis=1, keepdims=True)
    for t in range(1, size[0]):
        at = begin[: open_at[t]] + t
        a = (ahead[at - 1] @ move) * node[at]
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(size[0] - 1, 0, -1):
        at = begin[: open_at[t]] + t
        right = back[at] * node[at]
        joint = ahead[at - 1][:, :, None] * move * right[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        b = right @ move.T
        back[at - 1] = b / b.sum(axis=1, keepdims=True)
    p = ahead * back
    return p / p.sum(axis=1, keepdims=True), pairs


@dataclass
class QualityModel:
    """Feature weights and transitions of the random field, and the curve from mean to document score."""

    weights: np.ndarray
    stay: np.ndarray
    curve: np.ndarray

    def mean_good(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean probability of a good line, per text."""
        x, length, count = line_features(texts)
        p, _ = marginals(with_neighbours(x, count) @ self.weights, self.stay, count)
        start = np.cumsum(count) - count
        return np.add.reduceat(p[:, 1] * length, start) / np.add.reduceat(length, start)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability (0 to 1) that a text is good; null and empty texts score like an empty line."""
        if not texts:
            return np.zeros(0)
        z = _log_odds(self.mean_good([t or "" for t in texts])) @ self.curve
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-3, 1 - 1e-3)
    return np.column_stack((np.log(p / (1 - p)), np.ones(len(p))))


def train(texts: list[str], good: np.ndarray, steps: int = 300, decay: float = 1e-3) -> QualityModel:
    """Fit the field on texts with 0/1 labels; each line is taken to have the label of its text."""
    if len(texts) == 0:
        raise ValueError("no labelled texts to learn quality from")
    x, length, count = line_features(texts)
    x = with_neighbours(x, count)
    y = np.repeat(good, count)
    gold = np.eye(2)[y]
    inner = np.ones(len(y), bool)
    inner[np.cumsum(count) - count] = False
    gold_pairs = np.diag([float((inner & (y == k)).sum()) for k in (0, 1)])
    w, stay = np.zeros((x.shape[1], 2)), np.zeros((2, 2))
    state = [np.zeros_like(v) for v in (w, w, stay, stay)]
    for step in range(1, steps + 1):
        p, pairs = marginals(x @ w, stay, count)
        for k, (v, g) in enumerate(((w, x.T @ (p - gold) / len(y) + decay * w), (stay, (pairs - gold_pairs) / len(y) + decay * stay))):
            m, s = state[2 * k], state[2 * k + 1]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(w, stay, np.array([1.0, 0.0]))
    model.curve = fit_logistic(_log_odds(model.mean_good(texts)), good)
    return model


def scorer(spark: SparkSession, model: QualityModel):
    """Column function that scores whole texts with the model."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)  # fixed size: one number per feature and label

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(texts)), dtype="float64")

    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: returns the id column, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up).

    Null, empty and blank texts get the defined score of an empty line.
    Repeated rows get equal scores; other columns are ignored.
    """
    score = scorer(docs.sparkSession, model)
    return docs.select(id_col, score(text_col).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents that the model finds good, with all their columns."""
    return docs.filter(scorer(docs.sparkSession, model)(text_col) >= 0.5)


def fit(docs: DataFrame, labels: DataFrame, texts: int = 4000, max_chars: int = 6000) -> QualityModel:
    """Train on a bounded sample of ``docs`` (doc_id, text) labelled by ``labels`` (doc_id, quality).

    The sample holds about ``texts`` texts, cut to ``max_chars`` characters;
    documents kept for testing (see ``held_out``) are never in it.
    """
    prepare(docs.sparkSession)
    known = docs.select("doc_id", "text").filter(~held_out()).join(
        labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
    rows = labelled_sample(known, "quality", texts, max_chars)
    return train(rows["text"].tolist(), rows["label"].to_numpy(int))


def held_out():
    """Documents whose labels are not used in training: one in three."""
    return is_held_out("doc_id", 3, 1)
