"""Toxic text detection with averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams (with marks for its start and
end); each n-gram has a vector, the bag is their average, and a softmax layer
over the average tells toxic from clean. Words never seen in training share
the n-grams, and so the vectors, of the words they are misspelled from.

Labels are known for whole texts only, while a few words make a text toxic.
Training therefore alternates between choosing the words that make each toxic
text toxic and fitting vectors and softmax together on those words against
the words of clean texts. A text is scored by its most toxic words.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.learning import fit_logistic, is_held_out, labelled_sample
from glowgrid.llm.session import prepare

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20
DIM = 8
# Word scores remembered per Python worker; the memory is emptied when full.
REMEMBERED_WORDS = 300_000


def subwords(word: str) -> list[int]:
    """Hash buckets of the 3- to 6-character n-grams of a word with its boundary marks."""
    w = f"<{word}>".encode("utf-16-le", "surrogatepass")  # two bytes a character
    return [zlib.crc32(w[i : i + n]) % BUCKETS for n in (6, 8, 10, 12) for i in range(0, len(w) - n + 1, 2)]


@dataclass
class ToxicityModel:
    """Per n-gram bucket the toxic logit minus the clean logit, with the text-level calibration."""

    weights: np.ndarray
    bias: float
    curve: np.ndarray

    def word_logit(self, word: str) -> float:
        return float(self.weights[subwords(word)].mean()) + self.bias

    def score(self, text: str | None, memory: dict[str, float]) -> float:
        """Probability (0 to 1) that a text is toxic; a text without words scores like one of harmless words."""
        z = float(strongest(self._logits(text, memory)) @ self.curve)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

    def _logits(self, text: str | None, memory: dict[str, float]) -> list[float]:
        out = []
        for w in set(WORD.findall((text or "").lower())):
            if (x := memory.get(w)) is None:
                if len(memory) >= REMEMBERED_WORDS:
                    memory.clear()
                x = memory[w] = self.word_logit(w)
            out.append(x)
        return out


def strongest(word_logits: list[float]) -> np.ndarray:
    """Logits of a text's three most toxic distinct words, each within -6 to 6, and a constant."""
    top = heapq.nlargest(3, word_logits)
    return np.clip(np.array(top + [-6.0] * (3 - len(top)) + [1.0]), -6, 6)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 4, epochs: int = 3, easy_words: int = 30_000, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and softmax on texts with 0/1 labels."""
    if len(set(toxic.tolist())) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, np.array([0, 0, 0, 4.0 if share > 0.5 else -4.0]))
    words: dict[str, int] = {}
    bags = [np.array(sorted({words.setdefault(w, len(words)) for w in WORD.findall(t.lower())}), np.int32) for t in texts]
    flat, size = array("i"), np.zeros(len(words), np.int32)
    for w, i in words.items():
        grams = subwords(w)
        flat.extend(grams)
        size[i] = len(grams)
    flat, start = np.frombuffer(flat, np.int32), np.cumsum(size) - size
    rng = np.random.default_rng(seed)

    score = _first_guess(bags, toxic, flat, start, size)
    # Clean texts' words with repeats, so that a word counts as often as texts hold it.
    clean = np.concatenate([b for b, y in zip(bags, toxic) if not y])
    bad = [b for b, y in zip(bags, toxic) if y and len(b)]
    vectors = rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIM, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    # Squared gradients so far: each parameter's rate falls with what it has already moved (Adagrad).
    moved = [np.full_like(x, 1e-8) for x in (vectors, layer, bias)]
    # The first guess counts standard errors; later scores are logits.
    for bar in [4.0] + [-1.0] * (rounds - 1):
        culprits = np.concatenate([b[np.argsort(-score[b])[:3]] for b in bad])
        culprits = culprits[score[culprits] > bar]
        hard = clean[score[clean] > bar - 2]
        easy = rng.choice(clean, min(len(clean), easy_words), replace=False)
        rows = np.concatenate((culprits, hard, easy))
        label = np.concatenate((np.ones(len(culprits), int), np.zeros(len(hard) + len(easy), int)))
        weight = np.where(label == 1, 0.1 * len(rows) / max(1, len(culprits)), 1.0).astype(np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for part in np.array_split(order, max(1, len(order) // 512)):
                _step((vectors, layer, bias), moved, rows[part], label[part], weight[part], flat, start, size)
        logits = vectors @ (layer[:, 1] - layer[:, 0])
        score = np.add.reduceat(logits[flat], start) / size + bias[1] - bias[0]
    curve = fit_logistic(np.array([strongest(score[b].tolist()) for b in bags]), toxic)
    return ToxicityModel(logits.astype(np.float32), float(bias[1] - bias[0]), curve)


def _first_guess(bags, toxic, flat, start, size) -> np.ndarray:
    """How much more often toxic texts hold a word's n-grams than clean ones, in standard errors: mean of its top three."""
    held = np.zeros((2, BUCKETS))
    for b, y in zip(bags, toxic):
        if len(b):
            held[int(y), np.unique(np.concatenate([flat[start[w] : start[w] + size[w]] for w in b]))] += 1
    n1, n0 = toxic.sum(), len(toxic) - toxic.sum()
    p = (held.sum(axis=0) + 1) / (n1 + n0 + 2)
    z = (held[1] / n1 - held[0] / n0) / np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
    z = z.astype(np.float32)
    owner = np.repeat(np.arange(len(size), dtype=np.int32), size)
    order = np.lexsort((-z[flat], owner))
    top = np.where(np.arange(len(flat)) - start[owner] < 3, z[flat][order], 0)
    return np.add.reduceat(top, start) / np.minimum(size, 3)


def _step(parameters, moved, rows, label, weight, flat, start, size, rate=0.1) -> None:
    """One gradient step on a batch of words, through the softmax into the n-gram vectors."""
    vectors, layer, bias = parameters
    n = size[rows]
    first = np.cumsum(n) - n
    ids = flat[np.arange(n.sum()) - np.repeat(first, n) + np.repeat(start[rows], n)]
    mean = np.add.reduceat(vectors[ids], first) / n[:, None]
    z = mean @ layer + bias
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(rows)), label] -= 1
    p *= weight[:, None] / len(rows)
    back = np.repeat((p @ layer.T) / n[:, None], n, axis=0)
    touched, where = np.unique(ids, return_inverse=True)
    onto = np.column_stack([np.bincount(where, back[:, d], len(touched)) for d in range(back.shape[1])])
    for x, m, g, at in ((vectors, moved[0], onto, touched), (layer, moved[1], mean.T @ p, slice(None)), (bias, moved[2], p.sum(axis=0), slice(None))):
        m[at] += g * g
        x[at] -= rate * g / np.sqrt(m[at])


def scorer(spark: SparkSession, model: ToxicityModel):
    """Column function that scores whole texts with the model."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)  # fixed size: one number per n-gram bucket

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, memory = shared.value, {}
        for texts in batches:
            yield pd.Series([model.score(t, memory) for t in texts], dtype="float64")

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: returns the id column, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up).

    Null, empty and wordless texts get a defined low score.
    Repeated rows get equal scores; other columns are ignored.
    """
    score = scorer(docs.sparkSession, model)
    return docs.select(id_col, score(text_col).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents that the model does not find toxic, with all their columns."""
    return docs.filter(scorer(docs.sparkSession, model)(text_col) < 0.5)


def fit(docs: DataFrame, labels: DataFrame, texts: int = 4000, max_chars: int = 6000) -> ToxicityModel:
    """Train on a bounded sample of ``docs`` (doc_id, text) labelled by ``labels`` (doc_id, toxic).

    The sample holds about ``texts`` texts, cut to ``max_chars`` characters;
    documents kept for testing (see ``held_out``) are never in it.
    """
    prepare(docs.sparkSession)
    known = docs.select("doc_id", "text").filter(~held_out()).join(
        labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    rows = labelled_sample(known, "toxic", texts, max_chars)
    return train(rows["text"].tolist(), rows["label"].to_numpy(int))


def held_out():
    """Documents whose labels are not used in training: one in five."""
    return is_held_out("doc_id", 5, 0)
