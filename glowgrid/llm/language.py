"""Language identification with a small convolutional network over bytes.

The network reads windows of fixed length: every byte has a vector, filters
of several widths slide over the window, each filter keeps its strongest
response, and a softmax over those responses names the language. It is
trained here in numpy on labelled texts. A text of any length is cut into
windows, and the windows' log probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.llm.learning import is_held_out, labelled_sample
from glowgrid.llm.session import prepare

WINDOW = 256
# Windows given to the network at once.
BATCH = 512
EMBED = 6
WIDTHS = (2, 3, 4)
FILTERS = 10
UNDETERMINED = "und"


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter; fractions and raised digits are none."""
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """Byte vectors, filters (all laid out at the greatest width) and the softmax layer."""

    languages: list[str]
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    layer: np.ndarray
    offset: np.ndarray

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled, _, _ = _pool(self.embed, self.filters, self.bias, windows)
        return _log_softmax(pooled @ self.layer + self.offset)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its probability for every text, over all of its windows."""
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts))
        for owner, windows in _batches(texts):
            np.add.at(total, owner, self.log_probabilities(windows))
            np.add.at(count, owner, 1)
        p = np.exp(_log_softmax(total / np.maximum(count, 1)[:, None]))
        known = [has_letter(t) for t in texts]
        best = p.argmax(axis=1)
        return (
            [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
            [float(p[i, b]) if k else 0.0 for i, (b, k) in enumerate(zip(best, known))],
        )


def windows_of(text: str) -> np.ndarray:
    """A text's UTF-8 bytes in rows of ``WINDOW``; the last row is filled up with spaces."""
    data = text.encode("utf-8", "surrogatepass")
    data += b" " * (-len(data) % WINDOW)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW)


def _batches(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of all texts with their text's position, in batches of bounded size."""
    owners, rows, n = [], [], 0
    for i, text in enumerate(texts):
        w = windows_of(text or "")
        for at in range(0, len(w), BATCH):
            part = w[at : at + BATCH]
            owners.append(np.full(len(part), i))
            rows.append(part)
            n += len(part)
            if n >= BATCH:
                yield np.concatenate(owners), np.concatenate(rows)
                owners, rows, n = [], [], 0
    if n:
        yield np.concatenate(owners), np.concatenate(rows)


def _pool(embed, filters, bias, windows):
    """Strongest response of every filter in each window, with its place and the filter inputs."""
    width = max(WIDTHS)
    vectors = embed[windows]
    places = WINDOW - width + 1
    s = vectors.strides
    spans = np.lib.stride_tricks.as_strided(vectors, (len(windows), places, width * EMBED), (s[0], s[1], s[2]))
    response = spans.reshape(-1, width * EMBED) @ filters
    response = response.reshape(len(windows), places, -1)
    return np.maximum(response.max(axis=1) + bias, 0), response, spans


def _log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def train(texts: list[str], labels: list[str], epochs: int = 8, seed: int = 5) -> LanguageModel:
    """Fit the network on labelled texts by gradient descent (Adam); texts without letters are left out."""
    languages = sorted({y for t, y in zip(texts, labels) if has_letter(t)})
    if not languages:
        raise ValueError("no labelled text with letters to learn languages from")
    per_text = [(windows_of(t), languages.index(y)) for t, y in zip(texts, labels) if has_letter(t)]
    x = np.concatenate([w for w, _ in per_text])
    y = np.concatenate([np.full(len(w), i) for w, i in per_text])
    rng = np.random.default_rng(seed)
    width, total = max(WIDTHS), FILTERS * len(WIDTHS)
    # A narrower filter is one of full width whose last rows stay zero.
    shape = np.repeat([[i < w for i in range(width)] for w in WIDTHS], FILTERS, axis=0)
    mask = np.repeat(shape, EMBED, axis=1).T.astype(np.float32)
    p = {
        "embed": rng.normal(0, 0.5, (256, EMBED)), "filters": rng.normal(0, 0.3, (width * EMBED, total)) * mask,
        "bias": np.zeros(total), "layer": rng.normal(0, 0.1, (total, len(languages))), "offset": np.zeros(len(languages)),
    }
    p = {k: v.astype(np.float32) for k, v in p.items()}
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for part in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            g = _gradients(p, x[part], y[part])
            g["filters"] *= mask
            for k in p:
                first[k] += 0.1 * (g[k] - first[k])
                second[k] += 0.001 * (g[k] ** 2 - second[k])
                p[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, **p)


def _gradients(p: dict, windows: np.ndarray, y: np.ndarray) -> dict:
    """Gradients of the mean cross entropy through softmax, max pooling, filters and byte vectors."""
    n, width = len(windows), max(WIDTHS)
    pooled, response, spans = _pool(p["embed"], p["filters"], p["bias"], windows)
    out = np.exp(_log_softmax(pooled @ p["layer"] + p["offset"]))
    out[np.arange(n), y] -= 1
    out /= n
    back = (out @ p["layer"].T) * (pooled > 0)
    place = response.argmax(axis=1)
    inputs = spans[np.arange(n)[:, None], place]
    onto = back[:, :, None] * p["filters"].T[None]
    used = windows[np.arange(n)[:, None, None], place[:, :, None] + np.arange(width)]
    embed = np.zeros_like(p["embed"])
    np.add.at(embed, used.ravel(), onto.reshape(-1, EMBED))
    return {"embed": embed, "filters": np.einsum("nf,nfd->df", back, inputs), "bias": back.sum(axis=0),
            "layer": pooled.T @ out, "offset": out.sum(axis=0)}


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the language of every whole text: returns the id column, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter gets ``und`` with score 0. Repeated
    rows get equal answers; other columns are ignored.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: a few thousand numbers

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = shared.value.predict(list(texts))
            yield pd.DataFrame({"lang_pred": lang, "score": score})

    return docs.select(id_col, predict(text_col).alias("p")).select(id_col, "p.lang_pred", "p.score")


def fit(docs: DataFrame, per_class: int = 400, max_chars: int = 2000) -> LanguageModel:
    """Train on a bounded sample of ``docs`` (doc_id, text, lang): about ``per_class`` texts a language, each cut to ``max_chars`` characters.

    Documents kept for testing (see ``held_out``) are never in it.
    """
    prepare(docs.sparkSession)
    rows = labelled_sample(docs.filter(~held_out()), "lang", per_class, max_chars, per_class=True)
    return train(rows["text"].tolist(), rows["label"].tolist())


def held_out():
    """Documents whose language is not used in training: one in five."""
    return is_held_out("doc_id", 5, 0)
