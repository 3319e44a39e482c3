"""Chat transcripts as training text with token ids and a loss mask.

A conversation is rendered whole and encoded once, with the character offsets
of every token. Texts of the assistant are spans of the rendered string; as
spans and token offsets are both in order, a binary search finds the tokens
of each span.

One turn is rendered as ``### role<turn>text</turn>`` and a line end. The three
marks are added to the tokenizer as tokens of their own, so that no other
token crosses the edge of a text. Inside roles and texts a backslash breaks up
whatever would read as a mark, and backslashes are doubled, so the turns can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from glowgrid.llm.session import prepare

MARKS = ("###", "<turn>", "</turn>")
_BREAKS = re.compile(r"\\|#(?=##)|<(?=/?turn>)")
_TURN = re.compile(r"### (.*?)<turn>(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _BREAKS.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]], learn_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation and the spans of the texts that ``learn_role`` says, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role)}<turn>", escape(text)
        if role == learn_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}</turn>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def parse(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(rendered)]


def load_tokenizer(data: bytes) -> Tokenizer:
    """A byte-level tokenizer with the turn marks as tokens and offsets that cover every character."""
    t = Tokenizer.from_buffer(data)
    t.encode_special_tokens = True  # the vocabulary's own special strings are ordinary text here
    t.add_tokens([AddedToken(m, normalized=False, special=False) for m in MARKS])
    t.post_processor = processors.ByteLevel(trim_offsets=False)
    return t


def encode(tokenizer: Tokenizer, rendered: str, spans: list[tuple[int, int]]) -> tuple[list[int], np.ndarray, list[int]]:
    """Token ids, loss mask, and the character spans under the mask as a flat list (start, end, start, end, ...)."""
    e = tokenizer.encode(rendered, add_special_tokens=False)
    offsets = np.array(e.offsets, np.int64).reshape(-1, 2)
    mask = np.zeros(len(e.ids), np.int8)
    covered = []
    for start, end in spans:
        first, last = np.searchsorted(offsets[:, 0], (start, end))
        if first < last:
            mask[first:last] = 1
            covered += [int(offsets[first, 0]), int(offsets[last - 1, 1])]
    return e.ids, mask, covered


def format_conversations(turns: DataFrame, tokenizer_path: str, learn_role: str = "assistant") -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text).

    Returns one row per conversation: conv_id, ``formatted``, ``input_ids``,
    ``loss_mask`` (1 for tokens of texts that ``learn_role`` says) and
    ``loss_spans`` (characters of ``formatted`` under the mask, start and end
    in turn). Rows are put in order of turn; equal or missing turn numbers
    (missing first) are ordered by role and text, and repeated rows stay. A null role
    or text counts as empty. Other columns are ignored. A conversation is one
    training text, so its turns meet in one row.
    """
    spark = turns.sparkSession
    prepare(spark)
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())  # one fixed file
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("t"))

    @F.pandas_udf("formatted string, input_ids array<int>, loss_mask array<tinyint>, loss_spans array<bigint>")
    def build(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(vocabulary.value)
        for roles, texts in batches:
            rows = []
            for r, t in zip(roles, texts):
                rendered, spans = render(list(zip(r, t)), learn_role)
                rows.append((rendered, *encode(tokenizer, rendered, spans)))
            yield pd.DataFrame(rows, columns=["formatted", "input_ids", "loss_mask", "loss_spans"])

    return whole.select("conv_id", build("t.role", "t.text").alias("f")).select("conv_id", "f.*")


def digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum them up, to compare with the turns they were made from.

    Returns conv_id, n_turns, turns_sha256 (over role, line end, text, line
    end of each turn), loss_chars and loss_sha256 (all text under the loss
    mask, unescaped) and formatted_chars.
    """

    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            rows = []
            for text, s in zip(texts, spans):
                turns = parse(text)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                loss = "".join(unescape(text[a:b]) for a, b in zip(s[::2], s[1::2]))
                rows.append((len(turns), _sha256(said), len(loss), _sha256(loss), len(text)))
            yield pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", read("formatted", "loss_spans").alias("d")).select("conv_id", "d.*")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
