"""Byte-pair encoding and decoding as streaming transducers.

Merges at the end of a text can only reach back a bounded number of bytes.
That bound, the lookahead, is computed from the merge list. Text is read from
left to right, and a token is emitted as soon as as many bytes stand behind
it, so even a word of any length is encoded in constant memory. Decoding
turns token bytes into text with a state machine that carries unfinished
characters over to the next token.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glowgrid.llm.session import prepare, small_parts

# A word of Latin letters, which tokenizers of this kind keep whole when they split a text.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
# Texts are cut into units before a blank, tab or line break that follows a
# character other than white space, and between a Latin letter and punctuation:
# no token reaches across. Rarer white space is never cut at.
_UNIT = re.compile(r"\s*\S+(?:[^\S \t\n]\s*\S*)*|\s+")
_RARE_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_OTHER, _LETTER, _MARK, _CUT_SPACE, _SPACE = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
for _kind, _signs in ((_LETTER, string.ascii_letters), (_MARK, ",.;:!?"), (_CUT_SPACE, " \t\n"), (_SPACE, "\r\v\f")):
    _KIND[list(_signs.encode())] = _kind
# Characters of units remembered per Python worker; the memory is emptied when full.
HELD_CHARS = 8_000_000
# Bytes of a long word that join the lookahead in one step.
WINDOW = 1024
# Token ids decoded in one step.
DECODED_IDS = 1 << 16


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others, in order, are characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes that must follow a token before nothing behind them can change it.

    Two texts that begin alike are merged alike, but for a stretch before the
    place where they part. A merge (a, b) moves the start of that stretch back
    by the length of a, if b begins at the stretch. The next merge that moves
    it must come later in the list, and its right part must begin with a. The
    longest such chain of merges bounds the stretch.
    """
    reach: dict[str, int] = {}
    for a, b in merges:
        behind = max((reach.get(b[:i], 0) for i in range(1, len(b) + 1)), default=0)
        reach[a] = max(reach.get(a, 0), len(a) + behind)
    return max(reach.values(), default=0)


class BytePairs:
    """Encoder and decoder of one byte-level tokenizer file (JSON)."""

    def __init__(self, data: bytes, parse_special: bool = True):
        """``parse_special``: special tokens written out in a text become one id; else they are ordinary text."""
        spec = json.loads(data)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        made: set[str] = set()
        for a, b in merges:
            if (len(a) > 1 and a not in made) or (len(b) > 1 and b not in made):
                raise ValueError(f"merge {a} {b} comes before its parts are made")
            made.add(a + b)
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.first = np.array([vocabulary[c] for c in letters], np.int64)
        self.pairs = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.size = max(vocabulary.values()) + 1
        keys = np.array([a * self.size + b for a, b in self.pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys, self.made = keys[self.ranks], np.array([i for _, i in self.pairs.values()], np.int64)
        self.lookahead = sufficient_lookahead(merges)
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items()}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.bytes_of |= {i: content.encode() for content, i in added.items()}
        self.added = {content: np.array([i], "<u4").tobytes() for content, i in added.items()} if parse_special else {}
        special = "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        self._special = re.compile(f"({special})") if special else None
        self._uncommon = "|".join(filter(None, (_RARE_SPACE, special)))
        self._split = Tokenizer.from_buffer(data).pre_tokenizer.pre_tokenize_str
        self._letter_bytes = {ord(c): b for c, b in byte_of.items()}
        self._units: dict[bytes, bytes] = {}
        self._held = 0

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to one sequence of ids: always the earliest merge of the list, leftmost first.

        Neighbours are linked, and possible merges wait in a heap.
        """
        ids, n, pairs = [*ids, -1], len(ids), self.pairs
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(p[0], i, p[1], ids[i], ids[i + 1]) for i in range(n - 1) if (p := pairs.get((ids[i], ids[i + 1])))]
        heapify(heap)
        while heap:
            _, i, new, a, b = heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = new, -1
            after[i] = after[j]
            before[after[j]] = i
            for x in (before[i], i):
                if x >= 0 and (y := after[x]) < n and (p := pairs.get((ids[x], ids[y]))):
                    heappush(heap, (p[0], x, p[1], ids[x], ids[y]))
        return [x for x in ids if x >= 0]

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """``merge`` for many short words at once: each step does the next merge of every word."""
        ids = self.first[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), list(map(len, words)))
        done = []
        while len(ids):
            keys = ids[:-1] * self.size + ids[1:]
            at = np.searchsorted(self.keys, keys)
            at[at == len(self.keys)] = 0
            fits = (self.keys[at] == keys) & (word[:-1] == word[1:])
            order = np.append(np.where(fits, self.ranks[at], len(self.keys)), len(self.keys)) * len(ids) + np.arange(len(ids))
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            rank, place = np.divmod(np.minimum.reduceat(order, starts), len(ids))
            goes_on = rank < len(self.keys)
            ids[place[goes_on]] = self.made[rank[goes_on]]
            active = np.repeat(goes_on, np.diff(np.append(starts, len(ids))))
            done.append((word[~active], ids[~active]))
            active[place[goes_on] + 1] = False
            ids, word = ids[active], word[active]
        word, ids = (np.concatenate(x) for x in zip(*done))
        raw = ids[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [raw[x:y] for x, y in zip([0, *ends], ends)]

    def stream(self, parts: Iterable[bytes]) -> Iterator[list[int]]:
        """Ids of one word that comes in parts; a token is emitted once the lookahead stands behind it."""
        waiting = b""
        for part in parts:
            waiting += part
            ids = self.merge(self.first[np.frombuffer(waiting, np.uint8)].tolist())
            stable, at = 0, 0
            for i in ids:
                end = at + len(self.bytes_of[i])
                if end > len(waiting) - self.lookahead:
                    break
                stable, at = stable + 1, end
            yield ids[:stable]
            waiting = waiting[at:]
        yield self.merge(self.first[np.frombuffer(waiting, np.uint8)].tolist())

    def _look_up(self, units: list[bytes]) -> list[bytes]:
        """Ids of units, which are remembered. The tokenizer file's own rule splits new ones into words."""
        if self._held > HELD_CHARS:
            self._units.clear()
            self._held = 0
        found = list(map(self._units.get, units))
        if None not in found:
            return found
        new = {u for u, ids in zip(units, found) if ids is None}
        split = {u: [u] if _WORD.fullmatch(u) else [w.translate(self._letter_bytes).encode("latin-1") for w, _ in self._split(u.decode())] for u in new}
        words = {w for ws in split.values() for w in ws}
        short = [w for w in words if len(w) <= WINDOW]
        ids = dict(zip(short, self.merge_words(short))) if short else {}
        for w in words.difference(short):
            parts = (w[at : at + WINDOW] for at in range(0, len(w), WINDOW))
            ids[w] = b"".join(np.array(x, "<u4").tobytes() for x in self.stream(parts))
        self._units.update((u, ids[ws[0]] if len(ws) == 1 else b"".join(map(ids.__getitem__, ws))) for u, ws in split.items())
        self._held += sum(map(len, new))
        return list(map(self._units.__getitem__, units))

    def _encode_uncommon(self, text: str) -> bytes:
        """Ids of a text that holds rare white space or special tokens."""
        parts = self._special.split(text) if self._special else [text]
        return b"".join([self.added[p] if i % 2 else b"".join(self._look_up([u.encode() for u in _UNIT.findall(p)])) for i, p in enumerate(parts)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text (null: none) as little-endian 32-bit numbers.

        The texts are cut into units as one column of bytes, and only distinct units are looked up.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        uncommon = pc.match_substring_regex(texts, self._uncommon).to_numpy(zero_copy_only=False)
        common = pc.if_else(pa.array(uncommon), "", texts).cast(pa.large_binary())
        _, ends, data = common.buffers()
        ends = np.frombuffer(ends, np.int64, len(common) + 1, 8 * common.offset)
        kind = _KIND[np.frombuffer(data, np.uint8, ends[-1] - ends[0], ends[0])] if ends[-1] > ends[0] else np.zeros(0, np.uint8)
        cut = np.zeros(len(kind), bool)
        cut[1:] = (kind[1:] == _CUT_SPACE) & (kind[:-1] < _CUT_SPACE) | (kind[1:] == _MARK) & (kind[:-1] == _LETTER)
        filled = np.flatnonzero(np.diff(ends))
        cut[ends[filled] - ends[0]] = True
        starts = np.append(np.flatnonzero(cut), len(kind)) + ends[0]
        units = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), data]).dictionary_encode()
        ids = pa.array(self._look_up(units.dictionary.to_pylist()), pa.large_binary()).take(units.indices)
        # The ids of all texts stand one after the other in one buffer.
        _, id_ends, raw = ids.buffers()
        id_ends = np.frombuffer(id_ends, np.int64, len(ids) + 1)[np.searchsorted(starts, ends)] if len(ids) else np.zeros(len(ends), np.int64)
        out = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(id_ends), raw or pa.py_buffer(b"")])
        if uncommon.any():
            others = pa.array([self._encode_uncommon(t) for t in texts.filter(pa.array(uncommon)).to_pylist()], pa.large_binary())
            out = pc.replace_with_mask(out, pa.array(uncommon), others)
        return out

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Text of token ids, step by step; a character is emitted once its last byte is there.

        Bytes that form no character become U+FFFD, and unknown ids nothing.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), DECODED_IDS):
            yield machine.decode(b"".join([self.bytes_of.get(i, b"") for i in ids[at : at + DECODED_IDS].tolist()]))
        yield machine.decode(b"", final=True)

    def text(self, ids: pa.Scalar) -> str:
        """Text of one document's ids, or an empty one for null."""
        return "".join(self.decode(np.frombuffer(ids.as_py() or b"", "<u4")))


@lru_cache(maxsize=2)
def worker_codec(data: bytes, parse_special: bool = True) -> BytePairs:
    """The codec of this Python worker, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    return BytePairs(data, parse_special)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every whole text: (id column, ids: binary, little-endian 32-bit numbers).

    With ``decode``, the column ``decoded`` holds the text that the ids stand
    for. A null or empty text has no ids. Each row gives one row, also
    repeated ones and those without an id; other columns are ignored, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    data = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())  # one fixed file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(data.value)
        for b in (part for batch in batches for part in small_parts(batch)):
            ids = codec.encode(b["text"]).cast(pa.binary())
            decoded = [pa.array(map(codec.text, ids), pa.string(), size=len(ids))] if decode else []
            yield pa.RecordBatch.from_arrays([b["id"], ids, *decoded], names=["id", "ids", "decoded"][: 2 + decode])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary" + ", decoded string" * decode
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the token ids in ``ids_col``, special tokens included; null ids give an empty text."""
    spark = encoded.sparkSession
    prepare(spark)
    data = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(data.value)
        for b in batches:
            text = pa.array(map(codec.text, b["ids"]), pa.string(), size=len(b))
            yield pa.RecordBatch.from_arrays([b["row"], b["ids"], text], names=["row", "ids", "decoded"])

    others = [c for c in encoded.columns if c not in (ids_col, "decoded")]
    rows = encoded.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(ids_col).alias("ids"))
    out = rows.mapInArrow(decode, f"row {rows.schema['row'].dataType.simpleString()}, ids binary, decoded string")
    return out.select(*[F.col("row")[c].alias(c) for c in others], F.col("ids").alias(ids_col), "decoded")
