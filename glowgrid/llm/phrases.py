"""Frequent phrases and how firmly their words belong together, from truncated suffix trees.

Every word of the corpus begins a suffix. Cut after the longest phrase length,
suffixes form a tree whose leaves count equal suffixes; a phrase occurs as
often as all leaves below it together. The tree is never built whole: its
leaves are sorted and dealt out by their leading words, in groups that fit in
memory, and each group builds its subtrees by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowgrid.llm.session import prepare, small_parts
from glowgrid.session import materialize

LONGEST = 4
# Suffixes and word pairs counted together before a task hands them on.
COUNTED = 1 << 19
# Leaves whose subtrees are built together, which bounds a task's memory.
GROUP_LEAVES = 1 << 18
# Size, as a power of two, of the table of word pairs that may be frequent. It
# is sent to all executors, one bit a place, so its size never grows.
PAIR_BITS = 26
# What a byte is within a text: part of a word, a blank between words, or the end of a piece.
IN_WORD, BLANK, END = 0, 1, 2
_KIND = np.full(256, IN_WORD, np.uint8)
_KIND[list(b" \t")] = BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = END
# Within a suffix, words are set apart by byte 0, which comes before all others, so
# that suffixes that begin alike stand together in order. In words, a tab stands for byte 0.
_LOWER = np.frombuffer(b"\t" + bytes(range(1, 256)).lower(), np.uint8)


def split_words(texts: list[bytes | None]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Lower-cased words (A-Z only, byte 0 as a tab) of all texts in order, each with the number of its piece and of its text.

    Pieces end at the punctuation ``.,;:!?`` and line breaks, and never reach over two texts.
    """
    joined = np.frombuffer(b"\n".join([t or b"" for t in texts]), np.uint8)
    kind = _KIND[joined]
    inside = kind == IN_WORD
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[joined[inside]])])
    piece = np.cumsum(kind == END, dtype=np.int32)[starts]
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
    return words.dictionary_encode(), piece, np.searchsorted(text_ends, starts, side="right")


def pair_places(words: pa.DictionaryArray, piece: np.ndarray, language: np.ndarray) -> np.ndarray:
    """For every word but the last, where it and the next one stand in the table of pairs; -1 if no pair."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)[words.indices.to_numpy()]
    mixed = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] + language[:-1]) * np.uint64(0xD6E8FEB86659FD93)
    return np.where(piece[:-1] == piece[1:], (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64), -1)


def _language_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(x) for x in batch["lang"].to_pylist()], np.uint64)


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """Table of bits that is set wherever a word pair with at least ``min_count`` occurrences may stand.

    Rarer pairs that share a place with others may be let through, but no frequent one is missed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for b in chain(chain.from_iterable(map(small_parts, batches)), [None]):
            if b is not None:
                words, piece, text = split_words(b["text"].cast(pa.binary()).to_pylist())
                waiting.append(pair_places(words, piece, _language_hashes(b)[text]).astype(np.int32))
            if waiting and (b is None or sum(map(len, waiting)) > 4 * COUNTED):
                places, n = np.unique(np.concatenate(waiting), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n)], names=["place", "n"])
                waiting = []

    # Places count from 1 in bitmap functions.
    frequent = texts.mapInArrow(count, "place int, n bigint").filter("place >= 0").groupBy("place").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    place = F.col("place").cast("bigint") + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    table = np.zeros((1 << PAIR_BITS) // 8, np.uint8)
    for r in rows:
        at = (r.bucket - 1) * len(r.bits)
        table[at : at + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return table


def suffix_leaves(texts: DataFrame, min_count: int) -> DataFrame:
    """Leaves (suffix, n) of the truncated suffix tree: one suffix begins at each word.

    A suffix ends before the first pair of words that is too rare for any
    frequent phrase to hold it. It is written as the language and up to four
    words with byte 0 between them. Equal leaves may come more than once.
    """
    table = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, min_count))

    def count(b: pa.RecordBatch) -> pa.Table:
        words, piece, text = split_words(b["text"].cast(pa.binary()).to_pylist())
        place = pair_places(words, piece, _language_hashes(b)[text])
        joined = np.append((place >= 0) & (table.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1), False)[: len(words)]
        languages = b["lang"].dictionary_encode()
        # Each part has its number, and missing words -1.
        code = words.indices.to_numpy()
        columns, goes_on = [languages.indices.to_numpy()[text], code], np.ones(len(code), bool)
        for i in range(1, LONGEST):
            goes_on = goes_on & np.append(joined[i - 1 :], np.zeros(i - 1, bool))[: len(code)]
            columns.append(np.where(goes_on, np.append(code[i:], np.zeros(i, code.dtype))[: len(code)], -1))
        names = list(map(str, range(len(columns))))
        counted = pa.table(columns, names=names).group_by(names, use_threads=False).aggregate([([], "count_all")])
        numbers = [counted[c].combine_chunks() for c in names]
        parts = [pa.array([x.encode().replace(b"\1", b"\1\2").replace(b"\0", b"\1\1") for x in languages.dictionary.to_pylist()], pa.large_binary()).take(numbers[0]),
                 *(words.dictionary.take(pc.if_else(pc.less(c, 0), None, c)) for c in numbers[1:])]
        return pa.table([pc.binary_join_element_wise(*parts, pa.scalar(b"\0", pa.large_binary()), null_handling="skip"), counted["count_all"]], names=["suffix", "n"])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for b in chain(chain.from_iterable(map(small_parts, batches)), [None]):
            if b is not None:
                waiting.append(count(b))
            if waiting and (b is None or sum(map(len, waiting)) > COUNTED):
                counted = pa.concat_tables(waiting).group_by("suffix", use_threads=False).aggregate([("n", "sum")])
                yield from counted.rename_columns(["suffix", "n"]).cast(pa.schema([("suffix", pa.binary()), ("n", pa.int64())])).to_batches()
                waiting = []

    return texts.mapInArrow(leaves, "suffix binary, n bigint")


def subtree_counts(leaves: pa.Table, min_count: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases at all nodes above sorted leaves: the sum of the leaves below each node.

    Rare phrases are left out, but not those on the way to the first or last
    leaf: the next group may hold more of their leaves.
    """
    parts = pc.split_pattern(leaves["suffix"].combine_chunks(), pattern=b"\0")
    first, length = parts.offsets.to_numpy()[:-1], pc.list_value_length(parts).to_numpy()
    code = parts.values.dictionary_encode().indices.to_numpy()
    ends = np.cumsum(pc.binary_length(parts.values).to_numpy() + 1)
    totals = leaves["n"].to_numpy()
    changed = np.zeros(len(leaves), bool)
    changed[0] = True
    for depth in range(LONGEST + 1):
        there = length > depth
        part = np.where(there, code[np.where(there, first + depth, 0)], -1)
        changed[1:] |= part[1:] != part[:-1]
        if depth:
            starts = np.flatnonzero(changed)
            n = np.add.reduceat(totals, starts)
            keep = n >= min_count
            keep[[0, -1]] = True
            keep &= there[starts]
            starts = starts[keep]
            bytes_kept = ends[first[starts] + depth] - np.where(first[starts] > 0, ends[first[starts] - 1], 0) - 1
            phrases = [x[:k] for x, k in zip(leaves["suffix"].take(pa.array(starts)).to_pylist(), bytes_kept.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), pa.array(n[keep])], names=["suffix", "n"])


def phrase_counts(leaves: DataFrame, min_count: int, group_leaves: int = GROUP_LEAVES) -> DataFrame:
    """Number of occurrences of every phrase of one to four words that has at least ``min_count``: (lang, phrase, words, n)."""

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for b in batches:
            group.append(b)
            size += len(b)
            if size >= group_leaves:
                yield from subtree_counts(pa.Table.from_batches(group), min_count)
                group, size = [], 0
        if size:
            yield from subtree_counts(pa.Table.from_batches(group), min_count)

    groups = max(1, -(-leaves.count() // group_leaves))
    nodes = leaves.repartitionByRange(groups, "suffix").sortWithinPartitions("suffix").mapInArrow(subtrees, leaves.schema)
    counts = nodes.groupBy("suffix").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    parts = F.split(F.col("suffix").cast("string"), "\0")
    words = F.transform(F.slice(parts, 2, LONGEST), lambda w: F.replace(w, F.lit("\t"), F.lit("\0")))
    return counts.select(_language(parts[0]).alias("lang"), F.concat_ws(" ", words).alias("phrase"), words.alias("words"), "n")


def _language(written):
    """The language as it was before it became part of a suffix."""
    return F.replace(F.replace(written, F.lit("\1\1"), F.lit("\0")), F.lit("\1\2"), F.lit("\1"))


def _part(start, length):
    return F.concat_ws(" ", F.slice("words", start, length))


def cut_score():
    """floor(2000000 a / (l + r)), exact also where the product passes 64 bits."""
    return F.expr("(cast(2000000 as decimal(7)) * cast(a as decimal(19))) div (cast(l as decimal(19)) + r)")


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, max_covered: int = 80,
                 lang_col: str = "lang", text_col: str = "text", group_leaves: int = GROUP_LEAVES) -> DataFrame:
    """The phrases of two to four words whose parts most often occur together, per language.

    A phrase with a occurrences, cut into parts with l and r occurrences, has
    the score floor(2000000 a / (l + r)), at most a million; the cut with the
    lowest score counts, and of several the first. Phrases are dropped if
    ``max_covered`` percent of their occurrences or more lie within one
    longer phrase. ``group_leaves`` bounds the part of the tree that a task
    holds at once and doesn't change the result.

    Returns the first ``top`` phrases of each language by score, then
    occurrences, then phrase: lang, rank, phrase, a, l, r, n (words of the
    language) and score. A null language is ``und``; null and empty texts
    have no words; repeated rows count as often as they come; an empty table
    gives an empty result. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).filter("text is not null")
    leaves = materialize(suffix_leaves(texts, min_count), "suffix_leaves")
    counts = materialize(phrase_counts(leaves, min_count, group_leaves), "phrase_counts")
    part = counts.select("lang", "phrase", "n")
    phrases = counts.filter(F.size("words") > 1)
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.size("words")).alias("rest"))
    scored = (
        cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
        .withColumn("score", cut_score())
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    )
    inner = (
        phrases.filter(F.size("words") > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
        .groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    )
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < max_covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = leaves.groupBy(F.substring_index(F.col("suffix").cast("string"), "\0", 1).alias("lang")).agg(F.sum("n").alias("n")).withColumn("lang", _language("lang"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
