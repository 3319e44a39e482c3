"""Tokens of two tokenizers that end together, with corpus-wide counts from inverted bitmaps.

Both tokenizers cut a text into tokens; where both cut, the tokens that end
there are linked. For each pair of ids, a compressed bitmap says which
documents hold such a link, and further bitmaps, the planes, are the binary
digits of how often. Blocks of documents have their own bitmaps, so merging a
pair's bitmaps over all blocks adds up their bit counts: documents from the
first bitmap, links from the planes. The bitmaps then lead back from the
counted pairs to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from glowgrid.llm.bytepairs import byte_letters
from glowgrid.llm.session import PART_ROWS, prepare, small_parts
from glowgrid.session import materialize

# Texts are cut into units between Latin letters and punctuation, and before a
# blank or line break that follows a character other than white space. Tokens of
# the first tokenizer never cross such a place; the second one's are checked.
UNIT = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\s,.;:!?])|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_CROSSING = re.compile(r"\S[ \n]|[A-Za-zÀ-ÖØ-öø-ÿ][\s,.;:!?]")
# Documents and units that one block of bitmaps holds; a block ends with the text that reaches either number.
SLOT_BITS = 14
BLOCK_UNITS = 1 << 19
# Characters of units remembered per Python worker; the memory is emptied when full.
HELD_CHARS = 8_000_000
DOCUMENT_COLUMNS = "slot int, id {id}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string"
BITMAP_COLUMNS = "pair bigint, plane int, documents binary, dense boolean"


class Aligner:
    """Encodes units of text with both tokenizers and remembers how their tokens meet."""

    def __init__(self, bytes_json: bytes, pieces_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.a = Tokenizer.from_buffer(bytes_json)
        self.a.encode_special_tokens = True  # special strings in a text are ordinary text
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        vocabulary = json.loads(bytes_json)["model"]["vocab"]
        self.length_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.length_a[list(vocabulary.values())] = [len(bytes(map(byte_of.__getitem__, t))) for t in vocabulary]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.vocab_size())]
        if crossing := list(filter(_CROSSING.search, pieces)):
            raise ValueError(f"texts can't be cut between words: the model has pieces such as {crossing[0]!r}")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self.length_b = np.array(list(map(len, self.bytes_b)))
        self.blank = [self.b.piece_to_id("▁")]
        # Every id as text, followed by each of three signs.
        self.written = [b"%d%c" % (i, sign) for i in range(max(len(self.length_a), len(pieces))) for sign in b",|;"]
        self.written_length = np.array(list(map(len, self.written)))
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.sizes = [np.zeros((0, 3), np.int64)]  # of each unit: tokens of the first and second tokenizer, and groups
        self.pair_number: dict[int, int] = {}
        self.pairs = [np.zeros(0, np.int64)]  # numbers of the pairs that end the groups, unit by unit
        self.held = 0

    def _pieces(self, units: list[str]) -> list[list[int]]:
        """Ids of the second tokenizer. It puts a blank before every text, which stands for a unit's own or is taken off again."""
        encoded = self.b.encode([u[1:] if u[0] == " " else "\n" + u for u in units], num_threads=1)
        return [(ids or self.blank) if u[0] == " " else ids[2:] for u, ids in zip(units, encoded)]

    def learn(self, units: list[str]) -> None:
        """Align new units. One that the tokens of the second tokenizer don't spell out gets no tokens."""
        ids_a = [e.ids for e in self.a.encode_batch_fast(units, add_special_tokens=False)]
        ids_b = self._pieces(units)
        spell = self.bytes_b.__getitem__
        if b"".join(map(spell, chain.from_iterable(ids_b))) != "".join(units).encode():
            for i, unit in enumerate(units):
                if b"".join(map(spell, ids_b[i])) != unit.encode():
                    ids_a[i] = ids_b[i] = []
        (a, unit_a, end_a), (b, unit_b, end_b) = (
            (flat := np.fromiter(chain.from_iterable(ids), np.int64), np.repeat(np.arange(len(units)), list(map(len, ids))), np.cumsum(length[flat]))
            for ids, length in ((ids_a, self.length_a), (ids_b, self.length_b)))
        last_a, last_b = np.flatnonzero(np.isin(end_a, end_b)), np.flatnonzero(np.isin(end_b, end_a))
        count = lambda unit: np.bincount(unit, minlength=len(units))
        self.sizes.append(np.column_stack((count(unit_a), count(unit_b), count(unit_a[last_a]))))
        pairs, at = np.unique(a[last_a] << 32 | b[last_b], return_inverse=True)
        self.pairs.append(np.array([self.pair_number.setdefault(p, len(self.pair_number)) for p in pairs.tolist()], np.int64)[at])
        # A group is written as its first ids, "|" and its second ids; signs follow the ids: 0 ",", 1 "|", 2 ";".
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[last_a], sign_b[last_b] = 1, 2
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        words = np.concatenate((3 * a + sign_a, 3 * b + sign_b))[order]
        text = b"".join(map(self.written.__getitem__, words.tolist()))
        ends = np.cumsum(np.bincount(np.concatenate((unit_a, unit_b)), np.concatenate((self.written_length[3 * a + sign_a], self.written_length[3 * b + sign_b])), len(units)).astype(np.int64)).tolist()
        self.number.update(zip(units, range(len(self.groups), len(self.groups) + len(units))))
        self.groups += [text[x : max(x, y - 1)] for x, y in zip([0, *ends], ends)]
        self.held += sum(map(len, units))

    def numbers(self, texts: list[str]) -> list[list[int]]:
        """Numbers of each text's units; none if its tokens don't spell it out."""
        units = [UNIT.findall(" " + t) if t else [] for t in texts]
        if new := set(chain.from_iterable(units)).difference(self.number):
            self.learn(list(new))
        found = [list(map(self.number.__getitem__, us)) for us in units]
        return [numbers if all(map(self.groups.__getitem__, numbers)) else [] for numbers in found]


@lru_cache(maxsize=1)
def worker_aligner(bytes_json: bytes, pieces_model: bytes) -> Aligner:
    """The aligner of this Python worker, which keeps its units from task to task."""
    return Aligner(bytes_json, pieces_model)


def postings(aligner: Aligner, texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, text and number of links, in order of pairs, of all pairs in all texts, which are given as numbers of units."""
    n_units = len(aligner.groups)
    keys, times = np.unique(np.repeat(np.arange(len(texts)), list(map(len, texts))) * n_units + np.concatenate([np.array(t, np.int64) for t in texts]), return_counts=True)
    text, unit = np.divmod(keys, max(1, n_units))
    lengths = np.concatenate(aligner.sizes)[:, 2]
    # Each unit of a text gives way to its pairs.
    n = lengths[unit]
    at = np.arange(n.sum()) + np.repeat((np.cumsum(lengths) - lengths)[unit] - np.cumsum(n) + n, n)
    keys, times = np.concatenate(aligner.pairs)[at] << SLOT_BITS | np.repeat(text, n), np.repeat(times, n)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys = keys[starts]
    return np.array(list(aligner.pair_number), np.int64)[keys >> SLOT_BITS], keys & (1 << SLOT_BITS) - 1, np.add.reduceat(times[order], starts) if len(starts) else times


def bitmaps(pair: np.ndarray, slot: np.ndarray, times: np.ndarray, n_slots: int) -> Iterator[pa.RecordBatch]:
    """Compressed bitmaps of postings that stand in order.

    Plane 0 marks the documents that hold the pair, and plane k those where
    bit k - 1 of the number of further links is set. A bitmap lists its
    documents as 16-bit numbers, or is ``dense``, with one bit for each
    document of the block, where that is shorter.
    """
    more = times - 1
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        chosen = more >> (plane - 1) & 1 == 1 if plane else np.ones(len(pair), bool)
        p, s = pair[chosen], slot[chosen]
        starts = np.flatnonzero(np.diff(p, prepend=-1))
        n = np.diff(np.append(starts, len(p)))
        dense = 16 * n > n_slots
        offsets = np.concatenate(([0], np.cumsum(2 * n[~dense]))).astype(np.int32)
        lists = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(s[np.repeat(~dense, n)].astype("<u2"))])
        bits = [np.packbits(np.bincount(s[x : x + k], minlength=n_slots).astype(bool), bitorder="little").tobytes() for x, k in zip(starts[dense], n[dense])]
        for pairs, documents, kind in ((p[starts[~dense]], lists, False), (p[starts[dense]], pa.array(bits, pa.binary()), True)):
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.full(len(pairs), plane, np.int32)), documents, pa.array(np.full(len(pairs), kind))],
                                                 names=["pair", "plane", "documents", "dense"])


def align_blocks(docs: DataFrame, bytes_json: str, pieces_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align all texts and store the result block by block.

    A block has one row per document (``slot`` is its number in the block),
    with its tokens, groups and their SHA-256, and one row per bitmap.
    """
    spark = docs.sparkSession
    prepare(spark)
    files = spark.sparkContext.broadcast([Path(bytes_json).read_bytes(), Path(pieces_model).read_bytes()])  # two fixed files
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType.fromDDL(f"block bigint, {DOCUMENT_COLUMNS.format(id=rows.schema['id'].dataType.simpleString())}, {BITMAP_COLUMNS}")
    columns = to_arrow_schema(schema)

    def close(aligner: Aligner, block: int, ids: list[pa.Scalar], texts: list[list[int]]) -> Iterator[pa.RecordBatch]:
        all_sizes = np.concatenate(aligner.sizes)
        sizes = np.array([all_sizes[t].sum(axis=0) if t else (0, 0, 0) for t in texts], np.int64)
        digests = [hashlib.sha256(b";".join(map(aligner.groups.__getitem__, t))).hexdigest() if t else "" for t in texts]
        documents = pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(texts), dtype=np.int32)), pa.array(ids, columns.field("id").type), *map(pa.array, sizes.T), pa.array(digests)],
            names=["slot", "id", "n_a", "n_b", "n_groups", "groups_sha256"])
        for part in (documents, *bitmaps(*postings(aligner, texts), len(texts))):
            given = dict(zip(part.schema.names, part.columns)) | {"block": pa.array(np.full(len(part), block))}
            yield pa.RecordBatch.from_arrays([given[f.name].cast(f.type) if f.name in given else pa.nulls(len(part), f.type) for f in columns], schema=columns)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(*files.value)
        block, size, ids, texts = TaskContext.get().partitionId() << 32, 0, [], []
        for b in (part for batch in batches for part in small_parts(batch)):
            ids += b["id"].to_pylist()
            texts += aligner.numbers([t or "" for t in b["text"].to_pylist()])
            size += sum(map(len, texts[-len(b) :]))
            if size >= BLOCK_UNITS or len(texts) > (1 << SLOT_BITS) - PART_ROWS or aligner.held > HELD_CHARS:
                yield from close(aligner, block, ids, texts)
                block, size, ids, texts = block + 1, 0, [], []
                if aligner.held > HELD_CHARS:
                    aligner.clear()
        if texts:
            yield from close(aligner, block, ids, texts)

    return materialize(rows.mapInArrow(align, schema), "aligned_blocks")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Documents and links of every pair of ids in the corpus: (pair, documents, links, best).

    ``pair`` is the first tokenizer's id times 2^32 plus the second's;
    ``best`` says whether no other pair of the second id has more links.
    """
    marked = F.when(F.col("dense"), F.bitmap_count("documents")).otherwise((F.octet_length("documents") / 2).cast("bigint"))
    counts = blocks.filter("pair is not null").select("pair", "plane", marked.alias("marked")).groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("marked"))).alias("documents"),
        F.sum(F.expr("shiftleft(marked, greatest(plane - 1, 0))")).alias("links"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("links") == F.max("links").over(of_b))


def score_documents(blocks: DataFrame, counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document its tokens, groups and links, with the links whose pair is its second id's best, and the sum of the links' counts."""
    id_type = blocks.schema["id"].dataType.simpleString()
    scored = blocks.filter("pair is not null").join(counts.select("pair", "links", "best"), "pair")
    both = blocks.filter("slot is not null").unionByName(scored, allowMissingColumns=True)
    kept = ["slot", "id", "n_a", "n_b", "n_groups", "groups_sha256"]

    def score(block: pa.Table) -> pa.Table:
        documents = block.filter(pc.is_valid(block["slot"])).sort_by("slot").select(kept)
        total, best = np.zeros((2, documents.num_rows), np.int64)
        found = block.filter(pc.is_valid(block["pair"]))
        times = 1 << np.maximum(found["plane"].to_numpy() - 1, 0).astype(np.int64)
        values, good = times * found["links"].to_numpy(), times * found["best"].to_numpy()
        dense = found["dense"].to_numpy()
        raw = np.array(found["documents"].to_pylist(), object)
        slots = np.frombuffer(b"".join(raw[~dense]), "<u2")
        n = np.array(list(map(len, raw[~dense])), np.int64) // 2
        np.add.at(total, slots, np.repeat(values[~dense], n))
        np.add.at(best, slots, np.repeat(good[~dense], n))
        for bits, value, is_good in zip(raw[dense], values[dense], good[dense]):
            marked = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(total), bitorder="little")
            total += marked * value
            best += marked * is_good
        return documents.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))

    out = both.groupBy("block").applyInArrow(score, DOCUMENT_COLUMNS.format(id=id_type) + ", n_best bigint, count_sum bigint")
    # Every group ends with one link.
    return out.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def align_tokenizers(docs: DataFrame, bytes_json: str, pieces_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every whole text and score the links by their corpus-wide counts.

    ``bytes_json`` is a byte-level tokenizer file, and ``pieces_model`` a
    piece model with byte fallback that puts a blank before each text; the
    first one gets that blank, too. A group is a shortest run of text that
    both cut; its last tokens are linked.

    Each row gives one row, also repeated ones and those without an id. Null
    and empty texts, and those that a tokenizer can't spell out, have no
    tokens: their numbers are 0 and their digest is ''. Other columns are
    ignored; an empty table gives an empty result.
    """
    blocks = align_blocks(docs, bytes_json, pieces_model, id_col, text_col)
    return score_documents(blocks, materialize(pair_counts(blocks), "pair_counts"), id_col)
