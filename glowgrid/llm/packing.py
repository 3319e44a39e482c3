"""Pack tokenised documents into fixed-length training sequences with a grouping genetic algorithm.

A solution is a set of sequences, each with the pieces it holds. Two solutions
are crossed by injecting whole, well-filled sequences of one into the other:
sequences there that hold the same pieces are dissolved, and their remaining
pieces go where they fit best. Pieces are dealt into shards of bounded size;
each shard is evolved on several islands at once, which hand their best
solutions to each other between epochs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glowgrid.llm.session import prepare
from glowgrid.session import materialize

END_OF_TEXT = 1
SHARD_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6
PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
# Bytes of text that are encoded together; the more, the fewer look-ups of common words.
TEXT_BYTES = 16 << 20
# Encoded words remembered per Python worker; the memory is emptied when full.
REMEMBERED_WORDS = 1_000_000
# Runs of letters, digits and characters outside ASCII; runs of ASCII punctuation.
_PARTS = re.compile(rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]+")
# Characters next to which such runs may belong together: the apostrophe,
# control characters, and all outside ASCII that are neither letter nor digit.
_JOINS = re.compile(r"'|[^\w!-~]")


class WordEncoder:
    """Encodes texts word by word with a tokenizer that cuts at white space and between letters and punctuation.

    Ids are kept as little-endian 32-bit numbers, and every word's ids are
    remembered. Words that are new are encoded many at a time: a token that
    ends a word says so in the vocabulary, which tells where each word's ids
    end.
    """

    def __init__(self, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.tokenizer = Tokenizer.from_buffer(data)
        self.tokenizer.encode_special_tokens = True  # special strings in a text are ordinary text
        self.ids: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of every text. Words are split, told apart and put together again as Arrow columns; only distinct ones are looked up."""
        given = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        # Put together with an empty array, a slice becomes an array of its own; Arrow misreads some lower-cased slices.
        low = pc.ascii_lower(pc.fill_null(pa.concat_arrays([given, given[:0]]), ""))
        words = pc.ascii_split_whitespace(low)
        coded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.ids.get, distinct))
        new = [i for i, x in enumerate(found) if x is None]
        self._learn({distinct[i] for i in new})
        for i in new:
            found[i] = self.ids[distinct[i]]
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        if not len(ids):
            return [b""] * len(low)
        # The ids of all texts stand one after the other in one buffer.
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int64, len(ids) + 1)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return [data[x:y].to_pybytes() for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _learn(self, new: set[bytes]) -> None:
        """Remember new words, which may hold punctuation; the tokenizer sees each of their parts once."""
        parts = {w: _PARTS.findall(w) for w in new if not w.isalpha() and not _JOINS.search(w.decode("utf-8", "surrogatepass"))}
        single = {w for w in new if w not in parts}
        self._tokenize(list(single.union(*parts.values()).difference(self.ids)))
        self.ids.update((w, b"".join(map(self.ids.__getitem__, p))) for w, p in parts.items())

    def _tokenize(self, new: list[bytes]) -> None:
        alone: list[bytes] = []
        letters = [w for w in new if w.decode("utf-8", "surrogatepass").isalpha() or alone.append(w)]
        groups = [letters[at : at + 256] for at in range(0, len(letters), 256)]
        for group, e in zip(groups, self.tokenizer.encode_batch_fast([b" ".join(g).decode() for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(group):
                raw = ids.tobytes()
                self.ids.update((w, raw[x:y]) for w, x, y in zip(group, [0, *ends], ends))
            else:  # some letter turned into more than one word
                alone += group
        for w, e in zip(alone, self.tokenizer.encode_batch_fast([w.decode("utf-8", "surrogatepass") for w in alone], add_special_tokens=False)):
            self.ids[w] = np.array(e.ids, "<u4").tobytes()


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], pa.Array]]:
    """Ids and texts of consecutive batches, as many as hold about ``TEXT_BYTES``."""
    ids, texts, size = [], [], 0
    for b in batches:
        ids += b["id"].to_pylist()
        texts.append(b["text"].cast(pa.large_string()))
        size += b["text"].nbytes
        if size >= TEXT_BYTES:
            yield ids, pa.concat_arrays(texts)
            ids, texts, size = [], [], 0
    if texts:
        yield ids, pa.concat_arrays(texts)


@lru_cache(maxsize=1)
def worker_encoder(data: bytes) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(data)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, ended by id 1, in pieces of at most ``length`` ids.

    Returns (id column, piece, start: the document's ids before it, length,
    ids: binary, little-endian 32-bit numbers). A null text counts as empty
    and has the end id only. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())  # one fixed file
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        for docs_in, texts in gather(batches):
            rows = []
            for doc, ids in zip(docs_in, encoder.encode(texts)):
                ids += end
                rows += [(doc, i, i * length, len(part) // 4, part)
                         for i, part in enumerate(ids[at : at + 4 * length] for at in range(0, len(ids), 4 * length))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], names=["id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "id bigint, piece int, start bigint, length bigint, ids binary").withColumnRenamed("id", id_col))


class Packing:
    """One solution: bins of item positions, and the room left in each bin."""

    def __init__(self, bins: list[list[int]], free: list[int]):
        self.bins, self.free = bins, free

    def fitness(self) -> tuple[int, int]:
        """Fewer bins are better; of as many, those with uneven room, which leaves space for more."""
        return -len(self.bins), sum(r * r for r in self.free)

    def place(self, items: list[int], sizes: list[int], capacity: int) -> "Packing":
        """Put items in the given order, each into the bin with the least room that still holds it, or into a new one.

        The rooms in use are bits of one number, so the best bin is found with
        a shift instead of a search.
        """
        by_room: dict[int, list[int]] = {}
        rooms = 0
        for b, room in enumerate(self.free):
            by_room.setdefault(room, []).append(b)
            rooms |= 1 << room
        for i in items:
            size = sizes[i]
            if fits := rooms >> size:
                room = size + (fits & -fits).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.bins[b].append(i)
            else:
                room, b = capacity, len(self.bins)
                self.bins.append([i])
                self.free.append(room)
            self.free[b] = room - size
            by_room.setdefault(room - size, []).append(b)
            rooms |= 1 << (room - size)
        return self


def cross(a: Packing, b: Packing, sizes: list[int], capacity: int, rng: np.random.Generator) -> Packing:
    """Inject some of b's well-filled bins into a, and refit what that and the dissolving of a's emptiest bins displace."""
    best = np.argsort(b.free, kind="stable")[: max(1, len(b.free) // 2)]
    chosen = rng.choice(best, max(1, len(best) // 4), replace=False).tolist()
    injected = {i for k in chosen for i in b.bins[k]}
    bar = sorted(a.free)[-max(1, len(a.free) // 50)]
    out, displaced = Packing([b.bins[k][:] for k in chosen], [b.free[k] for k in chosen]), []
    for items, room in zip(a.bins, a.free):
        if room >= bar or not injected.isdisjoint(items):
            displaced += [i for i in items if i not in injected]
        else:
            out.bins.append(items[:])
            out.free.append(room)
    return out.place(sorted(displaced, key=sizes.__getitem__, reverse=True), sizes, capacity)


def evolve(sizes: list[int], capacity: int, elites: list[list[int]], seed: int) -> list[int]:
    """Evolve solutions of one shard on one island; returns the bin of every item in the best one.

    ``elites`` are such results of other islands, which join the population.
    """
    rng = np.random.default_rng(seed)
    everyone = [_from_assignment(e, sizes, capacity) for e in elites]
    while len(everyone) < POPULATION:
        noise = rng.normal(0, 0.02 * len(everyone), len(sizes))
        everyone.append(Packing([], []).place(np.argsort(-np.array(sizes) * np.exp(noise), kind="stable").tolist(), sizes, capacity))
    least = -(-sum(sizes) // capacity)
    for _ in range(GENERATIONS):
        everyone.sort(key=Packing.fitness, reverse=True)
        if len(everyone[0].bins) == least:
            break
        everyone = everyone[:POPULATION]
        for _ in range(POPULATION // 2):
            i, j = rng.choice(len(everyone), 2, replace=False)
            everyone.append(cross(everyone[i], everyone[j], sizes, capacity, rng))
    best = max(everyone, key=Packing.fitness)
    owner = [0] * len(sizes)
    for b, items in enumerate(best.bins):
        for i in items:
            owner[i] = b
    return owner


def _from_assignment(owner: list[int], sizes: list[int], capacity: int) -> Packing:
    n = max(owner, default=-1) + 1
    out = Packing([[] for _ in range(n)], [capacity] * n)
    for i, b in enumerate(owner):
        out.bins[b].append(i)
        out.free[b] -= sizes[i]
    return out


def pack_pieces(pieces: DataFrame, length: int = 4096, id_col: str = "doc_id") -> DataFrame:
    """Place pieces (id column, piece, length) in as few sequences of at most ``length`` as the search finds.

    Returns every column but ``ids``, with ``sequence_id`` and ``offset``
    (place in the sequence, without gaps from 0). Every row is placed once,
    also repeated ones and those without an id; a piece must not be longer
    than ``length``. An empty table gives an empty result.
    """
    prepare(pieces.sparkSession)
    others = [c for c in pieces.columns if c not in (id_col, "piece", "length", "ids")]
    rows = pieces.select(F.col("length").cast("int").alias("length"), F.col(id_col).alias("id"), "piece", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    shards = max(1, -(-rows.count() // SHARD_PIECES))
    dealt = materialize(
        rows.withColumn("shard", F.pmod(F.xxhash64("id", "piece", "length", "others"), F.lit(shards)))
        .groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("length", "id", "piece", "others"))).alias("items")), "shards")

    @F.pandas_udf("array<int>")
    def island(sizes: pd.Series, elites: pd.Series, shard: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series([evolve(list(map(int, s)), length, [list(map(int, e)) for e in es], int(k) * 1000 + int(n))
                          for s, es, k, n in zip(sizes, elites, shard, number)])

    state = dealt.select("shard", F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        # One row per shard and island, spread over all tasks.
        work = dealt.join(state, "shard").withColumn("island", F.explode(F.sequence(F.lit(epoch * ISLANDS), F.lit((epoch + 1) * ISLANDS - 1))))
        state = materialize(
            work.repartition("shard", "island").select("shard", island("items.length", "elites", "shard", "island").alias("bins"))
            .groupBy("shard").agg(F.collect_list("bins").alias("elites")), "elites")
    best = F.array_min(F.transform("elites", lambda e: F.struct(F.array_max(e).alias("last"), e.alias("bins"))))["bins"]
    placed = (
        dealt.join(state.select("shard", best.alias("bins")), "shard")
        .select("shard", F.posexplode(F.arrays_zip("items", "bins")).alias("at", "x"))
        .select("shard", "at", F.col("x.bins").alias("bin"), "x.items.*")
    )
    # At most ``length`` pieces share a sequence.
    within = "sum(length) over (partition by shard, bin order by at rows between unbounded preceding and current row) - length"
    return placed.select(
        F.col("id").alias(id_col), "piece", F.col("length").cast("bigint").alias("length"), *[F.col("others")[c].alias(c) for c in others],
        (F.col("shard") * 2 * SHARD_PIECES + F.col("bin")).alias("sequence_id"), F.expr(within).alias("offset"))


def packed_sequences(pieces: DataFrame, places: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The training sequences themselves: sequence_id and ``ids`` (binary) put together from pieces and their places."""
    parts = pieces.select(id_col, "piece", "ids").join(places, [id_col, "piece"])
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    return parts.groupBy("sequence_id").agg(F.aggregate(ordered, F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"))
