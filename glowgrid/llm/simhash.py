"""Near duplicates by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, one vote per word shingle and bit. Texts that
differ in few words differ in few bits. Fingerprints within the radius are
found with a covering family of bit masks: for a radius r there are
2^(r+1) - 1 masks, built so that for any r bit positions at least one mask
leaves all of them out. Two fingerprints at most r bits apart therefore agree
under some mask for certain, and the search misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.llm.session import prepare
from glowgrid.operators.components import connected_components, local_components
from glowgrid.session import materialize

SEED = 42
# Fingerprints of one bucket compared in one task; larger buckets are cut
# into blocks and every pair of blocks is compared.
BLOCK = 1024
# Fingerprints of a block compared with the whole block at once, and numbers
# collected before links are handed on; both bound memory.
SLICE = 128
LINKS_AT_ONCE = 1 << 17
# Shingles whose votes are counted at once, which bounds memory on long texts.
CHUNK = 255 * 256


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: bit i is 1 if it is set in over half the shingle hashes.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text with fewer words than a shingle is hashed whole; a
    text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])], np.uint64)
        votes += _bit_totals(hashes)
    return int(np.packbits(votes * 2 > len(starts)).view(">u8")[0])


def _bit_totals(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, highest bit first.

    Bits become bytes; eight bytes are added as one 64-bit number, 255 rows at
    a time so that no byte overflows.
    """
    rows = np.zeros(-(-len(hashes) // 255) * 255 if len(hashes) > 255 else len(hashes), ">u8")
    rows[: len(hashes)] = hashes
    bits = np.unpackbits(rows.view(np.uint8)).view(np.uint64)
    return bits.reshape(-1, min(len(hashes), 255), 8).sum(axis=1, dtype=np.uint64).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def covering_masks(radius: int) -> list[int]:
    """Masks of 64 bits such that any ``radius`` positions are all left out by at least one mask.

    Each bit position gets a nonzero code of radius + 1 bits. A mask belongs
    to a nonzero vector v and keeps the positions whose code has odd overlap
    with v. ``radius`` codes span too little to leave no vector orthogonal to
    all of them, and that vector's mask leaves those positions out.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << i for i in range(64) if (((i % len(vectors)) + 1) & v).bit_count() % 2) for v in vectors]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _block_links(members: list, radius: int) -> list[int]:
    """Links within one block as a flat list (a, b, a, b, ...): each member with the smallest of its component."""
    if len(members) == 2:
        a, b = members
        return [a, b] if ((int(a) ^ int(b)) & 0xFFFFFFFFFFFFFFFF).bit_count() <= radius else []
    v = np.unique(np.asarray(members, np.int64))
    x = v.view(np.uint64)
    # A slice of members is compared with all at a time, and its links are reduced to one for each member, as nearly all pairs may be linked.
    links = [np.zeros((0, 2), np.int64)]
    for at in range(0, len(v), SLICE):
        i, j = np.nonzero(np.bitwise_count(x[at : at + SLICE, None] ^ x[None, :]) <= radius)
        links.append(_moved(local_components(len(v), i + at, j)))
    a, b = np.concatenate(links).T
    return v[_moved(local_components(len(v), a, b))].ravel().tolist()


def _moved(label: np.ndarray) -> np.ndarray:
    """Pairs (position, label) of the positions that are not their own label."""
    other = np.flatnonzero(label != np.arange(len(label)))
    return np.column_stack((other, label[other]))


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fp: long) within ``radius`` bits of each other.

    Returns enough links to keep every component whole, not every pair:
    within a bucket each fingerprint is linked once.
    """
    keyed = prints.select("fp").distinct().select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in covering_masks(radius)])).alias("t", "kept")
    ).select("fp", F.xxhash64("t", "kept").alias("bucket"))
    shared = keyed.groupBy("bucket").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp", "bucket"), F.col("blocks")).cast("int")
    placed = (
        keyed.join(shared.hint("merge"), "bucket").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fp").alias("members"))
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flat: list[int] = []
            for n, members in enumerate(batch["members"], 1):
                flat += _block_links(members, radius)
                if len(flat) >= LINKS_AT_ONCE or n == len(batch):
                    yield pd.DataFrame(np.array(flat, np.int64).reshape(-1, 2), columns=["a", "b"])
                    flat = []

    return placed.select("members").mapInPandas(links, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Returns one row per input row: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over links. Texts
    without words (null, empty, blank) share fingerprint 0 and so one group.
    Rows with equal texts share a fingerprint and are compared once, so a
    text copied any number of times costs no more than one. Other columns of
    ``docs`` are ignored; an empty table gives an empty result. No table that
    grows with the documents is broadcast, so the driver's memory does not
    grow with them.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("bigint")
    def sketch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series([_signed(fingerprint(x, shingle_words)) for x in t], dtype="int64")

    prints = materialize(docs.select(F.col(id_col).alias("id"), sketch(text_col).alias("fp")), "fingerprints")
    groups = materialize(connected_components(link_fingerprints(prints, radius)), "fingerprint_groups")
    classes = (
        prints.groupBy("fp").agg(F.min("id").alias("least"))
        .join(groups.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
        .withColumn("component", F.coalesce("component", "fp"))
    )
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.select("fp", "component").join(least.hint("merge"), "component").select("fp", "component_id")
    return prints.join(named.hint("merge"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id") -> DataFrame:
    """One document of every near-duplicate group, with all its columns: the one with the smallest id.

    Documents without an id come last; of several rows with the smallest id
    one is kept.
    """
    # Stored once, so that the row numbers stay the same in both reads.
    stored = materialize(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered_documents")
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("row_number").alias("row"))
    groups = near_duplicates(stored.withColumn("row_order", order), shingle_words, radius, "row_order")
    kept = groups.filter(F.col("row_order.row") == F.col("component_id.row")).select(F.col("row_order.row").alias("row_number"))
    return stored.join(kept.hint("merge"), "row_number", "left_semi").select(*docs.columns)
