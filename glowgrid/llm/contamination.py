"""Find benchmark passages in training text with spaced seeds.

A seed is a fixed mask over a few neighbouring words. Words under its ones are
hashed, the others are ignored, so an exchanged word spoils only the seeds
that look at it. Hashes of the benchmark are joined with those of the
documents; every hit gives an alignment of a document with a benchmark item,
along which the longest overlap is measured word by word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.llm.session import prepare
from glowgrid.session import materialize

# Together the masks miss nothing: in any 13 words or more of which at least
# 80 % are equal, and in a whole item of 8 to 12 words with as many equal ones,
# some seed sees equal words only.
MASKS = ("10101111", "11011101", "00111111", "11110101", "11011011", "11011110", "11001111", "11111001")
SPAN = 8
# Words kept around seed hits to measure the overlap on.
MARGIN = 64
# A Bloom filter of the benchmark's seeds with two bits per seed lets most
# documents' seeds be dropped at once. Its size is fixed; a fuller filter lets
# more seeds through to the join, which is exact.
FILTER_BITS = 1 << 24
# Everything in ASCII but digits and letters separates words.
_SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                     0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def word_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash codes of the words of all texts, one after the other, and the number of words of each text.

    Words are runs of letters and digits in lower case; characters outside
    ASCII belong to words.
    """
    words = [(t or "").lower().encode("utf-8", "surrogatepass").translate(_SPACES).split() for t in texts]
    count = np.array([len(w) for w in words], np.int64)
    return np.fromiter((zlib.crc32(w) for ws in words for w in ws), np.uint32, int(count.sum())), count


def seed_hashes(codes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask's ones, for a window at every position (as signed 64-bit numbers)."""
    n = max(0, len(codes) - SPAN + 1)
    h = np.full(n, zlib.crc32(mask.encode()), np.uint64)
    wide = codes.astype(np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            h += (wide[i : i + n] + np.uint64(1)) * _FACTORS[i]
    h ^= h >> np.uint64(32)
    h *= _FACTORS[0]
    h ^= h >> np.uint64(29)
    return h.view(np.int64)


def _filter_bits(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    u = h.view(np.uint64)
    return u % np.uint64(FILTER_BITS), (u >> np.uint64(32)) % np.uint64(FILTER_BITS)


def longest_overlap(same: np.ndarray, share: float) -> tuple[int, int]:
    """Start and end of the longest stretch of which at least ``share`` is equal (of equally long ones, that with most matches)."""
    gain = np.concatenate(([0.0], np.cumsum(same - share + 1e-9)))
    # A stretch qualifies if the gain at its end is no lower than at its start,
    # so the farthest start is where the running minimum first gets that low.
    start = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    words = np.arange(len(gain)) - start
    ends = np.flatnonzero(words == words.max())
    matched = np.concatenate(([0], np.cumsum(same)))
    end = int(ends[np.argmax(matched[ends] - matched[start[ends]])])
    return int(start[end]), end


def _seeds(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seed positions of all items, and the items' word codes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for item, text in zip(b["item_id"], b["text"]):
                codes, _ = word_codes([text])
                hashes = [seed_hashes(codes, m) for m in MASKS]
                yield pd.DataFrame({"item_id": item, "place": np.tile(np.arange(len(hashes[0])), len(MASKS)), "seed": np.concatenate(hashes)})

    @F.pandas_udf("binary")
    def codes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: word_codes([t])[0].tobytes())

    items = benchmark.select("item_id", "text").filter("item_id is not null").distinct()
    return items.mapInPandas(cut, "item_id bigint, place bigint, seed bigint"), items.select("item_id", codes("text").alias("item_codes"))


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bloom filter over the benchmark's seeds, put together on the executors; at most FILTER_BITS / 64 words reach the driver."""
    u = lambda shift: F.pmod(F.shiftrightunsigned("seed", shift), F.lit(FILTER_BITS))
    words = seeds.select(F.explode(F.array(u(0), u(32))).alias("bit")).select(
        F.floor(F.col("bit") / 64).alias("word"), F.expr("shiftleft(1L, cast(pmod(bit, 64) as int))").alias("b"))
    got = words.groupBy("word").agg(F.bit_or("b").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[got["word"].to_numpy(np.int64)] = got["bits"].to_numpy(np.int64)
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, share: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document that overlaps a benchmark item (item_id, text).

    An overlap is a stretch of at least ``min_words`` words (or the whole
    item, if that is shorter) of which at least ``share`` are equal word by
    word. Returns one row per document and item: the id column, item_id,
    ``start`` (first word of the longest such stretch in the document),
    ``words`` and ``matched``. Items of fewer than 8 words are too short to
    tell from chance and match nothing; null and empty texts match nothing.
    Rows of one id (or without an id) are taken as one document; other columns
    are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    seeds, items = _seeds(benchmark)
    seeds = materialize(seeds, "benchmark_seeds")
    known = spark.sparkContext.broadcast(np.packbits(_seed_filter(seeds), bitorder="little"))  # FILTER_BITS / 8 bytes

    def regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield _regions(b["id"].to_numpy(), list(b["text"]), known.value)

    # Ids may be null or repeated; the key is neither, but for equal rows.
    keyed = docs.select(F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    found = materialize(
        keyed.select("id", "text").mapInPandas(regions, "id bigint, start bigint, codes binary, places array<int>, seeds array<bigint>"), "seed_regions")
    hits = (
        found.select("id", "start", F.explode(F.arrays_zip("places", "seeds")).alias("s"))
        .select("id", "start", F.col("s.places").alias("at"), F.col("s.seeds").alias("seed"))
        .join(seeds, "seed").select("id", "start", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    )

    @F.pandas_udf("start bigint, words bigint, matched bigint")
    def measure(codes: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
        rows = []
        for c, i, s in zip(codes, item, shift):
            a, b = np.frombuffer(c, np.uint32), np.frombuffer(i, np.uint32)
            lo, hi = max(0, s), min(len(a), s + len(b))
            same = a[lo:hi] == b[lo - s : hi - s]
            x, y = longest_overlap(same, share)
            rows.append((lo + x, y - x, int(same[x:y].sum())) if y - x >= min(min_words, len(b)) else (0, 0, 0))
        return pd.DataFrame(rows, columns=["start", "words", "matched"])

    return (
        hits.join(found.select("id", "start", "codes").distinct(), ["id", "start"]).join(items, "item_id")
        .select("id", "item_id", "start", measure("codes", "item_codes", "shift").alias("m")).filter("m.words > 0")
        .join(keyed.select("id", "doc").distinct(), "id")
        .groupBy("doc", "item_id").agg(F.max(F.struct("m.words", "m.matched", (-F.col("start") - F.col("m.start")).alias("back"))).alias("m"))
        .select(F.col("doc").alias(id_col), "item_id", (-F.col("m.back")).alias("start"), "m.words", "m.matched")
    )


def _regions(ids: np.ndarray, texts: list[str], known: np.ndarray) -> pd.DataFrame:
    """Stretches of the texts around seeds that the filter knows, with their words and those seeds."""
    codes, count = word_codes(texts)
    begin = np.cumsum(count) - count
    owner = np.repeat(np.arange(len(count)), count)
    n = max(0, len(codes) - SPAN + 1)
    inside = owner[:n] == owner[SPAN - 1 :] if n else np.zeros(0, bool)
    at, seeds = [], []
    for mask in MASKS:
        h = seed_hashes(codes, mask)
        hit = inside.copy()
        for bit in _filter_bits(h):
            hit &= (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        at.append(np.flatnonzero(hit))
        seeds.append(h[at[-1]])
    at, seeds = np.concatenate(at), np.concatenate(seeds)
    order = np.argsort(at, kind="stable")
    at, seeds = at[order], seeds[order]
    # Hits whose margins touch share a region.
    cut = np.flatnonzero((np.diff(at) > 2 * MARGIN) | (np.diff(owner[at]) > 0)) + 1
    rows = []
    for places, own in zip(np.split(at, cut), np.split(seeds, cut)):
        if len(places):
            d = owner[places[0]]
            lo = max(begin[d], places[0] - MARGIN)
            hi = min(begin[d] + count[d], places[-1] + SPAN + MARGIN)
            rows.append((ids[d], lo - begin[d], codes[lo:hi].tobytes(), (places - lo).astype(np.int32), own))
    return pd.DataFrame(rows, columns=["id", "start", "codes", "places", "seeds"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, share: float = 0.8, id_col: str = "doc_id") -> DataFrame:
    """The documents that overlap no benchmark item, with all their columns; each row is judged by its own text."""
    keyed = docs.withColumn("overlap_key", F.xxhash64(id_col, "text"))
    found = find_overlaps(keyed, benchmark, min_words, share, "overlap_key").select("overlap_key").distinct()
    return keyed.join(found, "overlap_key", "left_anti").drop("overlap_key")
