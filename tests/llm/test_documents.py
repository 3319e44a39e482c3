"""Near copies, benchmark leaks, licenses and packing of documents, against plain reference versions."""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from glowgrid.llm import contamination, jobs, licenses, packing, simhash
from glowgrid.operators.components import connected_components

# Made-up texts: null, empty, blank, very long, in other scripts, and with repeats.
ODD = [None, "", " \n\t", "x " * 60_000, "É a. B'c »... ²5 \x1c", "日本 語 text text text", "Same words here again", "same  WORDS here\nagain"]


def frame(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema)


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [*ODD[:3], *ODD[4:], "a b c d", " ".join(map(str, range(900)))])
def test_fingerprint_equals_bit_by_bit_vote(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_covering_masks_leave_out_any_positions_within_radius():
    for radius in (1, 2, 4):
        masks = simhash.covering_masks(radius)
        rng = random.Random(radius)
        for _ in range(2000):
            flipped = sum(1 << i for i in rng.sample(range(64), radius))
            assert any(m & flipped == 0 for m in masks)


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # small blocks, so that one bucket needs several
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(400)]
    texts = list(ODD)
    for i in range(40):  # one large group of near copies
        copy = base[:]
        copy[rng.randrange(400)] = f"new{i}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts, 10))
    got = {r.doc_id: r for r in simhash.near_duplicates(
        spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, fp string")).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in rows:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.keep_one_per_group(frame(spark, rows))
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_one_document_per_group_with_null_and_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    docs = frame(spark, [(None, a), (None, b), (7, b), (7, b), (8, b), (None, c), (None, c), (7, d)])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [("a", None), ("b", 7), ("c", None), ("d", 7)]


def test_near_duplicates_broadcast_no_table(spark):
    found = simhash.near_duplicates(frame(spark, list(enumerate(ODD))))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_block_of_near_copies_is_linked_in_little_memory():
    # Made-up fingerprints that all lie within four bits of each other.
    prints = [1 << a | 1 << b for a, b in itertools.combinations(range(63), 2)]
    tracemalloc.start()
    links = simhash._block_links(prints, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(links[::2]) == sorted(prints)[1:] and set(links[1::2]) == {min(prints)}
    assert peak < 30e6


def test_near_duplicates_of_nothing(spark):
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(30)]
    hub = [(100, i) for i in range(101, 140)]
    got = {r.node: r.component for r in connected_components(frame(spark, chain + hub + hub + [(7, 7)], "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_benchmark_overlaps_tolerate_exchanged_words(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(2000)]
    items = [" ".join(rng.choices(words, k=40)) for _ in range(12)] + ["too short to tell", None]
    exchanged = items[1].split()
    exchanged[5] = exchanged[17] = exchanged[30] = "other"
    noise = " ".join(rng.choices(words, k=300))
    docs = [(0, f"{noise} {items[0].upper()}! {noise}"), (1, f"{noise} {' '.join(exchanged)}"), (2, noise), (3, items[2][: len(items[2]) // 4]),
            (4, "we are too short to tell"), *enumerate(ODD, 10)]
    benchmark = frame(spark, list(enumerate(items)), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.find_overlaps(frame(spark, docs), benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1)}
    assert (got[0, 0].start, got[0, 0].words, got[0, 0].matched) == (300, 40, 40)
    assert (got[1, 1].words, got[1, 1].matched) == (40, 37)
    kept = contamination.remove_contaminated(frame(spark, docs), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in docs} - {0, 1}
    assert contamination.find_overlaps(frame(spark, docs), benchmark.limit(0)).count() == 0


def test_longest_overlap_equals_all_stretches():
    rng = np.random.default_rng(4)
    for n in (1, 5, 13, 40):
        for equal in (0.3, 0.8, 0.95):
            same = rng.random(n) < equal
            stretches = [(y - x, int(same[x:y].sum()), -x) for x in range(n) for y in range(x + 1, n + 1) if 5 * same[x:y].sum() >= 4 * (y - x)]
            words, matched, back = max(stretches, default=(0, 0, 0))
            x, y = contamination.longest_overlap(same, 0.8)
            assert (y - x, int(same[x:y].sum())) == (words, matched) and (not words or x == -back)


def test_seeds_see_every_pattern_of_exchanged_words():
    seeds = [sum(1 << i for i, bit in enumerate(mask) if bit == "1") for mask in contamination.MASKS]
    # A longer stretch always holds one of 13 to 25 words with as large a share.
    for n in range(8, 26):
        windows = [seed << at for seed in seeds for at in range(n - contamination.SPAN + 1)]
        for places in itertools.combinations([1 << i for i in range(n)], n // 5):
            exchanged = sum(places)
            assert any(not window & exchanged for window in windows)


def test_short_benchmark_items_are_found_with_words_exchanged_near_the_ends(spark):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(5000)]
    items, docs = [], []
    for n in (8, 13, 14, 15, 17, 20):
        for places in [(0,), (2,), (n - 3,), (n - 1,), (1, 2), (2, n - 3), (1, 7, 9), (3, 7, 11, 12)]:
            if len(places) <= n // 5:
                item = rng.sample(words, n)
                copy = [f"new{i}" if i in places else w for i, w in enumerate(item)]
                docs.append((len(items), " ".join(rng.sample(words, 50) + copy + rng.sample(words, 50))))
                items.append((len(items), " ".join(item)))
    got = contamination.find_overlaps(frame(spark, docs), frame(spark, items, "item_id bigint, text string")).collect()
    whole = {(i, i, 50, len(item.split())) for i, item in items}
    assert {(r.doc_id, r.item_id, r.start, r.words) for r in got} == whole


def test_benchmark_overlaps_of_null_and_repeated_ids(spark):
    item = " ".join(f"word{i}" for i in range(20))
    docs = frame(spark, [(None, f"see {item}"), (None, "clean text"), (2**60 + 1, item), (2**60 + 1, "clean too"), (3, None)])
    benchmark = frame(spark, [(1, item)], "item_id bigint, text string")
    assert {(r.doc_id, r.words) for r in contamination.find_overlaps(docs, benchmark).collect()} == {(None, 20), (2**60 + 1, 20)}
    kept = contamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {"clean text", "clean too", None}


def test_license_phrases_and_notices_equal_plain_search(spark):
    notice = "This Source Code Form is subject to the terms of the Mozilla Public License"
    texts = [*ODD, "MIT mit, License! cc--BY", "the mit licenses", f"One.\n{notice.upper()}, v. 2.0\nTwo.", "cc by" * 3,
             "Released under some other License", "GNU general\npublic license, Apache License"]
    got = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, list(enumerate(texts)))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        r = got[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        lines = [set(re.findall(r"[0-9a-z]+", x.lower())) for x in (text or "").split("\n")]
        by_notice = {label for n, label in licenses.NOTICES.items() for x in lines
                     for t in [set(re.findall(r"[0-9a-z]+", n.lower()))] if len(t & x) >= 0.85 * len(t)}
        assert r.labels == ",".join(sorted(by_notice | {x for _, x in at}))
    assert got[len(ODD) + 2].labels == "mpl"


def test_notices_are_found_across_line_breaks(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal")
    narrow = "# " + "\n# ".join(bsd.split())
    scattered = bsd.replace(" ", " something else entirely ")
    texts = [bsd, f"One.\n\n{mit}\nTwo.", narrow, scattered, f"{mit}\n{'word ' * 100}\n{bsd}", bsd.split("\n")[0]]
    docs = [*enumerate(texts), (None, bsd), (None, "no notice\nhere"), (9, mit), (9, "nothing")]
    got = {(r.doc_id, r.n_words): r.labels for r in licenses.scan_licenses(frame(spark, docs)).collect()}
    words = lambda text: len(re.findall(r"\w+", text))
    labels = ["bsd", "mit", "bsd", "", "bsd,mit", "", "bsd", "", "mit", ""]
    assert got == {(i, words(text)): label for (i, text), label in zip(docs, labels)}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_encoder_equals_tokenizer(vocabulary):
    data = Path(vocabulary).read_bytes()
    plain = Tokenizer.from_buffer(data)
    plain.encode_special_tokens = True
    texts = [*ODD, "<|endoftext|>, I'm it's. x'ss 's.", "ΑΣ. İ ß! ok…. a‍b. don't, 'twas! '", "Wort, wort. WORT!! a1b2%%% é.", "K Å ﬁ"]
    for text, ids in zip(texts, packing.WordEncoder(data).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_piece_without_gaps(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 50)
    rng = random.Random(1)
    docs = frame(spark, [*enumerate(ODD), *((100 + i, "word " * rng.randrange(90)) for i in range(150))])
    pieces = packing.tokenize_pieces(docs, vocabulary, length=64)
    places = packing.pack_pieces(pieces, length=64)
    rows = places.toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == pieces.count()
    for _, g in rows.groupby("sequence_id"):
        assert g["offset"].tolist() == [0, *np.cumsum(g["length"])[:-1]] and g["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= 1.03 * -(-rows["length"].sum() // 64) + 4
    total = sum(len(r.ids) for r in packing.packed_sequences(pieces, places).collect())
    assert total == 4 * rows["length"].sum()
    assert packing.pack_pieces(pieces.limit(0), length=64).count() == 0


def test_packed_documents_hold_each_piece_once_with_null_and_repeated_ids(spark, vocabulary):
    docs = [(None, "one text"), (None, "another longer text"), (5, "same"), (5, "same"), (5, "not the same"), (6, "word " * 5000)]
    rows = jobs.pack_documents(frame(spark, docs)).toPandas()
    assert rows["doc_id"].isna().sum() == 2 and (rows["doc_id"] == 5).sum() == 3 and (rows["doc_id"] == 6).sum() == 2
    assert not rows.duplicated(["sequence_id", "offset"]).any() and rows["ids_crc32"].nunique() == 6


def test_crossing_keeps_all_items():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 100, 300).tolist()
    owner = packing.evolve(sizes, 100, [list(range(300))], 1)
    assert np.bincount(owner, sizes).max() <= 100 and len(owner) == 300
