"""Byte pairs, aligned tokenizers and phrases, against the tokenizer libraries and plain counting."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from glowgrid.llm import alignment, bytepairs, phrases

# Made-up texts: null, empty, blank, rare white space, special tokens, long words, other scripts.
ODD = [None, "", " ", "\n\n a", "a  b\r\n c);\r\n x", "a\x1c b!\x1c  c\x85", "x" * 5000, "embedreportprint" * 200, " " * 3000 + "a", "it's we'll '' !!'s",
       "<|endoftext|> a <|endoftext|>b ", "<s></s> <0x0A>", "a▁b", "日本 語　テキスト. " * 40, "\ta\t\tb", "é, É; ½ ²."]
SIGNS = ["\n", " ", "\t", "a", "'", "s", "!", "1", "é", "\x1c", "　", "\r", "ll", "the", "ing", ",", "<|endoftext|>", "힣"]


def mixed(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SIGNS, k=rng.randrange(40))) for _ in range(n)]


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_byte_pairs_equal_the_tokenizer_library(byte_file):
    data = Path(byte_file).read_bytes()
    codec, library = bytepairs.BytePairs(data), Tokenizer.from_buffer(data)
    texts = [*ODD, *mixed(1, 4000)]
    for text, ids in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert "".join(codec.decode(np.array(want, "<u4"))) == library.decode(want, skip_special_tokens=False) == (text or "")
    rng = random.Random(2)
    for _ in range(500):  # also ids that form no characters
        ids = [rng.randrange(codec.size) for _ in range(rng.randrange(20))]
        assert "".join(codec.decode(np.array(ids, "<u4"))) == library.decode(ids, skip_special_tokens=False)


def test_tokens_are_stable_behind_the_lookahead(byte_file):
    codec = bytepairs.BytePairs(Path(byte_file).read_bytes())
    rng = random.Random(3)
    vocabulary = [codec.bytes_of[i] for i in rng.sample(range(50_000), 3000)]
    for _ in range(20):
        word = b"".join(rng.choices(vocabulary, k=400))
        parts = [word[at : at + 97] for at in range(0, len(word), 97)]
        streamed = list(codec.stream(parts))
        assert sum(streamed, []) == codec.merge(codec.first[np.frombuffer(word, np.uint8)].tolist())
        assert len(streamed[-1]) < len(word) / 2  # most tokens came before the end


def test_lookahead_of_a_chain_of_merges():
    assert bytepairs.sufficient_lookahead([]) == 0
    assert bytepairs.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert bytepairs.sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1


def test_encoded_documents_keep_every_row(spark, byte_file):
    rows = [*enumerate(ODD), (None, "no id"), (3, "same id"), (3, "same id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, ids string")
    encoded = bytepairs.encode_documents(docs, byte_file)
    decoded = bytepairs.decode_documents(encoded, byte_file)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.decoded) for r in decoded.collect()), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    assert bytepairs.encode_documents(docs.limit(0), byte_file, decode=True).count() == 0


def aligned_plainly(rows, byte_file, piece_file):
    a_lib, b_lib = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a_lib.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(bytepairs.byte_letters())}
    counts, docs = Counter(), []
    for i, text in rows:
        a = a_lib.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        parts_a = [bytes(map(byte_of.__getitem__, a_lib.id_to_token(x))) for x in a]
        parts_b = [bytes([int(b_lib.id_to_piece(x)[3:5], 16)]) if b_lib.is_byte(x) else b_lib.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if b"".join(parts_b) != b"".join(parts_a):
            a = b = parts_a = parts_b = []
        ends_a, ends_b = ({int(e): k for k, e in enumerate(np.cumsum([len(p) for p in parts]))} for parts in (parts_a, parts_b))
        links, groups, x, y = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            k, m = ends_a[end] + 1, ends_b[end] + 1
            links.append((a[k - 1], b[m - 1]))
            groups.append(",".join(map(str, a[x:k])) + "|" + ",".join(map(str, b[y:m])))
            x, y = k, m
        counts.update(links)
        docs.append((i, a, b, links, ";".join(groups)))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if a else "") for i, a, b, links, groups in docs]


def test_aligned_tokenizers_equal_plain_links(spark, byte_file, piece_file):
    rows = [*enumerate([*ODD, *mixed(4, 300), *["the ing the ing the"] * 5]), (None, "no id"), (3, "same id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, slot int").repartition(3)
    got = alignment.align_tokenizers(docs, byte_file, piece_file)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(aligned_plainly(rows, byte_file, piece_file), key=repr)
    assert alignment.align_tokenizers(docs.limit(0), byte_file, piece_file).count() == 0


def test_bitmaps_keep_postings():
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 5, 900) * 64 + rng.integers(0, 64, 900))[:200]
    pair, slot, times = keys // 64, keys % 64, rng.integers(1, 9, len(keys))
    total = Counter()
    for batch in alignment.bitmaps(pair, slot, times, 64):
        for r in batch.to_pylist():
            slots = np.flatnonzero(np.unpackbits(np.frombuffer(r["documents"], np.uint8), bitorder="little")) if r["dense"] else np.frombuffer(r["documents"], "<u2")
            total.update({(r["pair"], int(s)): 1 << max(0, r["plane"] - 1) for s in slots})
    assert total == {(p, s): n for p, s, n in zip(pair.tolist(), slot.tolist(), times.tolist())}


def ranked_plainly(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for q, n in found.items():
            for k in range(2, len(q)):
                for i in range(len(q) - k + 1):
                    longer[q[i : i + k]] = max(longer[q[i : i + k]], n)
        ranked = []
        for p, a in found.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("group_leaves", [60, 1 << 18])
def test_phrases_equal_plain_counting(spark, group_leaves):
    rng = random.Random(6)
    words = ["a", "the", "A", "b\x01", "b", "c", "\x00", "é", "日本", "d-e", "of"]
    langs = ["en", "en", "fr", None, "und", "", "\x00x", "\x01", "\x01\x01"]
    text = lambda: " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",\t", " ", "\n"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(langs), text()) for _ in range(200)] + [("en", None), ("en", ""), ("xx", "..."), (None, " a ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    got = phrases.collocations(docs, min_count=5, top=50, group_leaves=group_leaves)
    assert sorted(map(tuple, got.collect())) == ranked_plainly(rows, 5, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrase_scores_stay_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([(4 * 10**18, 4 * 10**18 + 1, 4 * 10**18 + 3)], "a bigint, l bigint, r bigint")
    assert counts.select(phrases.cut_score()).first()[0] == 2_000_000 * 4 * 10**18 // (8 * 10**18 + 4)
