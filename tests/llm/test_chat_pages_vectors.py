"""Round trips of chats and web archives, and vector links against all pairs."""

from __future__ import annotations

import hashlib
import heapq
import os
import random

import numpy as np
from pyspark.sql import functions as F

from glowgrid.llm import chat, embeddings, warc
from glowgrid.session import scratch_path

# Made-up chat turns that hold the template's own marks, broken marks, blanks and other scripts.
TURNS = [
    (1, 0, "user", "### <turn>hi</turn>\n"), (1, 1, "assistant", "\\### <\\turn> \\"), (2, 0, "assistant", "  é😀 \n<|endoftext|>####<turn"),
    (2, 1, "assistant", ""), (2, 2, "ass\nistant<turn>", None), (2, 2, None, "tie"), (2, None, "assistant", " \n"), (3, 5, None, None),
]


def test_chats_read_back_whole(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id bigint, turn bigint, role string, text string, formatted string")
    out = chat.format_conversations(turns, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = {r.conv_id: r for r in out.collect()}
    digests = {r.conv_id: r for r in chat.digests(out).collect()}
    for conv in (1, 2, 3):
        said = [(r or "", t or "") for c, _, r, t in sorted((x for x in TURNS if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))]
        assert chat.parse(rows[conv].formatted) == said
        loss = "".join(t for r, t in said if r == "assistant")
        assert digests[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and digests[conv].n_turns == len(said)
        assert len(rows[conv].input_ids) == len(rows[conv].loss_mask)
    assert chat.format_conversations(turns.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(0)
    for k in range(9):
        runs = [sorted((rng.randrange(5), rng.randrange(9)) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(warc.LoserTree([iter(r) for r in runs])) == list(heapq.merge(*runs))


def test_archives_read_back_whole(spark):
    big = "é WARC/1.1\r\n\r\n" * 100
    pages = [(1, "http://b.example/x?Q=1", big), (5, "http://A.b.example/", big), (3, "http://a b\r\nX: y", big), (2, None, None), (4, "http://[x", "  \n"),
             (6, "http://a.b.example/", "  \n")]
    folder = scratch_path(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string"), folder)
    rows = warc.merge_captures(warc.read_captures(spark, folder)).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys) and len(rows) == len(pages)
    got = {r.page_id: r for r in rows}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {p: (r.record_type, r.refers_to) for p, r in got.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 2: ("response", None), 4: ("response", None), 6: ("response", None)}


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 8)
    monkeypatch.setattr(embeddings, "LEAF", 4)
    rng = np.random.default_rng(1)
    near = rng.normal(size=8) + 0.12 * rng.normal(size=(60, 8))
    vectors = [v.tolist() for v in np.vstack((near, rng.normal(size=(120, 8)), near[:5], near[:5] * 1e-3, near[:4] * 1e30))]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7, vectors[0][:4], vectors[0][:4]]
    rows = list(enumerate(vectors + odd))
    got = {r.vec_id: r for r in embeddings.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors])
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(vectors))
    for _ in vectors:
        group = np.where(linked, group[None], len(vectors)).min(axis=1)
    want = {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(vectors))}
    n = len(vectors)
    want |= {n + i: (0, n + i) for i in range(6)} | {n + 6: (1, n + 6), n + 7: (1, n + 6)}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert embeddings.link_vectors(spark.range(0).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))).count() == 0


def test_vectors_without_id_link_like_others(spark):
    a, b, c = [1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]
    rows = [(None, a), (5, a), (7, a), (None, b), (None, b), (9, c), (None, None)]
    out = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted(map(tuple, out), key=str) == sorted([
        (None, 2, 5, False), (5, 2, 5, True), (7, 2, 5, False), (None, 1, None, True), (None, 1, None, True), (9, 0, 9, True), (None, 0, None, True)], key=str)
