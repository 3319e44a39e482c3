"""BM25 against a direct computation, and the filter language."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from glowgrid.operators import search as S

DOCS = [("d1", "Matte lipstick, matte finish"), ("d2", "Hydrating serum for sensitive skin"),
        ("d3", "Crème matte"), ("d4", ""), ("d5", None), ("d6", "lipstick lipstick LIPSTICK serum")]


def _bm25(docs, query, k1=1.2, b=0.75):
    toks = {d: [t for t in re.split(r"[^\w]|_", (x or "").lower()) if t] for d, x in docs}
    n = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n
    out = {}
    for term in set(t for t in re.split(r"[^\w]|_", query.lower()) if t):
        df = sum(1 for t in toks.values() if term in t)
        if not df:
            continue
        idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
        for d, t in toks.items():
            tf = t.count(term)
            if tf:
                out[d] = out.get(d, 0) + idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(t) / avgdl))
    return out


def test_bm25_matches_direct_formula(spark):
    corpus = spark.createDataFrame(DOCS, "doc_id string, content string")
    queries = spark.createDataFrame([(1, "matte lipstick"), (2, "crème serum"), (3, "absent")],
                                    "query_id int, text string")
    got = {(r.query_id, r.doc_id): r.score for r in S.bm25_topk(corpus, queries, 10).collect()}
    for qid, text in [(1, "matte lipstick"), (2, "crème serum"), (3, "absent")]:
        for d, s in _bm25(DOCS, text).items():
            assert got[(qid, d)] == pytest.approx(s, rel=1e-12)
    assert not any(q == 3 for q, _ in got)


def test_filter_language(spark):
    cols = ["content_type", "rating", "platform"]
    S.filter_column({"@and": [{"@eq": {"content_type": "review"}}, {"@eq": {"rating": 1}}]}, cols)
    with pytest.raises(ValueError):
        S.filter_column({"@or": []}, cols)
    with pytest.raises(ValueError):
        S.filter_column({"@eq": {"nope": 1}}, cols)
    df = spark.createDataFrame([("review", 1, None), ("review", 2, "tiktok"), (None, 1, "tiktok")],
                               "content_type string, rating int, platform string")
    f = S.filter_column({"@and": [{"@eq": {"content_type": "review"}}, {"@eq": {"rating": 1}}]}, cols)
    assert df.filter(f).count() == 1
    assert df.filter(S.filter_column({"@eq": {"platform": "tiktok"}}, cols)).count() == 2


def test_hybrid_equals_full_scoring(spark):
    # Made-up texts: far more matching documents than are asked for, and so many buckets that no two terms share one.
    rng = random.Random(5)
    words = ["matte", "lipstick", "serum", "glow", "vegan", "cream", "shade", "soft"]
    docs = [(f"d{i:03}", " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(150)] + DOCS[3:5]
    queries = {1: "matte lipstick", 2: "serum serum glow", 3: "absent"}
    got = {(r.query_id, r.doc_id): r for r in S.hybrid_topk(
        spark.createDataFrame(docs, "doc_id string, content string"),
        spark.createDataFrame(list(queries.items()), "query_id int, text string"), k=200, alpha=0.3, dims=1 << 30).collect()}
    expected = {}
    for qid, text in queries.items():
        keyword, q = _bm25(docs, text), Counter(text.split())
        for doc, content in docs:
            d = Counter((content or "").split())
            dot = sum(n * d[w] for w, n in q.items())
            if dot:
                cosine = dot / math.sqrt(sum(n * n for n in q.values()) * sum(n * n for n in d.values()))
                expected[qid, doc] = 0.3 * keyword[doc] / max(keyword.values()) + 0.7 * cosine
    assert got.keys() == expected.keys()
    for key, score in expected.items():
        assert got[key].score == pytest.approx(score, rel=1e-9)
    for qid in (1, 2):
        ranked = sorted((r for (q, _), r in got.items() if q == qid), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(a.score >= b.score for a, b in zip(ranked, ranked[1:]))


def test_hashed_terms_count_terms(spark):
    df = spark.createDataFrame([("a", "red red blue"), ("b", ""), ("c", None)], "id string, text string")
    rows = S.hashed_terms(df, "id", "text", 1 << 30).collect()
    assert {r.id for r in rows} == {"a"}
    assert sorted(abs(r.weight) for r in rows) == [1.0, 2.0]
