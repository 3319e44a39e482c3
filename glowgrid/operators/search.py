"""Search corpora and ranked retrieval (BM25, attribute filters, hybrid).

The corpus is tokenised once into a postings table (doc, term, tf). A batch
of queries is answered with an equi-join of the query terms against the postings, so only postings of query terms are touched;
document frequencies are counted for those terms alone. Scores, filters and
top-k all stay in Spark.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowgrid.operators.ingredients import ingredient_flatten
from glowgrid.operators.social import distinct_reviews, latest_mentions
from glowgrid.operators.topk import top_k_per_group
from glowgrid.session import materialize

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
K1 = 1.2
B = 0.75


def tokens(text) -> Column:
    """Lower-case tokens split on every character that is not a letter or digit."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(F.coalesce(t, F.lit(""))), TOKEN_SPLIT), lambda x: x != "")


def product_corpus(products: DataFrame) -> DataFrame:
    """One document per active product and one per ingredient of it."""
    p = products.filter(F.col("is_active"))
    attrs = p.select("product_id", "brand", "category", F.col("current_price").alias("price"))
    prod = p.select(
        F.concat("product_id", F.lit(":product")).alias("doc_id"), "product_id", F.lit("product").alias("content_type"),
        F.concat_ws(" ", "name", "brand", "category", "subcategory", "description").alias("content"),
        "brand", "category", F.col("current_price").alias("price"))
    ing = ingredient_flatten(p)
    content = F.concat(
        F.col("ingredient_name"), F.lit(" ("), F.col("normalized_name"), F.lit(")"),
        F.when(F.col("is_allergen"), F.concat(F.lit(" [ALLERGEN: "), F.coalesce("allergen_type", F.lit("unknown")),
                                              F.lit("]"))).otherwise(F.lit("")))
    ing_docs = ing.join(attrs, "product_id").select(
        F.concat("product_id", F.lit(":ingredient:"), F.col("position").cast("string")).alias("doc_id"),
        "product_id", F.lit("ingredient").alias("content_type"), content.alias("content"), "brand", "category", "price")
    return prod.unionByName(ing_docs)


def social_corpus(reviews: DataFrame, mentions: DataFrame) -> DataFrame:
    """Approved reviews and the latest snapshot of each social mention as one corpus."""
    r = distinct_reviews(reviews.filter(F.col("is_approved"))).select(
        F.col("review_id").alias("doc_id"), F.lit("review").alias("content_type"), "product_id",
        F.concat_ws(" ", "title", "review_text").alias("content"), "platform",
        F.col("customer_id").alias("author"), F.col("rating").cast("int"),
        F.col("helpful_votes").cast("long").alias("engagement"), "reviewer_skin_tone", "reviewer_undertone",
        F.col("created_at").alias("posted_at"))
    m = latest_mentions(mentions).select(
        F.col("mention_id").alias("doc_id"), F.lit("social_mention").alias("content_type"), "product_id",
        F.col("content_text").alias("content"), "platform", F.col("author_handle").alias("author"),
        F.lit(None).cast("int").alias("rating"),
        (F.col("likes") + F.col("comments") + F.col("shares")).cast("long").alias("engagement"),
        F.lit(None).cast("string").alias("reviewer_skin_tone"), F.lit(None).cast("string").alias("reviewer_undertone"),
        "posted_at")
    return r.unionByName(m)


class Bm25Index:
    """Postings and corpus statistics of one corpus."""

    def __init__(self, corpus: DataFrame, text_col: str = "content", k1: float = K1, b: float = B):
        self.k1, self.b = k1, b
        docs = corpus.select("doc_id", tokens(text_col).alias("toks"))
        self.doc_len = docs.select("doc_id", F.size("toks").alias("dl"))
        self.postings = (docs.select("doc_id", F.explode("toks").alias("term"))
                         .groupBy("doc_id", "term").agg(F.count("*").alias("tf")))
        self._stats = None

    def stats(self) -> tuple[int, float]:
        """(number of documents, mean document length): one small aggregate, computed once."""
        if self._stats is None:
            row = self.doc_len.agg(F.count("*").alias("n"), F.avg("dl").alias("avgdl")).first()
            self._stats = (int(row["n"]), float(row["avgdl"] or 0.0))
        return self._stats

    def score(self, queries: DataFrame, id_col: str = "query_id", text_col: str = "text") -> DataFrame:
        """(query id, doc_id, score) for documents sharing a term with the query."""
        q = queries.select(id_col, F.explode(F.array_distinct(tokens(text_col))).alias("term"))
        hits = self.postings.join(q.select("term").distinct(), "term", "left_semi")
        df = hits.groupBy("term").agg(F.count("*").alias("df"))
        n_docs, avgdl = self.stats()
        idf = F.log(1 + (F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
        norm_tf = F.col("tf") * (self.k1 + 1) / (
            F.col("tf") + self.k1 * (1 - self.b + self.b * F.col("dl") / F.lit(avgdl)))
        j = q.join(hits, "term").join(df, "term").join(self.doc_len, "doc_id")
        return j.groupBy(id_col, "doc_id").agg(F.sum(idf * norm_tf).alias("score"))


def bm25_topk(corpus: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Ten best documents per query by BM25 (score > 0), ties by doc_id."""
    s = Bm25Index(corpus).score(queries).filter(F.col("score") > 0)
    top = top_k_per_group(s, ["query_id"], [F.col("score").desc(), F.col("doc_id")], k)
    return top.select(F.col("query_id").cast("int"), F.col("rank").cast("int"), "doc_id", "score")


def filter_column(spec: dict[str, Any], columns: list[str]) -> Column:
    """Column predicate from a filter dict of ``@eq`` tests combined with ``@and``.

    ``{"@eq": {"col": value}}`` is exact equality on the stored value (null
    is never equal); ``{"@and": [f1, f2, ...]}`` needs all parts. Unknown
    operators or columns raise ``ValueError``.
    """
    if not isinstance(spec, dict) or len(spec) != 1:
        raise ValueError(f"filter must have exactly one operator: {spec!r}")
    (op, arg), = spec.items()
    if op == "@eq":
        if not isinstance(arg, dict) or not arg:
            raise ValueError(f"@eq needs column: value pairs: {arg!r}")
        parts = []
        for col, value in arg.items():
            if col not in columns:
                raise ValueError(f"unknown filter column {col!r}")
            parts.append(F.col(col) == F.lit(value))
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out
    if op == "@and":
        if not isinstance(arg, list) or not arg:
            raise ValueError(f"@and needs a list of filters: {arg!r}")
        out = filter_column(arg[0], columns)
        for sub in arg[1:]:
            out = out & filter_column(sub, columns)
        return out
    raise ValueError(f"unknown filter operator {op!r}")


def filtered_bm25_topk(corpus: DataFrame, requests: list[tuple[int, str, dict]], k: int = 10) -> DataFrame:
    """Per request, BM25 over the whole corpus, then the attribute filter, then the top k.

    Statistics (N, df, avgdl) come from the unfiltered corpus; each
    request's filter becomes a Column predicate joined back on doc_id.
    """
    spark = corpus.sparkSession
    from glowgrid.sources.local import rows_frame
    q = rows_frame(spark, [(rid, text) for rid, text, _ in requests], "request_id int, text string")
    scores = Bm25Index(corpus).score(q, "request_id").filter(F.col("score") > 0)
    cols = corpus.columns
    keep = None
    for rid, _, spec in requests:
        cond = (F.col("request_id") == rid) & filter_column(spec, cols)
        keep = cond if keep is None else keep | cond
    attrs = corpus.drop("content")
    j = scores.join(attrs, "doc_id").filter(keep)
    top = top_k_per_group(j, ["request_id"], [F.col("score").desc(), F.col("doc_id")], k)
    return top.select(F.col("request_id").cast("int"), F.col("rank").cast("int"), "doc_id", "score")


def hashed_terms(df: DataFrame, id_col: str, text_col: str, dims: int = 256) -> DataFrame:
    """Text embedding by hashed terms, as rows (id, bucket, weight) of its non-zero components.

    Terms fall into ``dims`` buckets with a sign from another bit of their
    hash, so that different terms of one bucket cancel out on average. A text
    without terms has no rows.
    """
    h = F.xxhash64("term")
    sign = F.when(F.pmod(F.shiftright(h, 20), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    return (df.select(id_col, F.explode(tokens(text_col)).alias("term"))
            .groupBy(id_col, F.pmod(h, F.lit(dims)).alias("bucket")).agg(F.sum(sign).alias("weight"))
            .filter(F.col("weight") != 0))


def hybrid_topk(corpus: DataFrame, queries: DataFrame, k: int = 10, alpha: float = 0.5, dims: int = 256) -> DataFrame:
    """Rank by alpha * (BM25 / best BM25 of the query) + (1 - alpha) * cosine of hashed text embeddings.

    Every document that shares a term or an embedding bucket with the query is
    scored, by equi-joins on terms and on buckets; all others score 0 and are
    left out. A negative cosine counts as 0.
    """
    bm = Bm25Index(corpus).score(queries).filter(F.col("score") > 0)
    best = bm.groupBy("query_id").agg(F.max("score").alias("best"))
    keyword = bm.join(best, "query_id").select(
        "query_id", "doc_id", (F.col("score") / F.col("best")).alias("keyword_part"), F.lit(0.0).alias("vector_part"))

    q = hashed_terms(queries, "query_id", "text", dims)
    d = materialize(hashed_terms(corpus, "doc_id", "content", dims), "document-terms")
    square = F.sum(F.col("weight") * F.col("weight"))
    dot = (q.join(d.withColumnRenamed("weight", "doc_weight"), "bucket")
           .groupBy("query_id", "doc_id").agg(F.sum(F.col("weight") * F.col("doc_weight")).alias("dot"))
           .filter(F.col("dot") > 0))
    near = (dot.join(q.groupBy("query_id").agg(square.alias("q2")), "query_id")
            .join(d.groupBy("doc_id").agg(square.alias("d2")), "doc_id")
            .select("query_id", "doc_id", F.lit(0.0).alias("keyword_part"),
                    (F.col("dot") / F.sqrt(F.col("q2") * F.col("d2"))).alias("vector_part")))

    scored = keyword.unionByName(near).groupBy("query_id", "doc_id").agg(
        F.sum("keyword_part").alias("keyword_part"), F.sum("vector_part").alias("vector_part"))
    scored = scored.withColumn("score", alpha * F.col("keyword_part") + (1 - alpha) * F.col("vector_part"))
    top = top_k_per_group(scored.filter(F.col("score") > 0), ["query_id"], [F.col("score").desc(), F.col("doc_id")], k)
    return top.select(F.col("query_id").cast("int"), F.col("rank").cast("int"), "doc_id", "score",
                      "keyword_part", "vector_part")
