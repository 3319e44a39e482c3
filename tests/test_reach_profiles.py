"""Author reach from daily sketches, and shopper profiles, over the tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from glowgrid.plans import social


def test_reach_is_close_to_exact_counts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/social_mentions.parquet").filter("posted_at is not null and author_handle is not null").selectExpr(
        "product_id", "date(posted_at) day", "author_handle").distinct().collect()
    authors = defaultdict(lambda: defaultdict(set))
    for r in rows:
        authors[r.product_id][r.day].add(r.author_handle)
    got = social.mention_reach(spark, sf001).collect()
    assert {(r.product_id, r.day) for r in got} == {(p, d) for p, days in authors.items() for d in days} and len(got) == len({(r.product_id, r.day) for r in got})
    for days, column in ((7, "authors_7d"), (28, "authors_28d")):
        errors = []
        for r in got:
            exact = len(set().union(*(a for d, a in authors[r.product_id].items() if r.day - dt.timedelta(days) < d <= r.day)))
            errors.append(abs(r[column] - exact) / exact)
        assert max(errors) <= 0.2 and sorted(errors)[int(0.95 * len(errors))] <= 0.05
