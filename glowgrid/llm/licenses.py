"""License notices in text: phrases, and blocks that contain most of a known notice.

A block is a line, or a window of words that may span line breaks, as notices
are often wrapped. Blocks are compared with notice templates by an exact
set-similarity join.
Template words are ranked by how many lines hold them, rarest first. A line
that holds the needed share of a template must hold one of its few rarest
words (prefix filter), must have enough template words at all (length
filter), and must have enough words left behind the shared one on both sides
(positional filter). Only pairs that pass are counted in full. Windows are
only cut around those rarest words. All of it is DataFrame expressions and
joins.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowgrid.llm.session import prepare
from glowgrid.session import materialize

# Characters of a word, after A-Z became a-z: digits, a-z and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Public license notices, short and long, and the label each stands for.
NOTICES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "you may not use this file except in compliance with the License": "apache",
    "Licensed under the GNU General Public License, version 3": "gpl",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Licensed under CC BY 4.0": "cc-by",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def _lowered(text: Column) -> Column:
    """Text whose ASCII words are in lower case.

    The Kelvin sign is replaced first: it is the only character outside
    ASCII that would turn into a whole ASCII letter.
    """
    return F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ñ")))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def phrase_places(docs: DataFrame, id_col: str, text_col: str, phrases: dict[str, str]) -> DataFrame:
    """Per row: number of words, and the word positions where each phrase's words stand in a row."""
    # Only texts that hold a phrase with any separators between its words pay for the word-by-word search.
    gap = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    hint = "|".join(gap.join(re.escape(w) for w in p.split()) for p in phrases)

    def places(phrase: str) -> Column:
        parts = phrase.split()
        last = F.size("words") - len(parts)

        def here(i: Column) -> Column:
            same = F.get("words", i) == parts[0]
            for k, w in enumerate(parts[1:], 1):
                same = same & (F.get("words", i + k) == w)
            return same

        found = F.filter(F.sequence(F.lit(0), last), here)
        return F.when(F.col("hinted") & (last >= 0), found).otherwise(F.array().cast("array<int>"))

    return (
        docs.select(F.col(id_col).alias("id"), _lowered(F.col(text_col)).alias("low"))
        .select("id", _words(F.col("low")).alias("words"), F.col("low").rlike(hint).alias("hinted"))
        .select("id", F.size("words").cast("long").alias("n_words"),
                *[places(p).alias(f"at_{i}") for i, p in enumerate(phrases)])
    )


def notice_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: dict[str, str] | None = None, threshold: float = 0.85) -> DataFrame:
    """Labels of the notices of which a line or a window of words holds at least ``threshold`` of the distinct words.

    A window is longer than its notice by the share of words that the notice
    may lack. Returns (id column, label, containment: the largest share held).
    """
    notices = NOTICES if notices is None else notices
    spark = docs.sparkSession
    templates = [(re.findall(r"[0-9a-z]+", n.lower()), label) for n, label in notices.items()]
    sets = [(sorted(set(words)), math.ceil(len(words) / threshold), label) for words, label in templates]
    vocabulary = sorted({w for words, _, _ in sets for w in words})
    fewest = min(math.ceil(threshold * len(words)) for words, _, _ in sets)
    known = F.array(*[F.lit(w) for w in vocabulary])
    lines = materialize(
        docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(_lowered(F.col(text_col)), "\n")).alias("line", "body"))
        .select("id", "line", F.array_intersect(_words(F.col("body")), known).alias("held")).filter("size(held) > 0"),
        "notice_words")
    # One number per template word: bounded by the templates, not by the texts.
    count = {r["w"]: r["count"] for r in lines.select(F.explode("held").alias("w")).groupBy("w").count().collect()}
    ranked = sorted(vocabulary, key=lambda w: (count.get(w, 0), w))
    rank = {w: i for i, w in enumerate(ranked, 1)}

    index = []
    for words, window, label in sets:
        ranks, need = sorted(rank[w] for w in words), math.ceil(threshold * len(words))
        index += [(ranks[i], ranked[ranks[i] - 1], i, need, ranks, words, window, label) for i in range(len(ranks) - need + 1)]
    rare = sorted({row[1] for row in index})
    index = spark.createDataFrame(
        index, "first int, word string, place int, need int, template array<int>, words array<string>, window int, label string")

    order = F.array(*[F.lit(w) for w in ranked])
    ranks = F.array_sort(F.transform("held", lambda w: F.array_position(order, w).cast("int")))
    overlap = F.size(F.array_intersect("ranks", "template"))
    by_line = (
        lines.filter(F.size("held") >= fewest).select("id", ranks.alias("ranks"))
        .select("id", "ranks", F.posexplode("ranks").alias("spot", "first"))
        .join(F.broadcast(index), "first")  # a few rows per template
        .filter((F.size("ranks") >= F.col("need"))
                & (F.least(F.size("ranks") - F.col("spot"), F.size("template") - F.col("place")) >= F.col("need") - F.least("spot", "place")))
        .withColumn("overlap", overlap).filter("overlap >= need")
        .select("id", "label", (F.col("overlap") / F.size("template")).alias("containment"))
    )

    # A window that holds enough of a template lies within reach of one of its rarest words.
    reach = max(window for _, window, _ in sets) - 1
    around = lambda i: F.slice("text_words", F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + reach + 1)
    spots = F.array_compact(F.transform("text_words", lambda w, i: F.when(w.isin(rare), i)))
    held = lambda i: F.size(F.array_intersect(F.slice("near", i, F.col("window")), "words"))
    low = _lowered(F.col(text_col))
    by_window = (
        docs.select(F.col(id_col).alias("id"), low.alias("low"))
        .filter(F.contains("low", F.lit("\n")) & F.col("low").rlike("|".join(rare)))  # without a line break, the line is enough
        .select("id", _words(F.col("low")).alias("text_words"))
        .select("id", "text_words", spots.alias("spots"))
        .select("id", F.explode(F.transform("spots", lambda i: F.struct(F.get("text_words", i).alias("word"), around(i).alias("near")))).alias("s"))
        .select("id", "s.word", "s.near")
        .join(F.broadcast(index.select("word", "need", "words", "window", "label")), "word")
        .filter(F.size(F.array_intersect("near", "words")) >= F.col("need"))
        .withColumn("overlap", F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("window") + 1, F.lit(1))), held)))
        .filter("overlap >= need")
        .select("id", "label", (F.col("overlap") / F.size("words")).alias("containment"))
    )
    return by_line.unionByName(by_window).groupBy("id", "label").agg(F.max("containment").alias("containment")).withColumnRenamed("id", id_col)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, threshold: float = 0.85) -> DataFrame:
    """License labels of every text, from phrases and from lines or windows of words that match a notice.

    Returns one row per input row: the id column, ``n_words``, ``n_base``
    (places where a phrase stands), ``first_word`` and ``last_word`` (least
    and greatest of these, null without any), ``base_labels`` (of phrases),
    ``labels`` (of phrases and notices; both distinct, sorted, joined by
    commas, empty without any) and ``score``: 1 if a phrase stands in the text, else
    the largest share of a notice that a line or window holds, else 0. A null
    text counts as empty. Ids may be null or repeated.
    """
    prepare(docs.sparkSession)
    phrases = PHRASES if phrases is None else phrases
    # The key is never null, and only equal rows share one.
    key = F.xxhash64(id_col, text_col).alias("key")
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), key).alias("row"), key, F.col(text_col).alias("text"))
    base = phrase_places(keyed, "row", "text", phrases)
    every = F.flatten(F.array(*[F.col(f"at_{i}") for i in range(len(phrases))]))
    found = F.array_compact(F.array(*[F.when(F.size(f"at_{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values())]))
    by_notice = (
        notice_blocks(keyed, "key", "text", notices, threshold)
        .groupBy("key").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    )
    return (
        base.select("id.id", "id.key", "n_words", every.alias("at"), found.alias("own"))
        .join(by_notice, "key", "left")
        .select(
            F.col("id").alias(id_col), "n_words", F.size("at").cast("long").alias("n_base"),
            F.array_min("at").cast("long").alias("first_word"), F.array_max("at").cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct("own")), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("own", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
            F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
        )
    )
