"""Quality, toxicity and language models: held-out accuracy on small labelled texts, and defined results on odd ones."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from glowgrid.llm import language, learning, quality, toxicity

# Made-up word parts of two invented languages, and made-up insults.
PARTS = {"aa": ["tha", "ing", "er", "wh", "ou", "st"], "bb": ["ción", "ez", "lla", "que", "ñ", "os"]}
INSULTS = ["idiotic", "moronish", "scummy"]
ODD = [None, "", " \n ", "123 ...", "x" * 50_000, "word " * 20_000]


def sentence(rng, lang="aa", words=40):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randrange(1, 5))) for _ in range(words))


def test_quality_of_lines_and_documents(spark):
    rng = random.Random(1)
    good = ["\n".join(sentence(rng).capitalize() + "." for _ in range(5)) for _ in range(120)]
    bad = [t.upper() if i % 2 else t.replace(" ", "### ") for i, t in enumerate(good)]
    model = quality.train(good[:80] + bad[:80], np.repeat([1, 0], 80))
    assert (model.score(good[80:]) >= 0.5).mean() > 0.95 and (model.score(bad[80:]) >= 0.5).mean() < 0.05
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(ODD + good[80:82] + good[80:82])], "doc_id bigint, text string, score double")
    rows = quality.score_quality(docs, model).orderBy("doc_id").collect()
    assert len(rows) == 10 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert rows[0].score == rows[1].score == rows[2].score and rows[6].score == rows[8].score
    assert quality.keep_good(docs, model).columns == docs.columns and quality.score_quality(docs.limit(0), model).count() == 0


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    count = np.array([3, 1, 4])
    scores, stay = rng.normal(size=(8, 2)), rng.normal(size=(2, 2))
    p, pairs = quality.marginals(scores, stay, count)
    want, want_pairs, at = np.zeros((8, 2)), np.zeros((2, 2)), 0
    for n in count:
        paths = np.array(np.meshgrid(*[[0, 1]] * n, indexing="ij")).reshape(n, -1).T
        weight = np.exp([sum(scores[at + i, y] for i, y in enumerate(path)) + sum(stay[a, b] for a, b in zip(path, path[1:])) for path in paths])
        weight /= weight.sum()
        for path, w in zip(paths, weight):
            want[at + np.arange(n), path] += w
            for a, b in zip(path, path[1:]):
                want_pairs[a, b] += w
        at += n
    np.testing.assert_allclose(p, want)
    np.testing.assert_allclose(pairs, want_pairs)


def test_toxic_words_and_their_misspellings(spark):
    rng = random.Random(2)
    clean = [sentence(rng, words=120) for _ in range(300)]
    toxic = [t + f" {rng.choice(INSULTS)} {rng.choice(INSULTS)} " + sentence(rng, words=60) for t in clean[:100]]
    model = toxicity.train(clean[100:250] + toxic[:70], np.repeat([0, 1], [150, 70]))
    score = lambda texts: np.array([model.score(t, {}) for t in texts])
    assert (score(toxic[70:]) >= 0.5).mean() > 0.9 and (score(clean[250:]) >= 0.5).mean() < 0.05
    misspelt = [t.replace("moronish", "moronnish").replace("idiotic", "idiotick").replace("scummy", "scummmy") for t in toxic[70:]]
    assert (score(misspelt) >= 0.5).mean() > 0.7
    docs = spark.createDataFrame(list(enumerate(ODD + toxic[70:72])), "doc_id bigint, text string")
    rows = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [0] * 6 + [1] * 2 and rows[0].score == rows[1].score
    assert toxicity.keep_clean(docs, model).count() == 6


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_toxicity_without_both_classes_is_defined(labels):
    model = toxicity.train(["some text"] * len(labels), np.array(labels, int))
    assert (model.score("some text", {}) >= 0.5) == bool(labels and labels[0])


def test_language_of_windows_and_odd_texts(spark):
    rng = random.Random(3)
    texts = [(sentence(rng, lang), lang) for lang in PARTS for _ in range(80)]
    model = language.train(*zip(*texts))
    fresh = [(sentence(rng, lang, 400), lang) for lang in PARTS for _ in range(20)]
    assert model.predict([t for t, _ in fresh])[0] == [lang for _, lang in fresh]
    docs = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(ODD)], "doc_id bigint, text string, lang string")
    rows = language.identify_language(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True] * 4 + [False] * 2 and all(0 <= r.score <= 1 for r in rows)


def test_fit_never_sees_held_out_labels(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, sentence(rng, "aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(200)], "doc_id bigint, text string, lang string")
    wrong = docs.withColumn("held", language.held_out()).selectExpr("doc_id", "text", "if(held, 'wrong', lang) lang")
    assert language.fit(wrong).languages == ["aa", "bb"]


def test_fractions_and_raised_digits_are_no_letters():
    assert not any(map(language.has_letter, (None, "", "½ ² 12_")))
    assert language.has_letter("½ é")


def test_rows_without_id_are_held_out(spark):
    ids = spark.createDataFrame([(None,), (3,)], "doc_id bigint")
    assert [r[0] for r in ids.select(learning.is_held_out("doc_id", 3, (zlib.crc32(b"3") + 1) % 3)).collect()] == [True, False]
