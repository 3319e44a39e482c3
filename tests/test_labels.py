"""The nightly label run on made-up answers: new work only, broken answers kept in sight."""

from __future__ import annotations

import datetime as dt

from glowgrid.operators import labels as LA

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def outcomes(report):
    return {r.source_media_id: (r.outcome, r.ingredients, r.warnings) for r in report.collect()}


def test_runs_do_only_new_work(spark, tmp_path):
    pictures = spark.createDataFrame([("m1", "p1", "label"), ("m2", "p1", "ingredients"), ("m3", "p2", "warnings"), ("m4", "p2", "hero"), ("m5", "p3", "label"), ("m6", "p4", "label")],
                                     "record_id string, product_id string, media_subtype string")
    known = spark.createDataFrame([("m5",), (None,)], "source_media_id string")
    good = '{"ingredients": [" Aqua (Water)", "", "Parfum"], "warnings": [{"type": "usage", "text": " Avoid the eyes ", "severity": "info"}, {"type": "x", "text": " "}], "spf": 30}'
    rows = [("a1", "m1", T0, good), ("a2", "m1", T0 + dt.timedelta(days=1), '{"ingredients": ["Aq'), ("a3", "m2", T0, '{"ingredients"'), ("a3", "m2", T0, '{"ingredients"'),
            ("a4", "m3", T0, None), ("a5", "m5", T0, good), ("a6", "m4", T0, good), ("a7", "m6", T0, "{}")]
    answers = lambda more=(): spark.createDataFrame([*rows, *more], "record_id string, source_media_id string, created_at timestamp, response string")
    store = str(tmp_path / "labels")
    first = outcomes(LA.extract_labels(pictures, known, answers(), store, "1"))
    assert first == {"m1": ("extracted", 3, 2), "m2": ("broken", 0, 0), "m3": ("no_answer", 0, 0), "m6": ("extracted", 0, 0)}
    again = outcomes(LA.extract_labels(pictures, known, answers(), store, "2"))
    assert again == {"m2": ("no_answer", 0, 0), "m3": ("no_answer", 0, 0)}
    assert LA.written_labels(spark, store).count() == 3
    assert [(r.position, r.ingredient_name, r.normalized_name, r.is_allergen) for r in LA.stored_rows(spark, store, "ingredients").orderBy("position").collect()] == [
        (1, "Aqua (Water)", "aqua", False), (2, "Parfum", "parfum", True)]
    assert [(r.position, r.type, r.text, r.severity) for r in LA.stored_rows(spark, store, "warnings").collect()] == [(1, "usage", "Avoid the eyes", "info")]
    third = outcomes(LA.extract_labels(pictures, known, answers([("b1", "m2", T0, good)]), store, "3"))
    assert third["m2"] == ("extracted", 3, 2) and LA.stored_rows(spark, store, "ingredients").count() == 4


def test_rows_of_an_interrupted_run_do_not_count(spark, tmp_path):
    pictures = spark.createDataFrame([("m1", "p1", "label")], "record_id string, product_id string, media_subtype string")
    answers = spark.createDataFrame([("a1", "m1", T0, '{"ingredients": ["Aqua"]}')], "record_id string, source_media_id string, created_at timestamp, response string")
    known, store = spark.createDataFrame([], "source_media_id string"), str(tmp_path / "labels")
    labels = LA.read_answers(LA.unread_pictures(pictures, known), answers, spark.createDataFrame([], LA.LABELS))
    LA.label_ingredients(labels).write.parquet(f"{store}/ingredients/run=lost")  # as if the run had ended here
    LA.extract_labels(pictures, known, answers, store, "next")
    assert [r.run for r in LA.stored_rows(spark, store, "ingredients").collect()] == ["next"]
