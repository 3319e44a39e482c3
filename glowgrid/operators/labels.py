"""Product labels read from pictures: what is left to read, and what the answers say.

A vision model answers with JSON for each label picture. Each run takes the
answers that no earlier run has used, so a repeated run does nothing, and a
picture whose answer was broken is tried again as soon as a new one is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from glowgrid.operators.ingredients import describe_ingredients
from glowgrid.session import materialize

LABEL_PICTURES = ["label", "ingredients", "warnings"]
ANSWER = ("ingredients array<string>, warnings array<struct<type:string,text:string,severity:string>>, claims array<string>, spf string, "
          "certifications array<string>, _broken string")
LABELS = f"run string, product_id string, source_media_id string, response_id string, outcome string, label struct<{ANSWER.replace(' ', ':').replace(',:', ',')}>"


def written_labels(spark: SparkSession, store_dir: str) -> DataFrame:
    """Labels of all finished runs in a label store; none if it doesn't exist yet."""
    try:
        return spark.read.parquet(f"{store_dir}/labels")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LABELS)


def unread_pictures(pictures: DataFrame, labels: DataFrame) -> DataFrame:
    """Label pictures (product_id, source_media_id) that no label (source_media_id) came from."""
    wanted = pictures.filter(F.col("media_subtype").isin(LABEL_PICTURES)).select("product_id", F.col("record_id").alias("source_media_id"))
    return wanted.join(labels.select("source_media_id"), "source_media_id", "left_anti")


def read_answers(unread: DataFrame, answers: DataFrame, used: DataFrame) -> DataFrame:
    """The answer to use for each unread picture, with its outcome: extracted, broken, or no_answer.

    ``answers``: (record_id, source_media_id, created_at, response), copies
    with equal record ids; ``used``: (response_id) of earlier runs. The latest
    answer that is a JSON object is taken, or else the latest broken one.
    """
    new = answers.filter("response is not null").dropDuplicates(["record_id"]).join(used.select(F.col("response_id").alias("record_id")), "record_id", "left_anti")
    parsed = new.withColumn("label", F.from_json("response", ANSWER, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}))
    parsed = parsed.withColumn("good", F.col("label").isNotNull() & F.col("label._broken").isNull())
    best = parsed.groupBy("source_media_id").agg(F.max_by(F.struct("record_id", "good", "label"), F.struct("good", "created_at", "record_id")).alias("a"))
    outcome = F.when(F.col("a").isNull(), "no_answer").when(F.col("a.good"), "extracted").otherwise("broken")
    return unread.join(best, "source_media_id", "left").select("product_id", "source_media_id", F.col("a.record_id").alias("response_id"), outcome.alias("outcome"), "a.label")


def label_ingredients(labels: DataFrame) -> DataFrame:
    """One row per ingredient of each label, in order, described like those of product lists."""
    names = F.filter(F.transform("label.ingredients", lambda x: F.trim(x)), lambda x: x != "")
    return describe_ingredients(labels.select("product_id", "source_media_id", F.posexplode(names).alias("pos", "name")), "product_id", "source_media_id")


def label_warnings(labels: DataFrame) -> DataFrame:
    """One row per warning of each label that has a text: position, type, text and severity."""
    texts = F.filter("label.warnings", lambda w: F.trim(w["text"]) != "")
    return labels.select("product_id", "source_media_id", F.posexplode(texts).alias("pos", "w")).select(
        "product_id", "source_media_id", (F.col("pos") + 1).alias("position"), *[F.trim(f"w.{c}").alias(c) for c in ("type", "text", "severity")])


def extract_labels(pictures: DataFrame, known: DataFrame, answers: DataFrame, store_dir: str, run: str) -> DataFrame:
    """One run: read the label pictures that have no label yet, and add the results to the store.

    ``known``: labels from elsewhere (source_media_id). The store's tables
    are labels (also broken answers), ingredients and warnings, each with a
    folder per run. Labels are written last: if a run is lost before that,
    its other rows belong to no finished run (see :func:`stored_rows`), and
    the next run does its work again.

    Returns what the run did, one row per unread picture: product_id,
    source_media_id, outcome, and the numbers of ingredients and warnings.
    """
    spark = pictures.sparkSession
    earlier = written_labels(spark, store_dir)
    done = known.select("source_media_id").unionByName(earlier.filter("outcome = 'extracted'").select("source_media_id")).filter("source_media_id is not null")
    result = materialize(read_answers(unread_pictures(pictures, done), answers, earlier), "label_run")
    read = result.filter("outcome = 'extracted'")
    answered = result.filter("response_id is not null")
    if not answered.isEmpty():
        for name, rows in (("ingredients", label_ingredients(read)), ("warnings", label_warnings(read)), ("labels", answered)):
            rows.write.parquet(f"{store_dir}/{name}/run={run}")
    count = lambda column: F.coalesce(F.size(column), F.lit(0))
    return result.select("product_id", "source_media_id", "outcome", F.greatest(count("label.ingredients"), F.lit(0)).alias("ingredients"),
                         F.greatest(count("label.warnings"), F.lit(0)).alias("warnings"))


def stored_rows(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Rows of a store's table ``ingredients`` or ``warnings`` that belong to finished runs."""
    return spark.read.parquet(f"{store_dir}/{name}").join(written_labels(spark, store_dir).select("run").distinct(), "run", "left_semi")
