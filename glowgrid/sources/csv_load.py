"""Tolerant CSV loading into the declared table schemas.

Files are read with a header, ``"`` as quote and escape (JSON fields double
their quotes), every field as text. Columns are matched to the declared
ones by name ignoring case; declared columns missing from the file become
null and extra file columns are dropped. Null tokens ('' and values that trim
to NULL or null) become null, then each field is cast with ``try_cast``: a
row with a field that does not parse is rejected with its reason instead of
failing the load (permissive mode). Fields missing at the end of a row are
null, and surplus ones are dropped. Fail-fast mode raises on the first row
with a bad field or another number of fields instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from glowgrid.operators.quality import NULL_TOKENS
from glowgrid.sources.tables import schema_of

CORRUPT = "_corrupt_record"


def _field_expr(raw: F.Column, dtype) -> F.Column:
    if isinstance(dtype, StringType):
        return raw
    if isinstance(dtype, (ArrayType, StructType, MapType)):
        return F.from_json(raw, dtype)
    return raw.try_cast(dtype)


def read_csv_table(spark: SparkSession, path: str, table: str, fail_fast: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load CSV files at ``path`` as ``table``: returns (loaded rows, rejected rows with a reason)."""
    schema = schema_of(table)
    header = spark.read.option("header", True).csv(path).columns
    by_lower = {c.lower(): c for c in header}
    text_schema = StructType.fromDDL(", ".join(f"`{c}` string" for c in header) + f", {CORRUPT} string")
    raw = (spark.read.schema(text_schema).option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    cols, checks = [], []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.col(f"`{src}`")
        text = F.when((text == "") | F.trim(text).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)
        value = _field_expr(text, f.dataType)
        cols.append(value.alias(f.name))
        checks.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"bad value in {f.name}")))
    reason = F.coalesce(F.lit(None).cast("string"), *checks)
    tagged = raw.select(*cols, reason.alias("_reason"), F.col(CORRUPT))
    if fail_fast:
        bad = tagged.filter(F.col("_reason").isNotNull()).select("_reason").first()
        if bad is not None:
            raise ValueError(f"{table}: {bad['_reason']}")
    loaded = tagged.filter(F.col("_reason").isNull()).drop("_reason", CORRUPT)
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(F.lit(table).alias("table_name"), "_reason",
                                                                  CORRUPT)
    return loaded, rejected


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header; nested columns as JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, StructType, MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    (df.select(*cols).write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").mode("errorifexists").csv(path))
