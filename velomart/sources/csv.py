"""Comma-separated files: read by header name, infer types, fall back to Latin-1, export.

The dialect is the one the retail extracts use: a header line, fields quoted when they
hold a comma, quote or line break, a quote inside a field doubled, NULL as an empty
unquoted field and the empty string as `""`. Blanks at either end of a field are data, so
they are never trimmed, on read or write. Columns are bound by header name, never by
position, so a file with reordered columns reads the same.

A file whose fields hold line breaks is read by one task, others are split. Files of one extract may differ in character
set and in the order of their columns: each binds by its own header.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark reads a quoted empty field ("") and an empty unquoted field alike unless the quoted
# one is given its own marker; the marker is mapped back to the empty string after reading.
EMPTY_MARK = "\u0001"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def _texts(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def _files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per file under `path`: whether it is valid UTF-8, whether fields hold line breaks, and a hash of its header.

    Line breaks within fields leave a line with an odd number of quotes.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"),
        "value",
    )
    # The header is hashed first: keeping a text per file would have all lines sorted.
    return lines.groupBy("file").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
        F.bool_or(F.regexp_count("value", F.lit('"')) % 2 == 1).alias("breaks"),
        F.min_by(F.xxhash64("value"), "place").alias("header"),
    )


def _file_kinds(spark: SparkSession, path: str | list[str]) -> dict[tuple[bool, bool, int], list[str]]:
    """The files under `path` by kind: whether all is valid UTF-8, whether fields hold line breaks, and the header.

    One distributed pass over the raw lines finds all this; one row per file reaches the driver.
    """
    kinds: dict[tuple[bool, bool, int], list[str]] = {}
    for f in _files(spark, path).sort("file").collect():
        kinds.setdefault((f["utf8"], f["breaks"], f["header"]), []).append(f["file"])
    return kinds


def file_groups(spark: SparkSession, path: str | list[str], fallback: str = "ISO-8859-1") -> list[DataFrame]:
    """The files under `path`, all columns as text: one DataFrame per kind of file.

    Files that are not valid UTF-8 are read as `fallback`.
    """
    reader = spark.read.options(**CSV_OPTIONS).options(inferSchema="false", emptyValue=EMPTY_MARK)
    return [
        _texts(reader.options(encoding="UTF-8" if utf8 else fallback, multiLine=str(breaks).lower()).csv(names))
        for (utf8, breaks, _), names in _file_kinds(spark, path).items()
    ]


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] | None = None,
    fallback: str = "ISO-8859-1",
) -> DataFrame:
    """All columns as text, named by each file's header; `columns` picks and orders them by name.

    A column that only some files have is NULL in the others.
    """
    groups = file_groups(spark, path, fallback)
    if not groups:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns or []]))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"CSV header lacks columns {missing}")
        df = df.select(*columns)
    return df


def _quoted(text: str | Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write `df` as header CSV files under `path`, one per partition.

    Spark's CSV writer leaves blanks at the ends of a field unquoted, or quotes NULLs too, so
    lines are put together here, the first of each partition after the header. Without any rows
    there is one file that holds the header.
    """
    fields = []
    for c in df.columns:
        text = F.col(f"`{c}`").cast("string")
        special = (text == "") | text.rlike(r'[,"\r\n]|^\s|\s$')
        fields.append(F.when(text.isNull(), "").when(special, _quoted(text)).otherwise(text))
    header = F.concat_ws(",", *[_quoted(F.lit(c)) for c in df.columns])
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    line = F.concat_ws(",", *fields)
    line = F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line)
    df.select(F.encode(line, encoding).cast("string").alias("line")).write.text(path)
    if df.columns and df.sparkSession.read.text(path).isEmpty():
        only = df.sparkSession.range(1).select(F.encode(header, encoding).cast("string").alias("line"))
        only.coalesce(1).write.mode("append").text(path)


# Names of inferred types, from the narrowest to the widest.
_TYPE_NAMES = (
    (T.IntegerType, "int"),
    (T.LongType, "bigint"),
    (T.DecimalType, "double"),
    (T.DoubleType, "double"),
    (T.FloatType, "double"),
    (T.BooleanType, "boolean"),
    (T.DateType, "date"),
    (T.TimestampType, "timestamp"),
    (T.TimestampNTZType, "timestamp"),
)


def infer_types(spark: SparkSession, path: str | list[str], fallback: str = "ISO-8859-1") -> DataFrame:
    """One row per column of a header CSV: column_name and the narrowest type reading every value.

    Spark reads the whole files to infer the types, in many tasks unless fields hold line breaks;
    only the resulting schema, one entry per column, reaches the driver. Files that are not valid
    UTF-8 are read as `fallback` where none is.
    """
    kinds = _file_kinds(spark, path)
    if not kinds:
        return spark.createDataFrame([], "column_name string, data_type string")
    utf8, breaks = (any(kind[i] for kind in kinds) for i in (0, 1))
    df = (
        spark.read.options(**CSV_OPTIONS)
        .options(encoding="UTF-8" if utf8 else fallback, multiLine=str(breaks).lower())
        .option("inferSchema", "true")
        .option("samplingRatio", "1.0")
        .option("preferDate", "true")
        .csv([file for files in kinds.values() for file in files])
    )
    rows = []
    for f in df.schema.fields:
        name = "string"
        for cls, label in _TYPE_NAMES:
            if isinstance(f.dataType, cls):
                name = label
                break
        rows.append((f.name, name))
    return spark.createDataFrame(rows, "column_name string, data_type string")
