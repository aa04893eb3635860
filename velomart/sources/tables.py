"""Appending to typed tables: bind by column name, and number rows like a serial key.

Tables are Parquet folders. An append writes new files into the folder and never rewrites
what is there; a batch is validated completely before anything is written, so a batch
that fails leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.sources.raw import ROW


class UnknownColumnError(ValueError):
    """A batch holds a column the table does not have."""


def align_by_name(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """The batch's columns in the table's order and types; absent columns become NULL.

    Names are matched exactly. A batch column the table lacks raises UnknownColumnError.
    """
    known = {f.name for f in schema.fields}
    unknown = [c for c in batch.columns if c not in known]
    if unknown:
        raise UnknownColumnError(f"batch has columns the table lacks: {unknown}")
    have = set(batch.columns)
    return batch.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_by_name(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Append `batch` to the Parquet table at `table_path`, binding columns by name.

    Returns the table after the append. Nothing is written when the batch is rejected.
    """
    table = spark.read.parquet(table_path)
    aligned = align_by_name(batch, table.schema)
    aligned.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def number_rows(positioned: DataFrame, id_col: str, start: int | F.Column = 1) -> DataFrame:
    """Give each row the id `start + row_number - 1`, from its stored position.

    `positioned` carries `row_number`, the 1-based position in stored order (see
    `velomart.sources.raw.with_position`), so ids follow file order with no gap or repeat
    and do not depend on how the input is partitioned; no sort or shuffle is needed.
    """
    first = start if isinstance(start, F.Column) else F.lit(start)
    rest = [c for c in positioned.columns if c != ROW]
    return positioned.select(
        (first.cast("bigint") + F.col(ROW) - 1).alias(id_col), *[F.col(c) for c in rest]
    )


def append_with_serial_ids(
    spark: SparkSession, positioned_batch: DataFrame, table_path: str, id_col: str
) -> DataFrame:
    """Append a batch without ids to the table, numbering it after the largest stored id."""
    table = spark.read.parquet(table_path)
    start = table.select(F.coalesce(F.max(id_col), F.lit(0)) + 1).first()[0]
    numbered = number_rows(positioned_batch, id_col, int(start))
    align_by_name(numbered, table.schema).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)
