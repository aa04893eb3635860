"""Raw extract tables with their stored position.

Several load rules depend on "the first row in stored order": files sorted by name, rows in
file order. The position is taken from Parquet's own row index (`_metadata.row_index`) plus
the number of rows in the files that sort before, so no global sort or single-task window is
ever needed: numbering is a map-side projection, and it does not depend on how Spark splits
the files into partitions.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.session import path_exists
from velomart.sources.csv import file_groups

ROW = "row_number"

RAW_TABLES = (
    "brands",
    "categories",
    "products",
    "customers",
    "stores",
    "staffs",
    "shop_orders",
    "order_lines",
    "stocks",
)


def raw_path(raw_dir: str, name: str) -> str:
    return os.path.join(raw_dir, f"{name}.parquet")


def csv_path(raw_dir: str, name: str) -> str:
    return os.path.join(raw_dir, f"{name}.csv")


def with_position(df: DataFrame) -> DataFrame:
    """Add `row_number`, the 1-based stored position, to a Parquet-backed DataFrame.

    `df` must be a plain Parquet scan so that the file metadata columns are available.
    """
    cols = df.columns
    meta = df.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_idx"),
    )
    # One row per file: its row count and the rows in all files sorting before it.
    per_file = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per file: sent to the rows, which stay where they are read.
    return meta.join(F.broadcast(offsets), "_file").select(
        *cols, (F.col("_offset") + F.col("_idx") + 1).alias(ROW)
    )


def read_positioned(spark: SparkSession, path: str) -> DataFrame:
    return with_position(spark.read.parquet(path))


def read_positioned_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV extract, all columns as text, with `row_number` in file order.

    CSV has no row index, so each row's place is taken from its file, the start of the
    file block it was read from, and its order within that block (rows of one block are
    read in sequence, so their generated ids are consecutive). Offsets per block come from
    a small per-block count, one row per block; no global sort is needed.
    """
    groups = [
        df.select(
            *df.columns,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
        )
        for df in file_groups(spark, path)
    ]
    if not groups:
        return spark.createDataFrame([], f"{ROW} bigint")
    meta = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
    cols = [c for c in meta.columns if c not in ("_file", "_block", "_id")]
    blocks = meta.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = blocks.select(
        "_file",
        "_block",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return meta.join(F.broadcast(offsets), ["_file", "_block"]).select(
        *cols, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias(ROW)
    )


class RawTables:
    """The raw extracts under one folder, each read with its stored position.

    `raw_dir` may also list several folders: each extract is taken from the first that has it, so
    extracts that were sent again can lie apart from those that stay as they are.

    Each extract is `<name>.parquet` (a file or folder) or else a header CSV, `<name>.csv`
    or `<typed table name>.csv` (`orders.csv`, `order_items.csv`), read by header name with
    every column as text. A missing extract is reported by `exists`.
    """

    def __init__(self, spark: SparkSession, raw_dir: str | list[str], names=RAW_TABLES):
        self.spark = spark
        self.raw_dirs = [raw_dir] if isinstance(raw_dir, str) else list(raw_dir)
        self.names = tuple(names)
        self._cache: dict[str, DataFrame] = {}
        self._found: dict[str, tuple[str | None, str | None]] = {}

    def _find(self, name: str) -> tuple[str | None, str | None]:
        """Format and path of the extract; None for both if there is none."""
        if name not in self._found:
            candidates = []
            for folder in self.raw_dirs:
                candidates.append(("parquet", raw_path(folder, name)))
                candidates += [("csv", csv_path(folder, n)) for n in self._csv_names(name)]
            self._found[name] = next((c for c in candidates if path_exists(self.spark, c[1])), (None, None))
        return self._found[name]

    def format(self, name: str) -> str | None:
        """'parquet' or 'csv' for the extract `<name>.parquet` or `<name>.csv`; None if neither."""
        return self._find(name)[0]

    @staticmethod
    def _csv_names(name: str) -> list[str]:
        """CSV file names for an extract: its own name, then its typed table's name."""
        from velomart.schema import SPECS_BY_SOURCE

        typed = SPECS_BY_SOURCE[name].name if name in SPECS_BY_SOURCE else name
        return [name] if typed == name else [name, typed]

    def exists(self, name: str) -> bool:
        return self.format(name) is not None

    def path(self, name: str) -> str | None:
        """Where the extract lies; None if there is none."""
        return self._find(name)[1]

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.format(name) == "csv":
                df = read_positioned_csv(self.spark, self.path(name))
            else:
                df = read_positioned(self.spark, self.path(name) or raw_path(self.raw_dirs[0], name))
            self._cache[name] = df
        return self._cache[name]

    def plain(self, name: str) -> DataFrame:
        """The raw extract without a position column."""
        if self.format(name) == "csv":
            return self.table(name).drop(ROW)
        return self.spark.read.parquet(self.path(name) or raw_path(self.raw_dirs[0], name))

    __getitem__ = table
