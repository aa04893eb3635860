"""Incremental loads: daily appended batches, and merges that keep each key's latest version.

Batches are applied in order, each checked against what is already stored. Applying any
run of consecutive pending batches at once gives the same table as applying them one by
one: a key's accepted row is always its first valid row in the earliest batch that has
one. So pending batches are applied together in one distributed pass, each written to its
own partition folder, and recorded in a batch log only after their rows are written. A
restart re-applies unlogged batches, overwriting their own folders, so no batch is ever
applied twice and a stop at any point resumes to the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.operators import quality as Q
from velomart.plans.loading import written_keys
from velomart.schema import spec
from velomart.session import path_exists
from velomart.sources.raw import ROW

BATCH = "batch"
INITIAL = "initial"


def latest_per_key(rows: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the greatest by `order` (a single grouped max with map-side combine)."""
    rest = [c for c in columns if c not in key]
    best = rows.groupBy(*key).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in rest])).alias("_b")
    )
    out = {k: F.col(k) for k in key}
    out.update({c: F.col(f"_b._v_{c}") for c in rest})
    return best.select(*[out[c].alias(c) for c in columns])


def orders_upsert_latest(t) -> DataFrame:
    """Each order's latest extracted version among rows passing every rule but the key rule."""
    s = spec("orders")
    rows = t.valid("orders")
    return latest_per_key(rows, ["order_id"], ["extracted_at", ROW], s.column_names)


def order_lines_upsert_latest(t) -> DataFrame:
    """Each line key's latest extracted version.

    The merged orders keep one row per order among the same valid rows the load keeps
    one row from, so the accepted order ids, and with them the line checks, are the
    load's.
    """
    s = spec("order_items")
    rows = t.valid("order_items")
    return latest_per_key(rows, ["order_id", "item_id"], ["extracted_at", ROW], s.column_names)


def _newest(spark: SparkSession, table_path: str) -> tuple[DataFrame | None, str]:
    """The table as last merged, and the folder for the next merge.

    Each merge writes a new folder next to the table, numbered from 1, and the next one builds
    on the newest complete folder, so a failed merge changes nothing.
    """
    merges = 0
    while path_exists(spark, f"{table_path.rstrip('/')}.merge-{merges + 1}/_SUCCESS"):
        merges += 1
    newest = f"{table_path.rstrip('/')}.merge-{merges}" if merges else table_path
    stored = spark.read.parquet(newest) if path_exists(spark, newest) else None
    return stored, f"{table_path.rstrip('/')}.merge-{merges + 1}"


def merge_latest(
    spark: SparkSession, table_path: str, updates: DataFrame, key: list[str], version: str
) -> DataFrame:
    """Merge `updates` into the table: each key keeps its greatest `version` row, ties the update's.

    Replaying a batch changes nothing, because the greatest version of a key is the same
    however often it is seen. Returns the merged table.
    """
    stored, out = _newest(spark, table_path)
    columns = updates.columns
    rows = updates.withColumn("_update", F.lit(1))
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns, F.lit(0).alias("_update")))
    latest_per_key(rows, key, [version, "_update"], columns).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def order_versions(t) -> DataFrame:
    """Order rows that pass every rule but the key rule: one for each order and extract time."""
    columns = spec("orders").column_names
    rows = t.valid("orders")
    return latest_per_key(rows, ["order_id", "extracted_at"], [ROW], columns)


def merge_history(spark: SparkSession, table_path: str, rows: DataFrame) -> DataFrame:
    """Merge order rows into the table of order versions, each with the time it was valid.

    A row that equals the one before it adds no version. A stored version stands for its first
    row, so batches that come in order of time, and replays of them, give the same table as
    all rows at once. `valid_to` is NULL for the current version.
    """
    stored, out = _newest(spark, table_path)
    state = [c for c in rows.columns if c not in ("order_id", "extracted_at")]
    rows = rows.select("order_id", *state, F.col("extracted_at").alias("valid_from"), F.lit(1).alias("_update"))
    if stored is not None:
        rows = rows.unionByName(stored.drop("valid_to").withColumn("_update", F.lit(0)))
    columns = ["order_id", *state, "valid_from"]
    rows = latest_per_key(rows, ["order_id", "valid_from"], ["_update"], columns)
    in_time = Window.partitionBy("order_id").orderBy("valid_from")
    before = F.lag(F.struct(*state)).over(in_time)
    versions = rows.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.struct(*state))).where("_new")
    history = versions.select(*columns, F.lead("valid_from").over(in_time).alias("valid_to"))
    history.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def batch_key(extracted_at: str = "extracted_at", initial_before: str = "2023-01-01") -> F.Column:
    """The batch a raw order row belongs to: the day it was extracted, or 'initial' if early or unknown."""
    ts = F.col(extracted_at)
    return F.when(ts.isNull() | (ts < F.lit(initial_before).cast("timestamp_ntz")), F.lit(INITIAL)).otherwise(
        F.date_format(ts, "yyyy-MM-dd")
    )


class OrderBatches:
    """The orders table loaded as ordered batches, with a log of applied batches.

    `root` holds `table/` (partitioned by batch), `quarantine/` and `log/`.
    """

    def __init__(self, spark: SparkSession, t, root: str, initial_before: str = "2023-01-01"):
        self.spark = spark
        self.t = t
        self.root = root
        self.initial_before = initial_before

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    def applied(self) -> list[str]:
        log = f"{self.root}/log"
        if not path_exists(self.spark, log):
            return []
        return sorted(r[0] for r in self.spark.read.parquet(log).select(BATCH).distinct().collect())

    def _checked(self) -> DataFrame:
        """Raw order rows with the non-key checks and their batch."""
        return self.t.checked("orders").select(
            ROW,
            *[F.col(Q.typed_name(c)).alias(c) for c in spec("orders").column_names],
            Q.CODES,
            batch_key("t__extracted_at", self.initial_before).alias(BATCH),
        )

    def pending(self) -> list[str]:
        """Batches in the extract that are not yet applied, in order (one row per batch)."""
        done = set(self.applied())
        keys = sorted(r[0] for r in self._checked().select(BATCH).distinct().collect())
        keys = [INITIAL] + [k for k in keys if k != INITIAL] if INITIAL in keys else keys
        return [k for k in keys if k not in done]

    def judged(self, todo: list[str]) -> DataFrame:
        """The rows of the batches in `todo`, with `_accepted`.

        Only order ids that several valid rows hold, or an earlier batch, are compared and then sent to
        the rows, which are not shuffled while those ids are few.
        """
        # Day keys are yyyy-MM-dd, so their text order is time order; the initial batch is first.
        order = F.struct(F.when(F.col(BATCH) == INITIAL, F.lit("")).otherwise(F.col(BATCH)), F.col(ROW))
        rows = self._checked().where(F.col(BATCH).isin(*todo))
        valid = F.size(Q.CODES) == 0
        held = rows.where(valid).groupBy("order_id").agg(F.min(order).alias("_first"), (F.count(F.lit(1)) > 1).alias("_contested"))
        if path_exists(self.spark, self.table_path):
            stored = self.spark.read.parquet(self.table_path).where(~F.col(BATCH).isin(*todo))
            held = held.join(stored.select("order_id", F.lit(True).alias("_stored")), "order_id", "left").select(
                "order_id",
                F.when(F.col("_stored").isNull(), F.col("_first")).alias("_first"),
                (F.col("_contested") | F.col("_stored").isNotNull()).alias("_contested"),
            )
        contested = written_keys(held.where("_contested"), f"{self.root}/contested/{uuid.uuid4().hex[:12]}")
        first = F.col("_contested").isNull() | F.col("_first").eqNullSafe(order)
        return rows.join(contested, "order_id", "left").withColumn("_accepted", valid & first).drop("_first", "_contested")

    def apply(self, max_batches: int | None = None) -> list[str]:
        """Apply the next pending batches (all of them by default); returns their keys."""
        todo = self.pending()
        if max_batches is not None:
            todo = todo[:max_batches]
        if not todo:
            return []
        cols = spec("orders").column_names
        rows = self.judged(todo)
        accepted, rejected = rows.where("_accepted"), rows.where("NOT _accepted")
        (
            accepted.select(ROW, *cols, BATCH)
            .hint("rebalance", BATCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.table_path)
        )
        reasons = F.when(F.size(Q.CODES) == 0, F.array(F.lit(Q.DUPLICATE))).otherwise(F.array_sort(F.array_distinct(Q.CODES)))
        rejected = rejected.select(ROW, *cols, BATCH, reasons.alias("reasons"))
        (
            rejected.hint("rebalance", BATCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(f"{self.root}/quarantine")
        )
        self.spark.createDataFrame([(k,) for k in todo], f"{BATCH} string").write.mode("append").parquet(
            f"{self.root}/log"
        )
        return todo

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path).select(*spec("orders").column_names)
