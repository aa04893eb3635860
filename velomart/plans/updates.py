"""Bring a refreshed warehouse up to date after some extracts changed, and compare two states.

An update goes through the tables parents first. A table whose extract changed is loaded again.
A table whose own extract is the same, but whose parents gained or lost rows, is neither read
from its extract nor parsed: its checked rows are carried over with their references judged again,
and what came or went is told from how each row stood before. Tables that neither concerns are
not touched. All new tables are written beside the old ones and become current together, so
readers never see a mixture and a stopped update changes nothing.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators import quality as Q
from velomart.operators.id_sets import BLOCK, block_of, mask
from velomart.plans.loading import (
    KEYS_AT_HAND,
    Warehouse,
    at_hand,
    checked_path,
    extract_digest,
    keys_at,
    load_levels,
    load_table,
    publish,
    repeated_path,
    state_of,
    table_path,
    write_judged,
    written_keys,
)
from velomart.schema import LOAD_ORDER, TableSpec
from velomart.session import scratch_path
from velomart.sources.raw import RawTables

ADDED, REMOVED, CHANGED = "added", "removed", "changed"
#: Parts of a table that are compared by checksum before any row is.
PARTS = 1 << 16

UPDATE_SCHEMA = "table_name string, inserted bigint, updated bigint, deleted bigint, rows bigint"


def row_changes(s: TableSpec, before: DataFrame, after: DataFrame, path: str) -> DataFrame:
    """The rows in which two states of a typed table differ: key, change, changed_columns.

    `key` holds the primary key's values. `change` is 'added', 'removed' or 'changed';
    `changed_columns` names what differs in a changed row, in alphabetical order. NULL equals NULL.
    Both states are first summed up as one checksum for each of PARTS parts of the keys. Of parts
    that differ, only keys and a checksum per row are shuffled; the keys that differ are kept in the
    new folder `path`, and only rows that changed are then compared column by column.
    """
    keys = list(s.key)
    rest = sorted(c for c in s.column_names if c not in keys)
    part = F.pmod(F.xxhash64(*keys), F.lit(PARTS))
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    content = [*s.column_names, *[F.col(c).isNull() for c in s.column_names]]
    sums = [F.xxhash64(F.lit(i), *content).alias(f"h{i}") for i in (0, 1)]
    both = before.select(part.alias("part"), *sums).union(after.select(part.alias("part"), *sums))
    # Keys are unique, so equal rows of the two states cancel out.
    differing = both.groupBy("part").agg(F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1")).where("h0 != 0 OR h1 != 0")
    differing = F.broadcast(differing.select("part"))  # PARTS rows at most

    def summed(df: DataFrame, name: str) -> DataFrame:
        found = df.withColumn("part", part).join(differing, "part", "left_semi")
        return found.select(*keys, F.xxhash64(*content).alias(name))

    pairs = summed(before, "old").join(summed(after, "new"), keys, "full").where("NOT old <=> new")
    change = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).otherwise(CHANGED)
    pairs.select(*keys, change.alias("change")).write.parquet(path)
    found = before.sparkSession.read.parquet(path)
    changed = at_hand(found.where(F.col("change") == CHANGED).select(*keys))

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.join(changed, keys, "left_semi").select(*keys, F.struct(*rest).alias(name))

    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in rest]))
    key = F.array(*[F.col(k).cast("bigint") for k in keys]).alias("key")
    whole = found.where(F.col("change") != CHANGED).select(key, "change", F.array().cast("array<string>").alias("changed_columns"))
    compared = rows(before, "old").join(rows(after, "new"), keys)
    return whole.union(compared.select(key, F.lit(CHANGED).alias("change"), differ.alias("changed_columns")))


def warehouse_diff(before: Warehouse, after: Warehouse) -> DataFrame:
    """Every row in which the typed tables differ: table_name, key, change, changed_columns."""
    root = scratch_path(before.spark, "warehouse-diff")

    def changes(s: TableSpec) -> DataFrame:
        found = row_changes(s, before[s.name], after[s.name], f"{root}/{s.name}")
        return found.select(F.lit(s.name).alias("table_name"), "key", "change", "changed_columns")

    with ThreadPoolExecutor(max_workers=len(LOAD_ORDER)) as pool:
        return reduce(DataFrame.union, pool.map(changes, LOAD_ORDER))


def _moved(changes: DataFrame, path: str) -> DataFrame:
    """The keys that came and went, as ids or, where those are too many to be sent to all rows, as id sets."""
    key, gone = F.col("key")[0], F.col("change") == REMOVED
    moved = changes.where(F.col("change") != CHANGED)
    if moved.count() <= KEYS_AT_HAND:
        return written_keys(moved.select(key.alias("key"), gone.alias("gone")), path)
    masks = [mask(F.when(gone, key)).alias("gone"), mask(F.when(~gone, key)).alias("came")]
    return written_keys(moved.groupBy(block_of(key).alias(BLOCK)).agg(*masks), path)


def _follow_parents(
    spark: SparkSession, s: TableSpec, before: Warehouse, moved: dict[str, DataFrame], root: str
) -> tuple[DataFrame, DataFrame]:
    """Write the table under `root` as it is after the parents in `moved` gained and lost rows.

    Returns the typed rows that left the table, and those that came into it.
    """
    Q.recheck_references(s, before.checked(s.name), moved).write.parquet(checked_path(root, s.name))
    checked = spark.read.parquet(checked_path(root, s.name))
    write_judged(spark, s, checked, root)
    return Q.moved_rows(s, checked, before.repeated(s.name), keys_at(spark, repeated_path(root, s.name)))


def update_warehouse(spark: SparkSession, raw_dir: str | list[str], target: str) -> DataFrame:
    """Bring the warehouse that `refresh` wrote under `target` to the present state of its extracts.

    Afterwards the typed and quarantine tables hold what a refresh in quarantine mode would load.
    Returns per table: table_name, the rows inserted, updated and deleted, and the rows it has now.
    Running it again changes nothing and writes nothing. Earlier states stay under `target`.
    """
    raw = RawTables(spark, raw_dir)
    before = Warehouse(spark, target, raw_dir)
    state = state_of(spark, target)
    root = f"{target}/updates/{uuid.uuid4().hex[:12]}"
    after = Warehouse(spark, target, raw_dir, roots=dict(before.roots))
    moved_keys: dict[str, DataFrame] = {}

    def bring(s: TableSpec) -> tuple[str, int, int, int, int]:
        digest = extract_digest(spark, raw, s)
        moved = {fk.column: moved_keys[fk.parent] for fk in s.foreign_keys if fk.parent in moved_keys}
        if digest != state.get(s.name, ("", None))[1]:
            load_table(spark, raw, s, root, parents=after)
            left, came = before[s.name], spark.read.parquet(table_path(root, s.name))
        elif moved:
            left, came = _follow_parents(spark, s, before, moved, root)
        else:
            return s.name, 0, 0, 0, after[s.name].count()
        state[s.name] = (root, digest)
        after.roots[s.name] = root
        row_changes(s, left, came, f"{root}/differing/{s.name}").write.parquet(f"{root}/changes/{s.name}")
        changes = spark.read.parquet(f"{root}/changes/{s.name}")
        counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
        if counts.get(ADDED) or counts.get(REMOVED):
            moved_keys[s.name] = _moved(changes, f"{root}/moved/{s.name}")
        return s.name, counts.get(ADDED, 0), counts.get(CHANGED, 0), counts.get(REMOVED, 0), after[s.name].count()

    results = []
    for level in load_levels():
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            results += pool.map(bring, level)
    if after.roots != before.roots:
        publish(spark, target, state)
    return spark.createDataFrame(results, UPDATE_SCHEMA)
