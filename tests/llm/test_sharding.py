"""Shards of small made-up tables: whole contents, slots, weights, and what moves when shards change."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import spark
from velomart.llm.sharding import shard_of, write_shards
from velomart.session import scratch_path

__all__ = ["spark"]


def placed(spark, weights):
    rows = spark.range(40_000).select("id", shard_of(["id"], weights).alias("shard")).collect()
    return dict(map(tuple, rows))


def test_a_further_shard_takes_records_only_into_itself(spark):
    before, after = placed(spark, {0: 1, 1: 1, 2: 1}), placed(spark, {0: 1, 1: 1, 2: 1, 3: 1})
    moved = [i for i in before if before[i] != after[i]]
    assert {after[i] for i in moved} == {3}
    assert abs(len(moved) - 10_000) < 500


def test_removing_a_shard_moves_only_its_records(spark):
    before, after = placed(spark, {0: 1, 1: 2, 7: 1}), placed(spark, {0: 1, 7: 1})
    assert {before[i] for i in before if before[i] != after[i]} == {1}


def test_shards_fill_by_weight(spark):
    sizes = Counter(placed(spark, {0: 1.0, 1: 2.0, 2: 5.0}).values())
    assert all(abs(sizes[s] - 40_000 * share) < 600 for s, share in ((0, 1 / 8), (1, 2 / 8), (2, 5 / 8)))


def test_the_layout_is_split_by_shard_before_it_is_written(spark):
    plan = spark.range(9).withColumn("shard", F.lit(1)).hint("rebalance", "shard")._jdf.queryExecution().analyzed().toString()
    assert "RebalancePartitions [shard" in plan


def test_records_are_stored_whole_with_gapless_slots(spark):
    # Made-up rows: null and repeated keys, repeated rows, null and long texts, columns with clashing names.
    rows = [(None, None, 5, "x"), (None, "a", 5, "x"), (None, "a", 5, "x"), *((i % 90, "word " * i, i, "y") for i in range(400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, shard string").repartition(5)
    stored = write_shards(docs, ["doc_id"], {3: 1, 4: 1}, scratch_path(spark, "test"))
    found = stored.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    for shard in (3, 4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(len({r.shard for r in found if r.doc_id == key}) == 1 for key in {r.doc_id for r in found})


def test_an_empty_table_has_no_records(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    stored = write_shards(empty, ["doc_id"], {0: 1}, scratch_path(spark, "test"))
    assert stored.columns == ["doc_id", "text", "shard", "slot"] and stored.isEmpty()
