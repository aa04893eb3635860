"""Laws the jobs promise: appends continue ids, merges commute with batching, totals add up."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from velomart.plans import increments, reports, sales
from velomart.plans.loading import warehouse
from velomart.sources.raw import read_positioned
from velomart.sources.tables import append_with_serial_ids, number_rows


def test_appended_batch_continues_after_the_largest_id(spark):
    lines = read_positioned(spark, os.path.join(data_dir("sf0.001"), "order_lines.parquet")).drop("item_id")
    first = lines.where(F.col("row_number") <= 100)
    later = lines.where(F.col("row_number") > 100).withColumn("row_number", F.col("row_number") - 100)
    path = tempfile.mkdtemp(prefix="velomart-serial-") + "/t"
    number_rows(first, "item_id").write.parquet(path)
    table = append_with_serial_ids(spark, later, path, "item_id")
    whole = number_rows(lines, "item_id")
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_merging_daily_batches_in_any_grouping_gives_one_table(spark):
    t = warehouse(spark, data_dir("sf0.001"))
    cols = ["order_id", "customer_id", "order_status", "order_date", "store_id", "extracted_at"]
    valid = t.valid("orders").select("row_number", *cols)
    valid = valid.withColumn("version", F.struct("extracted_at", "row_number")).drop("row_number")
    days = sorted(r[0] for r in valid.select(F.to_date("extracted_at")).distinct().collect())
    path = tempfile.mkdtemp(prefix="velomart-merge-") + "/orders"
    first, rest = days[: len(days) // 3], days[len(days) // 3 :]
    table = None
    for group in (first, rest[::2], rest[1::2], days[:5]):
        batch = valid.where(F.to_date("extracted_at").isin(group))
        table = increments.merge_latest(spark, path, batch, ["order_id"], "version")
        table.write.mode("overwrite").parquet(path + ".next")
        path = path + ".next"
    once = increments.latest_per_key(valid, ["order_id"], ["version"], [*cols, "version"])
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    latest = sorted(map(tuple, once.drop("version").collect()), key=repr)
    expected = increments.orders_upsert_latest(t).select(*cols)
    assert latest == sorted(map(tuple, expected.collect()), key=repr)


def test_rollup_levels_add_up(spark):
    t = warehouse(spark, data_dir("sf0.01"))
    rows = sales.sales_rollup_state_city_store(t).collect()
    total = {}
    for r in rows:
        total.setdefault(r["level"], 0)
        total[r["level"]] += r["net_sales"] or 0
    assert total[0] == total[1] == total[2] == total[3]


def test_city_counts_sum_to_joined_orders(spark):
    t = warehouse(spark, data_dir("sf0.01"))
    counts = sum(r["order_count"] for r in reports.orders_by_city(t).collect())
    joined = t["orders"].join(t["customers"].select("customer_id"), "customer_id").count()
    assert counts == joined
