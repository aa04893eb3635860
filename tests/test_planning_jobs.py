"""Sales table, recommendations, stock moves and order history against plain Python and their laws."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from velomart import jobs
from velomart.plans import exports, increments
from velomart.session import scratch_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw_dir(request):
    return data_dir(request.param)


def test_sales_table_has_every_line_once_and_adds_up(spark, raw_dir):
    mart = jobs.sales_mart(spark, raw_dir)
    keys = jobs.load_order_lines(spark, raw_dir).select("order_id", "item_id")
    assert_same_rows(rows_of_spark(mart.select("order_id", "item_id")), rows_of_spark(keys))
    totals = mart.where("store_id IS NOT NULL").groupBy("store_id").agg(F.sum("gross"), F.sum("net"), F.count("*"))
    assert_same_rows(rows_of_spark(totals), rows_of_spark(jobs.net_sales_by_store(spark, raw_dir)))


def test_recommendations_match_plain_python(spark, raw_dir):
    t = jobs.tables(spark, raw_dir)
    baskets, customer = defaultdict(set), {}
    for r in t["orders"].select("order_id", "customer_id").collect():
        customer[r[0]] = r[1]
    for r in t["order_items"].where("product_id IS NOT NULL").select("order_id", "product_id").collect():
        baskets[r[0]].add(r[1])
    both, size, owned = defaultdict(int), defaultdict(int), defaultdict(set)
    for order, products in baskets.items():
        for q in products:
            size[q] += 1
        for pair in permutations(products, 2):
            both[pair] += 1
        if customer[order] is not None:
            owned[customer[order]] |= products
    partners = defaultdict(dict)
    for (q, p), n in both.items():
        if n >= 5:
            partners[q][p] = n / size[q]
    expected = []
    for who, products in owned.items():
        score = defaultdict(float)
        for q in products:
            for p, strength in partners[q].items():
                if p not in products:
                    score[p] = max(score[p], strength)
        best = sorted(score.items(), key=lambda x: (-x[1], x[0]))[:5]
        expected += [(who, rank, p, s) for rank, (p, s) in enumerate(best, start=1)]
    got = [tuple(r) for r in jobs.product_recommendations(spark, raw_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_stock_moves_match_a_queue_of_units(spark, raw_dir):
    forecast = {(r["product_id"], r["store_id"]): r for r in jobs.demand_forecast_by_product(spark, raw_dir).collect()}
    spare, lacking = defaultdict(list), defaultdict(list)
    for r in jobs.load_stocks(spark, raw_dir).where("quantity IS NOT NULL").collect():
        row = forecast.get((r["product_id"], r["store_id"]))
        units = int((r["quantity"] - (row["forecast_units"] if row else 0)) // 1)
        if units > 0:
            spare[r["product_id"]].append((-units, r["store_id"]))
    for (product, store), row in forecast.items():
        if row["reorder_units"] > 0:
            lacking[product].append((-row["reorder_units"], store))
    moves = defaultdict(int)
    for product in spare:
        givers = [store for units, store in sorted(spare[product]) for _ in range(-units)]
        takers = [store for units, store in sorted(lacking[product]) for _ in range(-units)]
        for pair in zip(givers, takers):
            moves[(product, *pair)] += 1
    got = {tuple(r)[:3]: r["units"] for r in jobs.stock_transfer_plan(spark, raw_dir).collect()}
    assert got == dict(moves)


def test_order_history_is_the_same_in_batches_and_after_replays(spark, raw_dir):
    rows = increments.order_versions(jobs.tables(spark, raw_dir))
    path = scratch_path(spark, "history-whole")
    whole = rows_of_spark(increments.merge_history(spark, path, rows))
    assert_same_rows(rows_of_spark(increments.merge_history(spark, path, rows)), whole)
    cut = rows.agg(F.expr("percentile_approx(extracted_at, 0.7)")).first()[0]
    path = scratch_path(spark, "history-batches")
    increments.merge_history(spark, path, rows.where(F.col("extracted_at") < cut))
    history = increments.merge_history(spark, path, rows.where(F.col("extracted_at") >= cut))
    assert_same_rows(rows_of_spark(history), whole)
    latest = jobs.orders_upsert_latest(spark, raw_dir).drop("extracted_at")
    assert_same_rows(rows_of_spark(history.where("valid_to IS NULL").drop("valid_from", "valid_to")), rows_of_spark(latest))


def test_a_file_of_reports_goes_on_after_a_failure(spark, raw_dir):
    # Invented reports, the first of which names a column that does not exist.
    text = "-- 1. Broken \nSELECT nothing FROM stores;\n-- 2. Marks\nSELECT '{5}' AS mark, 1 AS mark FROM stores;\n"
    broken, marks = exports.run_report_file(spark, jobs.tables(spark, raw_dir), text).sort("number").collect()
    assert (broken["description"], broken["status"], broken["row_count"]) == ("Broken", "failed", None)
    assert "nothing" in broken["error"]
    assert (marks["status"], marks["row_count"], marks["error"]) == ("ok", jobs.load_stores(spark, raw_dir).count(), None)
    assert exports.run_numbered_report(spark, jobs.tables(spark, raw_dir), text, 2).columns == ["mark", "mark"]
