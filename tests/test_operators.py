"""Operators without expected-result SQL, checked by brute force, round trips and tolerances."""

from __future__ import annotations

import itertools
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rawdata import write_raw
from velomart import jobs
from velomart.operators.baskets import frequent_pairs
from velomart.operators.hierarchy import chain_closure, chain_ends
from velomart.plans import approximate, increments, sales
from velomart.plans.loading import warehouse
from velomart.session import scratch_path
from velomart.sources import csv as csvsrc
from velomart.sources.raw import read_positioned
from velomart.sources.tables import UnknownColumnError, append_by_name, number_rows


def test_serial_ids_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, f"r{i}") for i in range(50)]
    one = write_raw(spark, {"stocks": [(r[0], i, 1) for i, r in enumerate(rows)]}, files=1)
    three = write_raw(spark, {"stocks": [(r[0], i, 1) for i, r in enumerate(rows)]}, files=3)
    a = number_rows(read_positioned(spark, f"{one}/stocks.parquet"), "id").orderBy("id").collect()
    b = number_rows(read_positioned(spark, f"{three}/stocks.parquet"), "id").orderBy("id").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert [r["id"] for r in a] == list(range(1, 51))
    assert [r["product_id"] for r in a] == list(range(50))


def _brute_pairs(baskets, min_share):
    sets = {}
    for b, item in baskets:
        if item is not None:
            sets.setdefault(b, set()).add(item)
    th = max(2, math.ceil(min_share * len(sets)))
    c = Counter(p for s in sets.values() for p in itertools.combinations(sorted(s), 2))
    return {p: n for p, n in c.items() if n >= th}


def test_frequent_pairs_match_brute_force(spark):
    # One large basket, repeated items, NULL items and many small baskets.
    baskets = [(0, i) for i in range(40)] + [(0, 3), (0, None)]
    baskets += [(b, b % 5) for b in range(1, 300)] + [(b, (b * 7) % 11) for b in range(1, 300)]
    baskets += [(b, 3) for b in range(1, 300, 2)]
    df = spark.createDataFrame(baskets, "basket bigint, item bigint")
    got = {(r["item_a"], r["item_b"]): r["baskets"] for r in frequent_pairs(df, "basket", "item", 0.02).collect()}
    assert got == _brute_pairs(baskets, 0.02)


def _brute_chain(managers):
    out = {}
    for m in managers:
        seen, cur, depth = [m], m, 0
        while True:
            nxt = managers[cur]
            if nxt is None:
                out[m] = ("top", cur, depth)
                break
            if nxt not in managers:
                out[m] = ("unknown", cur, depth)
                break
            if nxt in seen:
                out[m] = ("loop", None, None)
                break
            seen.append(nxt)
            cur, depth = nxt, depth + 1
    return out


def test_management_chains_match_brute_force(spark):
    managers = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 5, 7: 8, 8: 7, 9: 7, 10: 10, 11: 4}
    staff = spark.createDataFrame(list(managers.items()), "staff_id bigint, manager_id bigint")
    got = {r["staff_id"]: (r["status"], r["top_id"], r["depth"]) for r in chain_ends(staff, chain_closure(staff)).collect()}
    assert got == _brute_chain(managers)


def test_csv_round_trip_keeps_every_character(spark):
    # Invented product names with quotes, commas, blanks and accents.
    rows = [("1", 'Wheel 16" kit', " lead", "trail ", ""), ("2", "a,b", None, "Café", '""'), ("3", "x\\y", "", None, "é,\""), ("4", "two\nlines", "\r\n", " ", "a\n\"b\"")]
    df = spark.createDataFrame(rows, "id string, a string, b string, c string, d string")
    path = tempfile.mkdtemp(prefix="velomart-csv-") + "/out"
    csvsrc.write_csv(df, path)
    back = csvsrc.read_csv(spark, path, ["id", "a", "b", "c", "d"])
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    written = "".join(r[0] + "\n" for r in spark.read.text(path).collect())
    assert '" lead"' in written and '"trail "' in written
    path2 = tempfile.mkdtemp(prefix="velomart-csv-") + "/again"
    csvsrc.write_csv(back, path2)
    assert sorted(map(tuple, csvsrc.read_csv(spark, path2, ["id", "a", "b", "c", "d"]).collect())) == sorted(rows)


def test_latin1_file_is_read_as_latin1(spark):
    d = tempfile.mkdtemp(prefix="velomart-enc-")
    with open(f"{d}/utf8.csv", "w", encoding="utf-8") as f:
        f.write("id,name\n1,Café\n")
    with open(f"{d}/latin1.csv", "w", encoding="iso-8859-1") as f:
        f.write("id,name\n2,Café\n3,Søren\n")
    got = sorted(map(tuple, csvsrc.read_csv(spark, d, ["id", "name"]).collect()))
    assert got == [("1", "Café"), ("2", "Café"), ("3", "Søren")]


def test_inferred_zip_codes_lose_leading_zeros(spark):
    d = tempfile.mkdtemp(prefix="velomart-infer-")
    with open(f"{d}/s.csv", "w") as f:
        f.write("id,zip,name,price\n1,01234,A,1.5\n2,98765,B,2\n")
    got = dict(map(tuple, csvsrc.infer_types(spark, d).collect()))
    assert got == {"id": "int", "zip": "int", "name": "string", "price": "double"}


def test_append_binds_by_name_and_rejects_unknown_columns(spark):
    path = tempfile.mkdtemp(prefix="velomart-append-") + "/t"
    spark.createDataFrame([(1, "a", 10)], "id bigint, name string, qty int").write.parquet(path)
    append_by_name(spark, spark.createDataFrame([(5, 2)], "qty int, id bigint"), path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a", 10), (2, None, 5)]
    with pytest.raises(UnknownColumnError):
        append_by_name(spark, spark.createDataFrame([(3, "x")], "id bigint, coupon string"), path)
    assert spark.read.parquet(path).count() == 2


def test_merge_keeps_the_latest_version_and_replay_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="velomart-merge-") + "/t"
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k bigint, v bigint, x string")
    first.write.parquet(path)
    batch = spark.createDataFrame([(1, 3, "c"), (2, 0, "old")], "k bigint, v bigint, x string")
    once = increments.merge_latest(spark, path, batch, ["k"], "v")
    rows = sorted(map(tuple, once.collect()))
    assert rows == [(1, 3, "c"), (2, 1, "b")]
    path2 = tempfile.mkdtemp(prefix="velomart-merge-") + "/t"
    once.write.parquet(path2)
    twice = increments.merge_latest(spark, path2, batch, ["k"], "v")
    assert sorted(map(tuple, twice.collect())) == rows


def test_order_batches_resume_to_the_same_table(spark):
    sf = data_dir("sf0.001")
    wh = warehouse(spark, sf)
    whole = increments.OrderBatches(spark, wh, scratch_path(spark, "batches-whole"))
    whole.apply()
    parts = increments.OrderBatches(spark, wh, scratch_path(spark, "batches-parts"))
    n = len(parts.pending())
    assert parts.apply(max_batches=3) and parts.apply(max_batches=n // 2)
    parts.apply()
    assert parts.pending() == []
    a = sorted(map(tuple, whole.table().collect()), key=repr)
    b = sorted(map(tuple, parts.table().collect()), key=repr)
    assert a == b


def test_order_batches_are_judged_without_a_shuffle_of_their_rows(spark):
    wh = warehouse(spark, data_dir("sf0.001"))
    batches = increments.OrderBatches(spark, wh, scratch_path(spark, "batches-judged"))
    first, *later = batches.pending()
    assert batches.apply(max_batches=1) == [first]
    rows = batches.judged(later)
    assert rows.where("_accepted").join(batches.table(), "order_id").isEmpty()
    assert rows.count() == wh.checked("orders").count() - batches.judged([first]).count()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables above any limit
    try:
        assert "hashpartitioning" not in batches.judged(later)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_distinct_estimates_are_within_five_percent(spark):
    sf = data_dir("sf0.01")
    t = warehouse(spark, sf)
    est = {r["store_id"]: r["customers_est"] for r in approximate.approx_distinct_customers_by_store(t).collect()}
    exact = {
        r["store_id"]: r["n"]
        for r in t["orders"].where("store_id IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("store_id").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_within_one_percent_in_rank(spark):
    t = warehouse(spark, data_dir("sf0.01"))
    got = {r["category_id"]: r for r in approximate.approx_line_value_quantiles_by_category(t).collect()}
    products = t["products"].select("product_id", "category_id")
    nets = (
        sales.joined_lines(t).join(products, "product_id")
        .where("net IS NOT NULL AND category_id IS NOT NULL")
        .select("category_id", F.col("net").cast("double").alias("net")).collect()
    )
    by_cat = {}
    for r in nets:
        by_cat.setdefault(r["category_id"], []).append(r["net"])
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_products_report_every_heavy_hitter(spark):
    t = warehouse(spark, data_dir("sf0.01"))
    lines = t["order_items"]
    total = lines.count()
    exact = {r["product_id"]: r["n"] for r in lines.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["product_id"]: r["lines_est"] for r in approximate.approx_top_products(t).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.009 * total and abs(got[p] - exact[p]) <= 0.001 * total for p in got)


def test_profile_counts_tokens_as_nulls(spark):
    prof = jobs.column_profile(spark, data_dir("sf0.01"))
    row = prof.where("table_name = 'order_lines' AND column_name = 'discount'").first()
    raw = spark.read.parquet(os.path.join(data_dir("sf0.01"), "order_lines.parquet"))
    from velomart.functions.cleaning import is_null_or_token

    assert row["nulls"] == raw.where(is_null_or_token("discount")).count()
    assert row["rows"] == raw.count()


@pytest.mark.parametrize("name", ["sales_by_store", "customer_total_spent", "top_customers_per_store", "basket_product_pairs"])
def test_report_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_row_checks_stay_in_the_jvm(spark):
    from velomart.operators import quality as Q
    from velomart.schema import spec
    from velomart.sources.raw import RawTables

    t = warehouse(spark, data_dir("sf0.01"))
    s = spec("order_items")
    checked = Q.check_rows(s, RawTables(spark, data_dir("sf0.01")).table(s.source), {"orders": t["orders"], "products": t["products"]})
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_parquet_positions_follow_file_order_across_splits(spark):
    path = tempfile.mkdtemp(prefix="velomart-rowgroups-") + "/t"
    df = spark.range(0, 30000, 1, 3).selectExpr("id", "concat('padding text ', id) AS text")
    df.write.option("parquet.block.size", 16 * 1024).parquet(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        positioned = read_positioned(spark, path)
        assert positioned.rdd.getNumPartitions() > 3
        rows = [(r["row_number"], r["id"]) for r in positioned.select("row_number", "id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(rows) == [(i + 1, i) for i in range(30000)]
