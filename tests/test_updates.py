"""Updates of a warehouse after its extracts changed, and samples of it."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rawdata import RAW_SCHEMAS
from velomart.operators import quality as Q
from velomart.plans import updates
from velomart.plans.loading import Warehouse, refresh, warehouse
from velomart.plans.samples import consistent_sample
from velomart.plans.updates import update_warehouse, warehouse_diff
from velomart.schema import LOAD_ORDER, spec
from velomart.session import scratch_path
from velomart.sources.csv import infer_types, read_csv, write_csv
from velomart.sources.raw import RawTables


def _put(spark, root, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def _person(i):
    return (i, "Ann", "Lee", None, None, None, None, None, None)


def _order(i, customer, status=4):
    return (i, customer, status, "2023-01-02", None, None, 1, None, None)


def _contents(warehouse):
    tables = {s.name: sorted(map(repr, warehouse[s.name].collect())) for s in LOAD_ORDER}
    rejected = {s.name: sorted(map(repr, warehouse.rejected(s.name).collect())) for s in LOAD_ORDER}
    return tables, rejected


def test_an_update_equals_a_refresh_and_follows_parents(spark):
    raw, target = scratch_path(spark, "update-raw"), scratch_path(spark, "update-target")
    _put(spark, raw, "brands", [(1, "Aero")])
    _put(spark, raw, "categories", [(1, "Road")])
    _put(spark, raw, "products", [(1, "P", 1, 1, 2020, "5"), (2, "Q", 1, 1, 2020, "6")])
    _put(spark, raw, "customers", [_person(1)])
    _put(spark, raw, "stores", [(1, "Shop", None, None, None, None, None, None)])
    _put(spark, raw, "staffs", [(1, "Bo", "Ray", "b@x.example", None, "1", 1, None)])
    # Order 7 is first sent for customer 2, who is not yet known, then for customer 1.
    _put(spark, raw, "shop_orders", [_order(7, 2), _order(7, 1, 1), _order(8, 2), _order(None, 2)])
    _put(spark, raw, "order_lines", [(7, 1, 1, 1, "5", "0", None), (8, 1, 2, 1, "6", "0", None), (8, 2, 1, 1, "x", "0", None)])
    _put(spark, raw, "stocks", [(1, 1, 3), (1, 2, 4)])
    refresh(spark, raw, target)
    before = Warehouse(spark, target)
    first = _contents(before)

    _put(spark, raw, "customers", [_person(1), _person(2)])
    _put(spark, raw, "products", [(1, "P", 1, 1, 2021, "5")])
    counts = {r["table_name"]: tuple(r)[1:] for r in update_warehouse(spark, raw, target).collect()}
    assert counts["customers"] == (1, 0, 0, 2)
    assert counts["products"] == (0, 1, 1, 1)
    # Order 7 now belongs to its first row; order 8 came in, but its first line names a lost product.
    assert counts["orders"] == (1, 1, 0, 2)
    assert counts["order_items"] == (0, 0, 0, 1)
    assert counts["stocks"] == (0, 0, 1, 1)
    assert counts["brands"] == (0, 0, 0, 1)

    fresh = scratch_path(spark, "update-fresh")
    refresh(spark, raw, fresh)
    after = Warehouse(spark, target)
    assert _contents(after) == _contents(Warehouse(spark, fresh))
    assert _contents(before) == first  # whoever had opened it still sees the earlier state

    again = update_warehouse(spark, raw, target).collect()
    assert all(r["inserted"] == r["updated"] == r["deleted"] == 0 for r in again)
    assert Warehouse(spark, target).roots == after.roots

    there = {(r["table_name"], tuple(r["key"]), r["change"]) for r in warehouse_diff(before, after).collect()}
    back = {(r["table_name"], tuple(r["key"]), r["change"]) for r in warehouse_diff(after, before).collect()}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(name, key, swapped[change]) for name, key, change in there} == back and len(there) == 6
    assert warehouse_diff(after, after).isEmpty()


def test_a_table_follows_its_parents_without_a_shuffle_of_its_rows(spark):
    s = spec("stocks")
    checked = "row_number long, store_id long, product_id long, quantity int, t__store_id long, t__product_id long, t__quantity int, codes array<string>"
    rows = [(1, 1, 1, 5, 1, 1, 5, []), (2, 1, 2, 6, 1, 2, 6, []), (3, 1, 2, 7, 1, 2, 7, []), (4, 1, 3, 8, 1, 3, 8, ["fk:product_id"])]
    gone = F.broadcast(spark.createDataFrame([(1, True), (3, False)], "key long, gone boolean"))
    repeated = F.broadcast(spark.createDataFrame([(1, 2, 2)], "t__store_id long, t__product_id long, winner_row_number long"))
    now = Q.recheck_references(s, spark.createDataFrame(rows, checked), {"product_id": gone})
    left, came = Q.moved_rows(s, now, repeated, repeated)
    assert [tuple(r) for r in left.collect()] == [(1, 1, 5)] and [tuple(r) for r in came.collect()] == [(1, 3, 8)]
    for df in (left, came):
        assert "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()


def test_many_moved_parents_are_sent_as_id_sets(spark, monkeypatch):
    # Invented products, of which every other one is lost and as many are new; ids may be negative.
    monkeypatch.setattr(updates, "KEYS_AT_HAND", 10)
    ids = range(-1000, 1000)
    changes = [([i], "removed" if i % 2 else "added") for i in ids]
    moved = updates._moved(spark.createDataFrame(changes, "key array<long>, change string"), scratch_path(spark, "moved-test"))
    assert moved.count() == 32
    checked = "row_number long, t__product_id long, codes array<string>"
    rows = [(i, i, [] if i % 2 else ["fk:product_id"]) for i in ids] + [(5000, 5000, []), (5001, None, []), (5002, 5002, ["fk:product_id"])]
    now = Q.recheck_references(spec("stocks"), spark.createDataFrame(rows, checked), {"product_id": moved})
    assert "hashpartitioning" not in now._jdf.queryExecution().executedPlan().toString()
    assert {r["row_number"] for r in now.where(F.size("codes") > 0).collect()} == {*range(-999, 1000, 2), 5002}


def test_a_comparison_shuffles_no_whole_rows(spark):
    s = spec("brands")
    # Invented brands, every one of which differs or is there only once, save the last.
    before = spark.createDataFrame([(1, "A"), (2, None), (3, "C"), (5, "E")], "brand_id long, brand_name string")
    after = spark.createDataFrame([(1, "B"), (2, ""), (4, "D"), (5, "E")], "brand_id long, brand_name string")
    path = scratch_path(spark, "comparison-test")
    found = updates.row_changes(s, before, after, path).collect()
    expected = [(1, "changed", ["brand_name"]), (2, "changed", ["brand_name"]), (3, "removed", []), (4, "added", [])]
    assert sorted((r["key"][0], r["change"], r["changed_columns"]) for r in found) == expected
    assert spark.read.parquet(path).columns == ["brand_id", "change"]


def test_an_extract_comes_from_the_first_folder_that_has_it(spark):
    old, new = scratch_path(spark, "old-extracts"), scratch_path(spark, "new-extracts")
    for name, folders in (("brands", (old, new)), ("categories", (old,))):
        for folder in folders:
            _put(spark, folder, name, [(1, folder[-5:])])
    raw = RawTables(spark, [new, old])
    assert raw["brands"].first()[1] == new[-5:] and raw["categories"].first()[1] == old[-5:]
    assert not raw.exists("stocks")


def test_a_sample_is_complete_and_has_no_broken_references(spark):
    full, target = warehouse(spark, data_dir("sf0.001")), scratch_path(spark, "sample-test")
    keys = consistent_sample(full, target)
    sample = Warehouse(spark, target)
    n, drawn = full["customers"].count(), sample["customers"].count()
    assert abs(drawn - n / 10) <= 1.2 * n**0.5
    assert keys.count() == sum(sample[s.name].count() for s in LOAD_ORDER)
    for s in LOAD_ORDER:
        assert sample[s.name].exceptAll(full[s.name]).isEmpty()
        for fk in s.foreign_keys:
            refs = sample[s.name].where(F.col(fk.column).isNotNull()).select(F.col(fk.column).alias(fk.parent_column))
            assert refs.join(sample[fk.parent], fk.parent_column, "left_anti").isEmpty()
    for child, key, parent in (("orders", "customer_id", "customers"), ("order_items", "order_id", "orders")):
        assert full[child].join(sample[parent], key, "left_semi").count() == sample[child].count()


def test_an_empty_csv_keeps_its_header(spark):
    path = scratch_path(spark, "empty-csv")
    write_csv(spark.createDataFrame([], "city string, n int"), path)
    assert read_csv(spark, path).columns == ["city", "n"] and read_csv(spark, path).isEmpty()


def test_types_are_inferred_in_each_files_own_encoding(spark):
    path = scratch_path(spark, "latin-csv")
    write_csv(spark.createDataFrame([(1, "Zoë"), (2, "b")], "`größe` int, name string"), path, "ISO-8859-1")
    assert [tuple(r) for r in infer_types(spark, path).collect()] == [("größe", "int"), ("name", "string")]
