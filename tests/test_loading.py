"""Load rules on invented extracts: cascades, key winners, abort mode, missing files, reports."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.rawdata import T0, store, staff, write_raw
from velomart.operators import quality as Q
from velomart.plans import checks, reports
from velomart.plans.loading import ABORT, LoadedTables, Warehouse, refresh, written_keys
from velomart.schema import ORDER_ITEMS
from velomart.session import scratch_path
from velomart.sources.raw import RawTables


def _order(i, customer=1, store_id=1, staff_id=10, date="2023-05-01", at=T0):
    return (i, customer, 4, date, "2023-05-04", "2023-05-02", store_id, staff_id, at)


def _line(order, item, product=1, qty=2, price="100", disc="0.1", at=T0):
    return (order, item, product, qty, price, disc, at)


BASE = {
    "brands": [(1, "Acme"), (2, None)],
    "categories": [(1, "Bikes")],
    "products": [
        (1, "Wheel 16\" kit", 1, 1, 2022, "100"),
        (2, "Wheel 16\" kit", 1, 1, 2022, "50"),
        (3, "Orphan brand", 2, 1, 2022, "10"),
    ],
    "customers": [
        (1, "Ann", "Lee", None, "ann@x.example", "1 Main St ", "Oakbrook", "NV", "01234"),
        (2, "Ann", "Lee", None, " ANN@x.example", "1 Main St ", "Oakbrook", "NV", "01234"),
        (3, "Bo", None, None, None, "2 Elm", "Oakbrook", "NV", "12345"),
    ],
    "stores": [store(1, "Shop"), store(2, "Shop")],
    "staffs": [staff(10), staff(11, active="0", manager="10.0"), staff(12, active="", manager="99"), staff(13, store_id=7)],
    "shop_orders": [
        _order(100),
        _order(101, customer=2, store_id=2),
        _order(102, customer=3),
        _order(103, customer=None, staff_id=None),
        _order(104, customer=42),
    ],
    "order_lines": [
        _line(100, 1),
        _line(100, 2, product=2, disc=None),
        _line(101, 3, product=3),
        _line(104, 4),
        _line(102, 5, price="abc"),
        _line(102, 6, qty=None),
        _line(102, 6, qty=5),
    ],
    "stocks": [(1, 1, 0), (1, 2, 5), (2, 1, None), (9, 1, 3)],
}


@pytest.fixture(scope="module")
def raw_dir(spark):
    return write_raw(spark, BASE)


@pytest.fixture(scope="module")
def t(spark, raw_dir):
    return LoadedTables(spark, raw_dir)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_rejections_cascade_to_children(t):
    # Brand 2 has no name, so product 3 (brand 2) is rejected, and line 3 (product 3) too.
    assert _rows(t["brands"], "brand_id") == [(1,)]
    assert _rows(t["products"], "product_id") == [(1,), (2,)]
    rej = {r["item_id"]: r["reasons"] for r in t.rejected("order_items").collect()}
    assert rej[3] == ["fk:product_id"]
    assert rej[4] == ["fk:order_id"]  # order 104 names an unknown customer
    assert rej[5] == ["type:list_price"]


def test_null_references_pass_and_unknown_manager_is_kept(t):
    assert (103,) in _rows(t["orders"], "order_id")
    managers = dict(_rows(t["staffs"], "staff_id", "manager_id"))
    assert managers == {10: None, 11: 10, 12: 99}


def test_first_valid_row_wins_the_key(spark):
    # The first row for line key (1, 1) names an unknown product, so the second one wins.
    raw = write_raw(
        spark,
        {
            **{k: BASE[k] for k in ("brands", "categories", "products", "customers", "stores", "staffs")},
            "shop_orders": [_order(1)],
            "order_lines": [_line(1, 1, product=77), _line(1, 1, qty=9), _line(1, 1, qty=3)],
        },
    )
    lt = LoadedTables(spark, raw)
    assert _rows(lt["order_items"], "order_id", "item_id", "quantity") == [(1, 1, 9)]
    dup = _rows(checks.check_primary_key(lt), "table_name", "row_number", "winner_row_number")
    assert dup == [("order_items", 3, 2)]


def test_loaded_plus_rejected_is_every_row(t):
    for name, source in (("orders", "shop_orders"), ("order_items", "order_lines"), ("stocks", "stocks")):
        assert t[name].count() + t.rejected(name).count() == len(BASE[source])


def test_abort_mode_empties_the_table_and_rejects_its_children(spark, raw_dir):
    target = scratch_path(spark, "abort-test")
    result = {r["table_name"]: (r["status"], r["loaded"], r["rejected"]) for r in refresh(spark, raw_dir, target, ABORT).collect()}
    assert result["brands"] == ("aborted", 0, 1)
    assert result["categories"] == ("loaded", 1, 0)
    # Every product names a brand, and no brand was written.
    assert result["products"] == ("aborted", 0, 3)
    assert Warehouse(spark, target)["products"].count() == 0


def test_missing_extract_leaves_an_empty_table_and_later_tables_load(spark):
    tables = {k: v for k, v in BASE.items() if k != "categories"}
    raw = write_raw(spark, tables)
    target = scratch_path(spark, "missing-test")
    result = {r["table_name"]: r["status"] for r in refresh(spark, raw, target).collect()}
    assert result["categories"] == "skipped"
    assert result["stocks"] == "loaded"
    wh = Warehouse(spark, target)
    assert wh["categories"].count() == 0
    # Products naming a category are rejected; the rest of the chain still loads.
    assert wh["products"].count() == 0 and wh["stores"].count() == 2


def test_rerun_writes_identical_tables(spark, raw_dir):
    a, b = scratch_path(spark, "rerun-a"), scratch_path(spark, "rerun-b")
    ra = refresh(spark, raw_dir, a).collect()
    rb = refresh(spark, raw_dir, b).collect()
    assert ra == rb
    for name in ("orders", "order_items"):
        assert _rows(Warehouse(spark, a)[name], "*") == _rows(Warehouse(spark, b)[name], "*")


def test_namesake_products_merge_and_namesake_customers_stay_apart(t):
    disc = reports.avg_discount_by_product(t).collect()
    assert [(r["product_name"], r["avg_discount"]) for r in disc] == [("Wheel 16\" kit", pytest.approx(0.1))]
    spent = reports.customer_total_spent(t).collect()
    # Line 2 has no discount, so it adds nothing: customer 1 spends 180 on line 1 only.
    # Customer 3 has no last name and only a line without quantity: NULL name, NULL total,
    # sorted first. Customer 2, a namesake of customer 1, has no accepted line.
    assert [(r["customer_name"], r["total_spent"]) for r in spent] == [
        (None, None),
        ("Ann Lee", Decimal("180.000000")),
    ]


def test_gross_sales_ignore_discount(t):
    # Lines 1 and 2 of order 100: 2 x 100 each, the missing discount of line 2 ignored.
    out = {r["store_name"]: r["total_sales"] for r in reports.sales_by_store(t).collect()}
    assert out == {"Shop": Decimal("400.00")}


def test_descending_sorts_put_null_first(spark, t):
    out = [r["total_quantity"] for r in reports.quantity_by_category(t).collect()]
    assert out == sorted(out, key=lambda v: (v is not None, -(v or 0)))


def test_unknown_activity_counts_in_neither_column(t):
    out = [tuple(r) for r in reports.staff_activity_by_store(t).collect()]
    assert out == [("Shop", 1, 1)]


def test_stock_report_keeps_zero_and_null_quantities(t):
    out = _rows(reports.stock_by_store_product(t), "quantity")
    assert out == sorted([(None,), (0,), (5,)], key=repr)


def test_rows_of_large_extracts_are_checked_where_they_are_read(spark):
    """However large the parents are, only keys are shuffled, never whole rows."""
    raw_dir = write_raw(spark, BASE | {"shop_orders": [_order(1)], "order_lines": [_line(1, 1), _line(2, 1), _line(1, 1), _line(1, 2, None)]})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables above any limit
    try:
        parents = {name: spark.createDataFrame([(1,)], f"{key} bigint") for name, key in (("orders", "order_id"), ("products", "product_id"))}
        lines, folder = RawTables(spark, raw_dir).table("order_lines"), scratch_path(spark, "keys")
        lost = written_keys(Q.lost_references(ORDER_ITEMS, lines, parents), folder)
        checked = Q.check_rows(ORDER_ITEMS, lines, None, lost)
        plan = checked._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert sorted((r["order_id"], r["item_id"], r["codes"]) for r in checked.collect()) == [
            (1, 1, []), (1, 1, []), (1, 2, []), (2, 1, ["fk:order_id"]),
        ]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
