"""Reports whose answer is worked out by hand on small made-up tables, and users' own SQL."""

from __future__ import annotations

import datetime as dt

from velomart.plans import exports, increments, inventory, sales
from velomart.schema import LOAD_ORDER
from velomart.session import scratch_path

DAY = dt.date


def small_tables(spark, orders, lines, stocks=(), products=()):
    """Typed tables of made-up rows: orders (id, customer, date, store), lines (order, product, quantity)."""
    return {
        "orders": spark.createDataFrame([(o, c, 4, d, s, None) for o, c, d, s in orders], "order_id int, customer_id int, order_status int, order_date date, store_id int, staff_id int"),
        "order_items": spark.createDataFrame([(o, i, p, q) for i, (o, p, q) in enumerate(lines)], "order_id int, item_id int, product_id int, quantity int").selectExpr("*", "cast(10 as decimal(10,2)) list_price", "cast(0 as decimal(4,2)) discount", "cast(null as timestamp_ntz) extracted_at"),
        "stocks": spark.createDataFrame(list(stocks), "store_id int, product_id int, quantity int"),
        "products": spark.createDataFrame(list(products), "product_id int, product_name string, category_id int"),
    }


def test_forecast_is_mean_plus_half_the_trend(spark):
    orders = [(1, 1, DAY(2023, 1, 5), 1), (2, 1, DAY(2023, 2, 5), 1), (3, 1, DAY(2023, 3, 5), 1), (4, 1, DAY(2022, 12, 31), 1)]
    t = small_tables(spark, orders, [(1, 7, 2), (2, 7, 4), (3, 7, 12), (4, 7, 500)], [(1, 7, 5)])
    row = inventory.demand_forecast_by_product(t).first()
    assert (row["units_history"], row["forecast_units"], row["reorder_units"]) == (18, 6 + 5 / 2, 4)
    assert row["forecast_month"] == DAY(2023, 4, 1)


def test_cover_of_large_quantities(spark):
    t = small_tables(spark, [(1, 1, DAY(2023, 1, 5), 1)], [(1, 7, 30_000_000)], [(1, 7, 30_000_000)])
    assert inventory.stock_cover_days(t).first()["cover_days"] == 90.0


def test_line_reports_do_not_read_orders(spark):
    t = small_tables(spark, [], [(1, 7, 2), (1, 8, 1)], products=[(7, "a", 1), (8, "b", 1)])
    t.pop("orders")
    assert sales.order_totals(t).first()["units"] == 3
    assert [r["product_id"] for r in sales.top_products_per_category(t).orderBy("rank").collect()] == [7, 8]
    assert inventory.products_never_ordered(t).count() == 0


def test_sql_runs_as_written(spark):
    t = {s.name: spark.range(3).withColumnRenamed("id", "customer_id") for s in LOAD_ORDER}
    assert exports.run_sql(spark, t, "SELECT * FROM customers LIMIT 2;\n").count() == 2
    assert exports.run_sql(spark, t, "SELECT count(*) n FROM orders WHERE '55' RLIKE '^5{2}$'").first()["n"] == 3


def test_merges_build_on_each_other(spark):
    path = scratch_path(spark, "merge")
    rows = lambda *r: spark.createDataFrame(list(r), "id int, version int, value string")
    rows((1, 1, "a"), (2, 1, "b")).write.parquet(path)
    increments.merge_latest(spark, path, rows((2, 2, "c")), ["id"], "version")
    for _ in range(2):
        merged = increments.merge_latest(spark, path, rows((3, 1, "d")), ["id"], "version")
        assert sorted(map(tuple, merged.collect())) == [(1, 1, "a"), (2, 2, "c"), (3, 1, "d")]
