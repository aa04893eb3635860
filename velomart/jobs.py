"""Runnable jobs: each takes a Spark session and the folder of raw extracts.

This is the catalogue a scheduler or the command line calls. Every job reads the nine raw
extracts (`<raw_dir>/<name>.parquet`), applies the load rules and returns a lazy
DataFrame; jobs that write (loads, refreshes, report batches, exports) write under a fresh
folder in the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velomart.plans import (
    approximate,
    audits,
    checks,
    customers,
    exports,
    history,
    increments,
    inventory,
    relational,
    reports,
    sales,
    samples,
    staff,
)
from velomart.plans.loading import ABORT, QUARANTINE, LoadedTables, Warehouse, refresh, table_path, warehouse
from velomart.session import scratch_path
from velomart.sources.raw import RawTables


def tables(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The refreshed typed tables for `raw_dir` (refreshed when they change)."""
    return warehouse(spark, raw_dir)


# Cleaning and constraint reports -------------------------------------------------------


def clean_nulls(spark, raw_dir):
    return checks.clean_nulls(LoadedTables(spark, raw_dir))


def clean_boolean(spark, raw_dir):
    return checks.clean_boolean(LoadedTables(spark, raw_dir))


def clean_integer(spark, raw_dir):
    return checks.clean_integer(LoadedTables(spark, raw_dir))


def clean_dates(spark, raw_dir):
    return checks.clean_dates(LoadedTables(spark, raw_dir))


def clean_money(spark, raw_dir):
    return checks.clean_money(LoadedTables(spark, raw_dir))


def check_not_null(spark, raw_dir):
    return checks.check_not_null(tables(spark, raw_dir))


def check_types_lengths(spark, raw_dir):
    return checks.check_types_lengths(tables(spark, raw_dir))


def check_primary_key(spark, raw_dir):
    return checks.check_primary_key(tables(spark, raw_dir))


def check_foreign_key(spark, raw_dir):
    return checks.check_foreign_key(tables(spark, raw_dir))


def split_rejects(spark, raw_dir):
    """Accepted order lines go to the typed table, rejected ones (returned) to quarantine."""
    return checks.split_rejects(tables(spark, raw_dir))


def load_audit(spark, raw_dir):
    return checks.load_audit(tables(spark, raw_dir))


def load_error_sample(spark, raw_dir):
    return checks.load_error_sample(tables(spark, raw_dir))


def column_profile(spark, raw_dir):
    return approximate.column_profile(RawTables(spark, raw_dir))


# Loads and refreshes --------------------------------------------------------------------


def _load(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """The typed table as the refresh wrote it (parents loaded first, rejects quarantined)."""
    return tables(spark, raw_dir)[name]


def load_brands(spark, raw_dir):
    return _load(spark, raw_dir, "brands")


def load_categories(spark, raw_dir):
    return _load(spark, raw_dir, "categories")


def load_products(spark, raw_dir):
    return _load(spark, raw_dir, "products")


def load_customers(spark, raw_dir):
    return _load(spark, raw_dir, "customers")


def load_stores(spark, raw_dir):
    return _load(spark, raw_dir, "stores")


def load_staffs(spark, raw_dir):
    return _load(spark, raw_dir, "staffs")


def load_shop_orders(spark, raw_dir):
    return _load(spark, raw_dir, "orders")


def load_order_lines(spark, raw_dir):
    return _load(spark, raw_dir, "order_items")


def load_stocks(spark, raw_dir):
    return _load(spark, raw_dir, "stocks")


def warehouse_refresh(spark, raw_dir):
    return refresh(spark, raw_dir, scratch_path(spark, "warehouse"), QUARANTINE)


def warehouse_refresh_abort(spark, raw_dir):
    return refresh(spark, raw_dir, scratch_path(spark, "warehouse-abort"), ABORT)


# The ten fixed reports -----------------------------------------------------------------


def customers_head(spark, raw_dir):
    return reports.customers_head(tables(spark, raw_dir))


def orders_by_city(spark, raw_dir):
    return reports.orders_by_city(tables(spark, raw_dir))


def avg_price_by_category(spark, raw_dir):
    return reports.avg_price_by_category(tables(spark, raw_dir))


def price_range_by_brand(spark, raw_dir):
    return reports.price_range_by_brand(tables(spark, raw_dir))


def sales_by_store(spark, raw_dir):
    return reports.sales_by_store(tables(spark, raw_dir))


def quantity_by_category(spark, raw_dir):
    return reports.quantity_by_category(tables(spark, raw_dir))


def avg_discount_by_product(spark, raw_dir):
    return reports.avg_discount_by_product(tables(spark, raw_dir))


def staff_activity_by_store(spark, raw_dir):
    return reports.staff_activity_by_store(tables(spark, raw_dir))


def customer_total_spent(spark, raw_dir):
    return reports.customer_total_spent(tables(spark, raw_dir))


def stock_by_store_product(spark, raw_dir):
    return reports.stock_by_store_product(tables(spark, raw_dir))


def report_batch(spark, raw_dir, which: list[int] | None = None):
    """Run the ten reports, or those numbered in `which`, over the refreshed tables and write each result."""
    return reports.report_batch(spark, tables(spark, raw_dir), scratch_path(spark, "reports"), which)


# Sales ---------------------------------------------------------------------------------


def net_sales_by_store(spark, raw_dir):
    return sales.net_sales_by_store(tables(spark, raw_dir))


def monthly_sales_by_store(spark, raw_dir):
    return sales.monthly_sales_by_store(tables(spark, raw_dir))


def sales_by_brand(spark, raw_dir):
    return sales.sales_by_brand(tables(spark, raw_dir))


def sales_rollup_state_city_store(spark, raw_dir):
    return sales.sales_rollup_state_city_store(tables(spark, raw_dir))


def sales_cube_brand_category(spark, raw_dir):
    return sales.sales_cube_brand_category(tables(spark, raw_dir))


def order_totals(spark, raw_dir):
    return sales.order_totals(tables(spark, raw_dir))


def average_order_value_by_store(spark, raw_dir):
    return sales.average_order_value_by_store(tables(spark, raw_dir))


def top_products_per_category(spark, raw_dir):
    return sales.top_products_per_category(tables(spark, raw_dir))


def top_customers_per_store(spark, raw_dir):
    return sales.top_customers_per_store(tables(spark, raw_dir))


def staff_sales_ranking(spark, raw_dir):
    return sales.staff_sales_ranking(tables(spark, raw_dir))


def running_daily_sales_by_store(spark, raw_dir):
    return sales.running_daily_sales_by_store(tables(spark, raw_dir))


def moving_average_daily_sales(spark, raw_dir):
    return sales.moving_average_daily_sales(tables(spark, raw_dir))


def catalog_price_deviation(spark, raw_dir):
    return sales.catalog_price_deviation(tables(spark, raw_dir))


# Customers and orders ------------------------------------------------------------------


def customer_rfm(spark, raw_dir):
    return customers.customer_rfm(tables(spark, raw_dir))


def customer_segments(spark, raw_dir):
    return customers.customer_segments(tables(spark, raw_dir))


def customer_cohort_retention(spark, raw_dir):
    return customers.customer_cohort_retention(tables(spark, raw_dir))


def repeat_customer_rate_by_store(spark, raw_dir):
    return customers.repeat_customer_rate_by_store(tables(spark, raw_dir))


def customers_without_orders(spark, raw_dir):
    return customers.customers_without_orders(tables(spark, raw_dir))


def duplicate_customer_emails(spark, raw_dir):
    return customers.duplicate_customer_emails(tables(spark, raw_dir))


def customer_dedup_survivors(spark, raw_dir):
    return customers.customer_dedup_survivors(tables(spark, raw_dir))


def late_shipments_by_store(spark, raw_dir):
    return customers.late_shipments_by_store(tables(spark, raw_dir))


def shipping_lead_time_by_store(spark, raw_dir):
    return customers.shipping_lead_time_by_store(tables(spark, raw_dir))


def order_status_summary(spark, raw_dir):
    return customers.order_status_summary(tables(spark, raw_dir))


def late_order_arrivals(spark, raw_dir):
    return customers.late_order_arrivals(tables(spark, raw_dir))


# Inventory -------------------------------------------------------------------------------


def stock_value_by_store(spark, raw_dir):
    return inventory.stock_value_by_store(tables(spark, raw_dir))


def products_without_stock(spark, raw_dir):
    return inventory.products_without_stock(tables(spark, raw_dir))


def products_never_ordered(spark, raw_dir):
    return inventory.products_never_ordered(tables(spark, raw_dir))


def out_of_stock_in_demand(spark, raw_dir):
    return inventory.out_of_stock_in_demand(tables(spark, raw_dir))


def stock_cover_days(spark, raw_dir):
    return inventory.stock_cover_days(tables(spark, raw_dir))


def demand_forecast_by_product(spark, raw_dir):
    return inventory.demand_forecast_by_product(tables(spark, raw_dir))


# Staff -----------------------------------------------------------------------------------


def staff_management_chain(spark, raw_dir):
    return staff.staff_management_chain(tables(spark, raw_dir))


def team_sales_rollup(spark, raw_dir):
    return staff.team_sales_rollup(tables(spark, raw_dir))


# Approximate -----------------------------------------------------------------------------


def approx_distinct_customers_by_store(spark, raw_dir):
    return approximate.approx_distinct_customers_by_store(tables(spark, raw_dir))


def approx_line_value_quantiles_by_category(spark, raw_dir):
    return approximate.approx_line_value_quantiles_by_category(tables(spark, raw_dir))


def approx_top_products(spark, raw_dir):
    return approximate.approx_top_products(tables(spark, raw_dir))


def basket_product_pairs(spark, raw_dir):
    return approximate.basket_product_pairs(tables(spark, raw_dir))


# Exports, ad-hoc SQL and incremental loads -------------------------------------------------


def report_export_csv(spark, raw_dir):
    """Export the stock report as header CSV and read it back."""
    return exports.export_stock_report(spark, tables(spark, raw_dir), scratch_path(spark, "stock-report-csv"))


def sql_adhoc(spark, raw_dir, text: str = exports.EXAMPLE_SQL):
    """Run SQL text as written over the typed tables."""
    return exports.run_sql(spark, tables(spark, raw_dir), text)


def sql_report_file(spark, raw_dir, text: str = exports.EXAMPLE_REPORTS):
    """Run a file of numbered SQL reports and say how each went."""
    return exports.run_report_file(spark, tables(spark, raw_dir), text)


def order_version_history(spark, raw_dir, table: str | None = None):
    """Merge all order versions into the history under `table`, a fresh one unless named."""
    rows = increments.order_versions(tables(spark, raw_dir))
    return increments.merge_history(spark, table or scratch_path(spark, "order-history"), rows)


def sales_as_of(spark, raw_dir):
    return history.sales_as_of(tables(spark, raw_dir))


def time_to_next_order(spark, raw_dir):
    return customers.time_to_next_order(tables(spark, raw_dir))


def unusual_sales_days(spark, raw_dir):
    return sales.unusual_sales_days(tables(spark, raw_dir))


def consistent_sample(spark, raw_dir):
    """Write a tenth of the customers with all that belongs to them as typed tables; return the keys."""
    return samples.consistent_sample(tables(spark, raw_dir), scratch_path(spark, "sample"))


def sales_mart(spark, raw_dir):
    """Write the wide sales table, a row per order line, and return it."""
    path = scratch_path(spark, "sales-mart")
    sales.sales_mart(tables(spark, raw_dir)).write.parquet(path)
    return spark.read.parquet(path)


def product_recommendations(spark, raw_dir):
    return customers.product_recommendations(tables(spark, raw_dir))


def stock_transfer_plan(spark, raw_dir):
    return inventory.stock_transfer_plan(tables(spark, raw_dir))


def orders_upsert_latest(spark, raw_dir):
    """Merge all order versions into the orders table, so that each order has its latest."""
    t = tables(spark, raw_dir)
    rows = increments.orders_upsert_latest(t)
    return increments.merge_latest(spark, table_path(t.target, "orders"), rows, ["order_id"], "extracted_at")


def order_lines_upsert_latest(spark, raw_dir):
    """Merge all line versions into the order lines, so that corrected quantities replace earlier ones."""
    t = tables(spark, raw_dir)
    rows = increments.order_lines_upsert_latest(t)
    key = ["order_id", "item_id"]
    return increments.merge_latest(spark, table_path(t.target, "order_items"), rows, key, "extracted_at")


def orders_incremental_append(spark, raw_dir, max_batches: int | None = None, root: str | None = None):
    """Load orders as an initial batch plus one batch per extract day; returns the table.

    A job that names the same `root` again goes on after the last batch applied there.
    """
    root = root or scratch_path(spark, "order-batches")
    batches = increments.OrderBatches(spark, tables(spark, raw_dir), root)
    batches.apply(max_batches)
    return batches.table()


# Extract audits -------------------------------------------------------------------------


def order_line_corrections(spark, raw_dir):
    return audits.order_line_corrections(tables(spark, raw_dir))


def price_changes_by_product(spark, raw_dir):
    return audits.price_changes_by_product(tables(spark, raw_dir))


# Relational building blocks ---------------------------------------------------------------


def table_scan(spark, raw_dir):
    return relational.table_scan(tables(spark, raw_dir))


def project_alias(spark, raw_dir):
    return relational.project_alias(tables(spark, raw_dir))


def join_inner(spark, raw_dir):
    return relational.join_inner(tables(spark, raw_dir))


def join_chain(spark, raw_dir):
    return relational.join_chain(tables(spark, raw_dir))


def join_star(spark, raw_dir):
    return relational.join_star(tables(spark, raw_dir))


def group_by_key(spark, raw_dir):
    return relational.group_by_key(tables(spark, raw_dir))


def group_by_multi_key(spark, raw_dir):
    return relational.group_by_multi_key(tables(spark, raw_dir))


def agg_count(spark, raw_dir):
    return relational.agg_count(tables(spark, raw_dir))


def agg_sum(spark, raw_dir):
    return relational.agg_sum(tables(spark, raw_dir))


def agg_avg(spark, raw_dir):
    return relational.agg_avg(tables(spark, raw_dir))


def agg_min_max(spark, raw_dir):
    return relational.agg_min_max(tables(spark, raw_dir))


def agg_conditional(spark, raw_dir):
    return relational.agg_conditional(tables(spark, raw_dir))


def decimal_arithmetic(spark, raw_dir):
    return relational.decimal_arithmetic(tables(spark, raw_dir))


def string_concat(spark, raw_dir):
    return relational.string_concat(tables(spark, raw_dir))


def sort_desc(spark, raw_dir):
    return relational.sort_desc(tables(spark, raw_dir))


def sort_asc_multi(spark, raw_dir):
    return relational.sort_asc_multi(tables(spark, raw_dir))


def limit_rows(spark, raw_dir):
    return relational.limit_rows(tables(spark, raw_dir))


def stale_stock_by_store(spark, raw_dir):
    return inventory.stale_stock_by_store(tables(spark, raw_dir))


def staff_inactivity_by_store(spark, raw_dir):
    return staff.staff_inactivity_by_store(tables(spark, raw_dir))
