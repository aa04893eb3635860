"""The ten fixed retail reports, and a batch job that runs and writes them all.

Every report takes the typed tables (anything indexable by table name: `LoadedTables` for
lazily derived tables or `Warehouse` for a refreshed warehouse) and returns a lazy
DataFrame. Joins are inner, so an entity with no matching rows is absent rather than zero.
Descending sorts put NULL first and ascending sorts put it last; ties are broken on the
remaining output columns, and text compares as binary, so every report has one fixed order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.money import exact_mean, gross_value, net_value, sum_gross, sum_net


def customers_head(t, n: int = 10) -> DataFrame:
    """The `n` customers with the smallest ids, all columns as loaded."""
    return t["customers"].orderBy("customer_id").limit(n)


def orders_by_city(t) -> DataFrame:
    """Orders per customer city; same-named cities of different states merge."""
    orders = t["orders"].select("order_id", "customer_id")
    customers = t["customers"].select("customer_id", "city")
    return (
        orders.join(customers, "customer_id")
        .groupBy("city")
        .agg(F.count("order_id").alias("order_count"))
        .orderBy(F.col("order_count").desc_nulls_first(), F.col("city").asc_nulls_last())
    )


def avg_price_by_category(t) -> DataFrame:
    """Mean catalogue price per category name, from the exact sum of prices."""
    products = t["products"].select("category_id", "list_price")
    categories = t["categories"].select("category_id", "category_name")
    return (
        products.join(categories, "category_id")
        .groupBy("category_name")
        .agg(exact_mean("list_price").alias("avg_price"))
        .orderBy(F.col("avg_price").desc_nulls_first(), F.col("category_name").asc_nulls_last())
    )


def price_range_by_brand(t) -> DataFrame:
    """Lowest and highest catalogue price per brand name."""
    products = t["products"].select("brand_id", "list_price")
    brands = t["brands"].select("brand_id", "brand_name")
    return (
        products.join(brands, "brand_id")
        .groupBy("brand_name")
        .agg(F.min("list_price").alias("min_price"), F.max("list_price").alias("max_price"))
        .orderBy(F.col("brand_name").asc_nulls_last())
    )


def sales_by_store(t) -> DataFrame:
    """Gross sales (quantity times line price, discount ignored) per store name."""
    lines = t["order_items"].select("order_id", gross_value().alias("gross"))
    orders = t["orders"].select("order_id", "store_id")
    stores = t["stores"].select("store_id", "store_name")
    return (
        lines.join(orders, "order_id")
        .join(stores, "store_id")
        .groupBy("store_name")
        .agg(sum_gross("gross").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_first(), F.col("store_name").asc_nulls_last())
    )


def quantity_by_category(t) -> DataFrame:
    """Units ordered per category name."""
    lines = t["order_items"].select("product_id", "quantity")
    products = t["products"].select("product_id", "category_id")
    categories = t["categories"].select("category_id", "category_name")
    return (
        lines.join(products, "product_id")
        .join(categories, "category_id")
        .groupBy("category_name")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
        .orderBy(F.col("total_quantity").desc_nulls_first(), F.col("category_name").asc_nulls_last())
    )


def avg_discount_by_product(t) -> DataFrame:
    """Mean line discount per product name, not weighted by quantity."""
    lines = t["order_items"].select("product_id", "discount")
    products = t["products"].select("product_id", "product_name")
    return (
        lines.join(products, "product_id")
        .groupBy("product_name")
        .agg(exact_mean("discount").alias("avg_discount"))
        .orderBy(F.col("avg_discount").desc_nulls_first(), F.col("product_name").asc_nulls_last())
    )


def staff_activity_by_store(t) -> DataFrame:
    """Active and inactive headcount per store name; unknown activity counts in neither."""
    staffs = t["staffs"].select("store_id", "active")
    stores = t["stores"].select("store_id", "store_name")
    return (
        staffs.join(stores, "store_id")
        .groupBy("store_name")
        .agg(
            F.count_if(F.col("active")).alias("active_staff"),
            F.count_if(~F.col("active")).alias("inactive_staff"),
        )
        .orderBy(
            F.col("active_staff").desc_nulls_first(),
            F.col("store_name").asc_nulls_last(),
            F.col("inactive_staff").asc_nulls_last(),
        )
    )


def customer_total_spent(t) -> DataFrame:
    """Net spend per customer id; namesakes stay apart and the id is not shown."""
    orders = t["orders"].select("order_id", "customer_id")
    customers = t["customers"].select("customer_id", "first_name", "last_name")
    lines = t["order_items"].select("order_id", net_value().alias("net"))
    return (
        lines.join(orders, "order_id")
        .join(customers, "customer_id")
        .groupBy("customer_id", "first_name", "last_name")
        .agg(sum_net("net").alias("total_spent"))
        .select(
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
            "total_spent",
            "customer_id",
        )
        .orderBy(
            F.col("total_spent").desc_nulls_first(),
            F.col("customer_name").asc_nulls_last(),
            F.col("customer_id"),
        )
        .drop("customer_id")
    )


def stock_by_store_product(t) -> DataFrame:
    """Every stock record with its store and product names, no aggregation."""
    stocks = t["stocks"].select("store_id", "product_id", "quantity")
    stores = t["stores"].select("store_id", "store_name")
    products = t["products"].select("product_id", "product_name")
    return (
        stocks.join(stores, "store_id")
        .join(products, "product_id")
        .select("store_name", "product_name", "quantity")
        .orderBy(
            F.col("store_name").asc_nulls_last(),
            F.col("product_name").asc_nulls_last(),
            F.col("quantity").asc_nulls_last(),
        )
    )


# The fixed reports in their published order.
REPORTS = (
    ("customers_head", customers_head),
    ("orders_by_city", orders_by_city),
    ("avg_price_by_category", avg_price_by_category),
    ("price_range_by_brand", price_range_by_brand),
    ("sales_by_store", sales_by_store),
    ("quantity_by_category", quantity_by_category),
    ("avg_discount_by_product", avg_discount_by_product),
    ("staff_activity_by_store", staff_activity_by_store),
    ("customer_total_spent", customer_total_spent),
    ("stock_by_store_product", stock_by_store_product),
)

LOG = logging.getLogger(__name__)

BATCH_SCHEMA = "number int, name string, status string, row_count bigint"


def report_batch(spark, t, target: str, which: list[int] | None = None) -> DataFrame:
    """Run the fixed reports, write each result under `target`, and report what happened.

    The reports are independent, so they run as concurrent Spark jobs. A failing report is
    marked 'failed' with a NULL row count and the rest still run. Each row count is
    observed while the result is written, so no report runs twice.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import Observation

    def run(item):
        number, (name, report) = item
        try:
            obs = Observation(f"report_{number}")
            df = report(t).observe(obs, F.count(F.lit(1)).alias("rows"))
            df.write.mode("overwrite").parquet(f"{target}/{name}")
            return (number, name, "ok", int(obs.get["rows"]))
        except Exception:
            LOG.exception("report %s, %s, failed", number, name)
            return (number, name, "failed", None)

    todo = [
        (number, entry)
        for number, entry in enumerate(REPORTS, start=1)
        if which is None or number in which
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        out = list(pool.map(run, todo))
    return spark.createDataFrame(out, BATCH_SCHEMA)
