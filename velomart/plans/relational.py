"""The SQL constructs the fixed reports are built from, each as a small query.

Each function runs one construct over the typed tables, so it can be checked on its own
against live data: a scan, a projection, the three join shapes, grouping by one or several
keys, the aggregates, exact decimal arithmetic, string concatenation, the two sort orders
and a limit. Descending sorts put NULL first and ascending sorts NULL last, ties broken by
the key, so every sorted result has one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.money import exact_mean, net_value


def table_scan(t) -> DataFrame:
    return t["customers"]


def project_alias(t) -> DataFrame:
    return t["orders"].select("order_id", F.col("customer_id").alias("buyer_id"), F.col("store_id").alias("shop_id"))


def join_inner(t) -> DataFrame:
    return t["products"].join(t["categories"], "category_id").select("product_id", "product_name", "category_name")


def join_chain(t) -> DataFrame:
    """Line to order to store."""
    lines = t["order_items"].select("order_id", "item_id")
    orders = t["orders"].select("order_id", "store_id")
    stores = t["stores"].select("store_id", "store_name")
    return lines.join(orders, "order_id").join(stores, "store_id").select("order_id", "item_id", "store_name")


def join_star(t) -> DataFrame:
    """Order joined to its customer and its store."""
    orders = t["orders"].select("order_id", "customer_id", "store_id")
    customers = t["customers"].select("customer_id", "city")
    stores = t["stores"].select("store_id", "store_name")
    return orders.join(customers, "customer_id").join(stores, "store_id").select("order_id", "city", "store_name")


def group_by_key(t) -> DataFrame:
    return t["orders"].groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"))


def group_by_multi_key(t) -> DataFrame:
    """Orders per customer, grouped by id and name, with the id left out of the output."""
    orders = t["orders"].select("order_id", "customer_id")
    customers = t["customers"].select("customer_id", "first_name", "last_name")
    return (
        orders.join(customers, "customer_id")
        .groupBy("customer_id", "first_name", "last_name")
        .agg(F.count("order_id").alias("orders"))
        .select("first_name", "last_name", "orders")
    )


def agg_count(t) -> DataFrame:
    c = t["customers"]
    return c.agg(F.count(F.lit(1)).alias("customers"), F.count("phone").alias("with_phone"), F.count("email").alias("with_email"))


def agg_sum(t) -> DataFrame:
    return t["order_items"].groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def agg_avg(t) -> DataFrame:
    return t["products"].groupBy("brand_id").agg(exact_mean("list_price").alias("avg_price"))


def agg_min_max(t) -> DataFrame:
    return t["orders"].groupBy("store_id").agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def agg_conditional(t) -> DataFrame:
    return t["staffs"].groupBy("store_id").agg(
        F.sum(F.when(F.col("active"), 1).otherwise(0)).cast("bigint").alias("active_staff"),
        F.sum(F.when(~F.col("active"), 1).otherwise(0)).cast("bigint").alias("inactive_staff"),
    )


def decimal_arithmetic(t) -> DataFrame:
    return t["order_items"].select("order_id", "item_id", net_value().alias("net"))


def string_concat(t) -> DataFrame:
    return t["customers"].select(
        "customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name")
    )


def sort_desc(t) -> DataFrame:
    return t["products"].select("product_id", "list_price").orderBy(
        F.col("list_price").desc_nulls_first(), F.col("product_id")
    )


def sort_asc_multi(t) -> DataFrame:
    return t["stores"].select("store_id", "state", "city").orderBy(
        F.col("state").asc_nulls_last(), F.col("city").asc_nulls_last(), F.col("store_id")
    )


def limit_rows(t, n: int = 10) -> DataFrame:
    return t["products"].orderBy("product_id").limit(n)
