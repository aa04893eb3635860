"""Sales analytics over order lines joined to their order headers.

A joined line is an accepted order line with its accepted order's store, staff, customer
and date. Its gross value is quantity times line price and its net value also applies the
discount, both exact decimals that are NULL when a factor is NULL (NULLs add nothing to
sums). Aggregations are hash aggregates with map-side combine, so the store that takes a
third of all orders reduces to one partial row per task before any shuffle. Rankings use a
row-number filter, which Spark turns into a per-partition group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.money import GROSS_TYPE, NET_TYPE, gross_value, net_value, sum_gross, sum_net


def valued_lines(t) -> DataFrame:
    """Accepted lines, which all have an accepted order, with exact `gross` and `net` values."""
    return t["order_items"].select(
        "order_id",
        "item_id",
        "product_id",
        "quantity",
        "list_price",
        "discount",
        "extracted_at",
        gross_value().alias("gross"),
        net_value().alias("net"),
    )


def joined_lines(t) -> DataFrame:
    """Valued lines with their order's columns."""
    orders = t["orders"].select(
        "order_id", "customer_id", "order_status", "order_date", "store_id", "staff_id"
    )
    return valued_lines(t).join(orders, "order_id")


def net_sales_by_store(t) -> DataFrame:
    return (
        joined_lines(t)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            sum_gross("gross").alias("gross_sales"),
            sum_net("net").alias("net_sales"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def monthly_sales_by_store(t) -> DataFrame:
    return (
        joined_lines(t)
        .where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("store_id", F.trunc("order_date", "month").alias("month"))
        .agg(sum_net("net").alias("net_sales"), F.count_distinct("order_id").alias("order_count"))
    )


def sales_by_brand(t) -> DataFrame:
    products = t["products"].select("product_id", "brand_id")
    brands = t["brands"].select("brand_id", "brand_name")
    per_product = valued_lines(t).groupBy("product_id").agg(F.sum("quantity").alias("units"), sum_net("net").alias("net"))
    return (
        per_product.join(products, "product_id")
        .join(brands, "brand_id")
        .groupBy("brand_id", "brand_name")
        .agg(F.sum("units").cast("bigint").alias("units"), sum_net("net").alias("net_sales"))
    )


def sales_rollup_state_city_store(t) -> DataFrame:
    """Net sales per store, city, state and overall; `level` counts the rolled-up columns."""
    stores = t["stores"].select("store_id", "state", "city")
    per_store = joined_lines(t).groupBy("store_id").agg(sum_net("net").alias("net"))
    return (
        per_store.join(stores, "store_id")
        .rollup("state", "city", "store_id")
        .agg(
            sum_net("net").alias("net_sales"),
            (F.grouping("state") + F.grouping("city") + F.grouping("store_id")).alias("level"),
        )
        .select(F.col("level").cast("int"), "state", "city", "store_id", "net_sales")
    )


def sales_cube_brand_category(t) -> DataFrame:
    """Units for every brand and category combination, per brand, per category and overall.

    Level 0 is per (brand, category), 1 per brand, 2 per category, 3 the grand total.
    """
    products = t["products"].select("product_id", "brand_id", "category_id")
    per_product = t["order_items"].groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (
        per_product.join(products, "product_id")
        .cube("brand_id", "category_id")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            (F.grouping("category_id") + 2 * F.grouping("brand_id")).alias("level"),
        )
        .select(F.col("level").cast("int"), "brand_id", "category_id", "units")
    )


def order_totals(t) -> DataFrame:
    return (
        valued_lines(t)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("units"),
            sum_gross("gross").alias("gross"),
            sum_net("net").alias("net"),
        )
    )


def average_order_value_by_store(t) -> DataFrame:
    """Mean net order value per store over orders whose net total is known."""
    per_order = (
        joined_lines(t)
        .where(F.col("store_id").isNotNull())
        .groupBy("order_id", "store_id")
        .agg(sum_net("net").alias("order_net"))
        .where(F.col("order_net").isNotNull())
    )
    return per_order.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.sum("order_net").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
    )


def _top(df: DataFrame, part: str, value: str, tie: str, k: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(F.col(value).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_products_per_category(t, k: int = 5) -> DataFrame:
    products = t["products"].select("product_id", "category_id").where(F.col("category_id").isNotNull())
    per_product = (
        valued_lines(t)
        .groupBy("product_id")
        .agg(sum_net("net").alias("net_sales"))
        .where(F.col("net_sales").isNotNull())
        .join(products, "product_id")
    )
    return _top(per_product, "category_id", "net_sales", "product_id", k).select(
        "category_id", F.col("rank").cast("int"), "product_id", "net_sales"
    )


def top_customers_per_store(t, k: int = 3) -> DataFrame:
    per_customer = (
        joined_lines(t)
        .where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("store_id", "customer_id")
        .agg(sum_net("net").alias("net_spent"))
        .where(F.col("net_spent").isNotNull())
    )
    return _top(per_customer, "store_id", "net_spent", "customer_id", k).select(
        "store_id", F.col("rank").cast("int"), "customer_id", "net_spent"
    )


def staff_sales_ranking(t) -> DataFrame:
    per_staff = (
        joined_lines(t)
        .where(F.col("store_id").isNotNull() & F.col("staff_id").isNotNull())
        .groupBy("store_id", "staff_id")
        .agg(sum_net("net").alias("net_sales"))
        .where(F.col("net_sales").isNotNull())
    )
    w = Window.partitionBy("store_id").orderBy(F.col("net_sales").desc(), F.col("staff_id").asc())
    return per_staff.select("store_id", "staff_id", "net_sales", F.row_number().over(w).cast("int").alias("rank"))


def daily_net(t, by_store: bool) -> DataFrame:
    keys = ["store_id", "order_date"] if by_store else ["order_date"]
    cond = F.col("order_date").isNotNull()
    if by_store:
        cond = cond & F.col("store_id").isNotNull()
    return (
        joined_lines(t)
        .where(cond)
        .groupBy(*keys)
        .agg(F.coalesce(sum_net("net"), F.lit(0).cast(NET_TYPE)).alias("daily_net"))
        .withColumnRenamed("order_date", "day")
    )


def running_daily_sales_by_store(t) -> DataFrame:
    """Daily net sales per store with the running total since the store's first sale.

    The window runs over one row per store and day, after aggregation, so its partitions
    are as large as a store's number of trading days, not its number of lines.
    """
    daily = daily_net(t, by_store=True)
    w = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "store_id", "day", "daily_net", F.sum("daily_net").over(w).cast(NET_TYPE).alias("cumulative_net")
    )


def moving_average_daily_sales(t, days: int = 7) -> DataFrame:
    """Daily net sales over all stores, with a trailing mean over `days` calendar days.

    Days without sales between the first and last sale are filled in with 0. The calendar
    is generated from the data's own date range, one row per day, so the window that
    follows is bounded by the number of calendar days, not by the data volume.
    """
    daily = daily_net(t, by_store=False)
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("daily_net", F.lit(0).cast(NET_TYPE)).alias("net_sales")
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return filled.select("day", "net_sales", F.avg(F.col("net_sales").cast("double")).over(w).alias("avg_7d"))


def catalog_price_deviation(t) -> DataFrame:
    # Lines are counted per product and price first, so that a best-seller reaches the join as a few rows.
    lines = t["order_items"].groupBy("product_id", F.col("list_price").alias("line_price")).agg(F.count(F.lit(1)).alias("n"))
    products = t["products"].select("product_id", F.col("list_price").alias("catalog_price"))
    joined = lines.join(products, "product_id").where(
        F.col("line_price").isNotNull() & F.col("catalog_price").isNotNull()
    )
    off = F.sum(F.when(F.col("line_price") != F.col("catalog_price"), F.col("n")).otherwise(0))
    return joined.groupBy("product_id").agg(
        F.sum("n").alias("lines"),
        off.alias("off_price_lines"),
        (off / F.sum("n")).alias("off_share"),
        F.min("line_price").alias("min_line_price"),
        F.max("line_price").alias("max_line_price"),
    )


def sales_mart(t) -> DataFrame:
    """One wide row per order line, with its order, store, customer and product, for dashboards."""
    orders = t["orders"].select("order_id", "order_status", "order_date", "store_id", "staff_id", "customer_id")
    stores = t["stores"].select("store_id", "store_name")
    customers = t["customers"].select(
        "customer_id", F.col("city").alias("customer_city"), F.col("state").alias("customer_state")
    )
    products = (
        t["products"]
        .select("product_id", "product_name", "brand_id", "category_id")
        .join(t["brands"].select("brand_id", "brand_name"), "brand_id", "left")
        .join(t["categories"].select("category_id", "category_name"), "category_id", "left")
    )
    return (
        valued_lines(t)
        .join(orders, "order_id", "left")
        .join(stores, "store_id", "left")
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .select(
            "order_id",
            "item_id",
            "order_status",
            "order_date",
            F.trunc("order_date", "month").alias("order_month"),
            "store_id",
            "store_name",
            "staff_id",
            "customer_id",
            "customer_city",
            "customer_state",
            "product_id",
            "product_name",
            "brand_name",
            "category_name",
            "quantity",
            "list_price",
            "discount",
            F.col("gross").cast(GROSS_TYPE).alias("gross"),
            F.col("net").cast(NET_TYPE).alias("net"),
        )
    )


def _median(numbers: str) -> Column:
    """The median of a sorted array; of an even count the mean of the middle two."""
    n = F.size(numbers)
    middle = [F.get(numbers, F.floor((n - i) / 2).cast("int")) for i in (1, 0)]
    return (middle[0] + middle[1]) / F.lit(2.0)


def unusual_sales_days(t, weeks: int = 6, spreads: float = 5.0) -> DataFrame:
    """Days on which a store took far more or fewer orders than usual for the weekday.

    Usual is the median of the same weekdays from `weeks` before to `weeks` after, the spread the
    median distance from it. A day is unusual when it lies more than `spreads` spreads away. Days
    without orders count as 0, from a store's first order to the latest order of all stores.
    """
    orders = t["orders"].where("store_id IS NOT NULL AND order_date IS NOT NULL")
    counts = orders.groupBy("store_id", F.col("order_date").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    open_days = counts.groupBy("store_id").agg(F.min("day").alias("first")).withColumn("last", counts.agg(F.max("day")).scalar())
    every = open_days.select("store_id", F.explode(F.sequence("first", "last")).alias("day"))
    days = every.join(counts, ["store_id", "day"], "left").select("store_id", "day", F.coalesce("orders", F.lit(0)).alias("orders"))
    near = Window.partitionBy("store_id", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, weeks)
    days = days.withColumn("near", F.array_sort(F.collect_list("orders").over(near))).withColumn("usual_orders", _median("near"))
    days = days.withColumn("away", F.array_sort(F.transform("near", lambda n: F.abs(n - F.col("usual_orders")))))
    days = days.withColumn("spread", _median("away")).withColumn("off", F.abs(F.col("orders") - F.col("usual_orders")))
    unusual = days.where((F.col("spread") > 0) & (F.col("off") > spreads * F.col("spread")))
    return unusual.select("store_id", "day", "orders", "usual_orders", (F.col("off") / F.col("spread")).alias("distance"))
