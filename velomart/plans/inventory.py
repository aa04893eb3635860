"""Stock and catalogue analytics: stock value, gaps, demand cover and price deviations.

Recent-demand windows end on the latest order date found in the data. That date is a
scalar subquery, so every job stays one lazy plan and the date is computed once on the
executors as part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.plans.sales import joined_lines


def stock_value_by_store(t) -> DataFrame:
    stocks = t["stocks"].select("store_id", "product_id", "quantity")
    products = t["products"].select("product_id", "list_price")
    return (
        stocks.join(products, "product_id")
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("stock_rows"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("list_price")).cast("decimal(38,2)").alias("stock_value"),
        )
    )


def products_without_stock(t) -> DataFrame:
    stocks = t["stocks"]
    held = stocks.where(F.col("quantity") > 0).select("product_id")
    rows = stocks.groupBy("product_id").agg(F.count(F.lit(1)).alias("stock_rows"))
    return (
        t["products"]
        .select("product_id", "product_name")
        .join(held, "product_id", "left_anti")
        .join(rows, "product_id", "left")
        .select("product_id", "product_name", F.coalesce("stock_rows", F.lit(0)).cast("bigint").alias("stock_rows"))
    )


def products_never_ordered(t) -> DataFrame:
    ordered = t["order_items"].select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return (
        t["products"]
        .select("product_id", "product_name", "category_id")
        .join(ordered, "product_id", "left_anti")
    )


def recent_units(t, days: int) -> DataFrame:
    """Units sold per store and product in the `days` calendar days ending on the latest order date."""
    lines = joined_lines(t)
    latest = lines.select(F.max("order_date")).scalar()
    return (
        lines.where(
            F.col("store_id").isNotNull()
            & F.col("order_date").isNotNull()
            & (F.col("order_date") > F.date_sub(latest, days))
            & (F.col("order_date") <= latest)
        )
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )


def out_of_stock_in_demand(t, days: int = 30) -> DataFrame:
    demand = recent_units(t, days).where(F.col("units") > 0)
    stocks = t["stocks"].select("store_id", "product_id", F.col("quantity").alias("stock_quantity"))
    return (
        demand.join(stocks, ["store_id", "product_id"], "left")
        .where(F.col("stock_quantity").isNull() | (F.col("stock_quantity") <= 0))
        .select("store_id", "product_id", F.col("units").alias("units_30d"), "stock_quantity")
    )


def stock_cover_days(t, days: int = 90) -> DataFrame:
    stocks = t["stocks"].where(F.col("quantity") > 0).select("store_id", "product_id", "quantity")
    demand = recent_units(t, days)
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return stocks.join(demand, ["store_id", "product_id"], "left").select(
        "store_id",
        "product_id",
        "quantity",
        units.alias("units_90d"),
        F.when(units > 0, F.col("quantity").cast("double") * F.lit(days) / units).alias("cover_days"),
    )


def demand_forecast_by_product(t, history_months: int = 3) -> DataFrame:
    """Next month's expected units per store and product, to plan stock.

    For each store and product with sales, monthly units are taken over the last
    `history_months` calendar months up to and including the latest order month (months
    without sales count as 0). The forecast is their mean plus half the month-over-month trend
    (last month minus the first month of the span, divided by the span), floored at 0.
    `reorder_units` is what must be added to the accepted stock on hand to cover it.
    """
    lines = joined_lines(t).where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
    latest_month = lines.select(F.max(F.trunc("order_date", "month"))).scalar()
    first_month = F.add_months(latest_month, -(history_months - 1))
    monthly = (
        lines.where(F.trunc("order_date", "month") >= first_month)
        .groupBy("store_id", "product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    idx = F.months_between("month", first_month).cast("int")
    per_pair = monthly.groupBy("store_id", "product_id").agg(
        F.sum("units").alias("total"),
        F.sum(F.when(idx == history_months - 1, F.col("units")).otherwise(0)).alias("last"),
        F.sum(F.when(idx == 0, F.col("units")).otherwise(0)).alias("first"),
    )
    mean = F.col("total") / F.lit(history_months)
    trend = (F.col("last") - F.col("first")) / F.lit(max(history_months - 1, 1))
    forecast = F.greatest(F.lit(0.0), mean + trend / 2)
    stocks = t["stocks"].select("store_id", "product_id", F.col("quantity").alias("on_hand"))
    return (
        per_pair.join(stocks, ["store_id", "product_id"], "left")
        .select(
            "store_id",
            "product_id",
            F.add_months(latest_month, 1).alias("forecast_month"),
            F.col("total").cast("bigint").alias("units_history"),
            forecast.alias("forecast_units"),
            "on_hand",
            F.greatest(F.lit(0.0), F.ceil(forecast) - F.coalesce(F.greatest("on_hand", F.lit(0)), F.lit(0)))
            .cast("bigint")
            .alias("reorder_units"),
        )
    )


def stale_stock_by_store(t, days: int = 180) -> DataFrame:
    """Positive stock rows of products that sold in no store in the last `days` days.

    The window ends on the latest order date among joined lines, as for demand cover.
    Such stock ties up capital and is a candidate for clearance.
    """
    lines = joined_lines(t)
    latest = lines.select(F.max("order_date")).scalar()
    sold = lines.where(
        F.col("order_date").isNotNull()
        & (F.col("order_date") > F.date_sub(latest, days))
        & (F.col("order_date") <= latest)
        & (F.col("quantity") > 0)
    ).select("product_id").distinct()
    products = t["products"].select("product_id", "product_name", "list_price")
    return (
        t["stocks"]
        .where(F.col("quantity") > 0)
        .join(sold, "product_id", "left_anti")
        .join(products, "product_id")
        .select(
            "store_id",
            "product_id",
            "product_name",
            "quantity",
            (F.col("quantity").cast("decimal(10,0)") * F.col("list_price")).cast("decimal(38,2)").alias("stock_value"),
        )
    )


def stock_transfer_plan(t) -> DataFrame:
    """Moves of spare stock between stores that cover next month's shortages, before reordering.

    Per product, spare units stand in line store by store, most to spare first, and lacking
    units likewise; the nth spare unit goes to the nth lacking one. The places where a store's
    units begin, on either side, cut the line into moves, so stores are never paired with each other.
    """
    forecast = demand_forecast_by_product(t).select("store_id", "product_id", "forecast_units", "reorder_units")
    left_over = F.floor(F.col("quantity") - F.coalesce("forecast_units", F.lit(0.0))).cast("bigint")
    spare = t["stocks"].join(forecast, ["store_id", "product_id"], "left").select("store_id", "product_id", left_over.alias("units"))
    lacking = forecast.select("store_id", "product_id", F.col("reorder_units").alias("units"))

    def line(stores: DataFrame, side: str) -> DataFrame:
        """Where each store's units begin in its side's line, and a last row where the line ends."""
        product = Window.partitionBy("product_id")
        before = product.orderBy(F.desc("units"), "store_id").rowsBetween(Window.unboundedPreceding, -1)
        starts = stores.where(F.col("units") > 0).select(
            "product_id",
            F.coalesce(F.sum("units").over(before), F.lit(0)).alias("place"),
            F.struct("store_id").alias(side),
            "units",
        )
        ends = starts.groupBy("product_id").agg(F.sum("units").alias("place"))
        return starts.drop("units").unionByName(
            ends.withColumn(side, F.struct(F.lit(None).cast("bigint").alias("store_id")))
        )

    along = Window.partitionBy("product_id").orderBy("place")
    return (
        line(spare, "giver")
        .unionByName(line(lacking, "taker"), allowMissingColumns=True)
        .groupBy("product_id", "place")
        .agg(F.max("giver").alias("giver"), F.max("taker").alias("taker"))
        .select(
            "product_id",
            F.last("giver", ignorenulls=True).over(along)["store_id"].alias("from_store_id"),
            F.last("taker", ignorenulls=True).over(along)["store_id"].alias("to_store_id"),
            (F.lead("place").over(along) - F.col("place")).alias("units"),
        )
        .where("from_store_id IS NOT NULL AND to_store_id IS NOT NULL")
    )
