"""Extract audits: keys the extractor sent more than once with different values.

The load keeps the first valid row per key and quarantines the rest; these reports show
which keys changed between versions, so the source team can see corrections the load rule
set aside. Both are grouped aggregates with map-side combine over the raw extract; the
versions of a key are never gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import cleaning as C
from velomart.sources.raw import ROW


def _differs(col: str) -> F.Column:
    """True when a group holds two different values of `col`, NULL counting as a value."""
    c = F.col(col)
    nulls = F.count_if(c.isNull())
    return (F.min(c) != F.max(c)) | ((nulls > 0) & (nulls < F.count(F.lit(1))))


def order_line_corrections(t) -> DataFrame:
    """Line keys sent more than once with different quantities: first and latest versions.

    The first version is the earliest in stored order (the one the load keeps when valid);
    the latest is the one with the latest extract time, ties by stored position.
    """
    raw = t.raw.table("order_lines").where(F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
    return (
        raw.groupBy("order_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            _differs("quantity").alias("_changed"),
            F.min_by("quantity", ROW).alias("first_quantity"),
            F.max(F.struct("extracted_at", ROW, "quantity")).alias("_last"),
            F.min_by("extracted_at", ROW).alias("first_extracted_at"),
        )
        .where(F.col("_changed"))
        .select(
            "order_id",
            "item_id",
            "versions",
            "first_quantity",
            F.col("_last.quantity").alias("latest_quantity"),
            "first_extracted_at",
            F.col("_last.extracted_at").alias("latest_extracted_at"),
        )
    )


def price_changes_by_product(t) -> DataFrame:
    """Products sent on several rows with different catalogue prices, first and last by stored order."""
    raw = t.raw.table("products").where(F.col("product_id").isNotNull())
    priced = raw.select("product_id", ROW, C.to_price("list_price").alias("price"))
    return (
        priced.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _differs("price").alias("_changed"),
            F.min(F.struct(ROW, "price")).alias("_first"),
            F.max(F.struct(ROW, "price")).alias("_last"),
        )
        .where(F.col("_changed"))
        .select(
            "product_id",
            "rows",
            F.col("_first.price").alias("first_price"),
            F.col("_last.price").alias("last_price"),
        )
    )
