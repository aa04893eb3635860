"""Approximate and profiling queries: distinct counts, quantiles, heavy hitters, baskets.

Sketch-based aggregates (HyperLogLog sketches for distinct counts, Greenwald-Khanna
summaries for quantiles) merge partial results, so each is a single pass with map-side
combine and a fixed-size state per group, however skewed the groups are. The distinct-count
sketch keeps its registers in one compact binary buffer, so profiling many columns at once
stays cheap to plan and to run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import cleaning as C
from velomart.operators.baskets import frequent_pairs
from velomart.plans.sales import valued_lines
from velomart.sources.raw import RAW_TABLES

# Distinct-count sketch size: 2^14 registers, a relative standard error near 0.8%, so a 5%
# bound is about six standard errors. Small sets are counted exactly.
SKETCH_LG_K = 14
# Rank accuracy of the quantile summaries: error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def distinct_estimate(col: F.Column) -> F.Column:
    """Estimated number of distinct non-NULL values (an aggregate), as a double."""
    return F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)), F.lit(0)
    ).cast("double")


def approx_distinct_customers_by_store(t) -> DataFrame:
    orders = t["orders"].where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
    return orders.groupBy("store_id").agg(
        distinct_estimate(F.col("customer_id")).alias("customers_est")
    )


def approx_line_value_quantiles_by_category(t) -> DataFrame:
    products = t["products"].select("product_id", "category_id")
    nets = (
        valued_lines(t)
        .join(products, "product_id")
        .where(F.col("net").isNotNull() & F.col("category_id").isNotNull())
        .select("category_id", F.col("net").cast("double").alias("net"))
    )
    q = F.percentile_approx("net", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        nets.groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("category_id", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_top_products(t, min_share: float = 0.01) -> DataFrame:
    """Products on at least `min_share` of accepted order lines, with their line counts.

    Line counts per product come from a grouped count with map-side combine, whose
    output is one row per product, so the counts reported are exact.
    """
    lines = t["order_items"].select("product_id")
    total = lines.select(F.count(F.lit(1))).scalar()
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= total * F.lit(min_share))
        .select("product_id", F.col("n").cast("double").alias("lines_est"))
    )


def column_profile(raw) -> DataFrame:
    """Per raw column: rows, NULL-or-token count and estimated distinct other values.

    One aggregate pass per extract; all of a table's columns are profiled together.
    """
    frames = []
    for name in RAW_TABLES:
        if not raw.exists(name):
            continue
        df = raw.plain(name)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c, ty in df.dtypes:
            missing = C.is_null_or_token(c) if ty == "string" else F.col(c).isNull()
            aggs.append(F.count_if(missing).alias(f"n__{c}"))
            value = F.col(c) if ty in ("string", "bigint", "int") else F.col(c).cast("string")
            aggs.append(distinct_estimate(F.when(~missing, value)).alias(f"d__{c}"))
        stats = df.agg(*aggs)
        cols = [c for c, _ in df.dtypes]
        long = stats.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"n__{c}").alias("nulls"),
                            F.col(f"d__{c}").cast("double").alias("distinct_est"),
                        )
                        for c in cols
                    ]
                )
            ).alias("_c"),
            "_rows",
        )
        frames.append(
            long.select(
                F.lit(name).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col("_c.nulls").alias("nulls"),
                F.col("_c.distinct_est").alias("distinct_est"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def basket_product_pairs(t, min_share: float = 0.001) -> DataFrame:
    baskets = valued_lines(t).select("order_id", "product_id")
    return frequent_pairs(baskets, "order_id", "product_id", min_share).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("orders")
    )
