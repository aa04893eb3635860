"""Frequent product pairs in order baskets, by the a-priori rule.

A pair can only be in `t` baskets if each of its products is, so products below the
support threshold are dropped before any pair is formed. Each basket then becomes a sorted
array of its frequent products, and its pairs are generated in place with higher-order
array functions (no self-join, so no shuffle of the basket rows twice). Because every kept
product is in at least `t` baskets, the number of kept products is at most the total
basket size divided by `t`; with `t` proportional to the number of baskets this bounds the
pairs one basket can produce by a constant, independent of the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(
    baskets: DataFrame,
    basket_col: str,
    item_col: str,
    min_share: float,
    min_count: int = 2,
) -> DataFrame:
    """Pairs item_a < item_b held together by at least max(min_count, ceil(min_share * N)) baskets.

    `baskets` has one row per basket and item (repeats allowed); N is the number of
    distinct baskets with at least one non-NULL item. Output: item_a, item_b, baskets.
    """
    items = baskets.select(basket_col, item_col).where(F.col(item_col).isNotNull()).distinct()
    n = items.select(F.count_distinct(basket_col)).scalar()
    threshold = F.greatest(F.lit(min_count).cast("bigint"), F.ceil(n * F.lit(min_share)).cast("bigint"))
    support = items.groupBy(item_col).agg(F.count(F.lit(1)).alias("_support"))
    frequent = support.where(F.col("_support") >= threshold).select(item_col)
    kept = items.join(frequent, item_col, "left_semi")
    per_basket = kept.groupBy(basket_col).agg(F.array_sort(F.collect_list(item_col)).alias("_items"))
    pairs = per_basket.select(
        F.explode(
            F.flatten(
                F.transform(
                    "_items",
                    lambda a, i: F.transform(
                        F.slice("_items", i + 2, F.size("_items")),
                        lambda b: F.struct(a.alias("item_a"), b.alias("item_b")),
                    ),
                )
            )
        ).alias("_pair")
    )
    return (
        pairs.groupBy(F.col("_pair.item_a").alias("item_a"), F.col("_pair.item_b").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= threshold)
    )
