"""Sales as they were known at earlier times.

Orders and lines are extracted again when they are corrected, and every version carries its
extract time. A version is known from the end of its month until a later one replaces it, so
each line is joined to its order once for every stretch of months in which neither changes, and
adds to the totals at its start and takes off at its end. Running totals then give every
month's end. No month reads the tables again, and rows extracted later never change what an
earlier month shows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.money import net_value, sum_net
from velomart.operators.quality import typed_name
from velomart.plans.increments import latest_per_key
from velomart.sources.raw import ROW

#: Until when a version is known that nothing replaces.
NEVER = datetime.date(9999, 12, 1)


def _known_from(extracted_at: str) -> Column:
    """The first month's end at which a row is known: the midnight after its month."""
    return F.add_months(F.trunc(F.to_date(extracted_at), "month"), 1)


def _versions(rows: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Each key's latest version at every month's end, known from `since` and replaced at `until`."""
    rows = rows.where(F.col("extracted_at").isNotNull()).withColumn("since", _known_from("extracted_at"))
    latest = latest_per_key(rows, [*key, "since"], ["extracted_at", ROW], [*key, "since", *columns])
    later = F.lead("since").over(Window.partitionBy(*key).orderBy("since"))
    return latest.withColumn("until", F.coalesce(later, F.lit(NEVER)))


def sales_as_of(t) -> DataFrame:
    """Lines and net sales per store and order status, as known at every month's end.

    One row per as_of, store_id and order_status with at least one line whose order was known. Rows
    that break a load rule other than the key rule don't count. A line without a quantity, price
    or discount counts as a line and adds nothing to net_sales. There is a month's end for every
    month in which any order or line was extracted.
    """
    orders = _versions(t.valid("orders"), ["order_id"], ["store_id", "order_status"])
    lines = _versions(t.valid("order_items").withColumn("net", net_value()), ["order_id", "item_id"], ["net"])
    o, line = orders.alias("o"), lines.alias("l")
    together = (F.col("l.order_id") == F.col("o.order_id")) & (F.col("l.since") < F.col("o.until")) & (F.col("o.since") < F.col("l.until"))
    net = F.coalesce("net", F.lit(0))
    begin = F.struct(F.greatest("l.since", "o.since").alias("as_of"), F.lit(1).alias("lines"), net.alias("net"))
    end = F.struct(F.least("l.until", "o.until").alias("as_of"), F.lit(-1).alias("lines"), (-net).alias("net"))
    changes = line.join(o, together).select("store_id", "order_status", F.inline(F.array(begin, end)))
    changes = changes.groupBy("store_id", "order_status", "as_of").agg(F.sum("lines").alias("lines"), sum_net().alias("net"))

    seen = [t.checked(name).select(_known_from(typed_name("extracted_at")).alias("as_of")) for name in ("orders", "order_items")]
    month_ends = seen[0].union(seen[1]).where("as_of IS NOT NULL").distinct()
    in_time = Window.partitionBy("store_id", "order_status").orderBy("as_of")
    totals = changes.select(
        "store_id",
        "order_status",
        F.sum("lines").over(in_time).alias("lines"),
        F.sum("net").over(in_time).cast("decimal(38,6)").alias("net_sales"),
        "as_of",
        F.lead("as_of").over(in_time).alias("next"),
        month_ends.agg(F.max("as_of")).scalar().alias("last"),
    )
    # The closing entry of a group, at NEVER, starts no month.
    totals = totals.where("lines > 0 AND as_of <= last")
    until = F.least(F.add_months("next", -1), "last")
    months = F.sequence("as_of", until, F.expr("INTERVAL 1 MONTH"))
    every = totals.select(F.explode(months).alias("as_of"), "store_id", "order_status", "lines", "net_sales")
    return every.join(month_ends, "as_of", "left_semi")
