"""Staff hierarchy reports: where each member's management chain ends, and team sales.

Sales are reduced to one row per staff member before they meet the hierarchy, so the
closure joins only ever see staff-sized tables, however many order lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.money import NET_TYPE, sum_net
from velomart.operators.hierarchy import chain_closure, chain_ends
from velomart.plans.sales import joined_lines
from velomart.session import checkpoint_dir


def staff_management_chain(t) -> DataFrame:
    staff = t["staffs"].select("staff_id", "manager_id")
    checkpoint_dir(staff.sparkSession)
    return chain_ends(staff, chain_closure(staff))


def team_sales_rollup(t) -> DataFrame:
    """Net sales booked by each member together with everyone whose chain reaches it."""
    staff = t["staffs"].select("staff_id", "manager_id")
    checkpoint_dir(staff.sparkSession)
    closure = chain_closure(staff).select("member", "manager")
    selves = staff.select(F.col("staff_id").alias("member"), F.col("staff_id").alias("manager"))
    teams = closure.unionByName(selves)
    per_staff = (
        joined_lines(t)
        .where(F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(sum_net("net").alias("net"))
        .withColumnRenamed("staff_id", "member")
    )
    return (
        teams.join(per_staff, "member", "left")
        .groupBy(F.col("manager").alias("staff_id"))
        .agg(
            F.count(F.lit(1)).alias("team_size"),
            F.coalesce(sum_net("net"), F.lit(0).cast(NET_TYPE)).alias("team_net_sales"),
        )
    )


def staff_inactivity_by_store(t) -> DataFrame:
    """Share of each store's staff whose activity flag is false, among those with a known flag."""
    staffs = t["staffs"].where(F.col("store_id").isNotNull())
    return staffs.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("staff"),
        F.count("active").alias("known"),
        F.count_if(~F.col("active")).alias("inactive"),
        F.try_divide(F.count_if(~F.col("active")).cast("double"), F.count("active").cast("double")).alias(
            "inactive_share"
        ),
    )
