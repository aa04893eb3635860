"""Management chains over the manager links of a staff table.

A member's chain is the managers reached by following `manager_id` upward. It stops before
a NULL manager, a manager id that names no member, or a member already on the chain (a
loop). The closure of these links, one row per member and each manager on its chain, is
built by repeated joins that extend every open chain by one link per round; each round's
new links are written to the checkpoint folder so the plan never grows with the depth of
the tree. The work per round is one join of the open chains with the links, so the total
is proportional to the summed chain lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a round's result in the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def chain_closure(staff: DataFrame, id_col: str = "staff_id", manager_col: str = "manager_id") -> DataFrame:
    """One row per member and manager on its chain: member, manager, steps (1 = direct).

    Also records, per member, why its chain ended: see `chain_ends`.
    """
    members = staff.select(F.col(id_col).alias("m")).distinct()
    links = staff.select(F.col(id_col).alias("a"), F.col(manager_col).alias("b")).where(
        F.col("b").isNotNull()
    )
    # Only links to existing members extend a chain.
    links = links.join(members.withColumnRenamed("m", "b"), "b", "left_semi")
    frontier = _cut(
        links.where(F.col("a") != F.col("b")).select(
            F.col("a").alias("member"), F.col("b").alias("manager"), F.lit(1).alias("steps")
        )
    )
    closure = frontier
    while True:
        step = (
            frontier.join(links, frontier.manager == links.a)
            .select("member", F.col("b").alias("manager"), (F.col("steps") + 1).alias("steps"))
            .where(F.col("manager") != F.col("member"))
            .join(closure.select("member", "manager"), ["member", "manager"], "left_anti")
        )
        frontier = _cut(step)
        if frontier.isEmpty():
            break
        closure = _cut(closure.unionByName(frontier))
    return closure


def chain_ends(staff: DataFrame, closure: DataFrame, id_col: str = "staff_id", manager_col: str = "manager_id") -> DataFrame:
    """For each member: status ('top', 'unknown', 'loop'), top_id and depth of its chain."""
    members = staff.select(F.col(id_col).alias("staff_id"), F.col(manager_col).alias("own_manager"))
    ids = members.select(F.col("staff_id").alias("_id"), F.lit(True).alias("_known"))
    last = closure.groupBy("member").agg(
        F.max("steps").alias("depth"), F.max_by("manager", "steps").alias("last")
    )
    info = members.select(
        F.col("staff_id").alias("last"), F.col("own_manager").alias("last_manager")
    )
    ended = (
        members.join(last, members.staff_id == last.member, "left")
        .select(
            "staff_id",
            F.coalesce("last", "staff_id").alias("last"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
        )
        .join(info, "last", "left")
        .join(ids, F.col("last_manager") == F.col("_id"), "left")
    )
    status = (
        F.when(F.col("last_manager").isNull(), F.lit("top"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
        .otherwise(F.lit("loop"))
    )
    return ended.select(
        "staff_id",
        status.alias("status"),
        F.when(status != "loop", F.col("last")).cast("bigint").alias("top_id"),
        F.when(status != "loop", F.col("depth")).cast("int").alias("depth"),
    )
