"""Connected components of a graph of links, by alternating star operations.

Each round hangs neighbours onto the smallest id they know of, which shortens every path by a
constant factor. All steps are joins and partial aggregates over links, and each round is
written to shared storage, so neither hubs nor lost executors are a burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and all its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("b").agg(F.min("a").alias("m"))
    moved = links.join(least, "b").filter("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("m").alias("a"), "b")).distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """Per linked node its component's smallest node: node, component.

    `links` has columns a < b, each pair once or more; nodes without links don't appear.
    `folder` is a new folder in shared storage for the rounds.
    """
    spark, before, n = links.sparkSession, None, 0
    while True:
        links.write.parquet(f"{folder}/{n}")
        links = spark.read.schema("a long, b long").parquet(f"{folder}/{n}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before, n = state, n + 1
        links = _smaller_neighbours(_larger_neighbours(links))
