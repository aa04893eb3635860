"""Splitting a table into weighted shards by rendezvous hashing of stable record keys.

Every shard draws a number for a record's key, and the record goes to the shard with the best
draw. A draw depends on the key and the shard alone, so when a shard is added, records move only
into it, and when one is removed, only its own records move. Shards get records in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.session import scratch_path


def shard_of(key: Sequence[str], weights: Mapping[int, float]) -> Column:
    """The shard of each record, an int, from its `key` columns and the shards' weights.

    A null key is a key like any other. Weights must be positive.
    """
    shards = F.array(*(F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in weights.items()))

    def draw(s: Column) -> Column:
        # 52 bits of the hash as a number between 0 and 1, ends excluded.
        even = (F.shiftrightunsigned(F.xxhash64(*key, s["shard"]), 12) + 0.5) / float(1 << 52)
        return F.struct((-F.ln(even) / s["weight"]).alias("wait"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def write_shards(records: DataFrame, key: Sequence[str], weights: Mapping[int, float], folder: str) -> DataFrame:
    """Write `records` into one sub-folder of `folder` for each shard, and return them from there.

    The result has all columns of `records`, and `shard` and `slot`: its place in the shard, from
    0 without gaps. Columns of `records` with these two names are replaced. Repeated records and
    null keys are kept; records with equal keys share a shard, in as many files as their size
    asks for. An empty table gives an empty result. `folder` is a new folder in shared storage.
    """
    records = records.drop("slot").withColumn("shard", shard_of(key, weights))
    # Adaptive execution splits what a large shard receives, and joins what small ones do.
    records.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    stored = records.sparkSession.read.schema(records.schema).parquet(folder)
    place = stored.metadataColumn("_metadata")
    placed = stored.select("*", place["file_path"].alias("_shard_file"), place["row_index"].alias("_shard_row"))

    files = placed.groupBy("shard", "_shard_file").agg(F.count("*").alias("_shard_rows"))
    # One row per file, so these running totals are small however large the shards are.
    earlier = Window.partitionBy("shard").orderBy("_shard_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_shard_file", F.coalesce(F.sum("_shard_rows").over(earlier), F.lit(0)).alias("_shard_before"))
    slot = F.col("_shard_before") + F.col("_shard_row")
    return placed.join(files, "_shard_file").select(*stored.columns, slot.alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight equal shards; also tell where each would go with a ninth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    stored = write_shards(docs, ["doc_id"], dict.fromkeys(range(8), 1.0), scratch_path(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(["doc_id"], dict.fromkeys(range(9), 1.0)).alias("grown_shard"),
    )
