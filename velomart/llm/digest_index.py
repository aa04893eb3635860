"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so a batch of new documents is compared
with everything seen before by a sort-merge anti-join that shuffles only the batch's digests,
never the index. What the index does not hold yet is appended to it.

Texts are equal when they are identical after all blanks, tabs and line breaks are deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.session import scratch_path

#: Characters that don't count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Buckets of a new index, at least, and texts in each: some 128 MB of digests.
BUCKETS, BUCKET_TEXTS = 32, 1_500_000


def open_index(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> str:
    """The name, in this session, of the digest index stored in `folder`; made if absent.

    An index must always be opened with the number of buckets it was made with.
    """
    name = f"digest_index_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE {name} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{folder}'"
    )
    return name


def text_digest() -> Column:
    """SHA-256 of the column `text` without white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def digests(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): its SHA-256 without white space and its length.

    A null text counts as empty.
    """
    return docs.select(
        "doc_id",
        text_digest().alias("text_sha256"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
    )


def deduplicate(docs: DataFrame, index: str, folder: str) -> DataFrame:
    """Add a batch of documents to an index and report what stays of each group of copies.

    A text that an earlier batch brought keeps the document stored then. Of equal texts in the
    batch, else, the one with the most characters stays, then the smallest doc_id. One row per
    row of `docs`: doc_id, keep_id (the document that stays), group_size (rows of the batch
    with this text), kept (whether it is this document), text_sha256. Other columns are
    ignored, and a null doc_id stays only where no other row has the text. Adding a batch again,
    as after a failure, changes neither index nor report. `folder` is a new folder in shared
    storage for the batch's digests.
    """
    spark = docs.sparkSession
    digests(docs).write.parquet(f"{folder}/digests")
    batch = spark.read.schema("doc_id long, text_sha256 string, chars int").parquet(f"{folder}/digests")
    best = F.min(F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    texts = batch.groupBy("text_sha256").agg(best["doc_id"].alias("best_id"), F.count("*").alias("group_size"))
    same = F.col("text_sha256") == F.col("digest")
    fresh = texts.join(spark.table(index).hint("merge"), same, "left_anti")
    fresh.select("text_sha256", "best_id").write.insertInto(index)
    stored = texts.join(spark.table(index).hint("merge"), same).select("text_sha256", "keep_id", "group_size")
    return batch.join(stored, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def unique_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents in a new digest index and report which of them stay."""
    return deduplicate_into_new_index(spark.read.parquet(f"{data_dir}/documents.parquet"))


def deduplicate_into_new_index(docs: DataFrame) -> DataFrame:
    """As `deduplicate`, with an index of its own that has buckets enough for all of `docs`."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "exact-copies")
    buckets = max(BUCKETS, -(-docs.count() // BUCKET_TEXTS))
    return deduplicate(docs, open_index(spark, f"{folder}/index", buckets), f"{folder}/batch")
