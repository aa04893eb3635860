"""Prepare a text corpus for training: keep good documents once each, free of test items, and pack them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm import decontamination, digest_index, near_copies, packing, quality
from velomart.llm.words import WINDOW
from velomart.session import scratch_path

#: A column for the time of a stage, named so that no table has it.
ROW_KEY = "_row_key_of_corpus_pipeline"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key of id and text, which tells rows apart whose ids are null or repeated."""
    return docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted to `labels`, takes for bad."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep one, also where ids are null or repeated."""
    kept = digest_index.deduplicate_into_new_index(docs).filter("kept")
    name = lambda digest: F.concat_ws(" ", digest, F.col("doc_id").cast("string"))
    named = docs.withColumn(ROW_KEY, name(digest_index.text_digest()))
    kept = kept.select(name(F.col("text_sha256")).alias(ROW_KEY))
    return named.join(kept, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose texts are nearly equal, keep the one with the smallest doc_id."""
    keyed = _keyed(docs)
    classes = near_copies.near_copy_classes(_by_key(keyed), scratch_path(spark, "near-copies")).withColumnRenamed("doc_id", ROW_KEY)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY))
    kept = keyed.select("doc_id", ROW_KEY).join(classes, ROW_KEY).groupBy("class_id").agg(first[ROW_KEY].alias(ROW_KEY)).select(ROW_KEY)
    return keyed.join(kept, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of `benchmark`, unless it is shorter than a window of words, such as "Yes"."""
    keyed = _keyed(docs)
    found = decontamination.find_items(_by_key(keyed), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found.filter(F.col("item_words") >= WINDOW).select(F.col("doc_id").alias(ROW_KEY)).distinct().write.parquet(path := scratch_path(spark, "test-items"))
    return keyed.join(spark.read.schema(f"{ROW_KEY} long").parquet(path), ROW_KEY, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each is written to shared storage and read back by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
