"""Near-duplicate documents by order min-hash, verified by alignment.

Each of several sketches of a text keeps the two smallest of its five-word windows under a
hash of its own, repeats of a window being told apart by their number, in the order in which
they stand in the text. Texts agree in a sketch only if they share both windows in the same
order, which follows edit similarity more closely than plain min-hash.

Texts that agree in a sketch form a bucket, and all are aligned with its smallest id. A few
sketches connect most copies. All sketches are then looked at, but only in buckets that still
hold texts of different groups. Where such texts are unlike the smallest id, as when they merely
quote the same passage, the bucket is split into finer ones, by length and by the sketches that
follow, and they are aligned with the smallest id there. So each text meets a fixed number of
others for each sketch, however many share it, and large groups of copies cost no more than small
ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from velomart.llm.alignment import similarity
from velomart.llm.components import components
from velomart.llm.words import WINDOW, codes_of, lots, mix, pieces_by, plain_words, windows_of
from velomart.session import scratch_path

#: Sketches of a text. Edits scattered over a fifth of the words leave few windows whole: two such
#: texts agree in a given sketch with a chance of about 0.05, and in one or more of 48 with 0.9.
SKETCHES = 48
#: Sketches that are looked at first. Copies with few edits nearly always agree in one of them.
FIRST = 4
#: Share of the longer text's words that must align.
SIMILARITY = 0.8
#: Bits of a window's rank that hold its position; the rest are hash.
PLACE_BITS = 26

SEEDS = mix(np.arange(1, SKETCHES + 1, dtype="<u8") * np.uint64(0x9E3779B97F4A7C15))


def _labelled(windows: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Windows hashed together with how often the same one occurred before in the same text."""
    key = mix(windows + mix(text.astype("<u8")))
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
    at = np.arange(len(key))
    repeat = np.empty(len(key), "<u8")
    repeat[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(windows + repeat * np.uint64(0x9E3779B97F4A7C15))


def sketches(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SKETCHES values for each text; a text with fewer words than a window is one window."""
    counts = np.diff(starts)
    sizes = np.maximum(1, counts - WINDOW + 1)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    place = np.arange(begins[-1]) - begins[text]
    windows = np.zeros(begins[-1], "<u8")
    every = windows_of(codes)
    long = counts[text] >= WINDOW
    windows[long] = every[(starts[text] + place)[long]]
    for i in np.flatnonzero(counts < WINDOW):
        windows[begins[i]] = windows_of(codes[starts[i] : starts[i + 1]], counts[i])[0] if counts[i] else 0
    windows = _labelled(windows, text)
    low = np.uint64((1 << PLACE_BITS) - 1)
    place = place.astype("<u8") & low
    out = np.empty((len(counts), SKETCHES), "<u8")
    for k, seed in enumerate(SEEDS):
        rank = mix(windows ^ seed) & ~low | place
        first = np.minimum.reduceat(rank, begins[:-1])
        a = begins[:-1] + (first & low).astype(np.int64)
        rank[a] = np.uint64(0xFFFFFFFFFFFFFFFF)
        b = begins[:-1] + np.where(sizes > 1, np.minimum.reduceat(rank, begins[:-1]) & low, first & low).astype(np.int64)
        out[:, k] = mix(mix(windows[np.minimum(a, b)] + seed) + windows[np.maximum(a, b)])
    return out


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in lots(batches, "text"):
        codes, starts = codes_of(batch.column("text"), pieces_by(plain_words))
        keys = [xxh3_128_digest(codes[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])]
        flat = pa.array(sketches(codes, starts).reshape(-1).view("<i8"))
        values = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, SKETCHES, dtype=np.int32), flat)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(np.diff(starts)), values], ["doc_id", "words", "size", "sketches"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in lots(batches, "text_a", "text_b"):
        (x, i), (y, j) = (codes_of(batch.column(c), pieces_by(plain_words)) for c in ("text_a", "text_b"))
        same = [similarity(x[i[k] : i[k + 1]], y[j[k] : j[k + 1]], SIMILARITY) >= SIMILARITY for k in range(len(batch))]
        yield batch.select(["a", "b"]).filter(pa.array(same))


def _members(sketched: DataFrame, first: int) -> DataFrame:
    """The buckets of each text in its `first` sketches."""
    members = sketched.select("doc_id", "size", F.posexplode(F.slice("sketches", 1, first)).alias("sketch", "value"))
    return members.select("doc_id", "size", "sketch", F.xxhash64("sketch", "value").alias("bucket"))


def _in_groups(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """`members` with the group that each text is in so far, which is at first its own."""
    if groups is None:
        return members.withColumn("group", F.col("doc_id"))
    return members.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "doc_id")).drop("node", "component")


def _finer(members: DataFrame, sketched: DataFrame) -> DataFrame:
    """Split the buckets that hold several groups by length, and by the next one, two and three sketches."""
    mixed = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    met = members.join(mixed, "bucket", "left_semi")
    after = [F.get("sketches", (F.col("sketch") + i) % SKETCHES) for i in (1, 2, 3)]
    # Bounds between lengths differ from sketch to sketch, so that no two similar texts are always parted.
    length = F.floor(F.log(1 / SIMILARITY, F.col("size") + 1) + F.col("sketch") / SKETCHES)
    ways = F.array(F.xxhash64("bucket", F.lit("length"), length), *(F.xxhash64("bucket", *after[: i + 1]) for i in range(3)))
    return met.select("bucket", "sketch", "doc_id").join(sketched, "doc_id").select("doc_id", "size", "sketch", F.explode(ways).alias("bucket"))


def _groups(sketched: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Per text of `sketched` that has near copies its group's smallest id: node, component.

    The texts are in `docs`.
    """
    spark = docs.sparkSession
    tried = links = groups = None
    for step in ("first", "all", "finer"):
        members = _in_groups(_members(sketched, FIRST if step == "first" else SKETCHES), groups)
        if step == "finer":
            members = _in_groups(_finer(members, sketched), groups)
        least = F.min(F.struct("doc_id", "size", "group"))
        centres = members.groupBy("bucket").agg(least.alias("centre"), F.min("group").alias("low"), F.max("group").alias("high"))
        met = members.join(centres.filter("low < high").select("bucket", "centre"), "bucket")

        # No alignment reaches SIMILARITY where the sizes are further apart.
        alike = F.least("size", "centre.size") >= SIMILARITY * F.greatest("size", "centre.size")
        pairs = met.filter(alike & (F.col("group") != F.col("centre.group"))).select(F.col("centre.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
        pairs = pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")
        pairs.write.parquet(f"{folder}/{step}-pairs")
        pairs = spark.read.schema("a long, b long").parquet(f"{folder}/{step}-pairs")
        tried = pairs if tried is None else tried.union(pairs)

        pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct().write.parquet(f"{folder}/{step}-involved")
        docs.join(spark.read.schema("doc_id long").parquet(f"{folder}/{step}-involved"), "doc_id").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/{step}-texts")
        texts = spark.read.schema("doc_id long, text string").parquet(f"{folder}/{step}-texts")
        a, b = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        compared = pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b").mapInArrow(_compared, "a long, b long")
        compared.write.parquet(f"{folder}/{step}-links")
        found = spark.read.schema("a long, b long").parquet(f"{folder}/{step}-links")
        links = found if links is None else links.union(found)
        groups = components(links, f"{folder}/{step}-groups")
    return groups


def near_copy_classes(docs: DataFrame, folder: str) -> DataFrame:
    """Group the documents of `docs` (doc_id, text) whose texts are copies or nearly so.

    One row per row of `docs`: doc_id and class_id, the smallest doc_id of the class, which is
    the document's own where nothing resembles it. Texts are linked when at least SIMILARITY of
    the longer one's words align; classes are what links connect. Case, punctuation and white
    space don't count. Null, empty and wordless texts are all alike. Other columns are ignored;
    a null doc_id counts as -1. `folder` is a new folder in shared storage.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), "text")
    schema = "doc_id long, words binary, size long, sketches array<long>"
    docs.mapInArrow(_sketched, schema).write.parquet(f"{folder}/sketches")
    sketched = spark.read.schema(schema).parquet(f"{folder}/sketches")

    first = sketched.groupBy("words").agg(F.min("doc_id").alias("first_id"))
    texts = sketched.join(first.withColumnRenamed("first_id", "doc_id"), ["doc_id", "words"]).dropDuplicates(["doc_id"])
    found = _groups(texts, docs, folder)

    named = first.join(found, F.col("first_id") == F.col("node"), "left")
    classes = named.select("words", F.coalesce("component", "first_id").alias("class_id"))
    return sketched.join(classes, "words").select("doc_id", "class_id")


def documents_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_copy_classes(spark.read.parquet(f"{data_dir}/documents.parquet"), scratch_path(spark, "near-copies"))
