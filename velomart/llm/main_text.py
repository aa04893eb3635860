"""Extract the main text of web pages: the article without what surrounds it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.block_labeller import PAGES_AT_ONCE, trained
from velomart.llm.html_blocks import blocks


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): page_id, url, text and n_chars, its length.

    `text` has the blocks that the block labeller takes for main text, in page order, with a
    line break between. It is empty where html is null, empty or has no such block. Other
    columns are ignored.
    """
    labeller = pages.sparkSession.sparkContext.broadcast(trained())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for lot in range(0, len(batch), 4 * PAGES_AT_ONCE):
                split = [blocks(h or "") for h in batch.column("html").slice(lot, 4 * PAGES_AT_ONCE).to_pylist()]
                for own, scores in zip(split, labeller.value.label(split)):
                    texts.append("\n".join(b.text for b, s in zip(own, scores) if s >= 0.5))
            text = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text, pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return own.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def pages_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
