"""Packing of tokenised documents into fixed-length training sequences, in bounded space.

Each task keeps a fixed number of open windows. A document first fills whole windows of its
own; what remains of it goes to the open window it fits best. When it fits none, it tops up
the fullest, which is then emitted, and its last part opens a new window. The windows still
open when the tasks end are merged: laid end to end, cut into full windows, and the last
stretch of a merge into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.tokens import encoder
from velomart.llm.words import lots
from velomart.session import scratch_path

#: Windows that a task keeps open.
OPEN_WINDOWS = 32
#: Tasks whose left-over windows are merged together.
MERGED_TASKS = 32
#: Sequence numbers set aside for each task.
NUMBERS = 1 << 40

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces of documents in windows of `size` tokens; `emitted` holds finished ones."""

    def __init__(self, size: int, first_number: int, open_windows: int = OPEN_WINDOWS) -> None:
        self.size, self.number, self.most = size, first_number, open_windows
        self.open: list[tuple[int, list[tuple]]] = []  # used tokens, pieces
        self.emitted: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, tokens in pieces:
            self.emitted.append((doc, start, len(ids), zlib.crc32(ids), tokens, self.number, offset))
            offset += len(ids)
        self.number += 1

    def add(self, doc: int, ids: np.ndarray) -> None:
        tokens, at = len(ids), 0
        while tokens - at >= self.size:
            self.emit([(doc, at, ids[at : at + self.size], tokens)])
            at += self.size
        rest = tokens - at
        if not rest:
            return
        fits = [(self.size - used, i) for i, (used, _) in enumerate(self.open) if self.size - used >= rest]
        if not fits and len(self.open) >= self.most:
            used, pieces = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
            cut = at + self.size - used
            self.emit([*pieces, (doc, at, ids[at:cut], tokens)])
            at, rest = cut, tokens - cut
        if fits:
            _, i = min(fits)
            used, pieces = self.open.pop(i)
        else:
            used, pieces = 0, []
        pieces.append((doc, at, ids[at:].copy(), tokens))
        if used + rest == self.size:
            self.emit(pieces)
        else:
            self.open.append((used + rest, pieces))


def merge(pieces: list[tuple], size: int, first_number: int) -> list[tuple]:
    """Lay left-over pieces end to end and cut them into sequences that need no padding."""
    packer = Packer(size, first_number)
    left = sum(len(p[2]) for p in pieces)
    window, free = [], size if left >= size else 1 << (left.bit_length() - 1) if left else 0
    for doc, start, ids, tokens in pieces:
        at = 0
        while at < len(ids):
            taken = ids[at : at + free]
            window.append((doc, start + at, taken, tokens))
            at, free, left = at + len(taken), free - len(taken), left - len(taken)
            if not free:
                packer.emit(window)
                window, free = [], size if left >= size else 1 << (left.bit_length() - 1) if left else 0
    return packer.emitted


def pack(docs: DataFrame, tokenizer: str, folder: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the ids of `docs` (doc_id, text) into sequences of at most `size` tokens, a power of two.

    Every document ends with `end_id`; a null or empty text holds nothing else. The result has
    a row for each piece: doc_id, start (ids of the document before it), length, ids_crc32 (of
    its ids as little-endian 32-bit integers), doc_tokens, sequence_id and offset there. Each id
    lies in exactly one piece. Equal doc_ids are packed as separate documents. `folder` is a new
    folder in shared storage for the packed pieces, so that texts are tokenised once.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        packer, encode = Packer(size, task * NUMBERS), encoder(tokenizer).encode
        for batch in lots(batches, "text"):
            ids, starts = encode(batch.column("text"), end_id)
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), starts[:-1], starts[1:]):
                packer.add(doc, ids[a:b])
            yield rows(packer.emitted, task)
            packer.emitted = []
        left = [(doc, start, len(ids), 0, tokens, None, None, ids.tobytes()) for _, pieces in packer.open for doc, start, ids, tokens in pieces]
        yield rows(left, task)

    def rows(pieces: list[tuple], task: int) -> pa.RecordBatch:
        columns = list(zip(*((*p, None)[:8] for p in pieces))) or [()] * 8
        arrays = [pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.binary())]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([task] * len(pieces), pa.int32())], [*NAMES, "ids", "task"])

    def join(key: tuple, left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["task", "doc_id", "start"])
        pieces = [(d, s, np.frombuffer(i, "<u4"), t) for d, s, i, t in zip(left["doc_id"], left["start"], left["ids"], left["doc_tokens"])]
        return pd.DataFrame(merge(pieces, size, -(int(key[0]) + 1) * NUMBERS), columns=NAMES)

    docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), "text").mapInArrow(
        place, f"{PIECE}, ids binary, task int"
    ).write.parquet(folder)
    placed = docs.sparkSession.read.schema(f"{PIECE}, ids binary, task int").parquet(folder)
    left = placed.filter(F.col("sequence_id").isNull())
    merged = left.groupBy(F.floor(F.col("task") / MERGED_TASKS)).applyInPandas(join, PIECE)
    return placed.filter(F.col("sequence_id").isNotNull()).select(*NAMES).unionByName(merged)


NAMES = [c.split()[0] for c in PIECE.split(", ")]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_table(spark.read.parquet(f"{data_dir}/documents.parquet"))


def pack_table(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, tokenizer, scratch_path(docs.sparkSession, "packed"))
