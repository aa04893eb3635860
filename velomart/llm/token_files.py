"""Token ids of a corpus in compact binary files: patched frame-of-reference blocks.

Ids stand in ascending document order, 1,024 to a block. A block stores its smallest id, and
the differences from it bit-packed at a width that fits nine tenths of them; the high bits of
the others follow as exceptions (position and value). An index of block starts at the end of
the file lets a reader fetch any range of tokens without decoding what lies before it.

A file is: block after block; then the index (per block its byte position, and per document
its id and token count); then a 32-byte tail (index position, blocks, documents, tokens).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.llm.shared_files import as_uri, new_file, one_task_each, open_file
from velomart.llm.tokens import encoder
from velomart.llm.words import lots
from velomart.session import scratch_path

#: Ids in a block.
BLOCK = 1024
#: Share of a block's ids that must fit its packed width.
FITTING = 0.9
#: Blocks packed or decoded at once.
BLOCKS_AT_ONCE = 512
HEAD = np.dtype([("count", "<u2"), ("width", "u1"), ("exception_width", "u1"), ("exceptions", "<u2"), ("spare", "<u2"), ("minimum", "<u4")])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values below 2**width as rows of little-endian 64-bit words."""
    lanes = values.reshape(len(values), BLOCK // 64, 64).astype("<u8")
    words = np.zeros((len(values), BLOCK // 64, width), "<u8")
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        words[:, :, word] |= lanes[:, :, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, :, word + 1] |= lanes[:, :, i] >> np.uint64(64 - shift)
    return words.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(len(words), BLOCK // 64, width)
    lanes = np.zeros((len(words), BLOCK // 64, 64), "<u8")
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        lanes[:, :, i] = words[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[:, :, i] |= words[:, :, word + 1] << np.uint64(64 - shift)
    return lanes.reshape(len(words), BLOCK) & np.uint64((1 << width) - 1)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of `ids`; only the last may hold fewer than BLOCK."""
    if not len(ids):
        return []
    rows = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids[-1], ids.dtype)]).reshape(-1, BLOCK)
    least = rows.min(axis=1)
    above = rows - least[:, None]
    widths = np.array([int(v).bit_length() for v in np.partition(above, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)]])
    out: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        packed = _pack(above[own] & np.uint32((1 << int(width)) - 1), int(width))
        high = above[own] >> np.uint32(width) if width < 32 else np.zeros_like(above[own])
        for at, words, rest in zip(own, packed, high):
            where = np.flatnonzero(rest)
            size = 2 if rest.max() < 1 << 16 else 4
            count = BLOCK if at < len(rows) - 1 or not len(ids) % BLOCK else len(ids) % BLOCK
            head = np.array([(count, width, size, len(where), 0, least[at])], HEAD)
            out[at] = head.tobytes() + words.tobytes() + where.astype("<u2").tobytes() + rest[where].astype(f"<u{size}").tobytes()
    return out


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at `starts` in `data`."""
    heads = [np.frombuffer(data, HEAD, 1, s)[0] for s in starts]
    widths = np.array([h["width"] for h in heads], int)
    rows = np.empty((len(heads), BLOCK), "<u4")
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        words = np.stack([np.frombuffer(data, "<u8", BLOCK // 64 * width, starts[i] + HEAD.itemsize) for i in own])
        rows[own] = _unpack(words, int(width))
    for row, head, start in zip(rows, heads, starts):
        if n := int(head["exceptions"]):
            at = start + HEAD.itemsize + BLOCK // 8 * int(head["width"])
            where = np.frombuffer(data, "<u2", n, at)
            row[where] |= np.frombuffer(data, f"<u{head['exception_width']}", n, at + 2 * n).astype("<u4") << np.uint32(head["width"])
        row += head["minimum"]
    return rows.reshape(-1)[: (len(heads) - 1) * BLOCK + int(heads[-1]["count"])] if heads else rows.reshape(-1)


def write_file(folder: str, parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[str, int, int]:
    """One file from parts of (document ids, their token counts, all their ids in a row)."""
    starts, docs, counts, held, at, total = [], [], [], np.zeros(0, "<u4"), 0, 0
    with new_file(folder, ".ids") as (uri, out):
        def put(ids: np.ndarray) -> None:
            nonlocal at
            for lot in range(0, len(ids), BLOCK * BLOCKS_AT_ONCE):
                for block in encode_blocks(ids[lot : lot + BLOCK * BLOCKS_AT_ONCE]):
                    starts.append(at)
                    at += len(block)
                    out.write(block)

        for doc_ids, sizes, ids in parts:
            docs.append(doc_ids)
            counts.append(sizes)
            total += len(ids)
            held = np.concatenate([held, ids])
            whole = len(held) // BLOCK * BLOCK
            put(held[:whole])
            held = held[whole:]
        put(held)
        docs, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (docs, counts))
        for part in (np.array(starts, "<i8"), docs.astype("<i8"), counts.astype("<i8"), np.array([at, len(starts), len(docs), total], "<i8")):
            out.write(part.tobytes())
    return uri, len(docs), total


def read_index(source) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Byte positions of the blocks, document ids, their token counts, and where blocks end."""
    size = source.size()
    source.seek(size - 32)
    at, blocks, docs, _ = np.frombuffer(source.read(32), "<i8")
    source.seek(int(at))
    whole = np.frombuffer(source.read(size - 32 - int(at)), "<i8")
    return whole[:blocks], whole[blocks : blocks + docs], whole[blocks + docs :], int(at)


def read_tokens(source, first: int, count: int) -> np.ndarray:
    """Tokens `first` to `first + count` of a file, decoding only the blocks that hold them."""
    starts, _, _, end = read_index(source)
    lo, hi = first // BLOCK, min(len(starts), -(-(first + count) // BLOCK))
    if count <= 0 or lo >= hi:
        return np.zeros(0, "<u4")
    stop = int(starts[hi]) if hi < len(starts) else end
    source.seek(int(starts[lo]))
    ids = decode_blocks(source.read(stop - int(starts[lo])), starts[lo:hi] - starts[lo])
    return ids[first - lo * BLOCK :][:count]


def _checksums(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per lot of documents: ids, tokens before each in the file, token counts, CRC-32 of the ids."""
    with open_file(uri) as source:
        starts, docs, counts, end = read_index(source)
        ends = np.cumsum(counts)
        sums, doc, running, at = np.zeros(len(docs), np.int64), 0, 0, 0
        for lot in range(0, len(starts), BLOCKS_AT_ONCE):
            own = starts[lot : lot + BLOCKS_AT_ONCE]
            stop = int(starts[lot + len(own)]) if lot + len(own) < len(starts) else end
            source.seek(int(own[0]))
            data = memoryview(decode_blocks(source.read(stop - int(own[0])), own - own[0])).cast("B")
            begin, at = at, at + len(data) // 4
            while doc < len(docs) and begin < at:
                upto = min(int(ends[doc]), at)
                running = zlib.crc32(data[len(data) - 4 * (at - begin) : len(data) - 4 * (at - upto)], running)
                begin = upto
                if upto == ends[doc]:
                    sums[doc], running, doc = running, 0, doc + 1
    yield docs, ends - counts, counts, sums


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode `docs` (doc_id, text) and write their ids in ascending doc_id order.

    Every document ends with `end_id`, a null or empty text holding nothing else. Other columns
    are ignored; repeated doc_ids stand side by side. The result, stored beside the files, lists
    them in order: part, path, n_docs, n_tokens. An empty table makes no file.
    """
    spark, folder = docs.sparkSession, as_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        first = next(batches, None)
        if first is None:
            return

        def lot(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, starts = encode(batch.column("text"), end_id)
            return batch.column("doc_id").to_numpy(), np.diff(starts), ids

        uri, n_docs, n_tokens = write_file(f"{folder}/files", map(lot, lots(chain([first], batches), "text")))
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [uri], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long").write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def read_token_documents(parts: DataFrame) -> DataFrame:
    """Per document of the files that `parts` lists: doc_id, start, n_tokens, ids_crc32.

    `start` counts the tokens of all documents before it, over all files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for docs, starts, counts, sums in _checksums(row["path"]):
                    columns = (docs, starts + row["before"], counts, sums)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so this running total is small however large the corpus is.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = parts.select("part", "path", before.alias("before"))
    return one_task_each(files, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of `documents` and report every document as read back from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_documents(write_token_files(docs, tokenizer, scratch_path(spark, "token-files")))
