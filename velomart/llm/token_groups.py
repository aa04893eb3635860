"""Which tokens of two tokenizers stand for the same stretch of text, over a whole corpus.

Both token sequences of a text are merged by where their tokens end. Wherever a token of A and
one of B end at the same byte, a group closes; all A tokens of a group are linked with all its B
tokens. One state vector holds the two pointers of every text of a lot, long texts standing in
it in several stretches: each step moves all pointers at once, notes the links and cuts met, and
drops the stretches that have ended.

Counting in how many documents two ids are linked takes one shuffle of counts that each lot has
already added up, so that words found in every document cost no more than rare ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from velomart.llm.tokens import Encoder
from velomart.llm.words import Pieces, codes_of, lots, remembered
from velomart.session import scratch_path

#: A tokens that one row of the state vector passes; longer texts take several rows.
STRETCH = 256
#: Bytes of text worked on at once; arrays over tokens take some hundred times as much.
BYTES_AT_ONCE = 1 << 20
#: Lots in a row group. Spark reads up to 4,096 rows of a row group at once, and a lot takes megabytes.
LOTS_AT_ONCE = 8
#: An id pair as one number: the A id times this, plus the B id.
B_IDS = 1 << 20

BLANK = "▁"
#: What may follow an id where groups are written out.
MARKS = ",|;"


class Tokens(NamedTuple):
    """Ids of a lot of texts in a row, where each text starts, and the bytes up to each token's end."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Groups(NamedTuple):
    """Groups of a lot: how many each text has, and where each ends among the A and the B tokens."""

    counts: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


class Coders:
    """The two tokenizers; both see a text with a blank before it, and special tokens as plain text."""

    def __init__(self, byte_level: str, sentence_piece: str) -> None:
        self.a = Encoder(byte_level)
        self.a.tokenizer.encode_special_tokens = True
        letters = {letter: byte for byte, letter in self.a.pieces.letters.items()}
        self.a_bytes = _by_id({i: bytes(map(letters.__getitem__, entry)) for entry, i in self.a.tokenizer.get_vocab().items()})
        self.b = SentencePieceProcessor(model_file=sentence_piece)
        self.pieces = Pieces(self.b.encode)
        self.b_bytes = _by_id({i: self.piece_bytes(i) for i in range(self.b.get_piece_size())})
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.shown = pa.array([f"{i}{mark}" for i in ids for mark in MARKS], pa.large_string())

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(BLANK, " ").encode()

    def tokens_b(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """B ids of all texts and where each starts.

        No piece of the vocabulary holds a blank after another character, so what follows a single
        blank is coded by itself and remembered. Texts with blanks side by side are coded whole.
        """
        odd = pc.match_substring_regex(texts, "^ |  | $|^$").to_numpy(zero_copy_only=False)
        ids, starts = codes_of(pc.if_else(pa.array(odd), "", texts), self.pieces)
        if not odd.any():
            return ids, starts
        parts = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
        for i in np.flatnonzero(odd):
            parts[i] = np.array(self.b.encode(texts[int(i)].as_py()), "<u8")
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _by_id(entries: dict[int, bytes]) -> pa.Array:
    return pa.array([entries.get(i, b"") for i in range(max(entries) + 1)], pa.large_binary())


def coders(byte_level: str, sentence_piece: str) -> Coders:
    """The two tokenizers, kept while a Python worker codes text with them."""
    return remembered(Coders, byte_level, sentence_piece)


def _joined(entries: pa.Array, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes that the tokens of each text stand for."""
    taken = entries.take(pa.array(ids))
    bounds = np.frombuffer(taken.buffers()[1], "<i8")[: len(ids) + 1][starts]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(bounds), taken.buffers()[2]])


def coded(texts: pa.Array, coder: Coders) -> tuple[Tokens, Tokens]:
    """The tokens of A and B; none for a text that is null, empty, or not what either stands for."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    a, a_starts = coder.a.encode(spaced, 0)
    a, a_starts = np.delete(a, a_starts[1:] - 1), a_starts - np.arange(len(a_starts))
    b, b_starts = coder.tokens_b(texts)
    a_text, b_text = _joined(coder.a_bytes, a, a_starts), _joined(coder.b_bytes, b, b_starts)
    spaced = spaced.cast(pa.large_binary())
    whole = pc.and_(pc.and_(pc.equal(a_text, spaced), pc.equal(b_text, spaced)), pc.not_equal(texts, "")).to_numpy(zero_copy_only=False)
    return _only(whole, a, a_starts, coder.a_bytes), _only(whole, b, b_starts, coder.b_bytes)


def _only(kept: np.ndarray, ids: np.ndarray, starts: np.ndarray, entries: pa.Array) -> Tokens:
    """The tokens of the texts in `kept`; the others have none."""
    sizes = np.diff(starts)
    ids = ids[np.repeat(kept, sizes)].astype(np.int64)
    lengths = pc.binary_length(entries).to_numpy()
    return Tokens(ids, np.concatenate([[0], np.cumsum(np.where(kept, sizes, 0))]), np.cumsum(lengths[ids]))


def merged(a: Tokens, b: Tokens) -> tuple[Groups, np.ndarray, np.ndarray]:
    """The groups of a lot of texts, and the A and B tokens that were met together at some step.

    Equal texts have equal bytes in A and B, so ends can be compared over the whole lot.
    """
    sizes = np.diff(a.starts)
    rows = -(-sizes // STRETCH)
    first = np.repeat(np.cumsum(rows) - rows, rows)
    i = np.repeat(a.starts[:-1], rows) + (np.arange(rows.sum()) - first) * STRETCH
    stop = np.minimum(i + STRETCH, np.repeat(a.starts[1:], rows))
    # A stretch begins with the B token that reaches past the A token before it.
    j = np.searchsorted(b.ends, np.where(i > 0, a.ends[i - 1], 0), "right")
    met_a, met_b, cut_a, cut_b = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(i):
        met_a.append(i)
        met_b.append(j)
        x, y = a.ends[i], b.ends[j]
        cut = x == y
        cut_a.append(i[cut])
        cut_b.append(j[cut])
        i, j = i + (x <= y), j + (y <= x)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    a_ends, b_ends = np.sort(np.concatenate(cut_a)) + 1, np.sort(np.concatenate(cut_b)) + 1
    counts = np.diff(np.searchsorted(a_ends, a.starts, "right"))
    none = [np.zeros(0, np.int64)]
    return Groups(counts, a_ends, b_ends), np.concatenate(met_a or none), np.concatenate(met_b or none)


def links(a: Tokens, b: Tokens, groups: Groups, met_a: np.ndarray, met_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text and pair of ids that are linked in it: the text, the pair, and their links.

    Where a group has a single token on one side, the tokens met at the steps are all its links.
    In other groups the distinct ids of both sides are combined.
    """
    a_begin, b_begin = (np.concatenate([[0], ends[:-1]]) for ends in (groups.a_ends, groups.b_ends))
    many = (groups.a_ends - a_begin > 1) & (groups.b_ends - b_begin > 1)
    text = np.repeat(np.arange(len(groups.counts)), groups.counts)
    group = np.searchsorted(groups.a_ends, met_a, "right")
    plain = ~many[group]
    keys = [text[group[plain]] * (B_IDS * B_IDS) + a.ids[met_a[plain]] * B_IDS + b.ids[met_b[plain]]]
    times = [np.ones(len(keys[0]), np.int64)]

    def tally(tokens: Tokens, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = (end - begin)[many]
        at = np.repeat(begin[many] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        found, n = np.unique(np.repeat(np.flatnonzero(many), sizes) * B_IDS + tokens.ids[at], return_counts=True)
        return found // B_IDS, found % B_IDS, n

    (g, x, m), (h, y, n) = tally(a, a_begin, groups.a_ends), tally(b, b_begin, groups.b_ends)
    low, high = np.searchsorted(h, g, "left"), np.searchsorted(h, g, "right")
    partners = high - low
    u = np.repeat(np.arange(len(g)), partners)
    v = np.repeat(low - (np.cumsum(partners) - partners), partners) + np.arange(partners.sum())
    keys.append(text[g[u]] * (B_IDS * B_IDS) + x[u] * B_IDS + y[v])
    times.append(m[u] * n[v])

    key, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(key)
    key, times = key[order], times[order]
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[new] // (B_IDS * B_IDS), key[new] % (B_IDS * B_IDS), np.add.reduceat(times, new) if len(new) else times


def written(a: Tokens, b: Tokens, groups: Groups, shown: pa.Array) -> Iterator[str]:
    """Per text its groups, as `a1,a2|b1;a3|b2,b3`: A ids, then B ids, in order."""
    a_marks, b_marks = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    a_marks[groups.a_ends - 1], b_marks[groups.b_ends - 1] = MARKS.index("|"), MARKS.index(";")
    sizes = [np.diff(ends, prepend=0) for ends in (groups.a_ends, groups.b_ends)]
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    order[np.arange(len(a.ids)) + np.repeat(groups.b_ends - sizes[1], sizes[0])] = a.ids * len(MARKS) + a_marks
    order[np.arange(len(b.ids)) + np.repeat(groups.a_ends, sizes[1])] = b.ids * len(MARKS) + b_marks
    taken = shown.take(pa.array(order))
    bounds = np.frombuffer(taken.buffers()[1], "<i8")[a.starts + b.starts] if len(order) else np.zeros(len(a.starts), np.int64)
    everything = taken.buffers()[2].to_pybytes() if len(order) else b""
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield everything[start : max(start, end - 1)].decode()


#: What is kept of a lot until pairs are counted. `pairs` are its distinct pairs and `documents` the
#: lot's documents that hold each; a document's own pairs are `place`s in that list, `times` linked.
LOT = (
    "lot long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
    "sizes array<int>, place array<int>, times array<int>, pairs array<long>, documents array<int>"
)
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def token_groups(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    """The groups of every document of `docs` (doc_id, text): doc_id and groups, as `written`.

    `byte_level` and `sentence_piece` are the files of tokenizers A and B. A text that is null,
    empty, or not what the tokens of both stand for has no groups, and an empty string here.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coders(byte_level, sentence_piece)
        for batch in lots(batches, "text", at_once=BYTES_AT_ONCE):
            a, b = coded(batch.column("text"), coder)
            groups, _, _ = merged(a, b)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(written(a, b, groups, coder.shown), pa.string())], ["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, groups string")


def linked_tokens(docs: DataFrame, byte_level: str, sentence_piece: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """How the tokens of A and B are linked in `docs` (doc_id, text), by pair of ids and by document.

    The first table has one row per pair: a_id, b_id, documents (that hold the two linked) and
    best (whether no other B id is linked with this A id in more documents).

    The second has one row per row of `docs`: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair is best), count_sum (the documents of each link's pair, added up) and
    groups_sha256 (of the groups as `written`; empty without tokens). Texts without groups have
    zeros. Repeated rows count as documents of their own, a null doc_id stays null, and other
    columns are ignored. `folder` is a new folder in shared storage.
    """
    spark = docs.sparkSession

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task = coders(byte_level, sentence_piece), TaskContext.get().partitionId()
        for n, batch in enumerate(lots(batches, "text", at_once=BYTES_AT_ONCE)):
            a, b = coded(batch.column("text"), coder)
            groups, *met = merged(a, b)
            text, pair, times = links(a, b, groups, *met)
            pairs, place, documents = np.unique(pair, return_inverse=True, return_counts=True)
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in written(a, b, groups, coder.shown)]
            sizes = np.bincount(text, minlength=len(batch))
            row = [batch.column("doc_id"), np.diff(a.starts), np.diff(b.starts), groups.counts, digests, sizes, place, times, pairs, documents]
            yield pa.RecordBatch.from_pylist([dict(zip(kept.names, [task << 32 | n, *row]))], kept)

    kept = pa.schema([(name, _arrow(kind)) for name, kind in (column.split() for column in LOT.split(", "))])
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, LOT).write.option("parquet.block.row.count.limit", LOTS_AT_ONCE).parquet(f"{folder}/lots")
    of_lots = spark.read.schema(LOT).parquet(f"{folder}/lots").select("lot", "documents", F.posexplode("pairs").alias("place", "pair")).withColumn("documents", F.get("documents", "place"))
    counts = of_lots.groupBy("pair").agg(F.sum("documents").alias("documents"))
    a_id, b_id = F.shiftright("pair", B_IDS.bit_length() - 1), F.col("pair").bitwiseAND(B_IDS - 1)
    counts = counts.select("pair", a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "documents")
    most = counts.groupBy("a_id").agg(F.max("documents").alias("most"))
    counts.join(most, "a_id").select("pair", "a_id", "b_id", "documents", (F.col("documents") == F.col("most")).alias("best")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("pair long, a_id int, b_id int, documents long, best boolean").parquet(f"{folder}/pairs")

    def count(lot: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("place")
        documents, best = found["documents"].to_numpy(), found["best"].to_numpy()
        columns = {name: lot[name].combine_chunks().flatten() for name in lot.column_names if name != "lot"}
        place, times = columns["place"].to_numpy(), columns["times"].to_numpy().astype(np.int64)
        ends = np.cumsum(np.concatenate([[0], columns["sizes"].to_numpy()]))
        for name, share in (("n_links", times), ("n_best", times * best[place]), ("count_sum", times * documents[place])):
            columns[name] = pa.array(np.diff(np.concatenate([[0], np.cumsum(share)])[ends]))
        return pa.table({name: columns[name] for name in (c.split()[0] for c in COUNTED.split(", "))})

    wanted = of_lots.select("lot", "place", "pair").join(pairs, "pair").select("lot", "place", "documents", "best")
    stored = spark.read.schema(LOT).parquet(f"{folder}/lots").drop("pairs", "documents")
    counted = stored.groupBy("lot").cogroup(wanted.groupBy("lot")).applyInArrow(count, COUNTED)
    return pairs.drop("pair"), counted


def _arrow(kind: str) -> pa.DataType:
    inner = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.removeprefix("array<").removesuffix(">")]
    return pa.list_(inner) if kind.startswith("array<") else inner


def documents_linked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the tokens of the byte-level and the word-piece tokenizer in all documents."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return linked_tokens(docs, *files, scratch_path(spark, "linked-tokens"))[1]
