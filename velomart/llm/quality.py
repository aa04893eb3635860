"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every passage is encoded
from its characters and words; gated attention, learned from the labels, says how much each one
counts; and the weighted sum of their codes is scored. So a bad stretch is noticed in a long
text that is good elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from velomart.llm.nn import Adam, sigmoid, started
from velomart.llm.words import codes_of, lots, pieces_by

#: Pieces in a passage: words, or parts of long ones.
PASSAGE = 128
#: Labelled documents that the model is fitted to, at most.
TRAINING_DOCUMENTS = 6000
EPOCHS, CODE = 40, 16
#: What is known of a passage: its counts, and the share of its words that fall into each hashed sort.
COUNTS, SORTS = 12, 256
FEATURES = COUNTS + SORTS
#: How much one sort of words varies at least; so rare words don't outweigh the counts.
LEAST_SPREAD = 0.02
#: A larger share of one sort says no more about words; repetition is among the counts.
MOST_SHARE = 0.04
#: Pieces of text with the white space after them. None has more than 15 characters of a kind, so
#: that four bits hold each count; characters of scripts without word blanks stand singly.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
PIECE = regex.compile(rf"(?:[{UNSPACED}]|[^\s{UNSPACED}]{{1,15}})\s{{0,15}}|\s{{1,15}}")
#: Kinds of characters counted in a piece.
KINDS = (str.isalpha, str.isupper, str.isdigit, "!?".__contains__, "#$%&*|<>{}[]\\^~@=_+".__contains__, ".,;:".__contains__, "\n".__contains__)

#: Characters that don't count at the ends of a word.
AROUND_WORDS = " \t\n\r\f\v.,;:!?()[]\"'"


def _counted(piece: str) -> list[int]:
    """A code for each piece: a hash of it above, and below it four bits for each kind of character."""
    out = []
    for part in PIECE.findall(piece) or [""]:
        code = xxh3_64_intdigest(part.lower().strip(AROUND_WORDS)) >> 32 << 32
        for i, kind in enumerate(KINDS):
            code |= sum(map(kind, part)) << 4 * i
        out.append(code)
    return out


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of `texts`, and how many each text has, at least one."""
    codes, starts = codes_of(texts, pieces_by(_counted))
    sizes = np.diff(starts)
    counts = -(-sizes // PASSAGE)
    text = np.repeat(np.arange(len(sizes)), sizes)
    passage = (np.cumsum(counts) - counts)[text] + (np.arange(len(codes)) - starts[text]) // PASSAGE
    n = int(counts.sum())
    length = np.bincount(passage, minlength=n)
    total = lambda values: np.bincount(passage, values, n)
    kinds = [total(((codes >> np.uint64(4 * i)) & np.uint64(15)).astype(float)) for i in range(len(KINDS))]
    word = codes >> np.uint64(32)
    distinct = np.bincount((np.unique(passage.astype("<u8") << np.uint64(32) | word) >> np.uint64(32)).astype(np.int64), minlength=n)
    again = np.concatenate([[False], (word[1:] == word[:-1]) & (passage[1:] == passage[:-1])])[: len(word)]
    letters = np.maximum(1, kinds[0])
    rows = [k / length for k in kinds] + [kinds[1] / letters, distinct / length, total(again.astype(float)) / length, np.log1p(length) / 5, np.ones(n)]
    out = np.empty((n, FEATURES), np.float32)
    out[:, :COUNTS] = np.column_stack(rows)
    sorts = np.bincount(passage * SORTS + (word % np.uint64(SORTS)).astype(np.int64), minlength=n * SORTS)
    out[:, COUNTS:] = np.minimum(sorts.reshape(n, SORTS) / length[:, None], MOST_SHARE)
    return out, counts


class Model:
    """Encoder, gated attention and score."""

    def __init__(self, seed: int = 0) -> None:
        self.rng = np.random.default_rng(seed)
        self.w = started(self.rng, code=(FEATURES, CODE), look=(CODE, CODE), gate=(CODE, CODE), heed=(CODE,)) | {"score": np.zeros(CODE, np.float32), "least": np.zeros(1, np.float32)}
        self.mean, self.spread = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)

    def forward(self, x: np.ndarray, counts: np.ndarray) -> tuple:
        w, bag = self.w, np.repeat(np.arange(len(counts)), counts)
        first = np.cumsum(counts) - counts
        code = np.tanh((x - self.mean) / self.spread @ w["code"])
        look, gate = np.tanh(code @ w["look"]), sigmoid(code @ w["gate"])
        heed = (look * gate) @ w["heed"]
        share = np.exp(heed - np.maximum.reduceat(heed, first)[bag])
        share /= np.add.reduceat(share, first)[bag]
        whole = np.add.reduceat(share[:, None] * code, first)
        return sigmoid(whole @ w["score"] + w["least"]), whole, share, code, look, gate, bag, first

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS) -> Model:
        if not len(labels):
            return self
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.spread[COUNTS:] += LEAST_SPREAD
        adam, starts = Adam(self.w, 0.01, 1e-4), np.cumsum(counts) - counts
        for _ in range(epochs):
            order = self.rng.permutation(len(labels))
            for lot in range(0, len(order), 64):
                own = order[lot : lot + 64]
                rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in own])
                self._learn(adam, x[rows], counts[own], labels[own])
        return self

    def _learn(self, adam: Adam, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
        w = self.w
        score, whole, share, code, look, gate, bag, first = self.forward(x, counts)
        d = ((score - labels) / len(labels)).astype(np.float32)
        d_whole = (d[:, None] * w["score"])[bag]
        d_share = (d_whole * code).sum(axis=1)
        d_heed = share * (d_share - np.add.reduceat(share * d_share, first)[bag])
        d_look = d_heed[:, None] * w["heed"] * gate * (1 - look**2)
        d_gate = d_heed[:, None] * w["heed"] * look * gate * (1 - gate)
        d_code = (share[:, None] * d_whole + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - code**2)
        adam.update({
            "score": whole.T @ d, "least": d.sum(keepdims=True), "heed": (look * gate).T @ d_heed,
            "look": code.T @ d_look, "gate": code.T @ d_gate, "code": ((x - self.mean) / self.spread).T @ d_code,
        })

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score per text; one without words gets what the model gives an empty passage."""
        x, counts = passages(texts)
        bare = counts == 0
        x = np.insert(x, np.cumsum(counts)[bare], 0, axis=0)
        return self.forward(x, np.maximum(1, counts))[0] if len(counts) else np.zeros(0)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is set aside for measuring: a third of all, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model to texts of `docs` that `labels` (doc_id, quality) marks 1 for good or 0 for bad.

    Documents held out are never used, and at most `most` others are, picked by a hash of their
    ids. Without any, every document scores 0.5.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").filter(~held_out()).select("doc_id", "quality")
    picked = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lots(batches, "text"):
            x, counts = passages(batch.column("text"))
            parts = [p.tobytes() for p in np.split(x, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(parts, pa.binary())], ["doc_id", "quality", "x"])

    kind = texts.schema
    rows = texts.select("doc_id", "quality", "text").mapInArrow(encode, f"doc_id {kind['doc_id'].dataType.simpleString()}, quality {kind['quality'].dataType.simpleString()}, x binary").collect()
    rows = sorted((r for r in rows if r["x"]), key=lambda r: (r["doc_id"], r["x"]))
    bags = [np.frombuffer(r["x"], np.float32).reshape(-1, FEATURES) for r in rows]
    x = np.concatenate(bags) if bags else np.zeros((0, FEATURES), np.float32)
    return Model().fit(x, np.array([len(b) for b in bags], int), np.array([r["quality"] for r in rows], np.float32))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Score every text of `docs` (doc_id, text): doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    A null text counts as empty; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lots(batches, "text"):
            score = sent.value.score(batch.column("text")).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = own.mapInArrow(run, "doc_id long, score double, predicted int")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores 0.5 or more."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lots(batches, "text"):
            yield batch.filter(pa.array(sent.value.score(batch.column("text")) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
