"""Groups and links of two tokenizers on made-up texts, against a plain merge of byte offsets."""

from __future__ import annotations

import gc
import hashlib
import os
import weakref
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.conftest import spark
from velomart.llm import tokens, token_groups, words
from velomart.session import scratch_path

__all__ = ["spark"]

# Made-up texts: null, empty, blanks, special tokens as text, a character that B cannot tell from a
# blank, several scripts, tokens of both sides that overlap, and a text of many stretches.
TEXTS = [
    None, "", " ", "  two  blanks ", "one", "one", "<|endoftext|> and </s> are text", "a▁b", "naïve café\n\n\tΣΑΣ 名前です 👍🏽 ٣٤",
    "=" * 700, "internationalisation unhappiness 123456789 misunderstandings " * 3, "The quick brown fox jumps over the lazy dog. " * 400,
    "zażółć gęślą jaźń " * 90, "x" * 3000,
]


def expected(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups by the offsets at which both tokenizers end a token."""
    letters = {letter: byte for byte, letter in tokens._byte_letters().items()}
    pieces = [b.id_to_piece(i) for i in b.encode(text or "")]
    sides = [
        [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids],
        [(b.piece_to_id(p), bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()) for p in pieces],
    ]
    if not text or any(b"".join(part for _, part in side) != f" {text}".encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at = 0
        ends.append([at := at + len(part) for _, part in side])
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for k, side in enumerate(sides):
        for (i, _), end in zip(side, ends[k]):
            groups[next(n for n, cut in enumerate(cuts) if cut >= end)][k].append(i)
    return groups


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def groups(files):
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    return [expected(text, a, b) for text in TEXTS]


def show(groups) -> str:
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with clashing extra columns."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, lot int, pairs string").repartition(3)


def test_groups_equal_a_plain_merge(docs, files, groups):
    found = dict(map(tuple, token_groups.token_groups(docs, *files).collect()))
    assert found == {i: show(g) for i, g in enumerate(groups)}
    assert any(len(a) > 1 and len(b) > 1 for g in groups for a, b in g)


def test_links_are_counted_over_all_documents(spark, docs, files, groups):
    linked = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    documents = Counter(pair for own in linked for pair in own)
    most = {}
    for (x, _), n in documents.items():
        most[x] = max(n, most.get(x, 0))
    pairs, counted = token_groups.linked_tokens(docs, *files, scratch_path(spark, "test"))
    assert {(r.a_id, r.b_id): (r.documents, r.best) for r in pairs.collect()} == {p: (n, n == most[p[0]]) for p, n in documents.items()}
    for row in counted.collect():
        g, own = groups[row.doc_id], linked[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert row.n_links == own.total()
        assert row.n_best == sum(n for p, n in own.items() if documents[p] == most[p[0]])
        assert row.count_sum == sum(n * documents[p] for p, n in own.items())
        assert row.groups_sha256 == (hashlib.sha256(show(g).encode()).hexdigest() if g else "")
    assert counted.count() == len(TEXTS)


def test_tables_without_tokens(spark, files):
    for rows in ([], [(None, None), (None, "")]):
        pairs, counted = token_groups.linked_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *files, scratch_path(spark, "test"))
        assert pairs.isEmpty()
        assert [tuple(r) for r in counted.collect()] == [(None, 0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_few_lots_are_read_at_once(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        docs = spark.createDataFrame([(i, f"made-up text {i}") for i in range(30)], "doc_id long, text string").coalesce(1)
        folder = scratch_path(spark, "lots")
        files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
        assert token_groups.linked_tokens(docs, *files, folder)[1].count() == 30
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = []
    for path in Path(folder.removeprefix("file:"), "lots").glob("*.parquet"):
        written = pq.ParquetFile(path).metadata
        groups += [written.row_group(i).num_rows for i in range(written.num_row_groups)]
    assert sum(groups) == 30
    assert max(groups) <= token_groups.LOTS_AT_ONCE


def test_a_worker_forgets_how_it_coded_text_before():
    earlier = weakref.ref(tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    words.pieces_by(words.plain_words)
    gc.collect()
    assert earlier() is None
