"""Runs of repeated words in made-up texts, against a search that tries every place and period."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import spark
from velomart.llm import repeats

__all__ = ["spark"]


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """All runs by comparing every word with the one a period later."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q) and (i, j + q - i) not in found:
                found[i, j + q - i] = q
            i = j + 1
    return sorted((i, size, q) for (i, size), q in found.items())


def runs(texts: list[list[int]]) -> list[tuple[int, int, int]]:
    starts = np.cumsum([0, *map(len, texts)])
    return list(zip(*(x.tolist() for x in repeats.runs_of(np.array(sum(texts, []), "<u8"), starts))))


blocks = st.lists(st.integers(0, 3), max_size=6)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.tuples(blocks, st.integers(1, 9)), max_size=5), max_size=4))
def test_runs_equal_brute_force(parts):
    texts = [sum((block * times for block, times in text), []) for text in parts]
    starts = np.cumsum([0, *map(len, texts)]).tolist()
    assert runs(texts) == [(i + first, size, q) for text, first in zip(texts, starts) for i, size, q in brute_force(text)]


def test_runs_of_long_periods():
    rng = random.Random(3)
    texts = [[rng.randrange(50) for _ in range(p)] * 5 for p in (31, 32, 33, 64, 65, 100)]
    starts = np.cumsum([0, *map(len, texts)]).tolist()
    assert runs(texts) == [(i + first, size, q) for text, first in zip(texts, starts) for i, size, q in brute_force(text)]


def test_long_repetitive_texts_take_time_in_proportion():
    def seconds(n: int) -> float:
        rng = np.random.default_rng(1)
        codes = np.tile(rng.integers(0, 1000, n // 5).astype("<u8"), 5)
        began = time.perf_counter()
        assert [x.tolist() for x in repeats.runs_of(codes, np.array([0, n]))] == [[0], [n], [n // 5]]
        return time.perf_counter() - began

    seconds(10_000)
    assert seconds(1_000_000) < 40 * max(0.05, seconds(100_000))


def test_only_the_first_period_is_kept(spark):
    # Made-up rows: null, empty and odd texts, repeated rows, and a column with a clashing name.
    texts = [None, "", " \n ", "a b", "a b", "go \t" * 7 + "on", "x " + "one two\n" * 5 + "one end", "é è\x1c " * 6, "w " * 200_000]
    rows = {r.doc_id: r for r in repeats.collapse_runs(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")).collect()}
    assert [rows[i].collapsed for i in range(9)] == ["", "", "", "a b", "a b", "go on", "x one two end", "é è\x1c", "w"]
    assert [[tuple(run) for run in rows[i].runs] for i in range(9)] == [[]] * 5 + [[(0, 7, 1)], [(1, 11, 2)], [(0, 6, 1)], [(0, 200_000, 1)]]


def test_the_summary_names_the_run_with_most_repeats(spark):
    text = "a b " * 4 + "- " + "c d " * 5 + "c = " + "e f " * 5 + "e"
    docs = spark.createDataFrame([(1, text), (2, "plain"), (3, None)], "doc_id long, text string")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    first, plain, none = (tuple(r) for r in repeats.summarised(docs).orderBy("doc_id").collect())
    assert first == (1, 3, 9, 11, 2, 5500, sha("0,8,2\n9,11,2\n21,11,2\n"), sha("a b - c d = e f"))
    assert plain == (2, 0, None, None, None, None, sha(""), sha("plain"))
    assert none == (3, 0, None, None, None, None, sha(""), sha(""))


def test_an_empty_table_has_no_rows(spark):
    assert repeats.summarised(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
