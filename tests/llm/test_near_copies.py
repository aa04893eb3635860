"""Near copies among made-up texts, against an alignment of all pairs."""

from __future__ import annotations

import random

import numpy as np

from tests.conftest import spark
from velomart.llm import alignment, near_copies
from velomart.session import scratch_path

__all__ = ["spark"]


def edited(rng: random.Random, words: list[int], share: float) -> list[int]:
    """A copy in which about this share of the words is dropped, replaced or preceded by another."""
    out = []
    for word in words:
        edit = rng.random() < share and rng.choice(("drop", "replace", "add"))
        out += [] if edit == "drop" else [rng.randrange(10**6)] if edit == "replace" else [rng.randrange(10**6), word] if edit == "add" else [word]
    return out


def classes(spark, texts: list[list[int]]) -> list[int]:
    docs = spark.createDataFrame([(i, " ".join(map(str, t))) for i, t in enumerate(texts)], "doc_id long, text string")
    return [c for _, c in sorted(map(tuple, near_copies.near_copy_classes(docs, scratch_path(spark, "test")).collect()))]


def test_scattered_edits_against_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for n in range(500):
        words = [rng.randrange(10**6) for _ in range(rng.randrange(60, 400))]
        texts += [words, edited(rng, words, 0.26 * n / 500)]
    pairs = [(2 * i, 2 * i + 1) for i in range(500)]
    similar = [alignment.similarity(np.array(texts[a], "<u8"), np.array(texts[b], "<u8"), 0.8) >= 0.8 for a, b in pairs]
    found = classes(spark, texts)
    linked = [found[a] == found[b] for a, b in pairs]
    assert sum(similar) > 300 and len(set(found)) == len(texts) - sum(linked)
    assert not any(l and not s for l, s in zip(linked, similar))
    assert sum(linked) >= 0.9 * sum(similar)


def test_texts_that_share_a_passage_meet_few_others(spark):
    rng = random.Random(6)
    passage = [rng.randrange(10**6) for _ in range(234)]
    # Each text is passage and own words; every tenth has a copy. Longer ones with small ids quote whole texts.
    own = [passage + [rng.randrange(10**6) for _ in range(66)] for _ in range(400)]
    copies = [edited(rng, t, 0.05) for t in own[::10]]
    quoting = [own[0] + [rng.randrange(10**6) for _ in range(90)] for _ in range(60)]
    texts = quoting + own + copies
    found = classes(spark, texts)
    expected = {60 + 10 * i: 460 + i for i in range(40)}
    assert sum(found[a] == found[b] for a, b in expected.items()) >= 39
    assert len(set(found)) >= len(texts) - 40
