"""Scans of input unlike what their models were trained on, and of long and repetitive input."""

from __future__ import annotations

import random
import string
import time
import uuid

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from velomart.llm import block_labeller, decontamination, license_rules, license_scan, quality, secret_model, secret_scan
from velomart.llm.html_blocks import blocks

WORDS = "the quick report about our new service shows that many people use it every day".split()
MIXED = string.ascii_letters + string.digits


def some(rng: random.Random, letters: str, n: int) -> str:
    return "".join(rng.choices(letters, k=n))


def share_with_secrets(texts: list[str]) -> float:
    model = secret_model.trained()
    found = 0
    for text in texts:
        known = secret_scan.base_spans(text)
        scores = model.scores([(text, a, b) for a, b in secret_scan.candidates(text, known)])
        found += bool(known) or bool((scores >= model.threshold).any())
    return found / len(texts)


# All credentials below are made up for the test.
@pytest.mark.parametrize("make", [
    lambda r: "ghp_" + some(r, MIXED, 36),
    lambda r: "AWS_SECRET_ACCESS_KEY=" + some(r, MIXED + "+/", 40),
    lambda r: "Authorization: Bearer " + some(r, MIXED, 32),
])
def test_keys_are_found(make):
    rng = random.Random(1)
    assert share_with_secrets([" ".join(rng.choices(WORDS, k=6)) + " " + make(rng) for _ in range(100)]) >= 0.95


@pytest.mark.parametrize("make", [
    lambda r: '<img src="data:image/png;base64,' + some(r, MIXED + "+/", 600) + '">',
    lambda r: "https://example.com/articles/" + some(r, MIXED, 22),
    lambda r: "device " + str(uuid.UUID(int=r.getrandbits(128))),
    lambda r: "-".join(r.choices(WORDS, k=6)),
    lambda r: r.choice(["internationalization", "Rechtsschutzversicherung", "getElementsByTagName"]),
])
def test_look_alikes_of_keys_are_passed_over(make):
    rng = random.Random(2)
    assert share_with_secrets([" ".join(rng.choices(WORDS, k=6)) + " " + make(rng) for _ in range(100)]) <= 0.1


def test_candidates_are_those_apart_from_what_rules_found():
    rng = random.Random(3)
    for _ in range(200):
        text = " ".join(some(rng, MIXED, rng.randint(10, 24)) for _ in range(12))
        known = sorted((a := rng.randrange(len(text)), 2, a + rng.randint(1, 40)) for _ in range(rng.randint(0, 5)))
        spans = [m.span() for m in secret_model.CANDIDATE.finditer(text) if not m[0].isalpha()]
        apart = [(a, b) for a, b in spans if not any(x < b and a < y for x, _, y in known)]
        assert [c for c in secret_scan.candidates(text, known) if not text[slice(*c)].isalpha()] == apart


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9), st.integers(1, 6), st.sampled_from("xyz")), max_size=12))
def test_suppression_takes_findings_by_priority(found):
    found = [(priority, a, a + n, label) for priority, a, n, label in found]
    taken: list[tuple[int, int, str]] = []
    for _, a, b, label in sorted(found, key=lambda f: (-f[0], f[1] - f[2], f[1], f[3])):
        if not any(x <= a and b <= y for x, y, _ in taken):
            taken.append((a, b, label))
    assert license_scan.suppress(found) == sorted(taken)


@pytest.mark.parametrize("label, words", [(r[0], r[-1]) for r in license_rules.NAMES + license_rules.SENTENCES])
def test_each_further_license_is_found_by_its_words(label, words):
    text = " ".join(w.rstrip("?").split("|")[0] for w in words.split())
    assert label in license_scan.scan(text)[5].split(",")


@pytest.mark.parametrize("text, label", [("MIT Licence", "mit"), ("GNU General Public Licence v3", "gpl-3"), ("Apache Licence 2.0", "apache-2.0")])
def test_the_other_spelling_of_license(text, label):
    assert label in license_scan.scan(text)[5].split(",")


def test_article_under_class_names_never_seen():
    rng = random.Random(4)
    for outer in ("<div class='story'>", "<div id='reportage'>", "<div class='kxq'>"):
        own = [" ".join(rng.choices(WORDS, k=rng.randint(20, 60))) + "." for _ in range(4)]
        article = outer + "".join(f"<div class='story-text'>{t}</div>" for t in own) + "</div>"
        page = blocks(f"<title>News</title><nav><ul><li><a href='/'>Home</a></li></ul></nav>{article}<footer>Copyright 2020</footer>")
        (scores,) = block_labeller.trained().label([page])
        assert [b.text for b, s in zip(page, scores) if s >= 0.5] == own


@pytest.mark.parametrize("page", ["<div class='x'>a " * 20_000, "<div>a</p></b>" * 20_000, "<table>" + "<tr><td>a</td></tr>" * 20_000])
def test_pages_of_many_blocks(page):
    own = blocks(page)
    assert [b.text for b in own] == ["a"] * 20_000
    assert len(block_labeller.trained().label([own, [], own[:5]])[0]) == 20_000


class Sent:
    def __init__(self, value: object) -> None:
        self.value = value


def found_items(items: list[tuple[int, str]], texts: list[str | None]) -> set[tuple[int, int]]:
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts, pa.string())})
    return {(r["doc_id"], r["item_id"]) for b in decontamination._search(Sent(items))(iter([batch])) for r in b.to_pylist()}


def test_items_with_shared_openings_are_found_as_by_comparing_all_windows():
    rng = random.Random(5)
    vocabulary = [some(rng, string.ascii_lowercase, 5) for _ in range(300)]
    items = [(i, "which of the following is true about " + " ".join(rng.choices(vocabulary, k=9))) for i in range(60)]
    texts: list[str | None] = [None, "", "which of the following is true about " * 50]
    for _, item in items:
        words = item.split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join([*rng.choices(vocabulary, k=20), *words, *rng.choices(vocabulary, k=20)]))
    windows = lambda text: {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
    expected = {(d, i) for d, text in enumerate(texts) for i, item in items if len(windows(item) & windows(text or "")) >= 0.8 * len(windows(item))}
    assert len(expected) > 20
    assert found_items(items, texts) == expected


def test_time_for_items_that_share_their_opening():
    rng = random.Random(6)
    items = [(i, "Which of the following is true about " + " ".join(some(rng, "abcdefghij", 6) for _ in range(8)) + "?") for i in range(2000)]
    text = " ".join("Which of the following is true of " + some(rng, "abcdefghij", 6) for _ in range(1500)) + " " + items[7][1]
    begun = time.process_time()
    assert found_items(items, [text]) == {(0, 7)}
    assert time.process_time() - begun < 5


def test_quality_tells_texts_apart_by_their_words_alone():
    rng = random.Random(7)
    words = [some(rng, string.ascii_lowercase, 6) for _ in range(600)]
    texts = [" ".join(rng.choices(words[:400] if i % 2 else words[200:], k=rng.randint(60, 300))) for i in range(1200)]
    labels = np.arange(1200) % 2
    model = quality.Model().fit(*quality.passages(pa.array(texts[:900])), labels[:900].astype(np.float32))
    assert ((model.score(pa.array(texts[900:])) >= 0.5) == labels[900:]).mean() >= 0.95
