"""A recurrent network that tells a page's main text from what surrounds it.

A bidirectional LSTM reads a page's blocks in order, each as the elements it stands in and
its words, so that a block is judged with the whole page in view. It is trained when first
needed, on pages composed at random from the usual parts of web pages.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from velomart.llm.html_blocks import PATHS, Block, blocks
from velomart.llm.nn import Adam, sigmoid, started
from velomart.llm.words import codes_of, pieces_by, plain_words

WORDS, HIDDEN = 64, 16
PAGES_AT_ONCE = 64
#: Blocks labelled at once, counting each page as long as the longest; only a longer page takes more.
BLOCKS_AT_ONCE = 16_384
TRAINING_PAGES, EPOCHS = 1000, 5

#: Containers of main text, and elements inside them.
MAIN = ("article", "main", "main><article", 'div class="content"', 'div class="post-body"', 'div id="article-text"', 'section class="entry-content"', 'div role="main"')
TEXTS = ("p", "p", "p", "p", "p", "h1", "h2", "h3", "blockquote", "ul><li", "ol><li", "pre", "table><tr><td", "div", "figure><figcaption", "section><p")
#: Parts of a page that aren't its main text, and elements inside them.
AROUND = (
    "nav", 'div class="menu"', 'ul class="navigation"', "header", 'div id="site-header"', 'div class="breadcrumbs"', "footer", 'div class="page-footer"',
    "aside", 'div class="sidebar"', 'div class="widget"', 'div class="ad"', 'div class="ads banner"', 'div class="advert"', 'div class="advertisement"',
    'div class="sponsored promo"', 'div class="cookie-notice"', 'div id="consent"', 'div class="notice"', 'div class="alert"', 'div class="newsletter subscribe"',
    "form", "form><label", "form><button", 'section class="comments"', 'div id="comments"><div class="comment"', 'ol class="comment-list"><li', 'div class="related"',
    'div class="share social"', 'div class="popup modal"', 'div class="disqus reply"',
)
INSIDE = ("", "", "p", "p", "ul><li", "div", "h3", "span")


#: A name in a path above.
NAMED = re.compile(r' (?:class|id|role)="[^"]*"')


def _made_up(rng: np.random.Generator) -> str:
    return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6))


def _element(path: str, text: str) -> str:
    tags = path.split("><") if path else []
    return "".join(f"<{t}>" for t in tags) + text + "".join(f"</{t.split()[0]}>" for t in reversed(tags))


def sample_page(rng: np.random.Generator) -> tuple[str, list[int]]:
    """A page composed at random, and for each of its blocks whether it is main text."""
    labels: list[int] = []
    strange = rng.random() < 0.5

    def unnamed(path: str) -> str:
        """The path as a site with names of its own has it, or with none."""
        name = lambda m: rng.choice(["", f' class="{_made_up(rng)}"', f' class="{_made_up(rng)}-{_made_up(rng)}"', f' id="{_made_up(rng)}"'])
        return NAMED.sub(name, path)

    def text(most: int, label: int) -> str:
        labels.append(label)
        return " ".join(f"{n:x}" for n in rng.integers(0, 1 << 24, rng.integers(1, most))) + "."

    def around() -> str:
        part, inner, linked = rng.choice(AROUND), rng.choice(INSIDE), rng.random() < 0.4
        made = [_element(inner, f"<a href='/x'>{t}</a>" if linked else t) for t in (text(25, 0) for _ in range(rng.integers(1, 5)))]
        if inner in ("", "span"):
            labels[len(labels) - len(made) + 1 :] = []
        return _element(part, " ".join(made))

    out = [f"<!DOCTYPE html><html><head><title>{text(9, 0)}</title></head><body>"]
    out += [around() for _ in range(rng.integers(0, 5))]
    body, often = [], rng.choice([0, 0.5, 1]) if strange else 0
    usual = f'div class="{_made_up(rng)}-{_made_up(rng)}"' + rng.choice(["", "", "><p"])
    for _ in range(rng.choice([1, 2, 4, 9, 20])):
        body.append(_element(usual if rng.random() < often else rng.choice(TEXTS), text(60, 1)))
        if rng.random() < 0.08:
            body.append(around())
    bare = rng.random() < 0.1
    out.append("".join(body) if bare else _element(unnamed(rng.choice(MAIN[3:])) if strange else rng.choice(MAIN), "".join(body)))
    out += [around() for _ in range(rng.integers(0, 5))]
    return "".join(out), labels


def features(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all blocks in a row: the row of `paths` each stands in, `paths` itself, and word features."""
    every = [b for page in pages for b in page]
    known = {p: i for i, p in enumerate(dict.fromkeys(b.path for b in every))}
    bits = np.frombuffer(b"".join(p.to_bytes(PATHS // 8, "little") for p in known), np.uint8)
    paths = np.unpackbits(bits, bitorder="little").reshape(-1, PATHS).astype(np.float32)
    codes, starts = codes_of(pa.array([b.text for b in every], pa.large_string()), pieces_by(plain_words))
    sizes = np.diff(starts)
    block = np.repeat(np.arange(len(every)), sizes)
    words = np.bincount(block * WORDS + (codes % np.uint64(WORDS)).astype(np.int64), minlength=len(every) * WORDS).reshape(-1, WORDS)
    extra = np.column_stack([np.log1p(sizes) / 5, [b.linked for b in every]])
    return np.array([known[b.path] for b in every]), paths, np.hstack([words / np.maximum(1, sizes)[:, None], extra]).astype(np.float32)


def _run(inputs: np.ndarray, mask: np.ndarray, recur: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """One direction: states for each step and page, and what the way back needs when learning."""
    h = c = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    out, kept = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
    for t in range(len(inputs)):
        a = inputs[t] + h @ recur
        gates, new = sigmoid(a[:, : 3 * HIDDEN]), np.tanh(a[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        before, held = h, c
        c = (f * held + i * new) * mask[t]
        squashed = np.tanh(c)
        h = out[t] = o * squashed * mask[t]
        if learning:
            kept.append((i, f, o, new, held, squashed, before))
    return out, kept


def _run_back(d_out: np.ndarray, mask: np.ndarray, recur: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    d_in, d_recur = np.empty((*d_out.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(recur)
    d_h = d_c = np.zeros(d_out.shape[1:], np.float32)
    for t in range(len(d_out) - 1, -1, -1):
        i, f, o, new, held, squashed, before = kept[t]
        d_h = (d_h + d_out[t]) * mask[t]
        d_c = (d_c + d_h * o * (1 - squashed**2)) * mask[t]
        d = np.hstack([d_c * new * i * (1 - i), d_c * held * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)])
        d_in[t], d_h, d_c = d, d @ recur.T, d_c * f
        d_recur += before.T @ d
    return d_in, d_recur


class Labeller:
    """Weights of the network, and how to train and apply it."""

    def __init__(self, seed: int = 0) -> None:
        self.rng = np.random.default_rng(seed)
        self.w = started(self.rng, path=(PATHS, 8 * HIDDEN), word=(WORDS + 2, 8 * HIDDEN), bias=(8 * HIDDEN,), ahead=(HIDDEN, 4 * HIDDEN), back=(HIDDEN, 4 * HIDDEN), out=(2 * HIDDEN,), least=(1,))
        self.w["path"] *= 4

    def _layout(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of blocks by step and page, forwards and backwards, and which steps exist."""
        step, last = np.arange(max(1, sizes.max()))[:, None], np.cumsum(sizes)
        mask = step < sizes
        ahead = np.where(mask, last - sizes + step, 0)
        return ahead, np.where(mask, last - 1 - step, 0), mask

    def _forward(self, path: np.ndarray, paths: np.ndarray, words: np.ndarray, sizes: np.ndarray, learning: bool = False) -> tuple:
        inputs = (paths @ self.w["path"])[path] + words @ self.w["word"] + self.w["bias"]
        ahead, back, mask = self._layout(sizes)
        on = mask[:, :, None].astype(np.float32)
        states = np.zeros((len(path), 2 * HIDDEN), np.float32)
        kept = []
        for order, name, half in ((ahead, "ahead", 0), (back, "back", 1)):
            out, own = _run(inputs[:, half * 4 * HIDDEN : (half + 1) * 4 * HIDDEN][order], on, self.w[name], learning)
            states[order[mask], half * HIDDEN : (half + 1) * HIDDEN] = out[mask]
            kept.append((order, name, own))
        return sigmoid(states @ self.w["out"] + self.w["least"]), states, kept, on, mask

    def train(self, pages: int = TRAINING_PAGES, epochs: int = EPOCHS) -> Labeller:
        made = []
        while len(made) < pages:
            page, labels = sample_page(self.rng)
            if len(own := blocks(page)) == len(labels):
                made.append((own, labels))
        adam = Adam(self.w, 0.01)
        for _ in range(epochs):
            self.rng.shuffle(made)
            for lot in range(0, pages, 32):
                own = made[lot : lot + 32]
                self._learn(adam, [b for b, _ in own], np.concatenate([x for _, x in own]))
        return self

    def _learn(self, adam: Adam, pages: list[list[Block]], labels: np.ndarray) -> None:
        path, paths, words = features(pages)
        scores, states, kept, on, mask = self._forward(path, paths, words, np.array([len(p) for p in pages]), learning=True)
        d = ((scores - labels) / len(pages)).astype(np.float32)
        d_states, d_inputs = d[:, None] * self.w["out"], np.zeros((len(path), 8 * HIDDEN), np.float32)
        gradients = {"out": states.T @ d, "least": d.sum(keepdims=True)}
        for half, (order, name, own) in enumerate(kept):
            d_in, gradients[name] = _run_back(d_states[:, half * HIDDEN : (half + 1) * HIDDEN][order], on, self.w[name], own)
            d_inputs[order[mask], half * 4 * HIDDEN : (half + 1) * 4 * HIDDEN] = d_in[mask]
        d_paths = np.zeros((len(paths), 8 * HIDDEN), np.float32)
        np.add.at(d_paths, path, d_inputs)
        gradients |= {"path": paths.T @ d_paths, "word": words.T @ d_inputs, "bias": d_inputs.sum(axis=0)}
        adam.update(gradients)

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Per page and block the chance that it is main text."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: -len(pages[i]))
        while order:
            at_once = min(PAGES_AT_ONCE, max(1, BLOCKS_AT_ONCE // len(pages[order[0]])))
            own, order = order[:at_once], order[at_once:]
            sizes = np.array([len(pages[i]) for i in own])
            scores = self._forward(*features([pages[i] for i in own]), sizes)[0]
            for i, part in zip(own, np.split(scores, np.cumsum(sizes)[:-1])):
                out[i] = part
        return out


@lru_cache(maxsize=1)
def trained() -> Labeller:
    """The labeller, trained once in the life of a process."""
    return Labeller().train()
