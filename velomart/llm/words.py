"""Words of whole batches of texts as 64-bit codes, and hashes of word windows.

A text is cut at blanks; each distinct piece is broken into words once and its codes are
remembered, so that a batch is put together with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

#: Runs of letters, marks and digits; characters of scripts without word blanks count singly.
WORD = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]|[\p{L}\p{M}\p{N}]+")
#: Pieces that a Python worker remembers, for the way to code them that it used last.
REMEMBERED_PIECES = 400_000
#: Bytes of text worked on at once; only a longer text of its own takes more.
BYTES_AT_ONCE = 4 << 20
#: Pieces put together at once.
PIECES_AT_ONCE = 500_000
#: Words of a window.
WINDOW = 5


class Pieces(dict):
    """Codes of one blank-separated piece of text, packed; `make` computes them when first met."""

    def __init__(self, make: Callable[[str], list[int]]) -> None:
        self.make = make

    def __missing__(self, piece: str) -> bytes:
        codes = np.array(self.make(piece), "<u8").tobytes()
        if len(self) < REMEMBERED_PIECES:
            self[piece] = codes
        return codes


@lru_cache(maxsize=1)
def remembered(make: Callable, *args):
    """`make(*args)`, kept for later tasks of a Python worker until something else takes its place.

    Workers outlive a job. All ways to code text share this one place, so that what a worker
    remembers of the pieces of text doesn't add up over the jobs it has served.
    """
    return make(*args)


def pieces_by(make: Callable[[str], list[int]]) -> Pieces:
    """What this worker remembers of pieces coded by `make`."""
    return remembered(Pieces, make)


def lots(batches: Iterator[pa.RecordBatch], *columns: str, at_once: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text, so that arrays over words stay small; none is empty."""
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        edges = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // at_once)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def plain_words(piece: str) -> list[int]:
    return [xxh3_64_intdigest(w) for w in WORD.findall(piece.lower())]


def codes_of(texts: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """All word codes of `texts` in a row, and where each text starts (one entry more than texts).

    A null text has no words.
    """
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
    bounds = lists.offsets.to_numpy()
    flat, codes, counts = lists.flatten(), [np.zeros(0, "<u8")], [np.zeros(1, np.int64)]
    for at in range(0, len(flat), PIECES_AT_ONCE):
        part = flat.slice(at, PIECES_AT_ONCE).dictionary_encode()
        known = list(map(pieces.__getitem__, part.dictionary.to_numpy(zero_copy_only=False)))
        index = part.indices.to_numpy()
        size = np.fromiter(map(len, known), np.int64, len(known)) // 8
        made = size[index]
        shift = (np.cumsum(size) - size)[index] - (np.cumsum(made) - made)
        codes.append(np.frombuffer(b"".join(known), "<u8")[np.repeat(shift, made) + np.arange(made.sum())])
        counts.append(made)
    return np.concatenate(codes), np.cumsum(np.concatenate(counts))[bounds - bounds[0]]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows_of(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash of the `size` words that start at each position; none where too few follow."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, "<u8")
    for i in range(size):
        out = mix(out + codes[i : i + n] + np.uint64(i + 1))
    return out
