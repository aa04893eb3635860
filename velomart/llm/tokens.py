"""Token ids of whole texts, by the `tokenizers` library, a word at a time.

Byte-level and word-level BPE never merge across a single blank, so a text is the
concatenation of its blank-separated pieces. Each distinct piece is encoded once and its ids
are remembered; a batch of texts is then assembled with array operations. Texts in which
blanks touch other white space are encoded whole, so ids always equal `Tokenizer.encode`.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from velomart.llm.words import remembered

#: How byte-level BPE splits text into pretokens (the published pattern).
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces that a Python worker remembers; further ones are encoded each time they occur.
REMEMBERED_PIECES = 600_000
#: Pieces assembled at once, which bounds the memory of a batch.
PIECES_AT_ONCE = 400_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def _packed(ids) -> bytes:
    return array("I", ids).tobytes()


class _Pieces(dict):
    """Ids of one piece that follows a blank, packed; None where its surroundings matter."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        made = json.loads(tokenizer.to_str())
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.special = [t["content"] for t in made["added_tokens"]]
        self.keeps_blanks = made["normalizer"] is None
        pattern = BYTE_LEVEL_PATTERN if self.keeps_blanks else made["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern).findall
        self.closing = {mark: self.pretoken(mark) for mark in ".,"}

    def pretoken(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(self.letters)
        return _packed([t.id for t in self.tokenize(shown)])

    def __missing__(self, piece: str) -> bytes | None:
        if piece[:-1].isalpha() and piece[-1] in self.closing:
            return self[piece[:-1]] + self.closing[piece[-1]]
        if self.keeps_blanks and (not piece or piece[0].isspace() or piece[-1].isspace()):
            return None
        if piece and max(piece) <= "\xff" and not any(s in piece for s in self.special):
            spaced = " " + piece if self.keeps_blanks else piece.lower()
            ids = self.pretoken(spaced) if piece.isalpha() else b"".join(map(self.pretoken, self.split(spaced)))
        else:
            ids = _packed(self.tokenizer.encode(" " + piece, add_special_tokens=False).ids)
        if len(self) < REMEMBERED_PIECES:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes batches of texts with one tokenizer file."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.model._resize_cache(0)
        self.pieces = _Pieces(self.tokenizer)

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts` in a row, each text followed by `end_id`, and where each text starts.

        A null text counts as empty. The second array has one entry more than there are texts.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lists = pc.split_pattern(texts, " ")
        bounds = lists.offsets.to_numpy()
        bounds = bounds - bounds[0]
        flat = lists.flatten()
        firsts, ids, counts = bounds[:-1], [], []
        for at in range(0, len(flat), PIECES_AT_ONCE):
            part = flat.slice(at, PIECES_AT_ONCE).dictionary_encode()
            index = part.indices.to_numpy().copy()
            known = list(map(self.pieces.__getitem__, part.dictionary.to_numpy(zero_copy_only=False)))
            odd = np.array([k is None for k in known])
            known = [k or b"" for k in known]
            lead = slice(*np.searchsorted(firsts, (at, at + len(index))))
            index[firsts[lead] - at] = np.arange(len(known), len(known) + lead.stop - lead.start)
            known += [self.whole(flat[int(i)].as_py()) for i in firsts[lead]]
            if odd.any() and np.append(odd, np.zeros(lead.stop - lead.start, bool))[index].any():
                return self._whole(texts, end_id)
            size = np.fromiter(map(len, known), np.int64, len(known)) // 4
            pool = np.frombuffer(b"".join(known), "<u4")
            made = size[index]
            shift = (np.cumsum(size) - size)[index] - (np.cumsum(made) - made)
            ids.append(pool[np.repeat(shift, made) + np.arange(made.sum())])
            counts.append(made)
        before = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
        return _with_ends(np.concatenate(ids) if ids else np.zeros(0, "<u4"), before[bounds], end_id)

    def _whole(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts that can't all be put together from pieces: halves are tried again."""
        if len(texts) == 1:
            ids = np.frombuffer(self.whole(texts[0].as_py()), "<u4")
            return _with_ends(ids, np.array([0, len(ids)]), end_id)
        half = len(texts) // 2
        (a, x), (b, y) = self.encode(texts[:half], end_id), self.encode(texts[half:], end_id)
        return np.concatenate([a, b]), np.concatenate([x, y[1:] + x[-1]])


def _with_ends(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, starts[1:], end_id).astype("<u4", copy=False), starts + np.arange(len(starts))


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept while a Python worker codes text with it."""
    return remembered(Encoder, path)
