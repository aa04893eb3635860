"""Find test items in a corpus, also those asked again with other numbers, names or units.

Texts are turned into templates: numbers, units of measure and names become placeholders of
their type. Five-word windows of the templates are looked up in those of the test items, and so
are windows of the plain words, as a copy may have other capitals. Where
a document holds enough of an item's windows close together, the words behind the placeholders
are compared: a copy with other parameters replaces each of them in the same way throughout.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from velomart.llm.alignment import rising
from velomart.llm.words import WINDOW, WORD, codes_of, lots, pieces_by, windows_of

#: Share of an item's windows that a document must hold.
COVERAGE = 0.8
#: Words of test items that one pass over the documents looks for; more take further passes.
ITEM_WORDS_AT_ONCE = 4_000_000

#: Units of measure and of money, as words.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds ounce ounces "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years degree degrees percent dollar dollars cent cents euro euros mph kmh watt watts volt volts".split()
)
#: What a word is, in the lowest bits of its code.
NUMBER, UNIT, TITLE, ENDS = 1, 2, 4, 8
FLAGS = np.uint64(15)
PLACEHOLDERS = {"number": np.uint64(16), "unit": np.uint64(32), "name": np.uint64(48)}


def _code(word: str) -> int:
    kind = NUMBER if word[0].isdigit() else UNIT if word.lower() in UNITS else TITLE if word.istitle() else 0
    return xxh3_64_intdigest(word.lower()) & ~15 | kind


def _coded(piece: str) -> list[int]:
    """Codes of a piece's words: a hash of the word in lower case, and the flags above."""
    if piece.isascii() and piece.isalpha():
        return [_code(piece)]
    found = list(WORD.finditer(piece))
    gaps = [piece[m.end() : following.start() if following else None] for m, following in zip(found, [*found[1:], None])]
    return [_code(m[0]) | (ENDS if regex.search(r"[.!?:\n]", gap) else 0) for m, gap in zip(found, gaps)]


def templates(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template words, and whether each is a placeholder. A capital that opens a sentence is no name."""
    opens = np.concatenate([[True], (codes[:-1] & np.uint64(ENDS)) > 0]) if len(codes) else np.zeros(0, bool)
    opens[starts[:-1][starts[:-1] < len(codes)]] = True
    words = codes & ~FLAGS
    number, unit = (codes & np.uint64(NUMBER)) > 0, (codes & np.uint64(UNIT)) > 0
    name = ((codes & np.uint64(TITLE)) > 0) & ~opens
    out = np.select([number, unit, name], list(PLACEHOLDERS.values()), words)
    return out, number | unit | name


def _windows(words: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes, and which windows hold at least two plain words and so say something."""
    filled = np.concatenate([[0], np.cumsum(~slots)])
    return windows_of(words), filled[WINDOW:] - filled[:-WINDOW] >= 2 if len(words) >= WINDOW else np.zeros(0, bool)


def _holding(slots: np.ndarray) -> np.ndarray:
    """Which windows hold a placeholder."""
    filled = np.concatenate([[0], np.cumsum(slots)])
    return filled[WINDOW:] > filled[:-WINDOW] if len(slots) >= WINDOW else np.zeros(0, bool)


def _equal(among: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash begins in sorted ones, and how often it is there."""
    lo, hi = (np.searchsorted(among, hashes, side) for side in ("left", "right"))
    return lo, hi - lo


def _ranges(lo: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each `lo` on, `n` of them, in a row."""
    return np.repeat(lo - (np.cumsum(n) - n), n) + np.arange(n.sum())


class Items:
    """The windows of a block of test items, by hash and by item."""

    def __init__(self, rows: list[tuple[int, str]]) -> None:
        codes, starts = codes_of(pa.array([t for _, t in rows], pa.string()), pieces_by(_coded))
        words, slots = templates(codes, starts)
        self.ids, self.values, self.slots, self.starts = [i for i, _ in rows], codes & ~FLAGS, slots, starts
        hashes, tells = _windows(words, slots)
        item = np.repeat(np.arange(len(rows)), np.diff(starts))[: len(hashes)]
        inside = np.arange(len(hashes)) + WINDOW <= starts[item + 1]
        telling = np.bincount(item[inside & tells], minlength=len(rows))
        # An item of placeholders alone is looked for by its plain words only.
        at, plain = np.flatnonzero(inside & tells), np.flatnonzero(inside & (tells | (telling[item] == 0)))
        self.windows = np.bincount(item[plain], minlength=len(rows))
        plain = plain[_holding(slots)[plain]]
        hashes, at = np.concatenate([hashes[at], windows_of(self.values)[plain]]), np.concatenate([at, plain])
        self.hashes, ranks, often = np.unique(hashes, return_inverse=True, return_counts=True)
        # All windows by item, to verify one that may be there.
        order = np.argsort(item[at], kind="stable")
        self.ranks, self.places = ranks[order], at[order]
        self.first = np.searchsorted(item[at][order], np.arange(len(rows) + 1))
        # Who lacks all of an item's rarest windows, one more than it may lack, doesn't hold it.
        # So only these are looked up, and openings that many items share lead to none of them.
        rarity = np.zeros(len(codes), np.int64)
        np.maximum.at(rarity, at, often[ranks])
        own = np.unique(at)
        own = own[np.lexsort((rarity[own], item[own]))]
        nth = np.arange(len(own)) - np.searchsorted(item[own], item[own])
        telling = np.zeros(len(codes), bool)
        telling[own[nth <= (1 - COVERAGE) * self.windows[item[own]] + 1e-9]] = True
        order = np.argsort(ranks, kind="stable")
        order = order[telling[at[order]]]
        self.sought = item[at][order]
        self.sought_first = np.searchsorted(ranks[order], np.arange(len(self.hashes) + 1))
        self.short = {}
        for size in range(1, WINDOW):
            own = np.flatnonzero(np.diff(starts) == size)
            if len(own):
                phrases = windows_of(self.values, size)[starts[own]]
                order = np.argsort(phrases, kind="stable")
                self.short[size] = phrases[order], own[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def find(self, words: np.ndarray, values: np.ndarray, slots: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """Texts with items they may hold, and where windows of both are equal: positions in text and item.

        Windows are compared as templates and by their plain words.
        """
        hashes, plain = windows_of(words), windows_of(values)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        other = np.flatnonzero(self.seen[plain >> np.uint64(42)] & _holding(slots))
        at, hashes = np.concatenate([at, other]), np.concatenate([hashes[at], plain[other]])
        rank, known = _equal(self.hashes, hashes)
        doc = np.searchsorted(starts, at, "right") - 1
        known = (known > 0) & (at + WINDOW <= starts[doc + 1])
        keys = doc[known] * len(self.hashes) + rank[known]
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[known][order]
        held = np.unique(keys)
        if not len(held):
            return
        doc, rank = np.divmod(held, len(self.hashes))
        n = self.sought_first[rank + 1] - self.sought_first[rank]
        pairs = np.unique(np.repeat(doc, n) * len(self.ids) + self.sought[_ranges(self.sought_first[rank], n)])
        for d, i in zip(*(x.tolist() for x in np.divmod(pairs, len(self.ids)))):
            own = slice(self.first[i], self.first[i + 1])
            lo, n = _equal(keys, d * len(self.hashes) + self.ranks[own])
            if np.count_nonzero(n) >= COVERAGE * self.windows[i]:
                yield d, i, sorted(set(zip(at[_ranges(lo, n)].tolist(), np.repeat(self.places[own], n).tolist())))

    def find_short(self, values: np.ndarray, starts: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """Where texts first hold items shorter than a window: text and item, position and size."""
        out: dict[tuple[int, int], tuple[int, int]] = {}
        for size, (phrases, items) in self.short.items():
            lo, n = _equal(phrases, windows_of(values, size))
            at = np.flatnonzero(n)
            doc = np.searchsorted(starts, at, "right") - 1
            whole = at + size <= starts[doc + 1]
            doc, at = doc[whole], at[whole]
            _, first = np.unique(doc * (len(phrases) + 1) + lo[at], return_index=True)
            for d, a in zip(doc[first].tolist(), at[first].tolist()):
                for item in items[lo[a] : lo[a] + n[a]].tolist():
                    out.setdefault((d, item), (a, size))
        return out


def _in_order(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of matches in the order of both texts, each word standing for one other only."""
    found = sorted(found, key=lambda f: (f[0], -f[1]))
    out: list[tuple[int, int]] = []
    for i in rising(np.array([p for _, p in found])):
        at, place = found[i]
        if not out or at - out[-1][0] == place - out[-1][1] or min(at - out[-1][0], place - out[-1][1]) >= WINDOW:
            out.append((at, place))
    return out


def _replaced(doc: np.ndarray, found: list[tuple[int, int]], items: Items) -> dict[int, set[int]]:
    """What the document has for each number, unit and name of the item."""
    put = defaultdict(set)
    for p, d in {(p + k, d + k) for d, p in found for k in range(WINDOW) if items.slots[p + k]}:
        put[int(items.values[p])].add(int(doc[d]))
    return put


def _occurrence(doc: np.ndarray, found: list[tuple[int, int]], items: Items, item: int) -> tuple[float, int, int, int] | None:
    """The best stretch of a document that holds an item: coverage, first word, slots, changed slots."""
    size = int(items.starts[item + 1] - items.starts[item])
    best, lo, inside = None, 0, defaultdict(int)
    for hi, (at, place) in enumerate(found):
        inside[place] += 1
        while at - found[lo][0] > 1.25 * size:
            inside[found[lo][1]] -= 1
            if not inside[found[lo][1]]:
                del inside[found[lo][1]]
            lo += 1
        least = max(COVERAGE, best[0] + 1e-9 if best else 0)
        if len(inside) < least * int(items.windows[item]):
            continue
        # A template that the item repeats matches in several places, of which one is right: that
        # with the same words, or else that in the same order.
        stretch = found[lo : hi + 1]
        for choose in (list, lambda f: [(d, p) for d, p in f if (doc[d : d + WINDOW] == items.values[p : p + WINDOW]).all()], _in_order):
            own = choose(stretch)
            coverage = len({p for _, p in own}) / int(items.windows[item])
            put = _replaced(doc, own, items) if coverage >= least else {}
            if coverage >= least and all(len(v) == 1 for v in put.values()):
                best = coverage, own[0][0], len(put), sum(v != {k} for k, v in put.items())
                break
    return best


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Test items of `items` (item_id, text) that stand in texts of `docs` (doc_id, text).

    One row per document and item found there: doc_id, item_id, coverage (share of the item's
    windows), first_word (where it begins), slots (different numbers, units and names in the
    item), changed_slots (those that the document replaces) and item_words, the item's length:
    a short one may well stand in a text by chance. A null or empty text holds nothing. An item of fewer than five words is looked for as a whole phrase, and one of
    placeholders alone by its own words; capitals don't count in either.
    Repeated rows are each reported; other columns are ignored. Items are few beside documents:
    the pass over the documents is repeated for each ITEM_WORDS_AT_ONCE words of items.
    """
    spark = docs.sparkSession
    words = items.select(F.sum(F.size(F.split(F.coalesce("text", F.lit("")), r"\s+")))).first()[0] or 0
    blocks = 1 + words // ITEM_WORDS_AT_ONCE
    schema = "doc_id long, item_id long, coverage double, first_word long, slots long, changed_slots long, item_words long"
    out = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = [(r["item_id"], r["text"] or "") for r in own.select("item_id", "text").orderBy("item_id").collect()]
        found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_search(spark.sparkContext.broadcast(rows)), schema)
        out = found if out is None else out.unionByName(found)
    return out


def _search(sent):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(sent.value)
        for batch in lots(batches, "text"):
            codes, starts = codes_of(batch.column("text"), pieces_by(_coded))
            (words, slots), values = templates(codes, starts), codes & ~FLAGS
            ids, rows = batch.column("doc_id"), []
            for d, i, found in items.find(words, values, slots, starts):
                if best := _occurrence(values, found, items, i):
                    rows.append((ids[d].as_py(), items.ids[i], best[0], best[1] - int(starts[d]), *best[2:], int(items.starts[i + 1] - items.starts[i])))
            for (d, i), (a, size) in items.find_short(values, starts).items():
                own = items.slots[items.starts[i] : items.starts[i + 1]]
                rows.append((ids[d].as_py(), items.ids[i], 1.0, a - int(starts[d]), len(set(values[a : a + size][own].tolist())), 0, size))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.float64(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "coverage", "first_word", "slots", "changed_slots", "item_words"])

    return search


def documents_with_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
