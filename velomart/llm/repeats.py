"""Runs of words that repeat with a fixed period, as templates, logs and stuck text generators leave them.

A run is a stretch in which every word equals the one a period later, that no neighbouring word
extends, and that holds its shortest period several times. So each of its words occurs several
times, too: words that are rarer in a segment of the text split it, and what is left is split
again until nothing is too rare. Few segments survive in ordinary text.

The lags of the survivors are scanned in steps of doubling windows. Within a run, a window at
least as long as the period is found again exactly one period later, so a stretch of windows
with the same lag to their next occurrence is a run. This takes time in proportion to a
segment's length times its logarithm, also where a text is one long run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from velomart.llm.words import codes_of, lots, pieces_by

#: How often a run holds its period, and how many words it has, at least.
TIMES = 4
WORDS = 6


def spaced_words(piece: str) -> list[int]:
    """Codes of what stands between blanks, tabs and line breaks."""
    return [xxh3_64_intdigest(word) for word in piece.encode().split()]


def _occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indices in order of their keys, which of them begin a new key, and each index's key as a rank."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(new) - 1
    return order, new, rank


def surviving(names: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions left when rare words have split all segments, and for each the last of its segment.

    `names` are the words as small numbers, `segment` rises from segment to segment.
    """
    at, names_in_all, done = np.arange(len(names)), names.max(initial=0) + 1, [(np.zeros(0, np.int64),) * 2]
    while len(at):
        begins = np.flatnonzero(np.diff(segment, prepend=-1))
        sizes = np.diff(begins, append=len(at))
        _, new, rank = _occurrences(segment * names_in_all + names[at])
        often = np.diff(np.flatnonzero(new), append=len(at))[rank] >= TIMES
        stable = np.repeat(np.logical_and.reduceat(often, begins), sizes)
        done.append((at[stable], at[np.repeat(begins + sizes - 1, sizes)][stable]))
        # What is left of the others falls into new segments at its gaps.
        left = often & ~stable
        at, segment = at[left], segment[left]
        begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        sizes = np.diff(begins, append=len(at))
        long = np.repeat(sizes >= WORDS, sizes)
        at, segment = at[long], np.repeat(np.arange(len(begins)), sizes)[long]
    at, last = (np.concatenate(part) for part in zip(*done))
    order = np.argsort(at)
    return at[order], last[order]


def runs_of(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run in texts that begin at `starts`, in this order."""
    names = np.unique(codes, return_inverse=True)[1]
    at, last = surviving(names, np.repeat(np.arange(len(starts) - 1), np.diff(starts)))
    end = np.zeros(len(codes), np.int64)
    end[at] = last + 1
    window, windows, found = 1, np.zeros(len(codes), np.int64), [np.zeros((3, 0), np.int64)]
    windows[at] = _occurrences(last * (names.max(initial=0) + 1) + names[at])[2]
    while len(at):
        order, new, _ = _occurrences(windows[at])
        lag = np.zeros(len(at), np.int64)
        lag[order[:-1]] = np.where(new[1:], 0, np.diff(at[order]))
        # Shorter periods were found with shorter windows; for longer ones this window is too short.
        lag[(lag <= window // 2) | (lag > window)] = 0
        begins = np.flatnonzero((np.diff(lag, prepend=0) != 0) | (np.diff(at, prepend=-2) != 1))
        period = lag[begins]
        length = np.diff(begins, append=len(at)) - 1 + period + window
        run = (period > 0) & (length >= np.maximum(WORDS, TIMES * period))
        found.append(np.stack([at[begins], length, period])[:, run])
        at = at[at + 2 * window <= end[at]]
        windows[at] = _occurrences(windows[at] * len(codes) + windows[at + window])[2]
        window *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


RUNS = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in lots(batches, "text"):
        codes, starts = codes_of(batch.column("text"), pieces_by(spaced_words))
        start, length, period = runs_of(codes, starts)
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change)[:-1] == 0
        texts = []
        for text, a, b in zip(batch.column("text"), starts[:-1], starts[1:]):
            words = (text.as_py() or "").encode().split()
            texts.append(b" ".join(words if kept[a:b].all() else compress(words, kept[a:b])).decode())
        bounds = np.searchsorted(start, starts)
        first = starts[np.searchsorted(starts, start, "right") - 1]
        runs = pa.StructArray.from_arrays([pa.array(start - first), pa.array(length), pa.array(period)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of each text of `docs` (doc_id, text) and keep only their first period.

    One row per row of `docs`: doc_id; runs, each with its first word (from 0), length and shortest
    period in words, by first word, then period; collapsed, the words that are left, with single
    blanks between them. Words are what stands between blanks, tabs and line breaks. A null or
    empty text has no runs and an empty result. Repeated rows are kept, other columns ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_collapsed, f"doc_id {kind}, {RUNS}")


def summarised(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with most repeats, and digests of all and of what is left.

    Of equally long ones, in periods, the first run counts, then that with the shortest period. Its
    columns start, length, period and exponent_milli (thousandths of a period) are null without runs.
    """
    def better(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    found = collapse_runs(docs).withColumn("best", F.aggregate("runs", none, better))
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
