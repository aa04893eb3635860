"""Licence detection by ordered signature rules.

Rules whose keyword does not occur in a text are never tried. Findings are taken from the
highest priority down, and one that lies inside a finding already taken is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import re
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.license_rules import Rule, build_rules, phrase, short_names
from velomart.llm.words import lots

#: Phrases that are always counted, wherever they stand, and their labels.
BASE_PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, findings array<struct<label:string,first_word:long,n_words:long>>"


@lru_cache(maxsize=1)
def _rules() -> tuple[list[tuple[bytes, list[Rule]]], list[tuple[str, re.Pattern]], np.ndarray]:
    rules = [(keyword, list(own)) for keyword, own in groupby(build_rules(), key=lambda r: r.keyword)]
    inside = np.zeros(256, bool)
    inside[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
    return rules, [(label, re.compile(phrase(words))) for label, words in BASE_PHRASES], inside


def suppress(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Of findings (priority, start, end, label), those not inside one taken before them, in text order.

    They are taken from the highest priority down, longer ones first. Whatever may contain a
    finding begins no later, so one pass in text order for each priority is enough.
    """
    taken: list[tuple[int, int, str]] = []
    for _, level in groupby(sorted(found, key=lambda f: -f[0]), key=lambda f: f[0]):
        spans = sorted([(a, -b, False, label) for a, b, label in taken] + [(a, -b, True, label) for _, a, b, label in level])
        taken, reach = [], -1
        for start, end, fresh, label in spans:
            if not fresh or -end > reach:
                taken.append((start, -end, label))
            reach = max(reach, -end)
    return sorted(taken)


def scan(text: str) -> tuple:
    """The findings of one text, as in the rows of `scan_licenses` after doc_id."""
    rules, base, inside = _rules()
    raw = text.encode("utf-8", "surrogatepass").lower()
    letters = inside[np.frombuffer(raw, np.uint8)]
    starts = letters.copy()
    starts[1:] &= ~letters[:-1]
    n_words = int(np.count_nonzero(starts))
    places, found = [], short_names(raw)
    if b"license" in raw:
        places = [(m.start(), label) for label, pattern in base for m in pattern.finditer(raw)]
    for keyword, own in rules:
        if keyword in raw:
            found += [(r.priority, *m.span(), r.label) for r in own for m in r.pattern.finditer(raw)]
    if not found and not places:
        return n_words, 0, None, None, "", "", 0.0, []
    words = np.flatnonzero(starts)
    at = np.searchsorted(words, [p for p, _ in places])
    taken = suppress(found)
    base_labels = {label for _, label in places}
    labels = base_labels | {label for _, _, label in taken}
    covered = sum(int(np.searchsorted(words, b) - np.searchsorted(words, a)) for a, b, _ in taken)
    findings = [{"label": label, "first_word": int(np.searchsorted(words, a)), "n_words": int(np.searchsorted(words, b) - np.searchsorted(words, a))} for a, b, label in taken]
    return (
        n_words, len(places), int(at.min()) if places else None, int(at.max()) if places else None,
        ",".join(sorted(base_labels)), ",".join(sorted(labels)), min(1.0, covered / max(1, n_words)), findings,
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan every text of `docs` (doc_id, text; null counts as empty) for licences.

    One row per row of `docs`: doc_id; n_words; the number of places with one of the base
    phrases and the first and last word where one starts (null if none); base_labels and all
    labels, sorted and comma-joined; score, the share of words inside findings; and the findings
    with their labels and places. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in lots(batches, "text"):
            columns = zip(*[scan(t or "") for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def documents_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
