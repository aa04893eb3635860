"""Find credentials in texts: three fixed kinds by rule, and others by a character network."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.secret_model import CANDIDATE, trained
from velomart.llm.words import lots

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "model")

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_model long, scores array<double>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Findings by rule, as (start, kind, end); kinds are counted in the order of KINDS."""
    out = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if ("=" in text or ":" in text) and any(map(text.lower().__contains__, ASSIGNED_WORDS)):
        out += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    return sorted(out)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Further strings that may be secrets, apart from what the rules have found."""
    out, following, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while following < len(known) and known[following][0] < m.end():
            reach = max(reach, known[following][2])
            following += 1
        # Letters of one case are a word: chance hardly makes such a key of this length.
        if reach <= m.start() and not (m[0].isalpha() and (m[0][1:].islower() or m[0].isupper())):
            out.append(m.span())
    return out


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan every text of `docs` (doc_id, text; null counts as empty) for secrets.

    One row per row of `docs`: doc_id; how many findings there are by rule of each kind and, as
    n_model, by the network; base_sha256, a digest of those by rule; and spans, all of them as
    kind:start:end in characters, in text order; and scores, the chance the network gives each
    of them. The network only adds findings: what a rule finds stays. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trained())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in lots(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spans = [base_spans(t) for t in texts]
            found = [(i, t, *span) for i, t in enumerate(texts) for span in [*spans[i], *((a, 3, b) for a, b in candidates(t, spans[i]))]]
            judged: list[list[tuple]] = [[] for _ in texts]
            for (i, _, start, kind, end), score in zip(found, model.scores([(t, a, b) for _, t, a, _, b in found]).tolist()):
                if kind < 3 or score >= model.threshold:
                    judged[i].append((start, kind, end, score))
            every = [sorted(j) for j in judged]
            columns = [[sum(k == kind for _, k, _ in s) for s in spans] for kind in range(3)]
            columns += [[hashlib.sha256(_written(s).encode()).hexdigest() for s in spans], [_written([x[:3] for x in s]) for s in every]]
            columns += [[sum(x[1] == 3 for x in s) for s in every], [[x[3] for x in s] for s in every]]
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
