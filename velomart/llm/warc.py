"""Web archives: write pages as WARC records, and make whole-file gzip archives seekable.

Crawlers often compress an archive as one stream, which can only be read from its start. The
normaliser inflates such a file once, writes every record again as a gzip member of its own,
and puts an index of offsets beside the new archive, so that any record can be fetched alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.shared_files import as_uri, new_file, one_task_each, open_file, open_stream
from velomart.session import scratch_path

#: Bytes read or inflated at once.
CHUNK = 1 << 20
COMPRESSION = 6
#: Date of records whose capture time is not known.
NO_DATE = "1970-01-01T00:00:00Z"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit names the page that has its payload and carries only HTTP headers."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {NO_DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[6:6] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def inflate(source) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, a chunk at a time."""
    stream = zlib.decompressobj(31)
    while data := source.read(CHUNK):
        while data:
            if stream.eof:
                stream = zlib.decompressobj(31)
            yield stream.decompress(data, CHUNK)
            data = stream.unused_data if stream.eof else stream.unconsumed_tail
    if not stream.eof:
        yield stream.flush()


def headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k.strip()}


def normalise(source, out) -> list[tuple[str, int, int]]:
    """Write each record of the gzip file `source` to `out` as a member of its own.

    Returns record id, offset and length of the members. A record is passed on in chunks, so
    memory doesn't grow with its size; an archive cut off inside a record ends before it.
    """
    chunks, held, at, index = inflate(source), b"", 0, []
    while True:
        while b"\r\n\r\n" not in held and (more := next(chunks, None)) is not None:
            held += more
        head, found, held = held.lstrip(b"\r\n").partition(b"\r\n\r\n")
        if not found:
            return index
        fields = headers(head)
        left = int(fields["content-length"]) + 4
        member, start = zlib.compressobj(COMPRESSION, wbits=31), at
        at += out.write(member.compress(head + found))
        while left:
            if not held and (held := next(chunks, None)) is None:
                return index
            at += out.write(member.compress(held[:left]))
            held, left = held[left:], left - min(left, len(held))
        at += out.write(member.flush())
        index.append((fields["warc-record-id"], start, at - start))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html, refers_to) as archives of one gzip stream each.

    The result, stored beside the archives, lists them: part, path.
    """
    folder = as_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with new_file(f"{folder}/files", ".warc.gz") as (uri, out):
            stream = zlib.compressobj(COMPRESSION, wbits=31)
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                    page, url, html, refers_to = (v.as_py() for v in row)
                    out.write(stream.compress(record(page, url, (html or "").encode(), refers_to)))
            out.write(stream.flush())
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [uri]})

    pages.mapInArrow(write, "part int, path string").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.schema("part int, path string").parquet(f"{folder}/list")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Make the archives that `archives` lists (part, path) seekable; lists the new ones and their indexes.

    An index has a line for each record: its id, offset and length, with tabs between.
    """
    folder = as_uri(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_stream(row["path"]) as source, new_file(f"{folder}/files", ".warc.gz") as (uri, out):
                    index = normalise(source, out)
                with new_file(f"{folder}/files", ".index") as (index_uri, out):
                    out.write("".join(f"{i}\t{start}\t{size}\n" for i, start, size in index).encode())
                yield pa.RecordBatch.from_pydict({"part": pa.array([row["part"]], pa.int32()), "path": [uri], "index": [index_uri]})

    one_task_each(archives, "part").mapInArrow(run, "part int, path string, index string").write.parquet(f"{folder}/list")
    return archives.sparkSession.read.schema("part int, path string, index string").parquet(f"{folder}/list")


def read_record(source, start: int, size: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of the record whose member stands at `start`."""
    source.seek(start)
    head, _, block = zlib.decompress(source.read(size), 31).partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, headers(http), payload


def read_archives(archives: DataFrame) -> DataFrame:
    """Per record of seekable archives: page_id, payload_bytes, payload_digest, record_type, refers_to, url."""
    page = re.compile(r"<urn:page:(-?\d+)>")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                with open_file(row["index"]) as lines, open_file(row["path"]) as source:
                    for line in lines.read().decode().splitlines():
                        _, start, size = line.split("\t")
                        fields, http, payload = read_record(source, int(start), int(size))
                        stored, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
                        if not revisit and (stored, http["content-length"]) != (digest(payload), str(len(payload))):
                            raise ValueError(f"damaged record {fields['warc-record-id']} in {row['path']}")
                        refers_to = int(page.match(fields["warc-refers-to"])[1]) if revisit else None
                        rows.append((int(page.match(fields["warc-record-id"])[1]), int(http["content-length"]), stored, fields["warc-type"], refers_to, fields["warc-target-uri"]))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)], [c.split()[0] for c in schema.split(", ")])

    return one_task_each(archives, "part").mapInArrow(run, schema)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add refers_to: of pages with equal payloads of at least `least_bytes`, the largest other page_id."""
    pages = pages.select(F.coalesce("page_id", F.lit(-1)).cast("long").alias("page_id"), "url", "html")
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", F.sha1(html.cast("binary")).alias("sha1")).filter(F.octet_length(html) >= least_bytes)
    largest = payloads.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = payloads.join(largest, "sha1").filter("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.join(revisits, "page_id", "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and report every page as read back.

    A null html is an empty payload and a null url is written as about:blank. A page whose
    payload another page with a larger id has is stored as a revisit of it.
    """
    pages = with_revisits(spark.read.parquet(f"{data_dir}/pages.parquet"))
    folder = scratch_path(spark, "archives")
    return read_archives(normalise_archives(write_archives(pages, f"{folder}/raw"), f"{folder}/seekable"))
