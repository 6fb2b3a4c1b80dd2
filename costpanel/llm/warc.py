"""WARC archives: a writer with de-duplicated payloads, and a sequential reader.

An archive is a run of gzip members, one record each. The reader inflates a member bit by bit, takes
the block by the record's Content-Length, and verifies the payload's digest, so it holds one record at
a time whatever the archive's size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpanel.llm.skew import join_facts
from costpanel.llm.storage import create, open_stream
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

CHUNK = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "<urn:page:%d>"


class CorruptArchive(ValueError):
    """Framing, compression or a digest that doesn't match."""


@dataclass
class Record:
    headers: dict[str, str]  # names in lower case
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Headers and payload of an HTTP message."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return _fields(head.split(b"\r\n")[1:]), payload


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (x.decode("utf-8", "replace").partition(":") for x in lines if x)
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def sha1_label(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _verify(record: Record) -> Record:
    said = record.headers.get("warc-block-digest")
    if said and said.lower().startswith("sha1:") and said.upper() != sha1_label(record.block).upper():
        raise CorruptArchive("a block doesn't match its digest")
    said = record.headers.get("warc-payload-digest")
    if said and said.lower().startswith("sha1:") and record.headers.get("warc-type") == "response":
        if said.upper() != sha1_label(record.http()[1]).upper():
            raise CorruptArchive("a payload doesn't match its digest")
    return record


def _parse(member: bytearray) -> Record:
    head, mark, rest = bytes(member).partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not mark or not lines[0].startswith(b"WARC/"):
        raise CorruptArchive("a record doesn't begin with its version and headers")
    headers = _fields(lines[1:])
    length = int(headers.get("content-length", "-1"))
    if length < 0 or rest[length:] != b"\r\n\r\n":
        raise CorruptArchive("a block is longer or shorter than its Content-Length")
    return _verify(Record(headers, rest[:length]))


def read_records(stream) -> Iterator[Record]:
    """Records of a compressed archive in order, from any object with ``read(n)``."""
    inflate, member, data = zlib.decompressobj(31), bytearray(), stream.read(CHUNK)
    while data:
        try:
            member += inflate.decompress(data)
        except zlib.error as err:
            raise CorruptArchive(f"a gzip member is damaged: {err}") from err
        data = inflate.unused_data
        if inflate.eof:
            yield _parse(member)
            inflate, member = zlib.decompressobj(31), bytearray()
        data = data or stream.read(CHUNK)
    if member or not inflate.eof and inflate.unconsumed_tail:
        raise CorruptArchive("the last gzip member is cut off")


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(head + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def page_record(page_id: int, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """A page as a response, or as a revisit of the page with the same payload.

    Either way the HTTP headers give the payload's full length; a revisit leaves out the payload itself.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    own = PAGE_URN % page_id
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": own,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or own[1:-1],
        "Content-Type": "application/http; msgtype=response",
        "WARC-Block-Digest": sha1_label(block),
        "WARC-Payload-Digest": sha1_label(payload),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": PAGE_URN % refers_to}
    return record_bytes(headers, block)


def choose_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the largest page_id with the same payload, NULL for that page and small payloads.

    Payloads are compared by SHA-256 and only their digests are shuffled. Each group is reduced to its largest
    id before it meets the pages again. No task gets all small pages, or all copies of one payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    # a small page's key is its own
    same = F.when(F.octet_length(payload) >= min_bytes, F.sha2(payload, 256)).otherwise(F.concat(F.lit("page "), "page_id"))
    keyed = pages.select("page_id", "url", "html", same.alias("same"))
    first = keyed.where("same NOT LIKE 'page %'").groupBy("same").agg(F.max("page_id").alias("response"), F.count("*").alias("_rows"))
    copied = write_parquet(first.where("_rows > 1"), f"{new_run_dir(pages.sparkSession, 'payloads')}/copied")
    other = F.when(F.col("response") != F.col("page_id"), F.col("response"))
    return join_facts(keyed, copied, "same", "page_id").select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(pages: DataFrame, out_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write pages with ``refers_to`` as archives, one per task, and return the list of their paths.

    An attempt of a task writes under a name of its own; only listed archives count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, n = f"{out_dir}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or create(path)
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                out.write(page_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), date, refers_to.as_py()))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([n], pa.int64())})

    return write_parquet(pages.mapInArrow(write, "path string, n_records long"), f"{out_dir}/list")


def read_pages(archives: DataFrame) -> DataFrame:
    """Every page record of the archives whose ``path`` is listed, each archive read by one task.

    Columns: page_id, payload_bytes, payload_digest (hexadecimal SHA-1), record_type, refers_to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn else None
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows = []
            with open_stream(path) as stream:
                for record in read_records(stream):
                    h = record.headers
                    digest = base64.b32decode(h["warc-payload-digest"].partition(":")[2]).hex()
                    rows.append((number(h["warc-record-id"]), int(record.http()[0]["content-length"]), digest, h["warc-type"], number(h.get("warc-refers-to"))))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds, strict=True)], names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, schema)


def archive_pages(spark: SparkSession, pages: DataFrame, out_dir: str | None = None, min_bytes: int = 1000) -> DataFrame:
    """Archive pages (page_id, url, html) and return what the sequential reader finds in the archives.

    A NULL html is an empty payload, a NULL url is replaced by the page's URN. Pages need an id.
    """
    chosen = choose_revisits(pages.where("page_id IS NOT NULL"), min_bytes)
    return read_pages(write_archives(chosen, out_dir or new_run_dir(spark, "warc")))
