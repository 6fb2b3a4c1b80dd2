"""Token ids of documents as length-delimited binary records, with an index for shuffled reads.

A data file begins with ``TOKENSEQ`` and the width of an id in bytes (unsigned 32-bit). Each record is

    length of the ids in bytes   unsigned 64-bit
    masked CRC-32 of the length  unsigned 32-bit
    the ids                      little-endian, 2 or 4 bytes each
    masked CRC-32 of the ids     unsigned 32-bit

A checksum is masked as ``rotate_right(crc, 15) + 0xA282EAD8``, so that a record that itself holds
checksums doesn't check out by accident. The index beside it has (doc_id, offset, n_tokens) of every
record, each a signed 64-bit integer, so a reader may fetch records in any order.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costpanel.llm.storage import create, open_random, open_stream
from costpanel.llm.words import pieces
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

MAGIC = b"TOKENSEQ"
NO_ID = -(1 << 63)  # stands for a NULL doc_id in the index
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])
MANIFEST = "part int, data_path string, index_path string, n_records long, n_tokens long"

#: Distinct pieces of text whose ids a Python worker remembers; it starts afresh beyond them.
CACHED_PIECES = 1_000_000


class CorruptRecord(ValueError):
    """A length or checksum that doesn't match."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))])


def read_frame(stream) -> bytes | None:
    """The next record's ids, None at the end of the file."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_crc(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise CorruptRecord("a record's length is damaged")
    n = struct.unpack("<Q", head[:8])[0]
    body = stream.read(n + 4)
    if len(body) < n + 4 or masked_crc(body[:n]) != struct.unpack("<I", body[n:])[0]:
        raise CorruptRecord("a record's ids are damaged")
    return body[:n]


def read_header(stream) -> np.dtype:
    head = stream.read(12)
    if head[:8] != MAGIC:
        raise CorruptRecord("not a token file")
    return np.dtype(f"<u{struct.unpack('<I', head[8:])[0]}")


def cut_points(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 text may be cut without changing its byte-level BPE ids.

    The pre-tokenizer always starts a token at a space between two characters that aren't blank, so
    the parts are encoded alike alone and together. Only neighbours that are surely no Unicode blank
    count: printable ASCII, and two-byte characters from U+00C0 on.
    """
    spaces = np.flatnonzero(data == 0x20)
    spaces = spaces[(spaces >= 2) & (spaces + 1 < len(data))]
    before, lead, after = data[spaces - 1], data[spaces - 2], data[spaces + 1]
    graph = lambda x: (x > 0x20) & (x < 0x7F)
    two = lambda x: (x >= 0xC3) & (x <= 0xDF)
    return spaces[(graph(before) | (two(lead) & (before >= 0x80) & (before < 0xC0))) & (graph(after) | two(after))]


#: A piece of one leading space that surely ends and goes on with something else than a blank.
PLAIN = re.compile(rb" (?=[!-~\xc3-\xdf])[^ ]*(?:(?<=[!-~])|(?<=[\xc3-\xdf][\x80-\xbf]))")


class Encoder:
    """Encodes whole batches, each distinct space-delimited piece of text once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.after_space = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.after_space[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.most_pieces = CACHED_PIECES
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin and end."""
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        cuts = np.sort(np.concatenate([cut_points(data), ends]), kind="stable")
        cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        coded = parts.dictionary_encode()
        at = self._look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        begin, n = self.begin[at], self.begin[at + 1] - self.begin[at]
        upto = np.concatenate([[0], np.cumsum(n)])
        return self.ids[np.repeat(begin - upto[:-1], n) + np.arange(upto[-1])], upto[np.searchsorted(cuts, ends)]

    def _look_up(self, parts: list[bytes]) -> np.ndarray:
        """Where the ids of each piece lie in ``begin``."""
        if len(self.known) > self.most_pieces:
            self._forget()
        new = [p for p in parts if p not in self.known]
        plain = [p for p in new if PLAIN.fullmatch(p)]
        if plain:
            # encoded as one text; each piece begins at the only id that stands for a space
            ids = np.array(self._encode([b"".join(plain)])[0], np.uint32)
            starts = np.flatnonzero(self.after_space[ids])
            if len(starts) == len(plain):
                self._remember(plain, ids, np.append(starts[1:], len(ids)))
        rest = [p for p in new if p not in self.known]
        if rest:
            each = self._encode(rest)
            self._remember(rest, np.array([i for ids in each for i in ids], np.uint32), np.cumsum([len(ids) for ids in each]))
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def _encode(self, parts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False)]

    def _remember(self, parts: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(parts, range(len(self.begin) - 1, len(self.begin) - 1 + len(parts)), strict=True))
        self.begin = np.concatenate([self.begin, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker, which goes on using it from task to task."""
    return Encoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: str, out_dir: str, end_id: int = 0, cached_pieces: int = CACHED_PIECES) -> DataFrame:
    """Write the ids of every document, in ascending order of ``doc_id``, and return the files' manifest.

    ``docs`` needs doc_id and text; other columns are ignored. A NULL text has the end id alone, and a
    NULL doc_id comes first. Rows that repeat are written as often as they occur. An empty table gives
    an empty manifest. Each attempt of a task writes files of its own; only those in the manifest
    count, so lost or repeated tasks do no harm. A Python worker remembers the ids of ``cached_pieces``
    pieces of text, about 200 bytes each.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        encode, out, rows, offset, total = None, None, [], 12, 0
        data_path, index_path = (f"{out_dir}/part-{part:05d}-{name}.{kind}" for kind in ("tokens", "index"))
        for piece in pieces(batches):
            if out is None:
                encode, out = encoder(vocabulary.value), create(data_path)
                encode.most_pieces = cached_pieces
                width = np.dtype("<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
                out.write(MAGIC + struct.pack("<I", width.itemsize))
            ids, starts = encode.encode(piece.column("text"))
            ids, end = ids.astype(width), np.array([end_id], width).tobytes()
            framed = [frame(ids[a:b].tobytes() + end) for a, b in zip(starts, starts[1:])]
            index = np.zeros(len(framed), INDEX)
            index["doc_id"] = pc.fill_null(piece.column("doc_id").cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)
            sizes = np.fromiter(map(len, framed), np.int64, len(framed))
            index["offset"], index["n_tokens"] = offset + np.cumsum(sizes) - sizes, np.diff(starts) + 1
            offset, total = offset + int(sizes.sum()), total + int(index["n_tokens"].sum())
            out.write(b"".join(framed))
            rows.append(index)
        if out is not None:
            out.close()
            with create(index_path) as f:
                f.write(np.concatenate(rows).tobytes())
            one = [[part], [data_path], [index_path], [sum(map(len, rows))], [total]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(one, (pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()))], ["part", "data_path", "index_path", "n_records", "n_tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return write_parquet(ordered.mapInArrow(write, MANIFEST), f"{out_dir}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per record: doc_id, start (ids in all records before it), n_tokens and the ids' CRC-32.

    Every length and checksum is verified; damage raises :class:`CorruptRecord`.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_stream(row["index_path"]) as f:
                    index = np.frombuffer(f.read(), INDEX)
                crcs = np.zeros(len(index), np.int64)
                with open_stream(row["data_path"]) as f:
                    width = read_header(f)
                    for i, n in enumerate(index["n_tokens"]):
                        ids = np.frombuffer(read_frame(f) or b"", width)
                        if len(ids) != n:
                            raise CorruptRecord("a record and its index entry differ")
                        crcs[i] = zlib.crc32(ids.astype("<u4").tobytes())
                n = index["n_tokens"].copy()
                start = row["before"] + np.cumsum(n) - n
                ids = pa.array(index["doc_id"], pa.int64(), mask=index["doc_id"] == NO_ID)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in (start, n, crcs))], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # one row per file, so the running total over all files is small
    running = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.withColumn("before", running).select("part", "data_path", "index_path", "before")
    return files.repartition(max(1, manifest.count()), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_record(data_path: str, offset: int) -> np.ndarray:
    """The ids of the record at an offset that the index names."""
    with open_random(data_path) as f:
        width = read_header(f)
        f.seek(offset)
        return np.frombuffer(read_frame(f) or b"", width).astype(np.uint32)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, out_dir: str | None = None, cached_pieces: int = CACHED_PIECES) -> DataFrame:
    """Write token files of ``docs`` (below the session's shared folder by default) and read them back."""
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = f.read()
    return read_token_files(write_token_files(docs, vocabulary, out_dir or new_run_dir(spark, "tokens"), cached_pieces=cached_pieces))
