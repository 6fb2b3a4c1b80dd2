"""Documents packed into training sequences of equal length, as few as possible.

Tasks encode the documents and number equally long pieces. How many pieces have each length decides the
plan: which lengths share a sequence, and how often. The plan is no longer than the capacity allows,
whatever the corpus size. By its number and length, each piece then finds its own place in the plan, so
neither documents nor their list meet in one task.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costpanel.llm.bin_completion import Plan, complete_bins
from costpanel.llm.words import distinct, pieces, text_bytes
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

#: Distinct pieces of text whose ids a Python worker remembers; it starts afresh beyond them.
CACHED_PARTS = 500_000

#: Kinds of bytes: blanks, ASCII letters, other ASCII characters. 3 stands for all that may belong to either side.
KIND = np.full(256, 3, np.uint8)
KIND[:128] = [1 if chr(b).isalpha() else 2 for b in range(128)]
KIND[[0x20, *range(0x09, 0x0E)]] = 0
KIND[[ord("'"), ord("|")]] = 3  # 's and the like are one token, and so are special ones such as <|endoftext|>


#: A part of ASCII letters only: one word.
PLAIN = re.compile(rb" ?[a-z]+")


def parts_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of text that are encoded alike alone and together, and where each text's pieces begin and end.

    The tokenizer drops blanks and never joins a letter with a digit or punctuation. So a text is cut
    before blanks, and between ASCII letters and other ASCII characters. It ignores case: ASCII letters are
    put in lower case here already, unless a character that may combine with them follows or they may
    belong to a special token.
    """
    data, edges = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_binary()), np.zeros(len(edges), np.int64)
    plain = np.append(data[1:] < 0x80, True)
    lower = np.where((data >= 0x41) & (data <= 0x5A) & plain, data | 0x20, data)
    kind = KIND[data]
    before, after = kind[:-1], kind[1:]
    cuts = np.flatnonzero((before != after) & ((after == 0) | ((before + after == 3) & (before > 0)))) + 1
    cuts = distinct(np.concatenate([cuts, edges]))
    bars = np.flatnonzero(data == ord("|"))
    if len(bars):
        exact = np.zeros(len(cuts) - 1, bool)
        exact[np.searchsorted(cuts, bars, side="right") - 1] = True
        lower = np.where(np.repeat(exact, np.diff(cuts)), data, lower)
    parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(lower)])
    return parts, np.searchsorted(cuts, edges)


class WordEncoder:
    """Encodes whole batches, each distinct piece of text once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # plain words need neither Unicode rules nor patterns
        self.plain = Tokenizer.from_str(tokenizer_json)
        self.plain.normalizer, self.plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        self.ends_word = np.zeros(self.plain.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.plain.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin and end."""
        parts, edges = parts_of(texts)
        coded = parts.dictionary_encode()
        at = self._look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        begin, n = self.begin[at], self.begin[at + 1] - self.begin[at]
        upto = np.concatenate([[0], np.cumsum(n)])
        return self.ids[np.repeat(begin - upto[:-1], n) + np.arange(upto[-1])], upto[edges]

    def _look_up(self, parts: list[bytes]) -> np.ndarray:
        if len(self.known) > CACHED_PARTS:
            self._forget()
        new = [p for p in parts if p not in self.known]
        plain = [p for p in new if PLAIN.fullmatch(p)]
        if plain:
            ids = np.array(self.plain.encode_batch_fast([b" ".join(plain).decode()], add_special_tokens=False)[0].ids, np.uint32)
            self._remember(plain, ids, np.flatnonzero(self.ends_word[ids]) + 1)
        rest = [p for p in new if p not in self.known] if len(plain) < len(new) else []
        if rest:
            each = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in rest], add_special_tokens=False)]
            self._remember(rest, np.array([i for ids in each for i in ids], np.uint32), np.cumsum([len(ids) for ids in each]))
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def _remember(self, parts: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        """Keep the ids of new parts; each part's end at one of ``ends``."""
        if len(parts) != len(ends):
            raise ValueError("the tokenizer doesn't end each word with an id of its own")
        self.known.update(zip(parts, range(len(self.begin) - 1, len(self.begin) - 1 + len(parts))))
        self.begin = np.concatenate([self.begin, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, which goes on using it from task to task."""
    return WordEncoder(tokenizer_json)


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, nth long"


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of all documents, with ``nth``: how many equally long ones the same task has cut before."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in pieces(batches):
            ids, edges = word_encoder(vocabulary.value).encode(batch.column("text"))
            doc = np.arange(len(batch))
            sizes = np.diff(edges) + 1
            n = -(-sizes // capacity)
            doc, first = np.repeat(doc, n), np.repeat(np.cumsum(n) - n, n)
            piece = np.arange(len(doc)) - first
            start = piece * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            end = np.array([end_id], np.uint32).tobytes()
            data = memoryview(ids.astype("<u4", copy=False)).cast("B")
            crcs = np.zeros(len(doc), np.int64)
            for i, (a, b, last) in enumerate(zip((edges[doc] + start).tolist(), (edges[doc] + start + length).tolist(), (start + length == sizes[doc]).tolist())):
                crc = zlib.crc32(data[4 * a : 4 * (b - last)])
                crcs[i] = zlib.crc32(end, crc) if last else crc
            order = np.argsort(length, kind="stable")
            kinds, begin, count = np.unique(length[order], return_index=True, return_counts=True)
            nth = np.zeros(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.repeat(begin, count) + np.repeat(seen[kinds], count)
            seen[kinds] += count
            ints = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crcs)), pa.array(np.full(len(doc), block, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *ints], PIECES.replace(" long", "").replace(" int", "").split(", "))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def places(plan: Plan) -> dict[int, np.ndarray]:
    """For each length, rows of (number of the first item, items per sequence, first sequence, offset)."""
    found: dict[int, list] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for filling, n in plan:
        offset = 0
        for length, times in filling:
            found.setdefault(length, []).append((taken.get(length, 0), times, sequence, offset))
            taken[length] = taken.get(length, 0) + n * times
            offset += length * times
        sequence += n
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. The tokenizer must drop blanks and ignore
    case. Each document's ids are followed by ``end_id``, so an empty or NULL text has one token. Only
    documents longer than a sequence are cut, into pieces that fill one each but for the last.

    Returns doc_id, piece (from 0), start (the document's tokens before the piece), length, ids_crc32
    (of its ids as little-endian unsigned 32-bit integers), sequence_id, and offset, the piece's place in
    the sequence, without gaps. Repeated rows and NULL ids are packed each on their own. An empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        cut = cut_documents(docs, f.read(), capacity, end_id)
    cut = write_parquet(cut, f"{new_run_dir(spark, 'packing')}/pieces")

    # a row per task and length: the numbers of a length go on from task to task
    blocks = cut.groupBy("length", "block").agg((F.max("nth") + 1).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")
    firsts = blocks.select("length", "block", before.alias("first"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[r.length] = r.n
    plan = spark.sparkContext.broadcast(places(complete_bins(counts)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth, first = (batch.column(c).to_numpy() for c in ("length", "nth", "first"))
            item, sequence, offset = nth + first, np.zeros(len(nth), np.int64), np.zeros(len(nth), np.int64)
            for one in np.unique(length):
                here, rows = np.flatnonzero(length == one), plan.value[int(one)]
                begin, times, start, at = rows[np.searchsorted(rows[:, 0], item[here], side="right") - 1].T
                sequence[here] = start + (item[here] - begin) // times
                offset[here] = at + (item[here] - begin) % times * one
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    rows = cut.join(firsts, ["length", "block"]).select(*cut.columns[:5], "nth", "first")
    return rows.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
