"""Words, word hashes and n-gram hashes of whole Arrow batches, without a Python loop over words.

A word is a maximal run of bytes other than the ASCII blanks (space, tab, line feed, vertical tab,
form feed, carriage return). A NULL text has no words.

Hashes are polynomials modulo 2**64 over bytes or word hashes, then mixed. A prefix sum of
``x[i] * base**-i`` gives the polynomial of every run at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text handled at once inside a task; bounds the working memory of a task whatever the batch size.
PIECE_BYTES = 3 << 20

#: Odd bases: the 64-bit golden ratio, and two mixing constants.
BASES = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9))

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. NumPy's own function hashes whole numbers, which takes far longer."""
    values = np.sort(values, kind="stable")
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


_POWERS: dict[np.uint64, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n - 1); kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * PIECE_BYTES:
            _POWERS[base] = known
    return known[:n]


def run_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray, base: np.uint64) -> np.ndarray:
    """Hash of every run ``values[begin:end]``; equal runs have equal hashes wherever they lie."""
    down = powers(np.uint64(pow(int(base), -1, 1 << 64)), len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * down, dtype=np.uint64, out=total[1:])
    return mix((total[end] - total[begin]) * powers(base, len(values) + 1)[begin] + (end - begin).astype(np.uint64))


@dataclass
class Words:
    """All words of a batch. Word ``w`` is ``data[begin[w]:end[w]]``, document ``i`` owns ``starts[i]:starts[i + 1]``."""

    data: np.ndarray
    edges: np.ndarray  # where documents begin and end in data
    begin: np.ndarray
    end: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return run_hashes(self.data.astype(np.uint64) + np.uint64(1), self.begin, self.end, BASES[2])

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the document of every run of ``size`` words within one document."""
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        at = np.arange(len(owner))
        inside = at + size <= self.starts[1:][owner]
        return at[inside], owner[inside]

    def texts(self, keep: np.ndarray) -> list[bytes]:
        """Each document's words that are kept, joined by one space."""
        # the byte after a kept word (a blank, if the document goes on) becomes the space
        change = np.zeros(len(self.data) + 2, np.int8)
        after = np.minimum(self.end + 1, self.edges[1:][np.repeat(np.arange(len(self.counts)), self.counts)])
        np.add.at(change, self.begin[keep], 1)
        np.add.at(change, after[keep], -1)
        stay = np.cumsum(change[:-2], dtype=np.int8).astype(bool)
        left = np.where(_BLANK[self.data], np.uint8(0x20), self.data)[stay].tobytes()
        upto = np.concatenate([[0], np.cumsum(stay)])[self.edges]
        return [left[a:b].rstrip(b" ") for a, b in zip(upto, upto[1:])]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column one after another, and where each text begins and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    return data, edges - edges[0]


#: Lower case, and blanks in place of ASCII punctuation.
FOLDED = np.array([b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()], np.uint8)


def split_words(texts: pa.Array, fold: bool = False) -> Words:
    """The words of a column; with ``fold``, without regard to ASCII case and punctuation."""
    data, edges = text_bytes(texts)
    data = FOLDED[data] if fold else data
    full = ~_BLANK[data]
    first, last = full.copy(), full.copy()
    first[1:] &= ~full[:-1]
    last[:-1] &= ~full[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    first[inner] = full[inner]
    last[inner - 1] = full[inner - 1]
    begin = np.flatnonzero(first)
    return Words(data, edges, begin, np.flatnonzero(last) + 1, np.searchsorted(begin, edges))


def grams(words: Words, size: int, base: np.uint64 = BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``size`` words; a shorter document has one, all its words."""
    at, owner = words.runs(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    begin = np.concatenate([at, words.starts[short]])
    end = np.concatenate([at + size, words.starts[short + 1]])
    owner = np.concatenate([owner, short])
    if len(short):
        order = np.argsort(owner, kind="stable")
        begin, end, owner = begin[order], end[order], owner[order]
    return run_hashes(words.hashes, begin, end, base), owner


def with_rows(docs: DataFrame) -> DataFrame:
    """All columns in ``row``, so that what a task adds can't clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def unpacked(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[pa.RecordBatch]:
    """Batches of ``row`` with the named fields beside it; nothing is copied."""
    for batch in batches:
        row = batch.column("row")
        yield pa.RecordBatch.from_arrays([*(row.field(name) for name in names), row], [*names, "row"])


def with_added(rows: DataFrame, fields: str) -> StructType:
    """The schema of ``row`` and added fields."""
    return StructType([rows.schema["row"], *StructType.fromDDL(fields)])


def gram_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of every document."""
    hashes, owner = grams(words, size)
    cuts = np.searchsorted(owner, np.arange(len(words.counts) + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
