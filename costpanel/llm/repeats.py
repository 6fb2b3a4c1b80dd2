"""Removal of word passages that occur more than once in a corpus, same document included.

Every run of ``window`` words counts. Grouping them all would shuffle the corpus many times over, so a
count-min sketch comes first: tasks count seeds of their windows, partial sketches are merged, and only
windows whose seed may occur twice are grouped exactly. The sketch never counts too low, so none is lost.

A window's seed is the smallest hash among its runs of :data:`SEED_WORDS` words. Equal windows have
equal seeds, so a seed occurs at least as often as any window it stands for, while neighbouring windows
mostly share one: about an eighth of the positions have to be counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.llm.words import BASES, Words, pieces, run_hashes, split_words
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

SEED_WORDS = 20
ROWS = 2
BLOCK = 1 << 21  # cells that are merged together
FLUSH = 1 << 20  # seeds that a task gathers before it hands them on
WINDOWS = 1 << 18  # windows that it gathers; their rows are wider
TEXT = 1 << 20  # bytes of text handled at once: a task needs about 100 times that


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window, and where its seed lies (its leftmost smallest run)."""
    at, _ = words.runs(size)
    seed = min(SEED_WORDS, size)
    every = np.arange(max(0, len(words.begin) - seed + 1))
    ranks = run_hashes(words.hashes, every, every + seed, BASES[1])
    # sliding minimum over `span` neighbours by doubling; the low bits hold the place, so ties go left
    span, width = size - seed + 1, 1
    low = np.uint64((1 << 24) - 1)
    least = (ranks & ~low) | (every.astype(np.uint64) & low)
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    place = at + ((least[at] & low).astype(np.int64) - at) % (1 << 24)
    return at, place


def cells_of(words: Words, places: np.ndarray, size: int, cells: int) -> np.ndarray:
    """The sketch cells of the seeds at ``places``, one row for each row of the sketch."""
    seed = min(SEED_WORDS, size)
    return np.stack([(run_hashes(words.hashes, places, places + seed, b) & np.uint64(cells - 1)).astype(np.int64) for b in (BASES[0], BASES[2])])


def pack(cells: np.ndarray) -> bytes:
    """Sorted numbers as gaps of one byte; 255 means that the gap goes on in the next byte."""
    gaps = np.diff(cells, prepend=0)
    more = gaps // 255
    out = np.full(int(more.sum()) + len(gaps), 255, np.uint8)
    out[np.cumsum(more + 1) - 1] = gaps % 255
    return out.tobytes()


def unpack(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


def build_sketch(docs: DataFrame, size: int, cells: int) -> np.ndarray:
    """Bits telling which cells count two or more, as an array of shape (rows, cells / 8)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush():
            keys, data = [], []
            for row, found in enumerate(np.sort(np.concatenate(held, axis=1), axis=1) if held else ()):
                found = found[np.append([True, True], found[2:] != found[:-2])[: len(found)]]  # two are enough
                cuts = np.searchsorted(found, np.arange(0, cells + 1, BLOCK))
                for block, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        keys.append(row * (cells // BLOCK) + block)
                        data.append(pack(found[a:b] - block * BLOCK))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(data, pa.binary())], ["block", "data"])

        for piece in pieces(batches, limit=TEXT):
            words = split_words(piece.column("text"))
            _, places = windows(words, size)
            if len(places):
                # in a document places never fall, so equal neighbours are one seed
                held.append(cells_of(words, places[np.append(True, places[1:] != places[:-1])], size, cells))
            if sum(x.shape[1] for x in held) > FLUSH:
                yield flush()
        yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                at = unpack(data.as_py())
                own = counts.setdefault(block, np.zeros(BLOCK, np.uint8))
                own[at[1:][at[1:] == at[:-1]]] = 2
                once = at[np.append(True, at[1:] != at[:-1])]
                own[once] = np.minimum(own[once] + 1, 2)
        for block, own in counts.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "data": [np.packbits(own > 1, bitorder="little").tobytes()]})

    schema = "block int, data binary"
    blocks = ROWS * cells // BLOCK
    sketch = np.zeros((blocks, BLOCK // 8), np.uint8)
    # as many bits come to the driver as the sketch has, whatever the corpus
    for row in docs.select("text").mapInArrow(count, schema).repartition(min(blocks, 64), "block").mapInArrow(merge, schema).collect():
        sketch[row.block] = np.frombuffer(row.data, np.uint8)
    return sketch.reshape(ROWS, -1)


def maybe_repeated(words: Words, size: int, sketch: np.ndarray) -> np.ndarray:
    """First words of the windows whose seed is estimated to occur twice or more."""
    at, places = windows(words, size)
    if not len(at):
        return at
    cells = cells_of(words, places, size, sketch.shape[1] * 8)
    hit = [(bits[c >> 3] >> (c & 7).astype(np.uint8)) & 1 for bits, c in zip(sketch, cells)]
    return at[np.logical_and.reduce(hit)]


def possible_repeats(batches: Iterator[pa.RecordBatch], size: int, sketch: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """The batches in pieces, each with its words and the first words of windows that may be repeated."""
    for piece in pieces(batches, limit=TEXT):
        words = split_words(piece.column("text"))
        yield piece, words, maybe_repeated(words, size, sketch)


def remove_repeats(docs: DataFrame, window: int = 35, cells: int = 1 << 28) -> DataFrame:
    """Drop every word that lies in a window of words starting at two or more places of the corpus.

    ``docs`` needs doc_id and text. Returns doc_id, n_words, n_removed, kept_sha256 and text (the kept
    words joined by one space). Windows are judged on the input, not on what is left. A NULL or empty
    text has no words and stays empty; texts shorter than a window stay whole; a row that is repeated
    loses all its words if it has a window at all.

    ``cells`` is the width of the sketch's two rows (a power of two). It takes cells / 4 bytes in each
    task and does well up to about two words of corpus per cell. Beyond that it lets more windows
    through to the exact grouping; results stay the same.

    The exact step groups windows by a 128-bit hash with partial counts, so a passage in a third of all
    documents is one row per task. Only windows that turn out to be single travel back to their texts.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    shared = spark.sparkContext.broadcast(build_sketch(docs, window, cells))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["h1", "h2", "n", "key", "at"]
        held: list[np.ndarray] = []

        def flush():
            rows = np.concatenate(held, axis=1) if held else np.zeros((4, 0), np.int64)
            held.clear()
            order = np.lexsort((rows[1], rows[0]))
            rows = rows[:, order]
            new = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[: rows.shape[1]])
            n = np.diff(np.append(new, rows.shape[1]))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (rows[0, new], rows[1, new], n, rows[2, new], rows[3, new])], names)

        for piece, words, at in possible_repeats(batches, window, shared.value):
            owner = np.searchsorted(words.starts, at, side="right") - 1
            both = [run_hashes(words.hashes, at, at + window, b).view(np.int64) for b in BASES[:2]]
            held.append(np.stack([*both, piece.column("key").to_numpy()[owner], at - words.starts[owner]]))
            if sum(x.shape[1] for x in held) > WINDOWS:
                yield flush()
        yield flush()

    found = docs.select("text", "key").mapInArrow(candidates, "h1 long, h2 long, n long, key long, at long")
    single = found.groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.first("key").alias("of"), F.first("at").alias("at")).where("n = 1")
    single = single.groupBy("of").agg(F.collect_list(F.col("at").cast("int")).alias("single"))
    single = write_parquet(single, f"{new_run_dir(spark, 'repeats')}/single")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words, at in possible_repeats(batches, window, shared.value):
            again = np.zeros(len(words.begin) + 1, bool)
            again[at] = True
            lone = piece.column("single")
            sizes = lone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            again[np.repeat(words.starts[:-1], sizes) + lone.flatten().to_numpy(zero_copy_only=False)] = False
            change = np.zeros(len(words.begin) + 1, np.int64)
            start = np.flatnonzero(again)
            change[start] += 1
            change[start + window] -= 1
            keep = np.cumsum(change[:-1]) == 0
            texts = words.texts(keep)
            kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.starts])
            columns = [piece.column("doc_id"), pa.array(words.counts), pa.array(words.counts - kept), pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    marked = docs.join(single, docs.key == single.of, "left").select(F.col("doc_id").cast("long"), "text", "single")
    return marked.mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
