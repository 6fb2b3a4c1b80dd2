"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of the others, nearest first. The
search walks the list of the entry it holds; when it meets a better entry, it goes on with that one's list.
It stops at an entry farther from the held one than twice the held one's distance: by the triangle
inequality, no entry from there on can be as near as the held one. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.llm.skew import join_facts
from costpanel.llm.vector_search import quantize
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

#: Vectors handled at once inside a task.
ROWS = 8192
MOST = (1 << 63) - 1
SUMS = "part int, entry int, place int, n long, total decimal(38,0)"


def cut(length: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector; equal ones, if the length allows."""
    edges = [i * length // parts for i in range(parts + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance along the last axis."""
    apart = a - b
    return (apart * apart).sum(axis=-1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, ties to the lower number, and its squared distance (Orchard's search)."""
    between = squared(entries[:, None], entries[None])
    lists = np.argsort(between, axis=1, kind="stable")
    reach = np.take_along_axis(between, lists, axis=1)
    held = np.zeros(len(points), np.int64)
    best = squared(points, entries[0])
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    place = np.zeros(len(points), np.int64)  # in the held entry's list
    open_ = np.arange(len(points))
    while len(open_):
        at, on = held[open_], place[open_]
        # squared distances: farther than twice the held entry's distance means more than four times
        going = reach[at, on] <= 4 * best[open_]
        open_, at, on = open_[going], at[going], on[going]
        candidate = lists[at, on]
        place[open_] += 1
        new = ~visited[open_, candidate]
        some, candidate = open_[new], candidate[new]
        visited[some, candidate] = True
        distance = squared(points[some], entries[candidate])
        better = (distance < best[some]) | ((distance == best[some]) & (candidate < held[some]))
        moved = some[better]
        held[moved], best[moved], place[moved] = candidate[better], distance[better], 0
        open_ = open_[place[open_] < len(entries)]
    return held, best


def whole_numbers(column: pa.Array, levels: int, length: int) -> np.ndarray:
    """floor(levels * x) of every component, cut to a range whose squared distances fit 64 bits."""
    most = int((2**58 / max(1, length)) ** 0.5)
    return np.clip(quantize(column, levels), -most, most).astype(np.int64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector isn't NULL and has only finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & ~bad)


def _assign(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], levels: int, length: int) -> Iterator[tuple]:
    """batch, whole numbers, entry and squared distance of every part, a few thousand vectors at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            some = batch.slice(at, ROWS)
            points = whole_numbers(some.column("embedding"), levels, length)
            found = [nearest_entries(points[:, part], book) for part, book in zip(cut(length, len(books)), books)]
            yield some, points, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _improved(rows: DataFrame, books: list[np.ndarray], levels: int, length: int) -> list[np.ndarray]:
    """The codebooks with each entry replaced by the mean of its parts, rounded down; unused entries stay.

    A task sends one sum per entry and component, whatever the number of its vectors.
    """
    parts = cut(length, len(books))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = [np.zeros(len(b), object) for b in books]
        sums = [np.zeros(b.shape, object) for b in books]
        for _, points, entry, _ in _assign(batches, books, levels, length):
            for p, part in enumerate(parts):
                order = np.argsort(entry[:, p], kind="stable")
                these, starts, n = np.unique(entry[order, p], return_index=True, return_counts=True)
                used[p][these] += n
                if part.stop > part.start:
                    # halves of each number, so that no partial sum leaves 64 bits
                    high, low = (np.add.reduceat(x[order, part], starts) for x in (points >> 20, points & 0xFFFFF))
                    sums[p][these] += high.astype(object) * (1 << 20) + low
        found = [(p, e, c, int(used[p][e]), int(sums[p][e, c])) for p in range(len(books)) for e in np.flatnonzero(used[p]) for c in range(sums[p].shape[1])]
        if found:
            kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64())
            columns = [pa.array(list(x), t) for x, t in zip(list(zip(*found))[:4], kinds)]
            totals = pa.array([Decimal(f[4]) for f in found], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*columns, totals], ["part", "entry", "place", "n", "total"])

    found = rows.select("embedding").mapInArrow(add, SUMS).groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    books = [b.copy() for b in books]
    for r in found.collect():  # parts x entries x components of a part
        books[r.part][r.entry, r.place] = int(r.total) // r.n
    return books


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, steps: int = 6, levels: int = 4096) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector.

    ``vectors`` has vec_id, embedding and label. Components become floor(levels * x). Each part of the
    vectors has a codebook, which starts as that part of the vectors with the smallest ids and is
    improved ``steps`` times over all vectors. ``code`` has two hexadecimal digits per part. ``error`` is
    the squared distance between a vector and what its code stands for, ``label_error`` its sum over all
    vectors of the label (NULL labels together; sums beyond 64 bits are cut). The checksum is of the final
    codebooks' numbers in decimal.

    Vectors that are NULL or have NULL or non-finite components are left out. So are those with another
    number of components than the usable vector with the smallest id, which sets the length. Numbers of
    very large components (beyond 16,000 in vectors of 64) are cut. Repeated rows count and return each
    time; rows without vec_id are coded too, but start no codebook unless ids are too few. Of equal ids,
    the smaller vector comes first. With fewer vectors than entries, the codebooks are smaller. An empty
    table gives an empty one.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    order = [F.asc_nulls_last("vec_id"), "embedding"]
    first = usable.orderBy(*order).select(F.size("embedding").alias("n")).first()
    length = first.n if first else 0
    rows = usable.where(F.size("embedding") == length)
    seeds = [r.embedding for r in rows.orderBy(*order).limit(entries).collect()]
    start = whole_numbers(pa.array(seeds, pa.list_(pa.float64())), levels, length) if seeds else np.zeros((1, 0), np.int64)
    books = [np.ascontiguousarray(start[:, part]) for part in cut(length, parts)]
    for _ in range(steps if seeds else 0):
        books = _improved(rows, books, levels, length)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _, entry, distance in _assign(batches, books, levels, length):
            codes = ["".join(f"{e:02x}" for e in row) for row in entry.tolist()]
            yield pa.RecordBatch.from_arrays([some.column("vec_id"), some.column("label"), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])

    schema = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    coded = write_parquet(rows.mapInArrow(encode, schema), f"{new_run_dir(spark, 'codes')}/coded")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST)).cast("long")
    by_label = coded.groupBy("label").agg(F.count("*").alias("_rows"), total.alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    found = join_facts(coded, by_label, "label", "vec_id")
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
