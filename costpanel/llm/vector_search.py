"""Exact top-k search by inner product: tiled matrix products, selection per tile, merging of top lists."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors of one shard (held by one task) and queries of one tile.
SHARD_ROWS = 65_536
TILE_QUERIES = 256

SCHEMA = "query_id long, vec_id long, score long"
EXACT = float(1 << 53)  # doubles hold every integer up to here


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector whose components are all there and finite."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)


def quantize(column: pa.Array, levels: int) -> np.ndarray:
    """floor(levels * x) of a batch of equally long vectors, one row each."""
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(flat * levels).reshape(len(column), -1)


def products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Exact integer inner products; whole numbers in doubles where those hold them, else Python's."""
    most = (np.abs(queries).max(initial=0.0) * np.abs(shard).max(initial=0.0)) * max(1, queries.shape[1])
    if most < EXACT:
        return queries @ shard.T
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return whole(queries) @ whole(shard).T


def select_top(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k best, ties to the lower column; ``own`` masks what doesn't count."""
    scores = np.where(own, -np.inf, scores)
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        row, col = np.nonzero((scores >= least[:, None]) & ~own)
    else:
        row, col = np.nonzero(~own)
    order = np.lexsort((col, -scores[row, col], row))
    row, col = row[order], col[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], col[rank < k]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, levels: int = 256) -> DataFrame:
    """The k highest integer inner products of every query with the vectors: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a vector doesn't count for the query of its own id. Ties go
    to the smaller vec_id. Rows whose vector is NULL or has a NULL or non-finite component take no part,
    and a query meets vectors of its own length only. Of queries with one id, the one with the greatest vector
    asks; repeated vectors may each be found. Scores beyond 64 bits are cut to the largest long.

    Vectors are dealt to shards by a hash of their id, and each shard's task multiplies it with the
    queries tile by tile, keeping k per query. So a task holds one shard and one tile, and what the
    merge gets is k rows per query and shard. A shard's lists are merged in groups first, then at last.
    """
    vectors = valid_vectors(vectors)
    queries = valid_vectors(queries).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(math.ceil(vectors.count() / SHARD_ROWS), 4 * cores)
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), "vec_id", "embedding")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"), "vec_id", "embedding")
    size = F.size("embedding").alias("length")
    rows = dealt.union(asked).select("shard", size, "kind", "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at, ids, shard = [], None, None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("shard", "length", "kind")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if (here := tuple(keys[a, :2])) != at:
                    held, at, ids, shard = [], here, None, None
                part = (batch.column("vec_id").to_numpy()[a:b], quantize(batch.column("embedding").slice(a, b - a), levels))
                if keys[a, 2] == 0:
                    held.append(part)
                    continue
                if ids is None and held:
                    ids, shard = np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held])
                for q in range(0, b - a, TILE_QUERIES) if held else ():
                    asking, tile = part[0][q : q + TILE_QUERIES], part[1][q : q + TILE_QUERIES]
                    scores = products(tile, shard)
                    row, col = select_top(scores, asking[:, None] == ids, k)
                    best = [min(max(int(x), -(1 << 63)), (1 << 63) - 1) for x in scores[row, col]]
                    yield pa.RecordBatch.from_arrays([pa.array(asking[row]), pa.array(ids[col]), pa.array(best, pa.int64())], ["query_id", "vec_id", "score"])

    found = rows.repartition(shards, "shard").sortWithinPartitions("shard", "length", "kind", "vec_id").mapInArrow(search, SCHEMA)
    best = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id"))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, math.isqrt(shards))))
    merged = found.withColumn("part", group).withColumn("rank", best("query_id", "part")).where(F.col("rank") <= k)
    return merged.withColumn("rank", best("query_id")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
