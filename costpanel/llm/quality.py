"""A quality classifier by co-training: one view reads the text, the other the document's metadata.

Each view has a logistic classifier. Over some rounds, each labels unlabelled documents that it is sure
of, and the other learns from them. Labelled documents kept aside then calibrate both views together.

The classifiers are fitted on the driver over a bounded sample (:data:`LABELLED` and :data:`UNLABELLED`
documents, drawn by a hash of their ids); every document is scored in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.llm.words import pieces, split_words, unpacked, with_added, with_rows

LABELLED = 8000  # labelled documents to learn from, about
UNLABELLED = 4000  # documents for the exchange of labels, about
SLOTS = 1 << 18  # of hashed words
RARE = 5
PIECE = 1 << 20  # bytes of text described at once
ROUNDS = 2
SURE = 0.97

#: Byte classes whose share of a text is a feature.
SHAPES = [bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b"!?", b".,;:", b"|", b"#$%&*@^~_=<>", b"\n", bytes(range(128, 256))]
_CLASS = np.full(256, len(SHAPES), np.uint8)
for _i, _some in enumerate(SHAPES):
    _CLASS[list(_some)] = _i


@dataclass
class Features:
    """Sparse 0/1 features as (row, slot) pairs, and dense ones; a row for each document."""

    row: np.ndarray
    slot: np.ndarray
    dense: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        new = np.full(len(self.dense), -1)
        new[rows] = np.arange(len(rows))
        stay = new[self.row] >= 0
        return Features(new[self.row[stay]], self.slot[stay], self.dense[rows])


def _pairs(row: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.sort(row.astype(np.int64) * SLOTS + slot)
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    return both // SLOTS, both % SLOTS


def text_features(texts: pa.Array) -> Features:
    """Which words occur, and how the text is written."""
    words, plain = split_words(texts, fold=True), split_words(texts)
    row, slot = _pairs(np.repeat(np.arange(len(texts)), words.counts), (words.hashes & np.uint64(SLOTS - 1)).astype(np.int64))
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(plain.edges))
    size = np.maximum(1, np.diff(plain.edges))
    shares = np.bincount(owner * (len(SHAPES) + 1) + _CLASS[plain.data], minlength=n * (len(SHAPES) + 1)).reshape(n, -1) / size[:, None]
    many = np.maximum(1, words.counts)
    more = [np.log1p(plain.counts), np.bincount(row, minlength=n) / many, size / np.maximum(1, plain.counts)]
    return Features(row, slot, np.column_stack([np.sqrt(shares), *more]))


def metadata_features(batch: pa.RecordBatch) -> Features:
    """Language, source and length as the table states them."""
    import zlib

    slots = np.zeros((batch.num_rows, 3), np.int64)
    for i, row in enumerate(zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "n_chars")), strict=True)):
        said = (f"lang {row[0]}", f"source {row[1]}", f"size {int(max(0, row[2])).bit_length() if row[2] is not None else None}")
        slots[i] = [zlib.crc32(x.encode()) % SLOTS for x in said]
    return Features(np.repeat(np.arange(len(slots)), 3), slots.ravel(), np.zeros((len(slots), 0)))


@dataclass
class Logistic:
    slots: np.ndarray
    dense: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    bias: float

    def score(self, x: Features) -> np.ndarray:
        sparse = np.bincount(x.row, self.slots[x.slot], minlength=len(x.dense))
        return sparse + ((x.dense - self.mean) / self.scale) @ self.dense + self.bias

    @classmethod
    def fit(cls, x: Features, y: np.ndarray, steps: int = 200, sparsity: float = 3e-4) -> Logistic:
        """Adam over all rows at once; both classes weigh the same.

        Sparse features that fewer than :data:`RARE` rows have are left out, and the weights of the others
        are pulled to zero, so a few telling words stand out against thousands of chance ones.
        """
        mean, scale = x.dense.mean(0), x.dense.std(0) + 1e-6
        model = cls(np.zeros(SLOTS), np.zeros(x.dense.shape[1]), mean, scale, 0.0)
        often = np.bincount(x.slot, minlength=SLOTS) >= RARE
        row, slot = x.row[often[x.slot]], x.slot[often[x.slot]]
        used, slot = np.unique(slot, return_inverse=True)
        dense, w = (x.dense - mean) / scale, np.zeros(len(used) + x.dense.shape[1] + 1)
        weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
        first, second, k = np.zeros_like(w), np.zeros_like(w), len(used)
        for step in range(1, steps + 1):
            z = np.bincount(row, w[slot], minlength=len(y)) + dense @ w[k:-1] + w[-1]
            wrong = weight * (sigmoid(z) - y)
            g = np.concatenate([np.bincount(slot, wrong[row], minlength=k), dense.T @ wrong, [wrong.sum()]])
            first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
            rate = 0.1 / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
            w -= rate * first / (1 - 0.9**step)
            w[:k] = np.sign(w[:k]) * np.maximum(0, np.abs(w[:k]) - sparsity * rate[:k])
        model.slots[used], model.dense, model.bias = w[:k], w[k:-1], float(w[-1])
        return model


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass
class QualityModel:
    text: Logistic
    metadata: Logistic
    blend: Logistic  # over the two views' scores

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Probability that each document is good."""
        return self.combine(text_features(batch.column("text")), metadata_features(batch))

    def combine(self, text: Features, metadata: Features) -> np.ndarray:
        return sigmoid(self.blend.score(_views(self.text, self.metadata, text, metadata)))


def _views(text_model: Logistic, metadata_model: Logistic, text: Features, metadata: Features) -> Features:
    none = np.zeros(0, np.int64)
    return Features(none, none, np.column_stack([text_model.score(text), metadata_model.score(metadata)]))


def _joined(a: Features, b: Features) -> Features:
    return Features(np.concatenate([a.row, b.row + len(a.dense)]), np.concatenate([a.slot, b.slot]), np.concatenate([a.dense, b.dense]))


def co_train(text: Features, metadata: Features, label: np.ndarray) -> QualityModel:
    """Fit both views; ``label`` is 1 (good), 0 or -1 (unknown)."""
    known, pool = np.flatnonzero(label >= 0), np.flatnonzero(label < 0)
    aside = known[::5]
    learn = np.setdiff1d(known, aside)
    views, models = (text, metadata), []
    given = [(learn, label[learn])] * 2
    for turn in range(ROUNDS + 1):
        models = [Logistic.fit(view.take(rows), y) for view, (rows, y) in zip(views, given)]
        if turn == ROUNDS or not len(pool):
            break
        sure = []
        for view, model in zip(views, models):
            p = sigmoid(model.score(view.take(pool)))
            at = (p > SURE) | (p < 1 - SURE)
            sure.append((pool[at], (p[at] > 0.5).astype(label.dtype)))
        # each learns what the other is sure of
        given = [(np.concatenate([learn, rows]), np.concatenate([label[learn], y])) for rows, y in reversed(sure)]
    held = _views(*models, text.take(aside), metadata.take(aside))
    return QualityModel(*models, Logistic.fit(held, label[aside]))


def _share(table: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, drawn by a hash of doc_id."""
    part = rows / max(1, table.count())
    return table.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) < int(min(1.0, part) * (1 << 30)))


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model that tells good documents (quality 1 and not toxic) from others.

    None if the labelled documents aren't of both kinds. A label without quality is left out; toxic
    counts as 0 where it is NULL.
    """
    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)
    labels = labels.where("quality IS NOT NULL").select("doc_id", good.alias("good"))
    fields = ["text", "lang", "source", "n_chars"]
    # a bounded number of ids goes to the documents, not the documents to the ids
    known = docs.select("doc_id", *fields).join(F.broadcast(_share(labels, LABELLED).groupBy("doc_id").agg(F.min("good").alias("good"))), "doc_id").select(*fields, "good")
    rows = known.union(_share(docs, UNLABELLED).select(*fields, F.lit(-1)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE):
            text, metadata = text_features(piece.column("text")), metadata_features(piece)
            cut = lambda x: np.split(x.slot.astype(np.int32), np.searchsorted(x.row, np.arange(1, len(x.dense))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cut(text), pa.list_(pa.int32())), pa.array(cut(metadata), pa.list_(pa.int32())), pa.array(list(text.dense), pa.list_(pa.float64())), piece.column("good").cast(pa.int32())],
                ["text", "metadata", "dense", "good"],
            )

    found = rows.mapInArrow(describe, "text array<int>, metadata array<int>, dense array<double>, good int").toArrow().combine_chunks()
    if not len(found):
        return None
    # tasks end in any order; sorted by content, the same documents are kept aside on every run
    dense = np.array(found["dense"].to_pylist()).reshape(len(found), -1)
    order = np.lexsort([*dense.T, found["good"].to_numpy()])
    found, dense = found.take(pa.array(order)), dense[order]
    label = found["good"].to_numpy()
    if not {0, 1} <= set(label.tolist()) or min((label == 0).sum(), (label == 1).sum()) < 5:
        return None

    def sparse(name: str, dense: np.ndarray) -> Features:
        lists = found[name].combine_chunks()
        return Features(np.repeat(np.arange(len(found)), lists.value_lengths().to_numpy(zero_copy_only=False)), lists.flatten().to_numpy(), dense)

    return co_train(sparse("text", dense), sparse("metadata", dense[:, :0]), label)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All columns of ``docs`` in ``row``, and ``good``: the probability that the document is good.

    ``docs`` needs doc_id, text, lang, source and n_chars, each of which may be NULL; an empty text is
    scored by what is known of it. Without a model, ``good`` is NULL.
    """
    rows = with_rows(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(unpacked(batches, "text", "lang", "source", "n_chars"), limit=PIECE):
            good = shared.value.scores(piece) if shared.value else [None] * piece.num_rows
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(good, pa.float64())], ["row", "good"])

    return rows.mapInArrow(score, with_added(rows, "good double"))
