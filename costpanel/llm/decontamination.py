"""Finding passages of test items in training texts, edited ones too.

Short word n-grams of the items are looked up in every text. Those that are rare, measured over the whole
corpus and against the item's other n-grams, are seeds: where one occurs, the item and the text around it
are aligned word by word (Smith-Waterman), which tolerates changed, missing and added words.

The texts are never shuffled. The items come to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costpanel.llm.words import BASES, Words, pieces, run_hashes, split_words, unpacked, with_added, with_rows
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

SEED_WORDS = 4
PIECE = 1 << 20  # bytes of text compared at once
BLOCK_BYTES = 8 << 20  # text of the items that are searched for at once
MATCH, CHANGE, GAP = 2, -1, -1
LEAK = "item_id: long, score: double, start: long, end: long"


@dataclass
class Items:
    """A block of items: their words, and seeds sorted by hash, each with its item and place there."""

    ids: list[int | None]
    words: list[np.ndarray]
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length: hash, item, place

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str]) -> Items:
        words = split_words(pa.array(texts, pa.string()), fold=True)
        by_length = {}
        lengths = np.minimum(words.counts, SEED_WORDS)
        for length in np.unique(lengths[lengths > 0]):
            at, owner = words.runs(int(length))
            mine = lengths[owner] == length
            at, owner = at[mine], owner[mine]
            hashes = run_hashes(words.hashes, at, at + length, BASES[0])
            order = np.argsort(hashes, kind="stable")
            by_length[int(length)] = (hashes[order], owner[order], (at - words.starts[owner])[order])
        return cls(ids, [words.hashes[a:b] for a, b in zip(words.starts, words.starts[1:])], by_length)

    def hits(self, words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where seeds occur: document, first word, and the range of equal seeds."""
        known = self.seeds[length][0]
        at, owner = words.runs(length)
        hashes = run_hashes(words.hashes, at, at + length, BASES[0])
        first = np.searchsorted(known, hashes)
        found = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == hashes) if len(known) else first[:0]
        return owner[found], at[found], first[found], np.searchsorted(known, hashes[found], side="right")

    def keep_rare(self, frequency: dict[int, np.ndarray]) -> Items:
        """Drop seeds that occur in far more texts than their item's median seed does."""
        kept = {}
        for length, (hashes, owner, place) in self.seeds.items():
            order = np.lexsort((frequency[length], owner))
            starts = np.searchsorted(owner[order], np.arange(len(self.ids) + 1))
            middle = np.minimum((starts[:-1] + starts[1:]) // 2, len(order) - 1)
            rare = frequency[length] <= 10 * frequency[length][order][middle][owner] + 10
            kept[length] = (hashes[rare], owner[rare], place[rare])
        return Items(self.ids, self.words, kept)


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Score, start and end of the best local alignment of the item's words with the text's."""
    n = np.arange(len(text) + 1)
    above, start_above = np.zeros(len(text) + 1, np.int64), n.copy()
    best = (0, 0, 0)
    for word in item:
        scores, starts = np.zeros_like(above), n.copy()
        diagonal = above[:-1] + np.where(text == word, MATCH, CHANGE)
        better = diagonal > 0
        scores[1:][better], starts[1:][better] = diagonal[better], start_above[:-1][better]
        down = above + GAP
        better = down > scores
        scores[better], starts[better] = down[better], start_above[better]
        # a gap along the text: the best cell to the left, less what the gap costs
        level = scores - GAP * n
        reach = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == reach, n, 0))
        scores, starts = reach + GAP * n, starts[source]
        at = int(scores.argmax())
        if scores[at] > best[0]:
            best = (int(scores[at]), int(starts[at]), at)
        above, start_above = scores, starts
    return best


def leaks_in(words: Words, items: Items, least: float) -> list[list[dict]]:
    """For every text, the items it holds."""
    found: dict[tuple[int, int], set[int]] = {}
    for length in items.seeds:
        _, owner, place = items.seeds[length]
        for doc, at, a, b in zip(*items.hits(words, length), strict=True):
            for s in range(a, b):
                found.setdefault((int(doc), int(owner[s])), set()).add(int(at - place[s]))
    out: list[list[dict]] = [[] for _ in words.counts]
    for (doc, k), shifts in sorted(found.items()):
        item, lo, hi = items.words[k], int(words.starts[doc]), int(words.starts[doc + 1])
        slack, best, done = len(item) // 4 + 5, (0.0, 0, 0), -math.inf
        for shift in sorted(shifts):
            if shift <= done:
                continue  # within the stretch aligned before
            a, b = max(lo, shift - slack), min(hi, shift + len(item) + 2 * slack)
            done = shift + slack
            score, start, end = align(item, words.hashes[a:b])
            best = max(best, (score / (MATCH * len(item)), a + start - lo, a + end - lo), key=lambda x: x[0])
        if best[0] >= least:
            out[doc].append({"item_id": items.ids[k], "score": best[0], "start": best[1], "end": best[2]})
    return out


def _blocks(docs: DataFrame, benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """The items that have a text, in blocks of about ``block_bytes`` of text, without their common seeds."""
    share = docs.sparkSession.sparkContext.broadcast
    asked = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    blocks = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = Items.of([r.item_id for r in part], [r.text for r in part])
        yield share(items.keep_rare(_frequencies(docs, share(items))))


def _mark(docs: DataFrame, items: Broadcast, least: float) -> DataFrame:
    """All columns of ``docs`` in ``row``, and ``leaks``: the items of a block that each text holds."""
    rows = with_rows(docs)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        for piece in pieces(unpacked(batches, "text"), limit=PIECE):
            leaks = leaks_in(split_words(piece.column("text"), fold=True), items.value, least)
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(leaks, kind)], ["row", "leaks"])

    return rows.mapInArrow(mark, with_added(rows, f"leaks array<struct<{LEAK}>>"))


def _frequencies(docs: DataFrame, shared) -> dict[int, np.ndarray]:
    """In how many texts each seed of a block occurs, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        total = {length: np.zeros(len(s[0]), np.int64) for length, s in items.seeds.items()}
        for piece in pieces(batches, limit=PIECE):
            words = split_words(piece.column("text"), fold=True)
            for length, counts in total.items():
                doc, _, first, _ = items.hits(words, length)
                pairs = np.unique(np.stack([doc, first]), axis=1)
                np.add.at(counts, pairs[1], 1)
        for length, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), length), pa.int32()), pa.array(at), pa.array(counts[at])], ["length", "at", "n"])

    out = {length: np.zeros(len(s[0]), np.int64) for length, s in shared.value.seeds.items()}
    for r in docs.select("text").mapInArrow(count, "length int, at long, n long").groupBy("length", "at").agg(F.sum("n").alias("n")).collect():
        out[r.length][r.at] = r.n
    for length, (hashes, _, _) in shared.value.seeds.items():
        out[length] = out[length][np.searchsorted(hashes, hashes)]  # equal seeds are counted at their first
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each text and test item it holds: doc_id, item_id, score, start, end.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. The score is 1 for an item that is there
    word for word, and an item counts from ``least`` on; start and end are the first and the end word of the
    passage. Words are compared without regard to ASCII case and punctuation. NULL or empty texts hold
    nothing and items without words are held by none; repeated rows get equal leaks. An item without id is
    reported with a NULL item_id. A task holds one block of items at a time.
    """
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], StructType([docs.schema["doc_id"], *StructType.fromDDL(LEAK)]))
    for items in _blocks(docs, benchmark, block_bytes):
        found = found.union(_mark(docs, items, least).select("row.doc_id", F.inline("leaks")))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item (see :func:`find_leaks`)."""
    left = docs
    for n, items in enumerate(_blocks(docs, benchmark, block_bytes)):
        if n:  # stored, so that no task holds two blocks
            left = write_parquet(left, new_run_dir(docs.sparkSession, "clean"))
        left = _mark(left, items, least).where("size(leaks) = 0").select("row.*")
    return left
