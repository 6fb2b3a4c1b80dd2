"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Equal texts are brought together first, so each distinct text is encoded and aligned once and counts as
often as it occurs. Within a task, its words are aligned once each. A task numbers its words and the pairs
of ids that they link. Only a task's distinct pairs are counted over the corpus, and the counts come
back to the task's texts, so what is shuffled is far less than one row per token.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.llm.skew import join_facts
from costpanel.llm.token_files import Encoder, cut_points
from costpanel.llm.words import distinct, pieces, text_bytes
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

#: Distinct words, and bytes of them, after which a task begins another block with an empty vocabulary.
BLOCK_WORDS = 300_000
BLOCK_BYTES = 32 << 20

NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
#: Links of a group beyond which equal ones are made together.
LONG_GROUP = 4096
ALIGNED = (
    "block long, text_key binary, n_docs long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, words binary, "
    "a array<int>, b array<int>, docs array<long>, link_starts binary, link_pairs binary, link_times binary"
)


def byte_values() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Spelling:
    """The bytes of every id of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.ends = np.cumsum([0, *map(len, tokens)])
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bytes of the ids, and where each id ends in them."""
        n = self.ends[ids + 1] - self.ends[ids]
        return self.data[runs(self.ends[ids], n)], np.cumsum(n)


def runs(starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... n[i] numbers each, one run after another."""
    before = np.cumsum(n) - n
    return np.repeat(starts - before, n) + np.arange(n.sum())


def joined(texts: pa.Array, n: np.ndarray, mark: str) -> pa.Array:
    """Runs of n[i] texts, each joined by the mark."""
    return pc.binary_join(pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), texts), mark)


def pair_up(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every id of a group's ``a`` with every one of its ``b``: group, a, b and how often.

    Groups are runs of n_a[i] and n_b[i] ids. In a long one each distinct pair comes once, so that a run of a
    few repeated tokens takes no square of its length.
    """
    group, n = np.arange(len(n_a)), n_a * n_b
    from_a, from_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    short = np.flatnonzero(n <= LONG_GROUP)
    own, at = np.repeat(group[short], n[short]), runs(np.zeros(len(short), np.int64), n[short])
    found = [(own, a[from_a[own] + at // n_b[own]], b[from_b[own] + at % n_b[own]], np.ones(len(own), np.int64))]
    for g in np.flatnonzero(n > LONG_GROUP):
        (x, i), (y, j) = (np.unique(v[f[g] : f[g] + m[g]], return_counts=True) for v, f, m in ((a, from_a, n_a), (b, from_b, n_b)))
        found.append((np.full(len(x) * len(y), g), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(i, j).ravel()))
    return tuple(np.concatenate(column) for column in zip(*found))


class BlockEncoder(Encoder):
    """Encodes by the byte-level vocabulary; strings of special tokens are plain text."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.tokenizer.encode_special_tokens = True

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has; nothing is kept for the next call."""
        ids, upto = self.encode(pa.array(words, pa.large_binary()))
        self._forget()
        return ids.astype(np.int64), np.diff(upto)


class Aligner:
    """Aligns pieces of text that begin with a space, and remembers those of the current block."""

    def __init__(self, byte_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = BlockEncoder(byte_json), SentencePieceProcessor(model_proto=piece_model)
        value = byte_values()
        n = self.second.get_piece_size()
        ones = [bytes(value.get(c, 0) for c in self.first.tokenizer.id_to_token(i)) for i in range(self.first.tokenizer.get_vocab_size())]
        others = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(self.second.id_to_piece, range(n)))]
        self.first_bytes, self.second_bytes = Spelling(ones), Spelling(others)
        self.decimal = pa.array([str(i) for i in range(max(len(ones), n))], pa.string())
        self.start_block()

    def start_block(self) -> None:
        self.known: dict[bytes, int] = {}
        self.size = 0
        self.pairs: dict[int, int] = {}  # the number of a << 32 | b
        self.groups: list[bytes] = []
        self.numbers = np.zeros((0, 5), np.int64)  # n_a, n_b, n_groups, n_links and whether the word is unchanged
        self.link_starts, self.link_pairs, self.link_times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The number of each word in the block; new ones are aligned."""
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.size += sum(map(len, new))
            self._align(new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _align(self, words: list[bytes]) -> None:
        a, n_a = self.first.encode_words(words)
        others = self.second.encode([w[1:].decode() for w in words], num_threads=1)  # this one adds a space itself
        b, n_b = np.fromiter(chain.from_iterable(others), np.int64), np.fromiter(map(len, others), np.int64, len(words))
        size = np.fromiter(map(len, words), np.int64, len(words))
        fits = self._unchanged(words, size, (a, n_a, self.first_bytes), (b, n_b, self.second_bytes))
        a, b, data = a[np.repeat(fits, n_a)], b[np.repeat(fits, n_b)], int(size[fits].sum())
        n_a, n_b = n_a * fits, n_b * fits

        # where tokens of both sides end; every word ends at such a byte
        ends_a, ends_b = self.first_bytes.spell(a)[1], self.second_bytes.spell(b)[1]
        both = np.zeros(data + 1, np.int8)
        both[ends_a] += 1
        both[ends_b] += 1
        cuts = np.flatnonzero(both == 2)
        in_a, in_b = (np.bincount(np.searchsorted(cuts, ends), minlength=len(cuts)) for ends in (ends_a, ends_b))
        owner = np.searchsorted(np.cumsum(size * fits), cuts)
        n_groups = np.bincount(owner, minlength=len(words))

        written = pc.binary_join_element_wise(*(joined(self.decimal.take(pa.array(ids)), n, ",") for ids, n in ((a, in_a), (b, in_b))), "|")
        self.groups.extend(joined(written, n_groups, ";").cast(pa.binary()).to_pylist())
        n_links = np.bincount(owner, in_a * in_b, minlength=len(words)).astype(np.int64)
        self.numbers = np.concatenate([self.numbers, np.stack([n_a, n_b, n_groups, n_links, fits], axis=1)])
        self._link(len(words), owner, *pair_up(a, b, in_a, in_b))

    @staticmethod
    def _unchanged(words: list[bytes], size: np.ndarray, *sides: tuple[np.ndarray, np.ndarray, Spelling]) -> np.ndarray:
        """Whether the ids on both sides spell each word byte by byte."""
        text, fits = np.frombuffer(b"".join(words), np.uint8), np.ones(len(words), bool)
        for ids, n, spelling in sides:
            data, ends = spelling.spell(ids)
            upto = np.append(0, ends)[np.append(0, np.cumsum(n))]
            fits &= np.diff(upto) == size
            same = data[runs(upto[:-1][fits], size[fits])] == text[runs((np.cumsum(size) - size)[fits], size[fits])]
            fits[fits] = np.add.reduceat(same, np.append(0, np.cumsum(size[fits])[:-1])) == size[fits] if fits.any() else False
        return fits

    def _link(self, n_words: int, owner: np.ndarray, group: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray) -> None:
        """Keep each word's distinct pairs, and how often it links them."""
        codes, at = np.unique(a << 32 | b, return_inverse=True)
        number = np.fromiter((self.pairs.setdefault(c, len(self.pairs)) for c in codes.tolist()), np.int64, len(codes))
        each, at = np.unique(owner[group] << 32 | number[at], return_inverse=True)
        self.link_pairs = np.concatenate([self.link_pairs, each & 0xFFFFFFFF])
        self.link_times = np.concatenate([self.link_times, np.bincount(at, times, minlength=len(each)).astype(np.int64)])
        n = np.bincount(each >> 32, minlength=n_words)
        self.link_starts = np.concatenate([self.link_starts, self.link_starts[-1] + np.cumsum(n)])


@lru_cache(maxsize=1)
def aligner(byte_json: str, piece_model: bytes) -> Aligner:
    """One aligner per Python worker, which goes on using it from task to task."""
    return Aligner(byte_json, piece_model)


class Block:
    """The rows of one block: its texts as they come, then its vocabulary."""

    def __init__(self, align: Aligner, number: int):
        self.align, self.number, self.docs = align, number, np.zeros(0, np.int64)
        align.start_block()

    def texts(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Align the texts of a batch (none is empty)."""
        align = self.align
        string = pa.large_string()
        spaced = pc.binary_join_element_wise(pa.scalar(" ", string), rows.column("text").cast(string), pa.scalar("", string))
        data, edges = text_bytes(spaced)
        cuts = distinct(np.concatenate([cut_points(data), edges]))
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        word = align.look_up(parts.dictionary.to_pylist())[parts.indices.to_numpy(zero_copy_only=False)]
        upto = np.searchsorted(cuts, edges)
        numbers = align.numbers[word]
        sums = np.add.reduceat(numbers, upto[:-1], axis=0) if len(rows) else numbers[:0]
        fits = sums[:, 4] == np.diff(upto)
        digests = [hashlib.sha256(b";".join(map(align.groups.__getitem__, word[a:b].tolist()))).hexdigest() if ok else "" for a, b, ok in zip(upto, upto[1:], fits)]
        self._count(np.where(fits, rows.column("n_docs").to_numpy(), 0), word, upto)
        words = [word[a:b].astype(np.int32).tobytes() if ok else b"" for a, b, ok in zip(upto, upto[1:], fits)]
        block = pa.array(np.full(len(rows), self.number))
        columns = [block, rows.column("text_key"), rows.column("n_docs"), *(pa.array(np.where(fits, sums[:, i], 0)) for i in range(4)), pa.array(digests, pa.string()), pa.array(words, pa.binary())]
        return self._rows(columns)

    def _count(self, n_docs: np.ndarray, word: np.ndarray, upto: np.ndarray) -> None:
        """Add each text's documents to all pairs that it links."""
        links, starts = self.align.link_pairs, self.align.link_starts
        owner = np.repeat(np.arange(len(n_docs)), np.diff(upto))
        each = distinct(owner * len(self.align.known) + word)
        owner, word = np.divmod(each, len(self.align.known))
        n = starts[word + 1] - starts[word]
        each = distinct(np.repeat(owner, n) * max(1, len(self.align.pairs)) + links[runs(starts[word], n)])
        owner, pair = np.divmod(each, max(1, len(self.align.pairs)))
        self.docs = np.concatenate([self.docs, np.zeros(len(self.align.pairs) - len(self.docs), np.int64)])
        np.add.at(self.docs, pair, n_docs[owner])

    def vocabulary(self) -> pa.RecordBatch:
        """The block's pairs with their documents, and which of them each word links how often."""
        align = self.align
        pairs = np.fromiter(align.pairs, np.int64, len(align.pairs))
        lists = [pa.array([x], pa.list_(t)) for x, t in ((pairs >> 32, pa.int32()), (pairs & 0xFFFFFFFF, pa.int32()), (self.docs, pa.int64()))]
        blobs = [pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (align.link_starts, align.link_pairs, align.link_times)]
        return self._rows([pa.array([self.number]), *[None] * 8, *lists, *blobs])

    @staticmethod
    def _rows(columns: list) -> pa.RecordBatch:
        i32, i64 = pa.list_(pa.int32()), pa.list_(pa.int64())
        kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 5, pa.string(), pa.binary(), i32, i32, i64, *[pa.binary()] * 3]
        columns = columns + [None] * (len(kinds) - len(columns))
        filled = [pa.nulls(len(columns[0]), t) if c is None else c for c, t in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays(filled, [c.strip().split(" ")[0] for c in ALIGNED.split(", ")])


def align_texts(texts: DataFrame, byte_json: str, piece_model: bytes, block_words: int) -> DataFrame:
    """Align each of the distinct ``texts`` (text, text_key, n_docs); a row per text and one per block's vocabulary."""
    files = texts.sparkSession.sparkContext.broadcast((byte_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, None
        for piece in pieces(batches, limit=1 << 20):
            block = block or Block(aligner(*files.value), number)
            yield block.texts(piece)
            if len(block.align.known) > block_words or block.align.size > BLOCK_BYTES:
                yield block.vocabulary()
                number, block = number + 1, None
        if block:
            yield block.vocabulary()
            block.align.start_block()  # the worker lives on

    return texts.mapInArrow(align, ALIGNED)


def _measure(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """n_best and count_sum of each text, from the ``counts`` (block, place, count, best) of its block's pairs."""
    blobs = ["link_starts", "link_pairs", "link_times"]
    empty = [F.lit(None).cast("binary").alias(c) for c in ("text_key", "words", *blobs)]
    pairs = counts.select("block", F.lit(0).alias("kind"), "place", "count", "best", *empty)
    kind = F.when(F.col("text_key").isNull(), 1).otherwise(2).alias("kind")
    no = [F.lit(None).cast(t).alias(c) for c, t in (("place", "int"), ("count", "long"), ("best", "boolean"))]
    rows = pairs.union(aligned.where("text_key IS NULL OR n_links > 0").select("block", kind, *no, "text_key", "words", *blobs))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, of_word = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("block", "kind")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]) if len(keys) else ():
                rows, kind = batch.slice(a, b - a), keys[a, 1]
                if kind == 0:
                    held.append([rows.column(c).to_numpy(zero_copy_only=False) for c in ("count", "best")])
                elif kind == 1:
                    starts, pairs, times = (np.frombuffer(rows.column(c)[0].as_py(), np.int32) for c in blobs)
                    count, best = (np.concatenate(x) for x in zip(*held)) if held else (np.zeros(0, np.int64),) * 2
                    upto = [np.concatenate([[0], np.cumsum(x)])[starts] for x in (times * best[pairs], times * count[pairs])]
                    held, of_word = [], np.stack([np.diff(x) for x in upto], axis=1).astype(np.int64)
                else:
                    found = [of_word[np.frombuffer(w, np.int32)].sum(axis=0) for w in rows.column("words").to_pylist()]
                    best, count = np.array(found, np.int64).T
                    yield pa.RecordBatch.from_arrays([rows.column("text_key"), pa.array(best), pa.array(count)], ["text_key", "n_best", "count_sum"])

    return rows.repartition("block").sortWithinPartitions("block", "kind", "place").mapInArrow(sums, "text_key binary, n_best long, count_sum long")


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a sentencepiece one (B) match in every document.

    ``docs`` needs doc_id and text; other columns are ignored. Both encode a space and the text. Where
    tokens of both end at one byte, the text is cut; the tokens between two cuts are a group, and each A
    token of a group is linked with each B token of it. The count of a pair of ids is the number of
    documents in which it is linked.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of their
    A id), count_sum (over all links) and groups_sha256, the checksum of all groups' ids. A text that is
    NULL, empty or changed by a tokenizer has no tokens: zeros, and an empty string for the checksum.
    Repeated rows and NULL ids count and return each time. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")
    with open(byte_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        files = f.read(), g.read()
    key = F.unhex(F.md5("text")).alias("text_key")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("n_docs")).select("text", key, "n_docs")
    aligned = write_parquet(align_texts(texts, *files, block_words), f"{folder}/aligned")

    pairs = aligned.where("text_key IS NULL").select("block", F.posexplode(F.arrays_zip("a", "b", "docs")).alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    counts = write_parquet(counts, f"{folder}/counts")
    best = counts.groupBy("a").agg(F.max("count").alias("most"))  # a row per id of A
    counts = counts.join(best, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    sums = _measure(aligned, pairs.join(counts, ["a", "b"]).select("block", "place", "count", "best"))

    found = aligned.where("text_key IS NOT NULL").select("text_key", F.col("n_docs").alias("_rows"), *NUMBERS, "groups_sha256").join(sums, "text_key", "left")
    found = write_parquet(found, f"{folder}/texts")
    named = join_facts(docs.select(F.col("doc_id").cast("long"), F.when(F.col("text") != "", key).alias("text_key")), found, "text_key", "doc_id")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return named.select("doc_id", *map(zero, [*NUMBERS, "n_best", "count_sum"]), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
