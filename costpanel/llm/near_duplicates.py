"""Documents whose sets of word n-grams are similar: a MinHash forest, then exact verification.

A text's signature is a row of MinHash bytes, cut into trees. In each tree, signatures sorted by their
bytes form a prefix trie: the longer the prefix two texts share, the more similar they tend to be. Texts
meet at the longest shared prefixes first. Then prefixes are shortened until two texts at the threshold
share one in some tree with the wanted recall, and there only texts that aren't joined yet are compared.
That gives the classes. Similar texts are in one class, so each text's links are counted among its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.llm.components import connected_components
from costpanel.llm.words import BASES, gram_sets, grams, pieces, split_words
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

TREES = 32
DEPTH = 10  # bytes of a tree
TILE = 500  # texts on either side of a tile
TILE_GRAMS = 1 << 19  # n-grams on either side of a tile that counts links
PIECE = 512 << 10  # bytes of text hashed at once; hashing takes about a hundred times as much memory
NO_ID = (1 << 63) - 1  # stands for a NULL doc_id
HAS_WORD = r"[^\x20\x09-\x0D]"


def shortest_prefix(threshold: float, recall: float) -> int:
    """The longest prefix that two texts at the threshold share in some tree with the wanted recall."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    return 1


def signatures(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's MinHash bytes, for the documents that occur in ``owner`` (which is sorted)."""
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    draw = np.random.default_rng(20)
    factors, offsets = draw.integers(0, 1 << 31, (2, TREES * DEPTH), dtype=np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((TREES * DEPTH, len(starts)), np.uint8)
    for i, (f, o) in enumerate(zip(factors * np.uint32(2) + np.uint32(1), offsets)) if len(starts) else ():
        out[i] = np.minimum.reduceat(low * f + o, starts) & np.uint32(255)
    return owner[starts], np.ascontiguousarray(out.T)


def _sign(texts: DataFrame, size: int) -> DataFrame:
    """node, signature of every text that has a word."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE):
            own, found = signatures(*grams(split_words(piece.column("text")), size, BASES[0]))
            rows = pa.array([x.tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([piece.column("node").take(pa.array(own)), rows], ["node", "signature"])

    return texts.mapInArrow(sign, "node long, signature binary")


def _similar_looking(rows: DataFrame, least: float, depth: int) -> DataFrame:
    """Pairs (a, b) of an open text and a member of another class, by their share of equal signature bytes.

    ``rows`` has tile, tree, side (1 for open texts), node, root and signature. A tile has a bounded number
    of texts on either side. Only pairs that look similar leave it, in the first tree where they meet.
    """

    def compare(tile: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        _, tree, side, node, root, sign = tile
        ones, others, found = np.flatnonzero(side == 1), np.flatnonzero(side == 0), []
        for at in range(0, len(ones) if len(others) else 0, 32):
            some = ones[at : at + 32]
            alike = (sign[some, None] == sign[others]).mean(axis=2) >= least
            i, j = np.nonzero(alike & (root[some, None] != root[others]))
            i, j = some[i], others[j]
            same = (sign[i] == sign[j]).reshape(-1, TREES, DEPTH)[:, :, :depth].all(axis=2)
            first = same.argmax(axis=1) == tree[0]
            found.append((node[i[first]], node[j[first]]))
        if not found:
            return node[:0], node[:0]
        a, b = (np.concatenate(x) for x in zip(*found))
        return np.minimum(a, b), np.maximum(a, b)

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        """Rows of one tile after another; a tile may span batches."""
        held: list[np.ndarray] = []
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("tile", "tree", "side", "node", "root")]
            new.append(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, TREES * DEPTH))
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
            cuts = np.flatnonzero(held[0][1:] != held[0][:-1]) + 1
            for a, b in zip([0, *cuts[:-1]], cuts):
                yield [x[a:b] for x in held]
            held = [x[cuts[-1] :] for x in held] if len(cuts) else held
        if held:
            yield held

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            a, b = compare(tile)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(search, "a long, b long").distinct()


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """node, grams (distinct n-gram hashes)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE):
            sets = [s.view(np.int64) for s in gram_sets(split_words(piece.column("text")), size)]
            yield pa.RecordBatch.from_arrays([piece.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "grams"])

    return texts.mapInArrow(collect, "node long, grams array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Of the pairs (a, b), those whose sets are as similar as the threshold."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("grams").alias(f"{c}_grams"))
    met = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    return met.where(shared / (F.size("a_grams") + F.size("b_grams") - shared) >= threshold).select("a", "b")


def partners(grams: np.ndarray, sizes: np.ndarray, side: np.ndarray, threshold: float) -> np.ndarray:
    """For each set of n-grams, how many sets on the other side are as similar as the threshold.

    ``grams`` has one set after another. Side 0 meets side 1; sets on side 2 meet each other.
    """
    order = np.argsort(grams, kind="stable")
    owner, grams = np.repeat(np.arange(len(sizes)), sizes)[order], grams[order]
    new = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    often = ~(new & np.append(new[1:], True)[: len(grams)])  # an n-gram of one set only is shared by no pair
    owner, column = owner[often], np.cumsum(new[often]) - 1
    ones, others = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    shared = np.zeros((len(ones), len(others)))
    for at in range(0, column[-1] + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [at, at + 2048])
        has = np.zeros((len(sizes), column[b - 1] + 1 - at), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        shared += has[ones] @ has[others].T
    alike = shared / (sizes[ones, None] + sizes[others] - shared) >= threshold
    found = np.zeros(len(sizes), np.int64)
    if (side == 2).any():
        np.fill_diagonal(alike, False)  # no set is its own partner
        return alike.sum(axis=1)
    found[ones] = alike.sum(axis=1)
    found[others] = alike.sum(axis=0)
    return found


def _links(roots: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """node, links: to how many other texts each text of a class is as similar as the threshold.

    A class is dealt to blocks of bounded size, and any two blocks meet in a tile, so many tasks share the
    pairs of a large class. Only counts leave a tile.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(filter(len, batches), [None]):
            held += [batch] if batch else []
            if not held:
                continue
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            tile, side, node = (rows.column(c).to_numpy() for c in ("tile", "side", "node"))
            grams, sizes = rows.column("grams").flatten().to_numpy(), rows.column("grams").value_lengths().to_numpy()
            cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1), len(tile)]
            if batch:  # the last tile may go on
                held, cuts = [rows.slice(cuts[-2])], cuts[:-1]
            ends = np.append(0, np.cumsum(sizes))
            found = [partners(grams[ends[a] : ends[b]], sizes[a:b], side[a:b], threshold) for a, b in zip(cuts, cuts[1:])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(node[: cuts[-1]]), pa.array(np.concatenate(found))], ["node", "links"])

    sized = roots.join(sets.select("node", F.size("grams").alias("n")), "node")
    blocks = F.greatest(F.ceil(F.count("*") / F.lit(TILE)), F.ceil(F.sum("n") / F.lit(TILE_GRAMS))).cast("int")
    dealt = sized.join(sized.groupBy("root").agg(blocks.alias("blocks")), "root")
    dealt = dealt.withColumn("i", F.pmod(F.xxhash64("node", F.lit("block")), "blocks").cast("int")).withColumn("j", F.explode(F.expr("sequence(0, blocks - 1)")))
    side = F.when(F.col("i") == F.col("j"), 2).otherwise((F.col("i") > F.col("j")).cast("int"))
    dealt = dealt.select("node", F.xxhash64("root", F.least("i", "j"), F.greatest("i", "j")).alias("tile"), side.alias("side"))
    tiles = dealt.join(sets, "node").repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The class of every document: doc_id, class_id, links.

    ``docs`` needs doc_id and text. Two texts are linked if the Jaccard similarity of their sets of
    ``size``-word n-grams is ``threshold`` or more; a shorter text has one n-gram, all its words. Linked
    texts and equal ones share a class, named by its smallest doc_id, and so do texts joined through
    others. ``links`` counts all different texts linked to this one, for which every two texts of a class
    are compared. A text without words (empty or NULL) is linked to nothing and is its own class.

    Each distinct text takes part once. At a prefix that many texts share, all are compared with the one
    that most others meet. Those left over are compared with every member of another class there, first by
    signature in tiles (0.08 below the threshold, over three standard errors), then exactly.
    """
    keyed = _keyed(docs)
    known = _classes(keyed, size, threshold, recall, counted=True).select("node", "class", "links")
    named = keyed.select("doc_id", "node").join(known, "node", "left")
    return named.select("doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def one_of_each(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``docs`` with one row of every class of near duplicates, that with the smallest doc_id.

    Rows are told apart by doc_id and text together, so different texts under one id are kept or left on
    their own, and a row that repeats both counts once. A row without doc_id gives way to one with it.
    Texts without words stay.
    """
    first = _classes(_keyed(docs), size, threshold, recall)
    first = first.select(F.col("node").alias("first"), F.coalesce("least", F.lit(NO_ID)).alias("least")).where(first.chosen)
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("node"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"))
    found = found.join(first, (F.col("node") == F.col("first")) & (F.col("id") == F.col("least")), "left")
    kept = found.where(F.col("first").isNotNull() | ~F.coalesce(F.col("row.text").rlike(HAS_WORD), F.lit(False)))
    return kept.groupBy("node", "id").agg(F.first("row").alias("row")).select("row.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and node: a number for each distinct text."""
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("node"))


def _classes(keyed: DataFrame, size: int, threshold: float, recall: float, counted: bool = False) -> DataFrame:
    """Every distinct text with words: node, its least doc_id, its class, whether it is chosen to stand for the class, and links if ``counted``."""
    folder = new_run_dir(keyed.sparkSession, "near")
    texts = keyed.select("node", "text")
    depth = shortest_prefix(threshold, recall)

    signed = write_parquet(_sign(texts, size).groupBy("node").agg(F.first("signature").alias("signature")), f"{folder}/signed")
    branch = F.expr(f"transform(sequence(0, {TREES - 1}), t -> substring(signature, t * {DEPTH} + 1, {DEPTH}))")
    leaves = signed.select("node", F.posexplode(branch).alias("tree", "leaf"))
    leaves = leaves.select("node", "tree", F.xxhash64("tree", F.substring("leaf", 1, depth)).alias("prefix"), F.xxhash64("tree", "leaf").alias("leaf"))
    shared = leaves.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    met = write_parquet(leaves.join(shared, "prefix"), f"{folder}/met")
    weight = met.groupBy("node").agg(F.sum("n").alias("weight"))
    met = write_parquet(met.join(weight, "node"), f"{folder}/weighed")
    involved = weight.select("node")
    sets = _sets(texts.join(involved, "node", "left_semi"), size).groupBy("node").agg(F.first("grams").alias("grams"))
    sets = write_parquet(sets, f"{folder}/sets")

    def pairs_with_centre(at: str, rows: DataFrame) -> DataFrame:
        centre = rows.groupBy(at).agg(F.max_by("node", F.struct("weight", "node")).alias("centre"))
        found = rows.join(centre, at).where("node <> centre")
        return found.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()

    # the longest prefixes, and the most central text at the shortest
    near = pairs_with_centre("leaf", met).union(pairs_with_centre("prefix", met)).distinct()
    links = write_parquet(_verified(near, sets, threshold), f"{folder}/links")
    roots = connected_components(links)

    # what is left: at each shortest prefix, texts outside the largest class there, with all of another class
    placed = met.join(roots, "node", "left").select("prefix", "tree", "node", F.coalesce("root", "node").alias("root"))
    sizes = placed.groupBy("prefix", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("prefix").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most")).where("most < all")
    signs = signed.join(involved, "node", "left_semi")
    open_ = write_parquet(placed.join(main, "prefix").join(signs, "node"), f"{folder}/open")
    # both sides are dealt to tiles of about TILE texts each
    parts = lambda n: F.ceil(n / F.lit(TILE)).cast("int")
    deal = lambda n: F.pmod(F.xxhash64("node", F.lit("tile")), parts(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), parts(n) - 1))
    left, columns = F.col("all") - F.col("most"), [F.xxhash64("prefix", "i", "j").alias("tile"), "tree", "side", "node", "root", "signature"]
    ones = open_.where("root <> main").withColumns({"side": F.lit(1), "i": deal(left)}).withColumn("j", every(F.col("all")))
    others = open_.withColumns({"side": F.lit(0), "j": deal(F.col("all"))}).withColumn("i", every(left))
    looks = _similar_looking(ones.select(*columns).union(others.select(*columns)), threshold - 0.08, depth)
    rest = looks.join(near, ["a", "b"], "left_anti")
    late = write_parquet(_verified(rest, sets, threshold), f"{folder}/late")
    if not late.isEmpty():
        roots = connected_components(links.union(late))

    known = keyed.where("text IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least")).join(roots, "node", "left")
    known = write_parquet(known, f"{folder}/nodes")
    # the text with the smallest doc_id stands for its class; one without any comes last
    best = F.min(F.struct(F.col("least").isNull(), "least", "node")).alias("best")
    named = known.join(known.where("root IS NOT NULL").groupBy("root").agg(best), "root", "left")
    named = named.select("node", "least", F.coalesce("best.least", "least").alias("class"), F.coalesce(F.col("best.node") == F.col("node"), F.lit(True)).alias("chosen"))
    named = named.join(signed.select("node"), "node", "left_semi")
    return named.join(_links(roots, sets, threshold), "node", "left") if counted else named
