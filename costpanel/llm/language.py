"""The language of web pages from several kinds of evidence.

A naive Bayes model over byte trigrams, learned from documents of known language, gives the likelihood of
a page's text. It is combined with the language that the page declares, weighed by how far pages declaring
it can be trusted, and with what the site's other pages are written in: shares per host, smoothed by those
per domain, per address suffix and over all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.llm.skew import join_facts
from costpanel.llm.words import FOLDED, pieces, text_bytes
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

SLOTS = 1 << 14
TAUGHT = 20_000  # documents to learn a language from, about
TRUST = 0.25  # neighbouring trigrams overlap, so each counts as part of a fact
STRENGTH = 5.0  # pages that a wider group's shares count as
RESULT = "page_id long, language string, probability double, text_language string, declared string"

TAGS = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*>", re.DOTALL | re.IGNORECASE)
ROOT = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<html\b(?P<facts>[^>]*)", re.DOTALL | re.IGNORECASE)
DECLARED = re.compile(r"\blang\s*=\s*[\"']?([A-Za-z]{2,3})\b", re.IGNORECASE)
HOST = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)")


def declared_language(page: str, languages: list[str]) -> str:
    """What the page's first <html> tag declares, wherever it stands; tags in comments and scripts are none."""
    tag = next((m for m in ROOT.finditer(page) if m["facts"] is not None), None)
    said = DECLARED.search(tag["facts"]) if tag else None
    if not said:
        return "none"
    code = said[1].lower()
    return next((x for x in (code, code[:2]) if x in languages), "other")


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed byte trigram, case and punctuation aside, of every position."""
    data, edges = text_bytes(texts)
    data = FOLDED[data].astype(np.uint32)
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    inside = np.flatnonzero(owner[2:] == owner[:-2]) if len(data) > 2 else np.zeros(0, np.int64)
    code = data[inside] * np.uint32(65536) + data[inside + 1] * np.uint32(256) + data[inside + 2]
    return owner[inside], (code * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """All languages of the documents and their log trigram shares.

    A bounded sample of each language's documents, drawn by a hash of their ids, is counted in tasks; the
    driver gets one number per language and trigram slot. A rare language is learned from all it has.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, SLOTS))
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, TAUGHT / n) * (1 << 30)))])
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) < part[F.col("lang")])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), SLOTS), np.int64)
        for piece in pieces(batches):
            owner, slot = trigrams(piece.column("text"))
            lang = np.array([languages.index(x) for x in piece.column("lang").to_pylist()], np.int64)
            counts += np.bincount(lang[owner] * SLOTS + slot, minlength=counts.size).reshape(counts.shape)
        lang, slot = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(slot), pa.array(counts[lang, slot])], ["lang", "slot", "n"])

    counts = np.full((len(languages), SLOTS), 0.5)
    for r in sample.select("text", "lang").mapInArrow(tally, "lang long, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).collect():
        counts[r.lang, r.slot] += r.n
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _evidence(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Per page: host, domain, suffix, declared language, and the text's share t0, t1, ... of each language."""
    shared = pages.sparkSession.sparkContext.broadcast(table)
    shares = [f"t{i}" for i in range(len(languages))]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            html = [x or "" for x in piece.column("html").to_pylist()]
            owner, slot = trigrams(pa.array([TAGS.sub(" ", x) for x in html], pa.string()))
            weight = np.stack([np.bincount(owner, row[slot], minlength=len(html)) for row in shared.value]) * TRUST
            weight = np.exp(np.maximum(weight - weight.max(axis=0), -30))
            places = []
            for url, page in zip(piece.column("url").to_pylist(), html, strict=True):
                host = (m[1].lower().strip(".") if (m := HOST.match(url or "")) else "").split(".")
                places.append((".".join(host), ".".join(host[-2:]), host[-1], declared_language(page, languages)))
            columns = [piece.column("page_id"), *(pa.array(x, pa.string()) for x in zip(*places))]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x) for x in weight / weight.sum(axis=0))], ["page_id", "host", "domain", "suffix", "declared", *shares])

    schema = "page_id long, host string, domain string, suffix string, declared string, " + ", ".join(f"{s} double" for s in shares)
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(look, schema)


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The most probable language of every page: page_id, language, probability, text_language, declared.

    ``pages`` needs page_id, url and html, ``docs`` doc_id, text and lang. A NULL or empty page is judged by
    its site and declaration, a NULL or odd url by the rest. ``declared`` is "none" without a declaration
    and "other" for a language that the documents lack. Repeated rows support each other. Without any
    document of known language the result is empty.
    """
    languages, table = learn_languages(docs)
    if not languages:
        return pages.sparkSession.createDataFrame([], RESULT)
    folder, steps = new_run_dir(pages.sparkSession, "languages"), count()
    store = lambda df: write_parquet(df, f"{folder}/step-{next(steps)}")
    seen = store(_evidence(pages, languages, table))
    every = range(len(languages))

    def totals(by: list[str], name: str) -> DataFrame:
        return seen.groupBy(*by).agg(*[F.sum(f"t{i}").alias(f"{name}{i}") for i in every])

    # sums of wider groups join per host, so pages meet one row of their host; large hosts and suffixes are split
    per_host = totals(["host", "domain", "suffix"], "h")
    for by, name in (("domain", "d"), ("suffix", "s")):
        wider = totals([by], name).join(per_host.groupBy(by).agg(F.count(F.lit(1)).alias("_rows")), by)
        per_host = store(join_facts(per_host, store(wider), by, "host"))
    hosts = store(per_host.drop("domain", "suffix").join(seen.groupBy("host").agg(F.count(F.lit(1)).alias("_rows")), "host"))
    # a row per known language, "other" and "none"
    said = totals(["declared"], "c")
    over = said.agg(*[F.sum(f"c{i}").alias(f"a{i}") for i in every]).first()
    rest = np.array([(over[i] or 0.0) + 1.0 for i in every])[:, None]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(languages, pa.string())
        for batch in batches:
            group = lambda name: np.stack([batch.column(f"{name}{i}").to_numpy() for i in every])
            text = group("t")
            # shares among a group's other pages, smoothed by the wider group's
            share = rest / rest.sum()
            for name in "sdh":
                others = np.maximum(group(name) - text, 0)
                share = (others + STRENGTH * share) / (others.sum(axis=0) + STRENGTH)
            # how often pages of a language declare this one; the page itself doesn't count
            trust = (np.maximum(group("c") - text, 0) + 0.5) / (rest + 1)
            weight = text * share * trust
            columns = [names.take(pa.array(weight.argmax(axis=0))), pa.array(weight.max(axis=0) / weight.sum(axis=0)), names.take(pa.array(text.argmax(axis=0)))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *columns, batch.column("declared")], ["page_id", "language", "probability", "text_language", "declared"])

    joined = join_facts(seen, hosts, "host", "page_id").join(F.broadcast(said), "declared")
    return joined.mapInArrow(decide, RESULT)
