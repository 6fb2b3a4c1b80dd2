"""The operators applied to a folder of tables with their production settings.

Each job takes (spark, folder of tables) and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpanel.llm.decontamination import find_leaks
from costpanel.llm.language import identify_languages
from costpanel.llm.mixing import mix_sources
from costpanel.llm.near_duplicates import near_duplicates
from costpanel.llm.packing import pack_documents
from costpanel.llm.personal_data import find_personal_data
from costpanel.llm.quality import score_quality, train_quality
from costpanel.llm.repeats import remove_repeats
from costpanel.llm.token_alignment import align_tokens
from costpanel.llm.token_files import encode_documents
from costpanel.llm.vector_codes import compress_vectors
from costpanel.llm.vector_search import exact_top_k
from costpanel.llm.warc import archive_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 35 words that occur elsewhere."""
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    return remove_repeats(_table(spark, folder, "documents")).select(*columns)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best partners of every 50th embedding."""
    vectors = _table(spark, folder, "embeddings")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(_table(spark, folder, "documents"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item, with the item and the passage."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all pages."""
    return identify_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, and whether to keep it."""
    docs = _table(spark, folder, "documents")
    scored = score_quality(docs, train_quality(docs, _table(spark, folder, "labels")))
    return scored.select("row.doc_id", "good", F.coalesce(F.col("good") >= 0.5, F.lit(True)).alias("keep"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of every document."""
    return mix_sources(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives with revisits, and read back."""
    return archive_pages(spark, _table(spark, folder, "pages"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token records, and read back; the vocabulary lies in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(spark, _table(spark, folder, "documents"), path)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, and how far it is from what the code stands for."""
    return compress_vectors(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; the vocabulary lies in TOKENIZER_DIR."""
    return pack_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in all documents; their vocabularies lie in TOKENIZER_DIR."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(_table(spark, folder, "documents"), *paths)
