"""From raw documents to token files for training, in five stages.

Each stage takes the session, the documents that the one before kept, and the folder of tables; its
result is stored before the next begins. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpanel.llm.decontamination import without_leaks
from costpanel.llm.mixing import mix_sources
from costpanel.llm.near_duplicates import one_of_each
from costpanel.llm.quality import score_quality, train_quality
from costpanel.llm.token_files import encode_documents
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; all, if too few are labelled to train it."""
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where("good IS NULL OR good >= 0.5").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, the document with the smallest id."""
    return one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, in whole copies."""
    wanted = mix_sources(docs).groupBy(F.col("doc_id").alias("_of")).agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("_share"))
    wanted = wanted.select("_of", F.round("_share").cast("int").alias("_copies")).where("_copies > 0")
    met = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_of")))
    return met.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents; returns what is read back from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # the Python workers of earlier stages live on, so this one remembers less than it would alone
    return encode_documents(spark, docs, path, cached_pieces=300_000)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, folder), f"{out}/{name}")
    return docs
