"""Tables kept current by a stream: each batch is ordinary Parquet in a folder of its own.

A batch writes the complete new rows of every key it touched, then the touched keys. A key's rows are
those of the latest batch that touched it, so rows may change or vanish. A batch that runs again after a
failure overwrites its own folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches with their batch number; none before the first."""
    full = StructType(list(schema.fields)).add(BATCH, "long")
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def upsert(rows: DataFrame, touched: DataFrame, key: list[str], path: str, batch_id: int) -> None:
    """Replace the rows of every touched key by ``rows``."""
    write_batch(rows, f"{path}/rows", batch_id)
    write_batch(touched.select(*key).distinct(), f"{path}/touched", batch_id)


def current_rows(spark: SparkSession, path: str, key: list[str], schema: StructType) -> DataFrame:
    """The rows of each key's latest batch."""
    keys = read_batches(spark, f"{path}/touched", StructType([schema[k] for k in key]))
    latest = keys.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.max(BATCH).alias("_latest"))
    rows = read_batches(spark, f"{path}/rows", schema)
    met = F.col(BATCH) == F.col("_latest")
    for k in key:
        met = met & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(latest, met).select(*schema.names)
