"""Writers for stage and result tables.

Stage tables are Parquet, optionally partitioned (wide reports by file year, the
panel by year), and are read back after writing so later steps start from the
stored table instead of re-running the lineage that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the stored table with the same column order."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)
