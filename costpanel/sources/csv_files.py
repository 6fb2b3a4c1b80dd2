"""CSV files that lose nothing: NULL stays apart from empty text, and any text survives.

Fields are quoted where needed and quotes are doubled. An empty field is NULL, a quoted empty one is empty
text. Blanks, backslashes and line breaks belong to the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DIALECT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: Stands for an empty field while a file is read; no text of a file is taken for missing.
NO_VALUE = " no value "


def write_csv(df: DataFrame, path: str, header: bool = True, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files; columns of ``partition_by`` stand in folder names only."""
    df.write.mode(mode).partitionBy(*(partition_by or [])).options(**DIALECT, header=str(header).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` by their header names, in whatever order the files have them.

    Text that isn't of a column's type fails, and so does a missing column. Files without a line give no row.
    """
    text = spark.read.options(**DIALECT, header="true", multiLine="true", nullValue=NO_VALUE).csv(path)
    if not text.columns:
        return spark.createDataFrame([], schema)
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
