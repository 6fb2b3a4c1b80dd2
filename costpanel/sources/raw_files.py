"""Readers for cost reports as published: headerless yearly CSV files.

Each yearly folder holds three files: the report index (``RPT``, 18 columns),
numeric cells (``NMRC``) and text cells (``ALPHA``), five columns each. One scan
covers every year of a form; the file year comes from the file path through the
``_metadata.file_path`` column, so no per-year loop or union is needed. The
output has the same columns as :mod:`costpanel.sources.tables`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from costpanel import presets
from costpanel.sources.csv_files import DIALECT, NO_VALUE
from costpanel.sources.tables import CELL_SCHEMA, REPORT_INDEX_SCHEMA

# Column order of the headerless files.
RPT_COLUMNS = [f.name for f in REPORT_INDEX_SCHEMA.fields if f.name not in ("form_version", "file_year")]
CELL_COLUMNS = ["rpt_rec_num", "wksht_cd", "line_num", "clmn_num", "itm_val_num"]

# Takes the four-digit year from a yearly file or folder name such as hosp10_2012_RPT.CSV.
YEAR_IN_PATH = r"hosp(?:10)?_(\d{4})_[A-Za-z]+"
# Files of the 2010 form are named hosp10, those of the 1996 form hosp.
FILE_KINDS = {"report_index": "RPT", "cell_numbers": "NMRC", "cell_texts": "ALPHA"}


def _text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def _file_year(pattern: str) -> Column:
    return F.regexp_extract(F.col("_metadata.file_path"), pattern, 1).cast("int")


def _read(spark: SparkSession, paths: list[str], columns: list[str], missing: str, names: str) -> DataFrame:
    # Every field is read as text; empty fields and those equal to ``missing`` are NULL.
    reader = spark.read.schema(_text_schema(columns)).options(**DIALECT, multiLine="true", nullValue=missing)
    return reader.option("recursiveFileLookup", "true").csv(paths).where(F.col("_metadata.file_path").rlike(names))


def read_raw_report_index(
    spark: SparkSession, paths: list[str], form_version: int | Column, year_pattern: str = YEAR_IN_PATH, missing: str = "NA", names: str = ""
) -> DataFrame:
    """Report index files typed like ``report_index``.

    ``form_version`` may be an expression on ``_metadata.file_path``. Fields equal to ``missing`` are NULL,
    and only files whose path matches the pattern ``names`` are read.
    """
    df = _read(spark, paths, RPT_COLUMNS, missing, names)
    cols = [
        F.col(f.name).cast(f.dataType).alias(f.name) if f.name == "rpt_rec_num" else F.col(f.name)
        for f in REPORT_INDEX_SCHEMA.fields
        if f.name in RPT_COLUMNS
    ]
    return df.select(*cols, _column(form_version).cast("int").alias("form_version"), _file_year(year_pattern).alias("file_year"))


def read_raw_cells(
    spark: SparkSession, paths: list[str], form_version: int | Column, year_pattern: str = YEAR_IN_PATH, missing: str = "NA", names: str = ""
) -> DataFrame:
    """Numeric or text cell files typed like ``cell_numbers``; options as in :func:`read_raw_report_index`."""
    df = _read(spark, paths, CELL_COLUMNS, missing, names)
    return df.select(
        F.col("rpt_rec_num").cast("bigint").alias("rpt_rec_num"),
        "wksht_cd",
        "line_num",
        "clmn_num",
        "itm_val_num",
        _column(form_version).cast("int").alias("form_version"),
        _file_year(year_pattern).alias("file_year"),
    ).select(*[f.name for f in CELL_SCHEMA.fields])


def _column(form_version: int | Column) -> Column:
    return form_version if isinstance(form_version, Column) else F.lit(form_version)


def published_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All yearly files of both forms below a folder, as ``report_index``, ``cell_numbers`` and ``cell_texts``.

    Form, year and kind of a file are taken from its name, or from that of its folder where Spark has
    written several files for one (``hosp10_2012_RPT/part-00000.csv``). Files named otherwise are skipped.
    """
    path = F.col("_metadata.file_path")
    form = F.when(path.rlike(r"hosp10_\d{4}_"), presets.FORM_2010).otherwise(presets.FORM_1996)
    found = {}
    for name, kind in FILE_KINDS.items():
        read = read_raw_report_index if name == "report_index" else read_raw_cells
        found[name] = read(spark, [folder], form, missing=NO_VALUE, names=rf"hosp(10)?_\d{{4}}_{kind}")
    return found
