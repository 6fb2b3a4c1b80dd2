"""Declared schemas and readers for the cost-report tables.

Every code column is a string so leading zeros survive (``01400`` must not
become ``1400``). Reads always pass the schema instead of inferring it, and are
plain lazy scans, so Catalyst prunes columns and pushes filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

_INDEX_TEXT = [
    "prvdr_ctrl_type_cd",
    "prvdr_num",
    "npi",
    "rpt_stus_cd",
    "fy_bgn_dt",
    "fy_end_dt",
    "proc_dt",
    "initl_rpt_sw",
    "last_rpt_sw",
    "trnsmtl_num",
    "fi_num",
    "adr_vndr_cd",
    "fi_creat_dt",
    "util_cd",
    "npr_dt",
    "spec_ind",
    "fi_rcpt_dt",
]

REPORT_INDEX_SCHEMA = StructType(
    [StructField("rpt_rec_num", LongType())]
    + [StructField(c, StringType()) for c in _INDEX_TEXT]
    + [StructField("form_version", IntegerType()), StructField("file_year", IntegerType())]
)

CELL_SCHEMA = StructType(
    [
        StructField("rpt_rec_num", LongType()),
        StructField("wksht_cd", StringType()),
        StructField("line_num", StringType()),
        StructField("clmn_num", StringType()),
        StructField("itm_val_num", StringType()),
        StructField("form_version", IntegerType()),
        StructField("file_year", IntegerType()),
    ]
)

FIELD_MAP_SCHEMA = StructType(
    [
        StructField("variable", StringType()),
        StructField("kind", StringType()),
        StructField("form_version", IntegerType()),
        StructField("wksht_cd", StringType()),
        StructField("line_num", StringType()),
        StructField("clmn_num", StringType()),
    ]
)

SCHEMAS = {
    "report_index": REPORT_INDEX_SCHEMA,
    "cell_numbers": CELL_SCHEMA,
    "cell_texts": CELL_SCHEMA,
    "field_map": FIELD_MAP_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of ``report_index``, ``cell_numbers``, ``cell_texts``, ``field_map`` from a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_report_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_index")


def read_cells(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Numeric (``kind='numeric'``) or text (``kind='alpha'``) cells."""
    return read_table(spark, base_dir, "cell_numbers" if kind == "numeric" else "cell_texts")


def read_field_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "field_map")
