"""Streaming jobs over a folder of tables: every new file is processed, then the result is read.

Each job keeps its progress and tables in one folder per input folder, so the next call reads only files
that have arrived since, in a later session too if ``costpanel.stage.dir`` or ``spark.checkpoint.dir`` stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costpanel.session import state_folder
from costpanel.sources.tables import read_table
from costpanel.streaming.duplicates import DuplicateFilingCounter
from costpanel.streaming.filings import FilingStream, table_source


def _filing_stream(spark: SparkSession, input_dir: str, name: str, keep_wide: bool, keep_panel: bool) -> FilingStream:
    return FilingStream(
        spark,
        table_source(input_dir, "report_index"),
        table_source(input_dir, "cell_numbers"),
        table_source(input_dir, "cell_texts"),
        read_table(spark, input_dir, "field_map"),
        state_folder(spark, name, input_dir),
        keep_wide=keep_wide,
        keep_panel=keep_panel,
    )


def incremental_filing_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the index and cell files into the wide report table (both forms), upserting by report."""
    stream = _filing_stream(spark, input_dir, "filing_ingest", keep_wide=True, keep_panel=False)
    stream.run_available()
    return stream.wide_reports()


def streaming_panel_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the filings and keep the hospital-year panel current, recomputing touched hospital-years only."""
    stream = _filing_stream(spark, input_dir, "panel_refresh", keep_wide=False, keep_panel=True)
    stream.run_available()
    return stream.panel()


def streaming_duplicate_filings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the report index and count hospitals with several reports per fiscal year, 2008-2015."""
    counter = DuplicateFilingCounter(spark, table_source(input_dir, "report_index"), state_folder(spark, "duplicate_filings", input_dir))
    counter.run_available()
    return counter.summary()
