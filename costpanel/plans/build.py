"""Build jobs: extract, harmonise and consolidate filings into stored stage tables.

Each job takes the Spark session and the folder holding the raw tables
(``report_index``, ``cell_numbers``, ``cell_texts``, ``field_map`` as Parquet)
and returns the stored table it produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.operators.calendar_years import restate_by_calendar_year
from costpanel.operators.consolidate import assign_tiers
from costpanel.operators.quality import bad_cell_values, bad_report_dates, mapped_cells_long as long_cells
from costpanel.plans.workspace import shared_workspace
from costpanel.sources.sinks import write_parquet


def extract_reports_1996(spark: SparkSession, input_dir: str) -> DataFrame:
    """Wide report table of the 1996 form (17 variables), stored partitioned by file year."""
    return shared_workspace(spark, input_dir).wide_reports(presets.FORM_1996)


def extract_reports_2010(spark: SparkSession, input_dir: str) -> DataFrame:
    """Wide report table of the 2010 form (19 variables), stored partitioned by file year."""
    return shared_workspace(spark, input_dir).wide_reports(presets.FORM_2010)


def harmonize_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Both forms in one typed table with parsed dates, absolute adjustments and fiscal year; stored."""
    return shared_workspace(spark, input_dir).harmonized()


def build_hospital_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital-year panel under the default rules (missing values propagate), stored by year."""
    return shared_workspace(spark, input_dir).panel()


def build_hospital_panel_skipping_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital-year panel under the alternative rules: skip missing values, weight every non-primary row."""
    return shared_workspace(spark, input_dir).panel(nulls="skip", residual="row")


def calendar_year_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital finances restated on calendar years, whatever the hospitals' fiscal years; stored."""
    ws = shared_workspace(spark, input_dir)
    return write_parquet(restate_by_calendar_year(ws.harmonized()), ws.new_path("calendar_year_panel"))


def report_tier_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every harmonised report row with its consolidation tier, group days and weight."""
    tiered = assign_tiers(shared_workspace(spark, input_dir).harmonized())
    return tiered.select(
        "form_version", "report", "provider_number", "fyear", "days", F.col("total").cast("int").alias("total"), "tier", "weight"
    )


def mapped_cells_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every indexed cell at a mapped coordinate, both forms, as (report, variable, value) rows."""
    ws = shared_workspace(spark, input_dir)
    return long_cells(ws.table("report_index"), ws.mapped_cells())


def quarantine_bad_report_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reports with a missing or unreadable fiscal start or end date, written to a quarantine table."""
    ws = shared_workspace(spark, input_dir)
    return write_parquet(bad_report_dates(ws.table("report_index")), ws.new_path("quarantine_report_dates"))


def quarantine_bad_cell_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Numeric cells whose value is missing or not a plain number, written to a quarantine table."""
    ws = shared_workspace(spark, input_dir)
    return write_parquet(bad_cell_values(ws.table("cell_numbers")), ws.new_path("quarantine_cell_values"))
