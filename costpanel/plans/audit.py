"""Audit jobs: counts over reports and the panel, and checks of the raw filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.operators import catalogue, quality, summaries
from costpanel.operators.extract import mapped_variables
from costpanel.plans.workspace import SOURCES, shared_workspace


def _window(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).between(*presets.PANEL_YEARS))


def version_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extracted report rows per file year, 1996 and 2010 forms side by side (NULL where a form has none)."""
    ws = shared_workspace(spark, input_dir)
    return summaries.version_coverage(ws.wide_reports(presets.FORM_1996), ws.wide_reports(presets.FORM_2010))


def reports_per_fiscal_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Harmonised report rows per fiscal year, missing year included."""
    return summaries.rows_per_group(shared_workspace(spark, input_dir).harmonized(), ["fyear"], "reports")


def duplicate_reports_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per fiscal year 2008-2015: report rows of hospitals with more than one report that year."""
    h = _window(shared_workspace(spark, input_dir).harmonized(), "fyear")
    return summaries.duplicate_counts(h, "provider_number", "fyear", unit="rows", name="duplicates")


def duplicate_hospitals_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per fiscal year 2008-2015: hospitals with more than one report that year."""
    h = _window(shared_workspace(spark, input_dir).harmonized(), "fyear")
    return summaries.duplicate_counts(h, "provider_number", "fyear", unit="entities", name="hospitals")


def panel_rows_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Panel rows per year 2008-2015 (tied primary reports count separately)."""
    p = _window(shared_workspace(spark, input_dir).panel(), "year")
    return summaries.rows_per_group(p, ["year"], "hosp_count")


def distinct_hospitals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct hospitals in the panel over 2008-2015."""
    p = _window(shared_workspace(spark, input_dir).panel(), "year")
    return p.agg(F.count_distinct("provider_number").alias("hospitals"))


def consolidation_tier_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital-years and panel rows per year and consolidation tier."""
    return summaries.tier_counts(shared_workspace(spark, input_dir).panel())


def tied_primary_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital-years with more than one primary report, so the panel key repeats."""
    return summaries.tied_keys(shared_workspace(spark, input_dir).panel())


def orphan_cells_by_file(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cells whose report is not in the index, per form, file year and cell kind."""
    ws = shared_workspace(spark, input_dir)
    return quality.orphan_cells(ws.table("report_index"), ws.table("cell_numbers"), ws.table("cell_texts"), ws.store)


def duplicate_mapped_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reports with more than one distinct value at a mapped coordinate."""
    ws = shared_workspace(spark, input_dir)
    return quality.conflicting_cells(ws.table("report_index"), ws.mapped_cells())


def field_fill_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of extracted reports with a value for each mapped variable, per form and file year."""
    ws = shared_workspace(spark, input_dir)
    fm = ws.table("field_map")
    parts = [
        quality.fill_rates(ws.wide_reports(fv), mapped_variables(fm, fv)) for fv in (presets.FORM_1996, presets.FORM_2010)
    ]
    return parts[0].unionByName(parts[1])


def cross_form_filings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital fiscal years reported on both form versions."""
    return quality.cross_form_periods(shared_workspace(spark, input_dir).harmonized())


def strict_date_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per yearly file, whether a build with strict dates accepts it, and its unreadable dates by kind."""
    return quality.unreadable_dates(shared_workspace(spark, input_dir).table("report_index"))


def coordinate_catalogue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every cell coordinate of both forms: how many reports fill it, since when, and with what values."""
    ws = shared_workspace(spark, input_dir)
    return catalogue.coordinate_catalogue(*[ws.table(name) for name in SOURCES], ws.store)
