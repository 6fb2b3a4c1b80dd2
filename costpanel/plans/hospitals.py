"""Jobs on hospitals themselves: where and whose they are, their numbers, their markets and missing filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.operators.coverage import gaps_and_overlaps
from costpanel.operators.directory import concentration
from costpanel.operators.linked import linked_providers
from costpanel.plans.workspace import shared_workspace


def hospital_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every hospital's ownership and address over time; stored by hospital, for joins by date."""
    return shared_workspace(spark, input_dir).directory()


def market_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospitals, Herfindahl index and mean price per county and year, 2008-2015; unpriced hospitals compete too."""
    ws = shared_workspace(spark, input_dir)
    return concentration(ws.panel().where(F.col("year").between(*presets.PANEL_YEARS)), ws.screened(), ws.directory())


def linked_provider_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """The hospital behind every provider number, found by shared national provider ids."""
    ws = shared_workspace(spark, input_dir)
    return linked_providers(ws.table("report_index"), ws.store)


def filing_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Runs of days that a hospital has not reported on, or has reported on more than once."""
    return gaps_and_overlaps(shared_workspace(spark, input_dir).harmonized())
