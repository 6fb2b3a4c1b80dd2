"""Price and charge jobs over the panel: screens, penalty rates, trimming, medians, densities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.operators import summaries
from costpanel.operators.pricing import screen_drop_counts, trim_by_group
from costpanel.plans.workspace import Workspace, shared_workspace


def _panel_window(spark: SparkSession, input_dir: str) -> DataFrame:
    return shared_workspace(spark, input_dir).panel().where(F.col("year").between(*presets.PANEL_YEARS))


def price_screen_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Panel rows of 2008-2015 with estimated price, screened, with penalty flags."""
    return shared_workspace(spark, input_dir).screened()


def screening_drop_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per panel year 2008-2015: rows priced, rows each price screen removed (the first it fails), rows kept."""
    return screen_drop_counts(_panel_window(spark, input_dir), ["year"])


def mean_price_by_year_penalty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean screened price and row count per year and penalty status."""
    s = shared_workspace(spark, input_dir).screened()
    return summaries.group_means(s, "price", ["year", "penalty"], "mean_price")


def penalty_rate_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of screened hospital-years penalised (and with a readmission penalty) per year."""
    s = shared_workspace(spark, input_dir).screened()
    return summaries.rate_by(s, {"penalty_rate": "penalty", "hrrp_rate": "hrrp_penalty"}, ["year"])


def charge_trim_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per year 2008-2015: exact 1st and 99th percentiles of total charges, and the count."""
    return shared_workspace(spark, input_dir).charge_bounds()


def trimmed_log_charges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Panel rows with charges strictly inside their year's 1st-99th percentile band, with log charges."""
    return log_charges(shared_workspace(spark, input_dir))


def log_charges(ws: Workspace) -> DataFrame:
    """Charges inside their year's percentile band, and their logarithm, from a workspace's panel."""
    panel = ws.panel().where(F.col("year").between(*presets.PANEL_YEARS))
    trimmed = trim_by_group(panel, "tot_charges", ["year"], bounds=ws.charge_bounds())
    return trimmed.select("provider_number", "year", "tot_charges", F.ln("tot_charges").alias("log_charge"))


def _yearly(ws: Workspace, rows: DataFrame, value: str) -> DataFrame:
    """Year and one value of ``rows``, stored, for statistics that read them several times."""
    return ws.store(rows.select("year", value))


def median_log_charge_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median log charge per year over the trimmed rows."""
    ws = shared_workspace(spark, input_dir)
    return summaries.median_by_group(_yearly(ws, log_charges(ws), "log_charge"), "log_charge", ["year"], "median_log_charge")


def median_price_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median screened price per year."""
    ws = shared_workspace(spark, input_dir)
    return summaries.median_by_group(_yearly(ws, ws.screened(), "price"), "price", ["year"], "median_price")


def log_charge_density_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Kernel density of trimmed log charges per year on a 100-point grid, with min, max and median."""
    ws = shared_workspace(spark, input_dir)
    return summaries.density_by_group(_yearly(ws, log_charges(ws), "log_charge"), "log_charge", ["year"])


def price_density_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Kernel density of screened prices per year on a 100-point grid, with min, max and median."""
    ws = shared_workspace(spark, input_dir)
    return summaries.density_by_group(_yearly(ws, ws.screened(), "price"), "price", ["year"])


def approx_median_price_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median screened price per year (rank error within 1% of n) with the exact count."""
    s = shared_workspace(spark, input_dir).screened()
    return summaries.approx_quantiles(s, "price", ["year"], [0.5], ["median_price"], rank_tolerance=0.01)


def approx_charge_trim_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate 1st and 99th percentiles of charges per year (rank error within 0.1% of n)."""
    return summaries.approx_quantiles(
        _panel_window(spark, input_dir), "tot_charges", ["year"], [presets.TRIM_LOW, presets.TRIM_HIGH], ["p01", "p99"], rank_tolerance=0.001
    )


def approx_distinct_hospitals_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated distinct hospitals per panel year (HyperLogLog, about 1% standard error)."""
    p = shared_workspace(spark, input_dir).panel().where(F.col("year").isNotNull())
    return summaries.approx_distinct(p, "provider_number", ["year"], "hospitals", rsd=0.01)
