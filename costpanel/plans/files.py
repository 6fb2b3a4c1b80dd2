"""From published files to the panel, and from exported files to the report.

These steps read CSV files instead of Parquet tables: the yearly files as published, and the panel and
report tables as the project exports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costpanel import presets
from costpanel.functions.aggregates import PROPAGATE
from costpanel.operators import summaries
from costpanel.plans.estimates import D, Y, effects_compared
from costpanel.plans.prices import log_charges
from costpanel.plans.workspace import Workspace, shared_workspace
from costpanel.session import new_run_dir
from costpanel.sources.csv_files import read_csv, write_csv
from costpanel.sources.raw_files import published_tables
from costpanel.sources.sinks import write_parquet

REPORT_NUMBERS = "item string, year int, bed_quart int, penalty int, estimator string, value double"


def wide_schema(form_version: int) -> StructType:
    """Types of an exported report table: measures are numbers, all else is text as filed but for the keys."""
    kinds = {"report": "bigint", "file_year": "int", "form_version": "int"} | dict.fromkeys(presets.NUMERIC_VARIABLES, "double")
    return StructType.fromDDL(", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in presets.wide_columns(form_version)))


def panel_schema() -> StructType:
    """Types of the exported panel."""
    kinds = {"year": "int"} | dict.fromkeys(presets.NUMERIC_VARIABLES, "double") | dict.fromkeys(presets.DATE_COLUMNS, "date")
    return StructType.fromDDL(", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in presets.PANEL_COLUMNS))


def panel_from_files(spark: SparkSession, folder: str, field_map: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Build the hospital-year panel from all yearly files below ``folder``, export it as CSV and read it back."""
    ws = Workspace(spark, folder, out_dir, tables=published_tables(spark, folder) | {"field_map": field_map})
    path = ws.new_path("panel_csv")
    write_csv(ws.panel(), path)
    return read_csv(spark, path, panel_schema())


def report_from_files(spark: SparkSession, reports_1996: str, reports_2010: str, panel: str) -> DataFrame:
    """Every number of the report, from the exported report tables of both forms and the exported panel.

    One row per number: ``item`` names it, the columns that apply to it say where it belongs, the others are
    NULL. Numbers that don't exist, such as the mean of an empty group, have no row.
    """
    paths = {("wide", presets.FORM_1996): (reports_1996, wide_schema(presets.FORM_1996)), ("wide", presets.FORM_2010): (reports_2010, wide_schema(presets.FORM_2010))}
    paths[("panel", PROPAGATE, "key")] = (panel, panel_schema())
    # read the text once; every number is computed from the typed tables
    folder = new_run_dir(spark, "report")
    stages = {key: write_parquet(read_csv(spark, path, schema), f"{folder}/input-{i}") for i, (key, (path, schema)) in enumerate(paths.items())}
    return write_parquet(report_numbers(Workspace(spark, folder, folder, stages=stages)), f"{folder}/numbers")


def report_numbers(ws: Workspace) -> DataFrame:
    """The numbers of the report, from a workspace's report tables and panel."""
    window = lambda df, year: df.where(F.col(year).between(*presets.PANEL_YEARS))
    panel, screened, sample = window(ws.panel(), "year"), ws.screened(), ws.sample()
    duplicates = summaries.duplicate_counts(window(ws.harmonized(), "fyear"), "provider_number", "fyear").withColumnRenamed("fyear", "year")
    effects = effects_compared(sample)
    items = [
        ("duplicate_reports", duplicates, "duplicates"),
        ("hospitals", summaries.rows_per_group(panel, ["year"]), "n"),
        ("distinct_hospitals", panel.agg(F.count_distinct("provider_number").alias("n")), "n"),
        ("median_log_charge", summaries.median_by_group(log_charges(ws), "log_charge", ["year"], "median"), "median"),
        ("median_price", summaries.median_by_group(screened, Y, ["year"], "median"), "median"),
        ("penalty_rate", summaries.rate_by(screened, {"rate": D}, ["year"]), "rate"),
        ("mean_price", summaries.group_means(sample, Y, [D], "mean"), "mean"),
        ("quartile_mean_price", summaries.group_means(sample, Y, ["bed_quart", D], "mean"), "mean"),
        ("ate", effects, "ate"),
        ("std_error", effects, "std_error"),
    ]
    schema = StructType.fromDDL(REPORT_NUMBERS)
    found = None
    for item, rows, value in items:
        have = {"item": F.lit(item), "value": F.col(value)} | {c: F.col(c) for c in rows.columns if c in ("year", "bed_quart", D, "estimator")}
        rows = rows.select(*[have.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).where("value IS NOT NULL")
        found = rows if found is None else found.union(rows)
    return found


def sorted_panel_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole panel in order of hospital and year, missing years last, with each row's position.

    Hospitals and years are dealt to tasks by ranges, so no task sorts the whole. Rows of one hospital and year share a
    position. The order of the exported files is that of the rows.
    """
    ws = shared_workspace(spark, input_dir)
    order = ["provider_number", F.asc_nulls_last("year")]
    folder = ws.new_path("sorted_panel")
    # stored with its part, as ranges may differ if they are drawn again
    ranged = write_parquet(ws.panel().repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), f"{folder}/ranged")
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")  # a row per part
    parts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).select("_part", before.alias("_before"))
    place = (F.rank().over(Window.partitionBy("_part").orderBy(*order)) + F.col("_before")).cast("bigint")
    placed = ranged.join(F.broadcast(parts), "_part").select(place.alias("position"), *presets.PANEL_COLUMNS)
    return write_parquet(placed.orderBy("position"), f"{folder}/panel").orderBy("position")
