"""Data-quality checks on raw filings: quarantines, orphans, conflicts, fill rates, overlaps.

Quarantines keep the offending rows exactly as filed so they can be fixed at the
source; audits count what extraction or consolidation would otherwise silently
multiply or drop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.functions.joins import filter_by_keys
from costpanel.functions.parsing import is_mdy_date, is_plain_number, is_unreadable_date
from costpanel.operators.extract import REPORT_KEY, MappedVariable

CELL_COLUMNS = ["rpt_rec_num", "wksht_cd", "line_num", "clmn_num", "itm_val_num", "form_version", "file_year"]


def bad_report_dates(report_index: DataFrame) -> DataFrame:
    """Reports whose fiscal start or end date is missing or not a valid month/day/year date."""
    reports = report_index.dropDuplicates(REPORT_KEY)
    flagged = reports.select(
        "form_version",
        "rpt_rec_num",
        "prvdr_num",
        "file_year",
        "fy_bgn_dt",
        "fy_end_dt",
        (~is_mdy_date("fy_bgn_dt")).alias("bad_start"),
        (~is_mdy_date("fy_end_dt")).alias("bad_end"),
    )
    return flagged.where(F.col("bad_start") | F.col("bad_end"))


def bad_cell_values(cells: DataFrame) -> DataFrame:
    """Distinct numeric cells whose value text is missing or not a plain decimal number."""
    return cells.select(*CELL_COLUMNS).where(~is_plain_number("itm_val_num")).distinct()


def orphan_cells(report_index: DataFrame, numeric_cells: DataFrame, text_cells: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per (form_version, file_year, kind): distinct cells and reports with no index row.

    Cells are first reduced to the keys of their reports. ``store`` writes those that the index lacks and
    reads them back; as they are few and their size is then known, fetching their cells shuffles no others.
    """
    cells = numeric_cells.select(*CELL_COLUMNS, F.lit("numeric").alias("kind")).unionByName(
        text_cells.select(*CELL_COLUMNS, F.lit("alpha").alias("kind"))
    )
    missing = store(filter_by_keys(cells.select(*REPORT_KEY).distinct(), report_index, REPORT_KEY, "left_anti"))
    orphans = cells.join(missing, REPORT_KEY, "left_semi").distinct()
    return orphans.groupBy("form_version", "file_year", "kind").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("rpt_rec_num").alias("reports")
    )


def indexed(report_index: DataFrame, cells: DataFrame) -> DataFrame:
    """Mapped cells (the output of :func:`mapped_cells`) of reports present in the index."""
    return cells.join(report_index.select(*REPORT_KEY), REPORT_KEY, "left_semi")


def mapped_cells_long(report_index: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per distinct (form_version, report, variable, value text) of indexed mapped cells.

    ``cells`` are cells already matched to the variable map, so a stored match
    (one scan of the cell tables) serves this and the other cell audits.
    """
    grouped = indexed(report_index, cells).groupBy("form_version", "rpt_rec_num", "variable", "itm_val_num").agg(
        F.min("file_year").alias("file_year"), F.max("num_value").alias("num_value"), F.max("text_value").alias("text_value")
    )
    return grouped.select(
        "form_version", F.col("rpt_rec_num").alias("report"), "file_year", "variable", "num_value", "text_value"
    )


def conflicting_cells(report_index: DataFrame, cells: DataFrame) -> DataFrame:
    """(form_version, report, variable) with more than one distinct value text among mapped cells; NULL counts as a value."""
    values = indexed(report_index, cells).select("form_version", "rpt_rec_num", "variable", "itm_val_num").distinct()
    counted = values.groupBy("form_version", "rpt_rec_num", "variable").agg(F.count(F.lit(1)).alias("n_values"))
    return counted.where(F.col("n_values") > 1)


def fill_rates(wide: DataFrame, variables: list[MappedVariable]) -> DataFrame:
    """Per (form_version, file_year, variable): distinct reports, those with a value, and the share.

    Reports are first reduced to one row each (a variable counts as filled when
    any of the report's rows has it), then counted per file year and unpivoted.
    """
    names = [mv.variable for mv in variables]
    per_report = wide.groupBy("form_version", "report", "file_year").agg(
        *[F.max(F.col(v).isNotNull().cast("int")).alias(v) for v in names]
    )
    per_year = per_report.groupBy("form_version", "file_year").agg(
        F.count(F.lit(1)).alias("reports"), *[F.sum(F.col(v)).alias(v) for v in names]
    )
    long = per_year.unpivot(["form_version", "file_year", "reports"], names, "variable", "filled")
    return long.select(
        "form_version",
        "file_year",
        "variable",
        "reports",
        F.col("filled").cast("bigint").alias("filled"),
        (F.col("filled") / F.col("reports")).alias("fill_rate"),
    )


def cross_form_periods(harmonized: DataFrame, entity: str = "provider_number", period: str = "fyear") -> DataFrame:
    """(entity, period) filed on both form versions, with distinct reports per form."""
    rows = harmonized.where(F.col(period).isNotNull())
    counted = rows.groupBy(entity, period).agg(
        F.count_distinct(F.when(F.col("form_version") == 1996, F.col("report"))).alias("reports_1996"),
        F.count_distinct(F.when(F.col("form_version") == 2010, F.col("report"))).alias("reports_2010"),
    )
    return counted.where((F.col("reports_1996") > 0) & (F.col("reports_2010") > 0))


def unreadable_dates(report_index: DataFrame) -> DataFrame:
    """Per yearly file: its reports, how many have an unreadable date of each kind, and whether none has.

    Tells before a build with strict dates which files it would fail on. Repeated reports count once.
    """
    kinds = {"bad_start": "fy_bgn_dt", "bad_end": "fy_end_dt", "bad_processed": "proc_dt", "bad_created": "fi_creat_dt"}
    bad = [F.max(F.coalesce(is_unreadable_date(c), F.lit(False))).alias(name) for name, c in kinds.items()]
    reports = report_index.groupBy("form_version", "file_year", "rpt_rec_num").agg(*bad)
    files = reports.groupBy("form_version", "file_year").agg(F.count(F.lit(1)).alias("reports"), *[F.count_if(name).alias(name) for name in kinds])
    return files.withColumn("accepted", F.greatest(*kinds) == 0)
