"""Extraction: coordinate-addressed form cells into one wide row per filed report.

A cost report is an index row plus thousands of cells addressed by
(worksheet, line, column). A variable map names the few coordinates that
matter. Extraction pulls those cells into columns:

* the map is small and fixed (it does not grow with the data), so it is read
  once, its size is checked, and it is broadcast into the cell scan; the cell
  table is scanned once per cell source, not once per variable;
* mapped cells are grouped once per report, keeping the distinct values of each
  variable; exact repeated cells count once;
* reports are de-duplicated on their key and left-joined to the grouped cells.
  Both sides are hash-partitioned on the report key, so the join adds no
  shuffle. Reports without cells keep NULLs; cells of unindexed reports vanish;
* a report with several distinct values for one variable yields one row per
  combination of values (each variable's list is exploded in turn).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.functions.parsing import parse_number

REPORT_KEY = ["form_version", "rpt_rec_num"]
COORDINATE = ["wksht_cd", "line_num", "clmn_num"]


@dataclass(frozen=True)
class MappedVariable:
    variable: str
    kind: str
    form_version: int


def mapped_variables(field_map: DataFrame, form_version: int | None = None) -> list[MappedVariable]:
    """Variables of a map (optionally one form), in preset order then by name.

    The map is a lookup table that sets the output's columns, so its size doesn't
    follow the data's. A variable of two kinds on one form is refused.
    """
    fm = field_map if form_version is None else field_map.where(F.col("form_version") == form_version)
    rows = fm.select("variable", "kind", "form_version").distinct().collect()
    if len(rows) > len({(r["variable"], r["form_version"]) for r in rows}):
        raise ValueError("the variable map gives a variable two kinds on one form")
    order = {v: i for i, v in enumerate(presets.NUMERIC_VARIABLES + presets.ALPHA_VARIABLES)}
    out = sorted(
        {MappedVariable(r["variable"], r["kind"], r["form_version"]) for r in rows},
        key=lambda m: (order.get(m.variable, len(order)), m.variable, m.form_version),
    )
    return out


def coordinate_filter(field_map: DataFrame) -> Column:
    """A scan filter that keeps every cell whose worksheet and line appear in the map.

    It is a superset of the mapped cells (the exact match is the join on the
    full coordinate), so it never changes a result; it only lets Parquet skip
    data.
    """
    rows = field_map.select("wksht_cd", "line_num").distinct().collect()
    sheets = sorted({r["wksht_cd"] for r in rows if r["wksht_cd"] is not None})
    lines = sorted({r["line_num"] for r in rows if r["line_num"] is not None})
    return F.col("wksht_cd").isin(sheets) & F.col("line_num").isin(lines)


def mapped_cells(
    numeric_cells: DataFrame,
    text_cells: DataFrame,
    field_map: DataFrame,
    form_version: int | None = None,
) -> DataFrame:
    """Cells at mapped coordinates, one row per cell, with the variable name and typed value.

    Numeric cells match numeric variables and text cells match alpha variables;
    coordinates compare as exact text. Columns: form_version, rpt_rec_num,
    file_year, variable, kind, itm_val_num, num_value, text_value.
    """
    fm = field_map
    if form_version is not None:
        numeric_cells = numeric_cells.where(F.col("form_version") == form_version)
        text_cells = text_cells.where(F.col("form_version") == form_version)
        fm = fm.where(F.col("form_version") == form_version)
    # The map doesn't grow with the data.
    mapping = F.broadcast(fm.select("form_version", *COORDINATE, "variable", "kind"))
    # The join below keeps only mapped coordinates; stating the mapped worksheets
    # and lines as filters as well lets the Parquet scan skip row groups that
    # hold none of them, instead of reading every cell into the join.
    scan_filter = coordinate_filter(fm)
    cells = numeric_cells.where(scan_filter).select(
        *REPORT_KEY, "file_year", *COORDINATE, "itm_val_num", F.lit("numeric").alias("kind")
    ).unionByName(text_cells.where(scan_filter).select(*REPORT_KEY, "file_year", *COORDINATE, "itm_val_num", F.lit("alpha").alias("kind")))
    matched = cells.join(mapping, ["form_version", *COORDINATE, "kind"], "inner")
    return matched.select(
        "form_version",
        "rpt_rec_num",
        "file_year",
        "variable",
        "kind",
        "itm_val_num",
        F.when(F.col("kind") == "numeric", parse_number("itm_val_num")).alias("num_value"),
        F.when(F.col("kind") == "alpha", F.col("itm_val_num")).alias("text_value"),
    )


def report_headers(report_index: DataFrame, form_version: int | None = None, file_years: tuple[int, int] | None = None) -> DataFrame:
    """One row per filed report with the header columns renamed; exact repeated index rows count once."""
    ri = report_index
    if form_version is not None:
        ri = ri.where(F.col("form_version") == form_version)
    if file_years is not None:
        ri = ri.where(F.col("file_year").between(*file_years))
    cols = [F.col(src).alias(src if src == "rpt_rec_num" else name) for src, name in presets.REPORT_HEADER]
    # Index rows sharing (form_version, rpt_rec_num) are copies, so one per key is the distinct row.
    return ri.select(*cols, "file_year", "form_version").dropDuplicates(REPORT_KEY)


def _value_lists(cells: DataFrame, variables: list[MappedVariable]) -> DataFrame:
    """Per report, each variable's distinct cell values as an array (empty when absent).

    One set aggregate per report collects the distinct mapped cells (variable,
    raw text, file year, typed value); each variable's values are then picked
    out of that set with higher-order functions, without further aggregation.
    """
    cell = F.struct(
        F.col("variable").alias("var"),
        F.col("kind").alias("kind"),
        F.col("itm_val_num").alias("raw"),
        F.col("file_year").alias("fy"),
        F.col("num_value").alias("num"),
        F.col("text_value").alias("text"),
    )
    grouped = cells.groupBy(*REPORT_KEY).agg(F.collect_set(cell).alias("_cells"))
    # One projection for all variables: a single parsed statement instead of a
    # chain of per-variable calls, which keeps building the plan cheap.
    return grouped.selectExpr(*REPORT_KEY, *[_values_of(mv) for mv in variables])


def _sql_text(value: str) -> str:
    """A SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _values_of(mv: MappedVariable) -> str:
    """SQL for the typed values of one variable's cells in a report's cell set, in a fixed order."""
    field = "num" if mv.kind == "numeric" else "text"
    name = mv.variable.replace("`", "``")
    mine = f"filter(_cells, c -> c.var = {_sql_text(mv.variable)} AND c.kind = {_sql_text(mv.kind)})"
    return f"transform(array_sort({mine}), c -> c.{field}) AS `{name}`"


def extract_fields(
    report_index: DataFrame,
    numeric_cells: DataFrame,
    text_cells: DataFrame,
    field_map: DataFrame,
    form_version: int,
    file_years: tuple[int, int] | None = None,
    variables: list[MappedVariable] | None = None,
) -> DataFrame:
    """Wide report table of one form version: header columns plus one column per mapped variable.

    Numeric values are plain decimal numbers (other text gives NULL); alpha
    values are the text as filed. Several distinct cells for one variable give
    one output row per combination of values.
    """
    variables = variables if variables is not None else mapped_variables(field_map, form_version)
    cells = mapped_cells(numeric_cells, text_cells, field_map, form_version)
    return extract_from_mapped(report_index, cells, form_version, file_years, variables)


def extract_from_mapped(
    report_index: DataFrame,
    cells: DataFrame,
    form_version: int,
    file_years: tuple[int, int] | None,
    variables: list[MappedVariable],
) -> DataFrame:
    """Wide report table of one form from cells already matched to the map (see :func:`mapped_cells`).

    Lets several forms share one scan of the cell tables: match every form's
    cells once, store them, and extract each form from the stored cells.
    """
    headers = report_headers(report_index, form_version, file_years)
    lists = _value_lists(cells.where(F.col("form_version") == form_version), variables)
    wide = headers.join(lists, REPORT_KEY, "left")
    for mv in variables:
        wide = wide.withColumn(mv.variable, F.explode_outer(F.col(mv.variable)))
    header_names = [name for _, name in presets.REPORT_HEADER]
    wide = wide.withColumnRenamed("rpt_rec_num", "report")
    types = {mv.variable: ("double" if mv.kind == "numeric" else "string") for mv in variables}
    return wide.select(
        *header_names,
        F.col("file_year").cast("int"),
        F.col("form_version").cast("int"),
        *[F.col(mv.variable).cast(types[mv.variable]) for mv in variables],
    )
