"""What became of each filing, and what changed between two builds of the panel."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.operators.consolidate import assign_tiers

KEY = ["provider_number", "year"]


def trace_filings(reports: DataFrame, panel: DataFrame) -> DataFrame:
    """Every harmonised report with its tier and weight, and every panel row, one below the other.

    ``record`` is 'report' or 'panel' and ``outcome`` the tier. Nothing is merged or left out. Rows are
    dealt to files by ranges of hospitals, so that a few hospitals can be read without the rest.
    """
    header = ["form_version", "report", "file_year", "npi", "status"]
    values = [*presets.DATE_COLUMNS, *presets.NUMERIC_VARIABLES, *presets.ALPHA_VARIABLES]
    filed = assign_tiers(reports).select(
        "provider_number", F.col("fyear").alias("year"), F.lit("report").alias("record"), F.col("tier").alias("outcome"), "weight", *header, *values
    )
    types = dict(filed.dtypes)
    consolidated = panel.select(
        *KEY,
        F.lit("panel").alias("record"),
        F.col("source").alias("outcome"),
        *[F.lit(None).cast(types[c]).alias(c) for c in ("weight", *header)],
        *values,
    )
    return filed.union(consolidated).repartitionByRange(*KEY, "report")


def _same(a: Column, b: Column, kind: str) -> Column:
    """Equal, NULLs included; numbers up to rounding."""
    if kind != "double":
        return a.eqNullSafe(b)
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9, F.lit(False))


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """All rows, of both builds, of the hospital-years whose rows differ; a missing year is a year.

    Columns: change ('added', 'removed' or 'changed'), build ('before' or 'after'), then the panel's. The
    order of rows doesn't count, repeats do. Taking the 'before' rows out of the earlier build and putting
    the 'after' rows in gives the later one.
    """
    both = before.select(F.lit("before").alias("build"), "*").unionByName(after.select(F.lit("after").alias("build"), "*"))
    values = [(c, kind) for c, kind in before.dtypes if c not in KEY]
    place = F.row_number().over(Window.partitionBy("build", *KEY).orderBy(*[c for c, _ in values]))
    row = F.struct(*[c for c, _ in values])
    pairs = both.withColumn("_place", place).groupBy(*KEY, "_place").agg(
        *[F.max(F.when(F.col("build") == build, row)).alias(build) for build in ("before", "after")]
    )
    met = F.col("before").isNotNull() & F.col("after").isNotNull()
    same = reduce(and_, [_same(F.col(f"before.{c}"), F.col(f"after.{c}"), kind) for c, kind in values], met)
    change = F.when(F.count("before") == 0, "added").when(F.count("after") == 0, "removed").otherwise("changed")
    changed = pairs.groupBy(*[F.col(c).alias(f"_{c}") for c in KEY]).agg(F.bool_and(same).alias("_same"), change.alias("change")).where("NOT _same")
    found = both.join(changed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY])
    return found.select("change", *both.columns)
