"""Harmonisation: both form versions' wide reports in one typed table.

The 1996 form lacks the two payment-adjustment variables; they are padded with
NULL so the two versions union by name. Dates are parsed from month/day/year
text, discounts and readmission payments become absolute values, and ``fyear``
is the calendar year of the fiscal period's end. Reports filed for the same
period on both forms are kept as separate rows. No shuffle is involved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.functions.parsing import parse_mdy_date, require_mdy_date

ABSOLUTE_VALUED = ["tot_discounts", "hrrp_payment"]


def pad_columns(df: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Add each missing column of ``columns`` as a typed NULL and return them in that order."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c) for c in columns])


def harmonize(*wide_reports: DataFrame, dates: str = "lenient") -> DataFrame:
    """Union wide report tables of any form versions into the harmonised report table.

    ``dates='lenient'`` turns malformed or impossible dates into NULL; ``'strict'``
    fails on them; missing and empty text gives NULL either way.
    """
    columns = presets.wide_columns(None)
    types = {c: "double" for c in presets.NUMERIC_VARIABLES}
    types.update({"report": "bigint", "file_year": "int", "form_version": "int"})
    padded = [pad_columns(df, columns, types) for df in wide_reports]
    unioned = reduce(lambda a, b: a.unionByName(b), padded)
    parse = parse_mdy_date if dates == "lenient" else require_mdy_date
    out = unioned.withColumns({c: parse(c) for c in presets.DATE_COLUMNS})
    out = out.withColumns({c: F.abs(F.col(c)) for c in ABSOLUTE_VALUED})
    return out.withColumn("fyear", F.year("fy_end").cast("int"))
