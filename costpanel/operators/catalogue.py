"""A catalogue of every cell coordinate: how often it is filed, when, and with what values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costpanel.functions.joins import filter_by_keys
from costpanel.functions.parsing import parse_number
from costpanel.operators.extract import COORDINATE, REPORT_KEY

PLACE = ["form_version", "kind", *COORDINATE]
BINS = 64  # per factor e


def filed_texts(report_index: DataFrame, numeric_cells: DataFrame, text_cells: DataFrame) -> DataFrame:
    """Every text filed at every coordinate, with the reports that have it and its file years.

    ``reports`` adds up to the number of different reports at the coordinate: one that files several texts
    there counts with its smallest. Cells of unindexed reports, and NULL, empty and blank text, are left out.
    """
    columns = [*REPORT_KEY, *COORDINATE, "itm_val_num", "file_year"]
    kinds = {"numeric": numeric_cells, "alpha": text_cells}
    first, second = [df.select(*columns, F.lit(kind).alias("kind")) for kind, df in kinds.items()]
    filled = first.union(second).where(F.trim("itm_val_num") != "")
    known = filter_by_keys(filled, report_index, REPORT_KEY, "left_semi")
    once = known.groupBy("rpt_rec_num", *PLACE, "itm_val_num").agg(F.min("file_year").alias("first_year"), F.max("file_year").alias("last_year"))
    nth = F.row_number().over(Window.partitionBy("rpt_rec_num", *PLACE).orderBy("itm_val_num"))
    return once.withColumn("_nth", nth).groupBy(*PLACE, "itm_val_num").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(F.col("_nth") == 1).alias("reports"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    )


def medians(counted: DataFrame, by: list[str]) -> DataFrame:
    """Exact medians of counted numbers (columns value, cells) in any number of groups of any size.

    A number may stand in several rows of a group. A median of zero has no sign.
    Numbers fall into bins that keep their order. Running totals over a group's bins show which hold the
    middle places, and only the numbers there are ranked.
    """
    size = F.floor(F.log1p(F.abs("value")) * BINS).cast("long")
    binned = counted.withColumn("_bin", F.when(F.col("value") < 0, -size).otherwise(size))
    group = Window.partitionBy(*by)
    bins = binned.groupBy(*by, "_bin").agg(F.sum("cells").alias("_in"))
    bins = bins.withColumns({"_n": F.sum("_in").over(group), "_upto": F.sum("_in").over(group.orderBy("_bin"))})
    low, high = F.expr("(_n + 1) DIV 2"), F.expr("_n DIV 2 + 1")  # the middle places, from 1; equal if _n is odd
    bins = bins.where((F.col("_upto") >= low) & (F.col("_upto") - F.col("_in") < high)).withColumn("_before", F.col("_upto") - F.col("_in"))
    near = binned.join(bins.select(*by, "_bin", "_n", "_before"), [*by, "_bin"])
    last = F.col("_before") + F.sum("cells").over(Window.partitionBy(*by, "_bin").orderBy("value"))
    at = lambda place: F.min(F.when(F.col("_last") >= place, F.col("value")))
    return near.withColumn("_last", last).groupBy(*by).agg(((at(low) + at(high) + F.lit(0.0)) / 2).alias("median"))


def coordinate_catalogue(report_index: DataFrame, numeric_cells: DataFrame, text_cells: DataFrame, field_map: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per form, kind and coordinate, with the mapped variable if there is one.

    ``minimum``, ``median`` and ``maximum`` are over the cells that are plain numbers, NULL for text cells.
    ``store`` writes a table and reads it back, so that the cells are read, and taken for numbers, once.
    """
    number = F.when(F.col("kind") == "numeric", parse_number("itm_val_num"))
    texts = filed_texts(report_index, numeric_cells, text_cells)
    valued = store(texts.select(*PLACE, number.alias("value"), "cells", "reports", "first_year", "last_year"))
    found = valued.groupBy(*PLACE).agg(
        F.sum("reports").alias("reports"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
        F.count(F.lit(1)).alias("distinct_values"), F.min("value").alias("minimum"), F.max("value").alias("maximum"),
    )
    numbers = valued.where("value IS NOT NULL").select(*PLACE, "value", "cells")
    # The map and the number of forms don't grow with the data.
    named = F.broadcast(field_map.groupBy(*PLACE).agg(F.min("variable").alias("variable")))
    filed = F.broadcast(report_index.select(*REPORT_KEY).distinct().groupBy("form_version").agg(F.count(F.lit(1)).alias("_all")))
    out = found.join(medians(numbers, PLACE), PLACE, "left").join(named, PLACE, "left").join(filed, "form_version")
    return out.select(
        *PLACE, "variable", "reports", (F.col("reports") / F.col("_all")).alias("share"), "first_year", "last_year", "distinct_values", "minimum", "median", "maximum"
    )
