"""Days that a hospital's reports leave out or cover more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gaps_and_overlaps(reports: DataFrame) -> DataFrame:
    """One row per longest run of days, between a hospital's first and last covered, without or with several reports.

    ``reports`` are harmonised; those without both dates, or that end before they start, are left out. Each
    period adds one report on its first day and takes it away on the day after its last; running totals
    of these changes give the number of reports on every stretch of days, without listing days.
    """
    periods = reports.where("fy_start <= fy_end").select("provider_number", "form_version", "report", "fy_start", "fy_end").distinct()
    change = F.inline(F.array(F.struct(F.col("fy_start").alias("day"), F.lit(1).alias("by")), F.struct(F.date_add("fy_end", 1).alias("day"), F.lit(-1).alias("by"))))
    changes = periods.select("provider_number", change).groupBy("provider_number", "day").agg(F.sum("by").alias("by"))

    hospital = Window.partitionBy("provider_number").orderBy("day")
    running = hospital.rowsBetween(Window.unboundedPreceding, 0)
    stretches = changes.withColumns({"covering": F.sum("by").over(running), "until": F.lead("day").over(hospital)})
    kind = F.when(F.col("covering") == 0, "gap").when(F.col("covering") > 1, "overlap").otherwise("single")
    stretches = stretches.withColumn("kind", kind)
    begins = F.coalesce(F.col("kind") != F.lag("kind").over(hospital), F.lit(True)).cast("int")
    runs = stretches.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(running))
    runs = runs.where("until IS NOT NULL AND kind <> 'single'").groupBy("provider_number", "_run", "kind")
    runs = runs.agg(F.min("day").alias("first_day"), F.date_sub(F.max("until"), 1).alias("last_day"), F.max("covering").alias("reports"))
    days = (F.date_diff("last_day", "first_day") + 1).alias("days")
    return runs.select("provider_number", "first_day", "last_day", "kind", days, "reports")
