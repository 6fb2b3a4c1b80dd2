"""Restating fiscal periods on calendar years, so that hospitals can be compared within the same year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costpanel import presets


def restate_by_calendar_year(reports: DataFrame) -> DataFrame:
    """One row per hospital and calendar year with a covered day.

    A period's measures are spread evenly over its days, both ends included; beds hold on each of them.
    Where periods overlap, a day counts the mean of what they say. A measure is the sum over the year's days,
    beds their mean; NULL if no day has a value. Reports without a usable period are left out.

    Values change only where a period begins or ends, so each report becomes two rows and running sums
    over a hospital give every stretch of days between them: one shuffle, and no row per day.
    """
    measures = ["beds", *presets.SUMMED_MEASURES]
    days = F.datediff("fy_end", "fy_start") + 1
    daily = [F.col("beds"), *[F.col(m) / days for m in presets.SUMMED_MEASURES]]
    periods = reports.where("fy_start <= fy_end").select("provider_number", "fy_start", "fy_end", *[d.alias(m) for d, m in zip(daily, measures)])
    ends = F.array(F.struct(F.col("fy_start").alias("day"), F.lit(1).alias("sign")), F.struct(F.date_add("fy_end", 1).alias("day"), F.lit(-1).alias("sign")))
    changes = periods.select("provider_number", F.inline(ends), *measures)

    order = Window.partitionBy("provider_number").orderBy("day")
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)  # all changes of a day at once
    known = lambda m: F.sum(F.when(F.col(m).isNotNull(), F.col("sign")).otherwise(0)).over(upto)
    values = [F.when(known(m) > 0, F.sum(F.col(m) * F.col("sign")).over(upto) / known(m)).alias(m) for m in measures]
    stretches = changes.select("provider_number", "day", F.lead("day").over(order).alias("next"), F.sum("sign").over(upto).alias("open"), *values)
    stretches = stretches.where("open > 0 AND next > day")

    years = stretches.withColumn("year", F.explode(F.sequence(F.year("day"), F.year(F.date_sub("next", 1)))))
    first, after = F.make_date("year", F.lit(1), F.lit(1)), F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    years = years.withColumn("n", F.datediff(F.least("next", after), F.greatest("day", first)))
    sums = [F.sum(F.col(m) * F.col("n")).alias(m) for m in presets.SUMMED_MEASURES]
    beds = F.try_divide(F.sum(F.col("beds") * F.col("n")), F.sum(F.when(F.col("beds").isNotNull(), F.col("n"))))
    return years.groupBy("provider_number", "year").agg(F.sum("n").cast("int").alias("covered_days"), beds.alias("beds"), *sums)
