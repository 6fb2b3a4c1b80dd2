"""Stratified mean differences: the effect as a size-weighted mean of within-stratum contrasts.

Pure DataFrame aggregates: one grouped pass per (group, stratum), then a
second pass over the per-stratum rows (a few per group). Works for one sample
or for every year at once (``by=['year']``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stratum_means(df: DataFrame, y: str, d: str, stratum: str, by: list[str] | None = None) -> DataFrame:
    """Per (by..., stratum): rows, treated and control rows, and each arm's mean outcome."""
    by = by or []
    return df.groupBy(*by, stratum).agg(
        F.count(F.lit(1)).alias("n_s"),
        F.count_if(F.col(d) == 1).alias("n_treated"),
        F.count_if(F.col(d) == 0).alias("n_control"),
        F.avg(F.when(F.col(d) == 1, F.col(y))).alias("mean_treated"),
        F.avg(F.when(F.col(d) == 0, F.col(y))).alias("mean_control"),
    )


def stratified_difference(df: DataFrame, y: str, d: str, stratum: str, by: list[str] | None = None) -> DataFrame:
    """ate = sum over strata of (n_s / N)(mean treated - mean control); NULL if a stratum lacks an arm.

    Columns: by..., ate, n, strata, n_control, n_treated.
    """
    by = by or []
    per = stratum_means(df, y, d, stratum, by)
    diff = F.col("mean_treated") - F.col("mean_control")
    complete = F.count_if(diff.isNull()) == 0
    return per.groupBy(*by).agg(
        F.when(complete, F.sum(F.col("n_s") * diff) / F.sum("n_s")).alias("ate"),
        F.coalesce(F.sum("n_s"), F.lit(0)).cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("strata"),
        F.coalesce(F.sum("n_control"), F.lit(0)).cast("bigint").alias("n_control"),
        F.coalesce(F.sum("n_treated"), F.lit(0)).cast("bigint").alias("n_treated"),
    )
