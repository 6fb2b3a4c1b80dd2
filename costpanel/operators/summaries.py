"""Descriptive summaries of reports and panels: counts, rates, means, medians, densities.

Every summary is a grouped aggregate with map-side partial aggregation, so a
hot group (one year holding most rows) is combined inside each task before the
shuffle. Two-level counts aggregate first per (entity, period) and then per
period, over the much smaller first result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.functions.joins import join_group_rows
from costpanel.operators.pricing import group_percentiles

KERNEL_TERMS = 17  # of the series for a kernel density


def counts_side_by_side(df: DataFrame, key: str, by: str, values: list, name: str = "count_{}") -> DataFrame:
    """Rows per ``key`` with one count column per value of ``by``; a value without rows gives NULL."""
    counted = df.groupBy(key).pivot(by, values).count()
    return counted.select(F.col(key), *[F.col(f"`{v}`").cast("bigint").alias(name.format(v)) for v in values])


def version_coverage(*wide_reports: DataFrame, versions: list[int] | None = None) -> DataFrame:
    """Extracted report rows per file year, one column per form version."""
    versions = versions or [presets.FORM_1996, presets.FORM_2010]
    rows = wide_reports[0].select("file_year", "form_version")
    for df in wide_reports[1:]:
        rows = rows.unionByName(df.select("file_year", "form_version"))
    return counts_side_by_side(rows, "file_year", "form_version", versions)


def rows_per_group(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Number of rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_counts(df: DataFrame, entity: str, period: str, unit: str = "rows", name: str = "duplicates") -> DataFrame:
    """Per period: rows in (entity, period) groups of more than one row (``unit='rows'``),
    or entities with more than one row (``unit='entities'``); 0 when none."""
    per_entity = df.groupBy(entity, period).agg(F.count(F.lit(1)).alias("_n"))
    if unit == "rows":
        measure = F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0))
    elif unit == "entities":
        measure = F.count_if(F.col("_n") > 1)
    else:
        raise ValueError("unit must be 'rows' or 'entities'")
    return per_entity.groupBy(period).agg(measure.cast("bigint").alias(name))


def tier_counts(panel: DataFrame, entity: str = "provider_number", period: str = "year", tier: str = "source") -> DataFrame:
    """Distinct entities and rows per (period, tier)."""
    return panel.groupBy(period, tier).agg(
        F.count_distinct(F.col(entity)).alias("hospital_years"), F.count(F.lit(1)).alias("panel_rows")
    )


def tied_keys(panel: DataFrame, entity: str = "provider_number", period: str = "year", tier: str = "source") -> DataFrame:
    """(entity, period) keys with more than one primary-report row."""
    primary = panel.where(F.col(tier) == presets.TIER_PRIMARY)
    return primary.groupBy(entity, period).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def rate_by(df: DataFrame, flags: dict[str, str], by: list[str]) -> DataFrame:
    """Share of 1s of each 0/1 flag column per group, with the group size ``n``."""
    return df.groupBy(*by).agg(*[F.avg(F.col(c)).alias(name) for name, c in flags.items()], F.count(F.lit(1)).alias("n"))


def group_means(df: DataFrame, y: str, by: list[str], name: str | None = None) -> DataFrame:
    """Mean of ``y`` and row count per group."""
    return df.groupBy(*by).agg(F.avg(F.col(y)).alias(name or f"mean_{y}"), F.count(F.lit(1)).alias("n"))


def mean_crosstab(df: DataFrame, y: str, row: str, col: str, values: list, name: str = "{}_{}") -> DataFrame:
    """Mean of ``y`` per ``row`` with one column per value of ``col``; empty cells are NULL."""
    wide = df.groupBy(row).pivot(col, values).agg(F.avg(F.col(y)))
    return wide.select(F.col(row), *[F.col(f"`{v}`").alias(name.format(y, v)) for v in values])


def median_by_group(df: DataFrame, col: str, by: list[str], name: str) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) and count per group."""
    return group_percentiles(df, col, by, [0.5], [name])


def density_by_group(df: DataFrame, col: str, by: list[str], points: int = presets.DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of ``col`` per group on an even grid from the group's minimum to maximum.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample standard deviation).
    Values fall into bins half a bandwidth wide. With a a grid point's distance from a bin's middle and t a
    value's, both in bandwidths, the kernel is exp(-a^2/2) * exp(-t^2/2) * sum of (a*t)^k / k!, so that sums
    over the bin's values serve every grid point. As |t| <= 1/4, what the terms left out add is below
    1e-17 a value. Only bins, not values, meet the grid, and their number hardly grows with the rows.
    Columns: by..., point, x, density, n, min_value, max_value, median_value.
    """
    values = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_v"))
    stats = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"),
    )
    stats = stats.join(F.broadcast(median_by_group(values, "_v", by, "median_value").drop("n")), by)
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("max_value") - F.col("min_value")) / F.lit(points - 1)
    grid_x = lambda p: F.col("min_value") + (p - F.lit(1)).cast("double") * step
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    usable = stats.where((F.col("_h") > 0) & F.col("_h").isNotNull()).select(*by, "min_value", "max_value", "_h")
    away = (F.col("_v") - F.col("min_value")) / F.col("_h")
    binned = join_group_rows(values, usable, by).withColumn("_mid", F.floor(away * 2) / 2 + 0.25).withColumn("_t", away - F.col("_mid"))
    weight = F.exp(-F.col("_t") * F.col("_t") / 2)
    bins = binned.groupBy(*by, "min_value", "max_value", "_h", "_mid").agg(*[F.sum(weight * F.pow("_t", F.lit(k))).alias(f"_m{k}") for k in range(KERNEL_TERMS)])
    places = F.transform(
        F.sequence(F.lit(1), F.lit(points)),
        lambda p: F.struct(p.alias("point"), ((grid_x(p) - F.col("min_value")) / F.col("_h") - F.col("_mid")).alias("_a")),
    )
    series = F.lit(0.0)
    for k in reversed(range(KERNEL_TERMS)):
        series = F.col(f"_m{k}") + F.col("_a") / (k + 1) * series
    met = bins.select(*by, *[f"_m{k}" for k in range(KERNEL_TERMS)], F.inline(places))
    sums = met.groupBy(*by, "point").agg(F.sum(F.exp(-F.col("_a") * F.col("_a") / 2) * series).alias("_sum"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    grid = grid.withColumn("x", F.when(F.col("point") == points, F.col("max_value")).otherwise(grid_x(F.col("point"))))
    out = grid.join(sums, [*by, "point"], "left")
    density = F.when(F.col("_h") > 0, F.col("_sum") * inv_sqrt_2pi / (F.col("n") * F.col("_h")))
    return out.select(*by, "point", "x", density.alias("density"), "n", "min_value", "max_value", "median_value")


def approx_quantiles(
    df: DataFrame, col: str, by: list[str], probs: list[float], names: list[str], rank_tolerance: float, maximum: str | None = None
) -> DataFrame:
    """Approximate quantiles of ``col`` per group, each an actual value whose rank is within
    ``rank_tolerance * n`` of ``p * n``, with the exact count ``n`` and, if named, the exact maximum.

    Uses Spark's mergeable quantile sketch, whose memory is bounded by the
    accuracy and independent of the group size; the accuracy is set ten times
    finer than the tolerance.
    """
    accuracy = max(100, int(math.ceil(10.0 / rank_tolerance)))
    values = df.where(F.col(col).isNotNull())
    agg = values.groupBy(*by).agg(
        F.percentile_approx(F.col(col), [float(p) for p in probs], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
        *([F.max(col).alias(maximum)] if maximum else []),
    )
    return agg.select(*by, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)], "n", *([maximum] if maximum else []))


def approx_distinct(df: DataFrame, col: str, by: list[str], name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(F.col(col), rsd).cast("double").alias(name))
