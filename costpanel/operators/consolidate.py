"""Consolidation: several reports per hospital-year into one panel row (four tiers).

A hospital may file several reports for one fiscal year: split periods,
fiscal-year changes, amended refilings. Each (entity, period) group is resolved
by one of four tiers:

1. ``unique reports``: a single report passes through unchanged;
2. ``total for year``: reports whose spans add up to less than ``max_total_days``
   are rolled up into one row (sums of measures, extreme dates, first address);
3. ``primary report``: otherwise, every report that is the longest, longer than
   ``full_year_days``, and ends latest passes through (ties are all kept);
4. ``weighted_average``: groups without a primary report are rolled up after
   scaling each report's measures by its share of the group's days.

Plan shape: one exchange on the group key. Group statistics are windows over it, and one
aggregate over the same partitioning rolls up the tiers that need it, while a row that passes
through is a group of its own. The input is read once.

Two rule sets are offered. ``nulls='propagate'`` (default): a missing value
makes a sum, minimum or maximum missing, a group with a missing span is dropped,
and a missing period is a group of its own. ``nulls='skip'``: missing values are
ignored (an all-missing sum is 0), rows with a missing period are dropped, and
spans are summed over known values. ``residual='key'`` (default) sends to tier 4
only groups without a primary report; ``residual='row'`` sends every non-primary
row of a long group, so a group can yield both primary and weighted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.functions.aggregates import PROPAGATE, SKIP, first_by, largest, nulls_last, smallest, total

ROLLED_TIERS = [presets.TIER_TOTAL, presets.TIER_WEIGHTED]
KEPT_TIERS = [presets.TIER_UNIQUE, presets.TIER_PRIMARY]


def _check(nulls: str, residual: str) -> None:
    if nulls not in (PROPAGATE, SKIP):
        raise ValueError(f"nulls must be '{PROPAGATE}' or '{SKIP}'")
    if residual not in ("key", "row"):
        raise ValueError("residual must be 'key' or 'row'")


def assign_tiers(
    df: DataFrame,
    entity: str = "provider_number",
    period: str = "fyear",
    start: str = "fy_start",
    end: str = "fy_end",
    max_total_days: int = presets.MAX_TOTAL_DAYS,
    full_year_days: int = presets.FULL_YEAR_DAYS,
    nulls: str = PROPAGATE,
    residual: str = "key",
) -> DataFrame:
    """Label every row with its consolidation tier.

    Adds ``days`` (end minus start), ``n_reports`` (rows in the group), ``total``
    (group days; NULL for single-row groups), ``tier`` and ``weight`` (days/total
    for weighted rows, 1 for rows kept whole or summed, NULL for rows left out).
    Tiers beyond the four panel tiers: ``discarded`` (other rows of a group with a
    primary report) and ``dropped`` (group with a missing total).
    """
    _check(nulls, residual)
    keys = [entity, period]
    rows = df.withColumn("days", F.datediff(F.col(end), F.col(start)))
    if nulls == SKIP:
        rows = rows.where(F.col(period).isNotNull())
    days, stop = F.col("days"), F.col(end)
    known = F.when(days.isNotNull(), F.struct(days.alias("d"), stop.alias("e")))
    group = Window.partitionBy(*keys)
    joined = rows.withColumns(
        {
            "n_reports": F.count(F.lit(1)).over(group),
            "_n_days": F.count(days).over(group),
            "_sum_days": F.sum(days).over(group),
            "_top": F.max(known).over(group),
            "_max_end": F.max(stop).over(group),
        }
    )
    if nulls == PROPAGATE:
        gtotal = F.when(F.col("_n_days") == F.col("n_reports"), F.col("_sum_days")).cast("int")
    else:
        gtotal = F.coalesce(F.col("_sum_days"), F.lit(0)).cast("int")
    single = F.col("n_reports") == 1
    is_primary = (days == F.col("_top.d")) & (days > full_year_days) & (stop == F.col("_max_end"))
    is_primary = F.coalesce(is_primary, F.lit(False))
    has_primary = F.coalesce((F.col("_top.d") > full_year_days) & (F.col("_top.e") == F.col("_max_end")), F.lit(False))
    leftover = presets.TIER_DISCARDED if residual == "key" else presets.TIER_WEIGHTED
    tier = (
        F.when(single, F.lit(presets.TIER_UNIQUE))
        .when(gtotal.isNull(), F.lit(presets.TIER_DROPPED))
        .when(gtotal < max_total_days, F.lit(presets.TIER_TOTAL))
        .when(is_primary, F.lit(presets.TIER_PRIMARY))
        .when(has_primary, F.lit(leftover))
        .otherwise(F.lit(presets.TIER_WEIGHTED))
    )
    weight = (
        F.when(F.col("tier").isin(presets.TIER_UNIQUE, presets.TIER_TOTAL, presets.TIER_PRIMARY), F.lit(1.0))
        .when(F.col("tier") == presets.TIER_WEIGHTED, F.try_divide(days.cast("double"), gtotal.cast("double")))
    )
    out = joined.withColumn("tier", tier).withColumn("total", F.when(~single, gtotal))
    out = out.withColumn("weight", weight)
    return out.drop("_n_days", "_sum_days", "_top", "_max_end")


def _rollup_aggs(nulls: str, measures: list[str]) -> list[Column]:
    aggs: list[Column] = [largest("beds", nulls).alias("beds")]
    for m in measures:
        value = F.col(f"_scaled_{m}")
        aggs.append(F.when(F.col("_own").isNotNull(), F.max(value)).otherwise(total(value, nulls)).alias(m))
    aggs += [
        smallest("fy_start", nulls).alias("fy_start"),
        largest("fy_end", nulls).alias("fy_end"),
        largest("date_processed", nulls).alias("date_processed"),
        smallest("date_created", nulls).alias("date_created"),
    ]
    order = nulls_last("form_version", "file_year", "report", "street", "city")
    if nulls == PROPAGATE:
        first = F.min_by(F.struct(*[F.col(a) for a in presets.ALPHA_VARIABLES]), order)
        aggs.append(first.alias("_address"))
    else:
        aggs += [first_by(a, order, nulls).alias(a) for a in presets.ALPHA_VARIABLES]
    return aggs


def consolidate_periods(
    df: DataFrame,
    entity: str = "provider_number",
    period: str = "fyear",
    period_name: str = "year",
    start: str = "fy_start",
    end: str = "fy_end",
    max_total_days: int = presets.MAX_TOTAL_DAYS,
    full_year_days: int = presets.FULL_YEAR_DAYS,
    nulls: str = PROPAGATE,
    residual: str = "key",
    measures: list[str] | None = None,
    zero_filled: list[str] | None = None,
) -> DataFrame:
    """Consolidate harmonised reports into the entity-period panel with a ``source`` tier label.

    Rolled-up tiers sum ``measures`` (default: every numeric variable but beds),
    after zero-filling ``zero_filled`` (default: the two payment adjustments) and,
    for weighted rows, scaling by days/total. They take the maximum of beds, end,
    processing date, the minimum of start and creation date, and the address of
    the first row in (form_version, file_year, report, street, city) order.
    The panel key is not unique: tied primary reports all stay.
    """
    measures = measures if measures is not None else presets.SUMMED_MEASURES
    zero_filled = zero_filled if zero_filled is not None else presets.ZERO_FILLED
    tiered = assign_tiers(df, entity, period, start, end, max_total_days, full_year_days, nulls, residual)
    rows = tiered.where(F.col("tier").isin(*KEPT_TIERS, *ROLLED_TIERS))
    kept = F.col("tier").isin(*KEPT_TIERS)
    scaled = {"_own": F.when(kept, F.monotonically_increasing_id())}
    for m in measures:
        base = F.coalesce(F.col(m), F.lit(0.0)) if m in zero_filled else F.col(m)
        scaled[f"_scaled_{m}"] = F.when(kept, F.col(m)).otherwise(base * F.col("weight"))
    panel = rows.withColumns(scaled).groupBy(entity, period, "tier", "_own").agg(*_rollup_aggs(nulls, measures))
    if nulls == PROPAGATE:
        panel = panel.select("*", *[F.col(f"_address.{a}").alias(a) for a in presets.ALPHA_VARIABLES]).drop("_address")
    return panel.select(
        F.col(entity),
        F.col(period).alias(period_name),
        *presets.DATE_COLUMNS,
        *presets.NUMERIC_VARIABLES,
        *presets.ALPHA_VARIABLES,
        F.col("tier").alias("source"),
    )
