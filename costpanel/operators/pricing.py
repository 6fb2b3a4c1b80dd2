"""Prices, screens, penalties and per-group trimming of the hospital-year panel.

All row-level steps are column expressions in one projection (no shuffle).
Division uses ``try_divide`` so a zero divisor gives NULL instead of raising in
ANSI mode; a NULL operand makes the result NULL, and NULL fails every screen.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.functions.joins import join_group_rows


def estimate_price(df: DataFrame) -> DataFrame:
    """Add the private-payer price estimate and its parts.

    discount_factor = 1 - tot_discounts / tot_charges
    price_num = (ip_charges + icu_charges + ancillary_charges) * discount_factor - tot_mcare_payment
    price_denom = tot_discharges - mcare_discharges
    price = price_num / price_denom
    """
    discount_factor = F.lit(1.0) - F.try_divide(F.col("tot_discounts"), F.col("tot_charges"))
    price_num = (F.col("ip_charges") + F.col("icu_charges") + F.col("ancillary_charges")) * F.col("discount_factor") - F.col(
        "tot_mcare_payment"
    )
    price_denom = F.col("tot_discharges") - F.col("mcare_discharges")
    return (
        df.withColumn("discount_factor", discount_factor)
        .withColumn("price_num", price_num)
        .withColumn("price_denom", price_denom)
        .withColumn("price", F.try_divide(F.col("price_num"), F.col("price_denom")))
    )


# Distance of a percentile's cuts from it, as a share of the group.
SLACK = 0.0005

# Names of the price screens, in the order they apply.
SCREENS = ("low_denominator", "nonpositive_numerator", "high_price", "few_beds")


def _screen_passes(min_denom: float, max_price: float, min_beds: float) -> list[Column]:
    """Per screen in ``SCREENS`` order: whether a priced row passes it (a NULL operand fails)."""
    tests = [
        F.col("price_denom") > min_denom,
        F.col("price_num") > 0,
        F.col("price") < max_price,
        F.col("beds") > min_beds,
    ]
    return [F.coalesce(t, F.lit(False)) for t in tests]


def screen_prices(
    df: DataFrame,
    min_denom: float = presets.MIN_PRICE_DENOM,
    max_price: float = presets.MAX_PRICE,
    min_beds: float = presets.MIN_BEDS,
) -> DataFrame:
    """Keep rows with price_denom > min_denom, price_num > 0, price < max_price and beds > min_beds."""
    passes = _screen_passes(min_denom, max_price, min_beds)
    keep = passes[0]
    for p in passes[1:]:
        keep = keep & p
    return df.where(keep)


def screen_drop_counts(
    df: DataFrame,
    by: list[str],
    min_denom: float = presets.MIN_PRICE_DENOM,
    max_price: float = presets.MAX_PRICE,
    min_beds: float = presets.MIN_BEDS,
) -> DataFrame:
    """Per group: rows priced, rows each screen removed, and rows kept.

    A row counts against the first screen it fails, in ``SCREENS`` order, so the
    screen counts add up to ``panel_rows - kept``. One grouped aggregate with
    map-side partial counts.
    """
    passes = _screen_passes(min_denom, max_price, min_beds)
    first_failed = F.when(~passes[0], 0)
    for i, p in enumerate(passes[1:], start=1):
        first_failed = first_failed.when(~p, i)
    tagged = estimate_price(df).select(*by, first_failed.alias("_failed"))
    return tagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("panel_rows"),
        *[F.count_if(F.col("_failed") == i).alias(name) for i, name in enumerate(SCREENS)],
        F.count_if(F.col("_failed").isNull()).alias("kept"),
    )


def flag_penalty(df: DataFrame) -> DataFrame:
    """Fill missing payment adjustments with 0 and flag penalties.

    hrrp_payment becomes its absolute value; hrrp_penalty = hrrp_payment > 0;
    penalty = hvbp_payment - hrrp_payment < 0 (a net payment reduction).
    """
    out = df.withColumn("hvbp_payment", F.coalesce(F.col("hvbp_payment"), F.lit(0.0))).withColumn(
        "hrrp_payment", F.abs(F.coalesce(F.col("hrrp_payment"), F.lit(0.0)))
    )
    return out.withColumn("hrrp_penalty", (F.col("hrrp_payment") > 0).cast("int")).withColumn(
        "penalty", ((F.col("hvbp_payment") - F.col("hrrp_payment")) < 0).cast("int")
    )


def screen_panel(panel: DataFrame) -> DataFrame:
    """Price, screen and flag a panel: the input of every price summary and estimator."""
    return flag_penalty(screen_prices(estimate_price(panel)))


def group_percentiles(df: DataFrame, col: str, by: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """Exact percentiles (linear interpolation at p*(n-1)) of ``col`` per group, with n.

    For few groups of any size. A sketch cuts each group's values just below and just above every
    percentile; counts of the parts between the cuts tell in which of them the wanted places lie, and only
    those, a thousandth of a large group, are ranked. The result doesn't depend on the sketch's error.
    NULL values are skipped; groups without values or with a NULL key are absent.
    """
    values = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_v"))
    ends = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-SLACK, SLACK)})
    cuts = values.groupBy(*by).agg(F.percentile_approx("_v", ends, int(4 / SLACK)).alias("_cuts"))
    part = reduce(operator.add, [(F.col("_v") > F.col("_cuts")[i]).cast("int") for i in range(len(ends))])
    placed = join_group_rows(values, cuts, by).select(*by, part.alias("_part"), "_v")

    group = Window.partitionBy(*by)
    parts = placed.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    parts = parts.withColumns({"n": F.sum("_rows").over(group), "_upto": F.sum("_rows").over(group.orderBy("_part"))})
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    holds = lambda k: (k >= F.col("_upto") - F.col("_rows")) & (k < F.col("_upto"))
    parts = parts.where(reduce(operator.or_, [holds(end(k)) for k in places for end in (F.floor, F.ceil)]))
    parts = parts.select(*by, "_part", "n", (F.col("_upto") - F.col("_rows")).alias("_before"))

    near = join_group_rows(placed, parts, [*by, "_part"]).groupBy(*by, "_part", "n", "_before", "_v").agg(F.count(F.lit(1)).alias("_same"))
    last = F.col("_before") + F.sum("_same").over(Window.partitionBy(*by, "_part").orderBy("_v"))
    value_at = lambda k: F.min(F.when(F.col("_last") > k, F.col("_v")))
    ends_of = {f"_{side}{i}": value_at(end(k)) for i, k in enumerate(places) for side, end in (("lo", F.floor), ("hi", F.ceil))}
    found = near.withColumn("_last", last).groupBy(*by, "n").agg(*[v.alias(name) for name, v in ends_of.items()])
    between = lambda i, k: F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * (k - F.floor(k))
    return found.select(*by, *[between(i, k).alias(name) for i, (k, name) in enumerate(zip(places, names))], "n")


def trim_by_group(
    df: DataFrame,
    col: str,
    by: list[str],
    lo: float = presets.TRIM_LOW,
    hi: float = presets.TRIM_HIGH,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose ``col`` lies strictly between its group's ``lo`` and ``hi`` percentiles.

    The bounds table has one row per group and is broadcast back to the rows
    (see :func:`join_group_rows`).
    """
    if bounds is None:
        bounds = group_percentiles(df, col, by, [lo, hi], ["_lo", "_hi"]).drop("n")
    else:
        bounds = bounds.select(*by, F.col(bounds.columns[len(by)]).alias("_lo"), F.col(bounds.columns[len(by) + 1]).alias("_hi"))
    joined = join_group_rows(df, bounds, by)
    inside: Column = (F.col(col) > F.col("_lo")) & (F.col(col) < F.col("_hi"))
    return joined.where(F.coalesce(inside, F.lit(False))).drop("_lo", "_hi")
