"""Strata for estimation: quantile bins, stratum indicators and centred covariates.

Cut points are exact percentiles computed per group (a year) and attached to
the rows of their group, so one plan serves a single year or every year at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.functions.joins import join_group_rows

EDGE_RULES = ("drop_q3", "drop_q3_max", "closed")


def quantile_cutpoints(
    df: DataFrame, col: str = "beds", by: list[str] | None = None, probs: list[float] | None = None, prefix: str = "beds_q"
) -> DataFrame:
    """Per group: the percentiles ``probs`` (linear interpolation) as q1.., the maximum as the last q, and n."""
    by = by or []
    probs = probs or presets.BED_QUARTILE_PROBS
    k = len(probs)
    values = df.where(F.col(col).isNotNull())
    agg = values.groupBy(*by).agg(
        F.percentile(F.col(col), F.array(*[F.lit(p) for p in probs])).alias("_p"),
        F.max(F.col(col)).alias(f"{prefix}{k + 1}"),
        F.count(F.col(col)).alias("n"),
    )
    return agg.select(*by, *[F.col("_p")[i].alias(f"{prefix}{i + 1}") for i in range(k)], f"{prefix}{k + 1}", "n")


def quartile_bin(x: Column, q1: Column, q2: Column, q3: Column, q4: Column, edges: str = "drop_q3") -> Column:
    """Quartile 1..4 of ``x``, or NULL for rows the rule drops.

    ``drop_q3``: 1 below q1, 2 in [q1, q2), 3 in [q2, q3), 4 above q3; x = q3 dropped.
    ``drop_q3_max``: as drop_q3 but 4 only for q3 < x < q4, so the maximum is dropped too.
    ``closed``: as drop_q3 but 4 for x >= q3; nothing is dropped.
    """
    if edges not in EDGE_RULES:
        raise ValueError(f"edges must be one of {EDGE_RULES}")
    b = F.when(x < q1, 1).when((x >= q1) & (x < q2), 2).when((x >= q2) & (x < q3), 3)
    if edges == "drop_q3":
        b = b.when(x > q3, 4)
    elif edges == "drop_q3_max":
        b = b.when((x > q3) & (x < q4), 4)
    else:
        b = b.when(x >= q3, 4)
    return b.cast("int")


def one_hot(df: DataFrame, col: str, levels: list[int], prefix: str, drop_last: bool = False) -> DataFrame:
    """A 0/1 column per level of ``col`` (``prefix1``..), optionally omitting the last."""
    use = levels[:-1] if drop_last else levels
    return df.withColumns({f"{prefix}{lv}": (F.col(col) == lv).cast("int") for lv in use})


def quartile_sample(
    df: DataFrame, col: str = "beds", by: list[str] | None = None, edges: str = "drop_q3", bin_name: str = "bed_quart", prefix: str = "bed_size"
) -> DataFrame:
    """Add quartile cut points (``beds_q1``..``beds_q4``), bins and indicators; drop rows the rule drops.

    Cut points are computed per ``by`` group (default: the ``year`` column) over
    all rows before any row is dropped, and broadcast back to the rows (one row
    per group; see :func:`join_group_rows`).
    """
    by = by if by else ["year"]
    cuts = quantile_cutpoints(df, col, by).drop("n")
    q = [F.col(f"beds_q{i}") for i in range(1, 5)]
    joined = join_group_rows(df, cuts, by)
    binned = joined.withColumn(bin_name, quartile_bin(F.col(col), *q, edges=edges)).where(F.col(bin_name).isNotNull())
    binned = one_hot(binned, bin_name, [1, 2, 3, 4], prefix)
    front = [c for c in df.columns]
    return binned.select(*front, *[f"beds_q{i}" for i in range(1, 5)], *[f"{prefix}{i}" for i in range(1, 5)], bin_name)


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Whole-table means of ``cols``: one aggregate, k numbers back to the driver."""
    row = df.agg(*[F.avg(F.col(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def center(df: DataFrame, cols: list[str], interact_with: str | None = None, suffix: str = "_diff") -> DataFrame:
    """Add ``c - mean(c)`` per column, multiplied by ``interact_with`` when given."""
    means = column_means(df, cols)
    out = {}
    for c in cols:
        centred = F.col(c) - F.lit(means[c])
        out[f"{c}{suffix}"] = centred * F.col(interact_with) if interact_with else centred
    return df.withColumns(out)
