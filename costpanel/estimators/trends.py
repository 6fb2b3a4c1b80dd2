"""How far two groups of units differ in each period, beyond lasting differences between units."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_gaps(df: DataFrame, y: str, group: str, unit: str, period: str, periods: list[int], base: int, store: Callable[[DataFrame], DataFrame]) -> list[tuple]:
    """Per period with rows: (period, rows of the group, other rows, gap, standard error clustered by unit).

    The gaps are the coefficients of ``group`` (0 or 1, the same on all rows of a unit) times each period
    but ``base`` in a least-squares fit of ``y`` with an effect per unit and per period. Counts and sums
    per unit and period hold all the fit needs: one aggregate gives its products, a second the squares of
    the units' residual sums. A gap that the other effects explain fully is None, and so is its error.
    ``store`` writes the sums per unit and reads them back.
    """
    k, span = len(periods), range(len(periods))
    rows = df.select(F.col(unit).alias("unit"), F.col(group).cast("int").alias("g"), F.col(period).alias("p"), F.col(y).cast("double").alias("y"))
    cells = [(F.count_if(F.col("p") == p).cast("double").alias(f"n{i}"), F.coalesce(F.sum(F.when(F.col("p") == p, F.col("y"))), F.lit(0.0)).alias(f"s{i}")) for i, p in enumerate(periods)]
    units = store(rows.where(F.col("p").isin(periods)).groupBy("unit", "g").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), *[c for pair in cells for c in pair]))
    pairs = [(i, j) for i in span for j in range(i, k)]
    square = lambda row, name: np.array([[row[f"{name}{min(i, j)}_{max(i, j)}"] for j in span] for i in span])
    sums = units.groupBy("g").agg(
        F.count(F.lit(1)).alias("units"),
        *[F.sum(f"n{i}").alias(f"n{i}") for i in span],
        *[F.sum(F.col(f"s{i}") - F.col(f"n{i}") * F.col("s") / F.col("n")).alias(f"y{i}") for i in span],
        *[F.sum((F.col(f"n{i}") if i == j else F.lit(0.0)) - F.col(f"n{i}") * F.col(f"n{j}") / F.col("n")).alias(f"x{i}_{j}") for i, j in pairs],
    )
    by_group = {r["g"]: r for r in sums.collect()}  # two rows
    if not by_group:
        return []

    # Columns: every period, then the group's periods but the base.
    own = [i for i in span if periods[i] != base]
    design = {0: np.hstack([np.eye(k), np.zeros((k, len(own)))]), 1: np.hstack([np.eye(k), np.eye(k)[:, own]])}
    gram = sum(design[g].T @ square(r, "x") @ design[g] for g, r in by_group.items())
    target = sum(design[g].T @ np.array([r[f"y{i}"] for i in span]) for g, r in by_group.items())
    inverse = lambda m: np.linalg.pinv(m, rcond=1e-10, hermitian=True)
    fit = inverse(gram) @ target

    level = {g: design[g] @ fit for g in by_group}
    fitted = lambda i: F.when(F.col("g") == 1, float(level[1][i]) if 1 in level else 0.0).otherwise(float(level[0][i]) if 0 in level else 0.0)
    mean = (F.col("s") - sum((F.col(f"n{i}") * fitted(i) for i in span), F.lit(0.0))) / F.col("n")
    left = units.withColumn("_mean", mean).select("g", *[(F.col(f"s{i}") - F.col(f"n{i}") * (fitted(i) + F.col("_mean"))).alias(f"e{i}") for i in span])
    squares = left.groupBy("g").agg(*[F.sum(F.col(f"e{i}") * F.col(f"e{j}")).alias(f"e{i}_{j}") for i, j in pairs]).collect()
    spread = sum(design[r["g"]].T @ square(r, "e") @ design[r["g"]] for r in squares)

    count, found = sum(r["units"] for r in by_group.values()), {periods.index(base): (0.0, None)} if base in periods else {}
    for place, i in enumerate(own, start=k):
        others = [c for c in range(len(gram)) if c != place]
        rest = np.zeros(len(gram))
        rest[place], rest[others] = 1, -inverse(gram[np.ix_(others, others)]) @ gram[others, place]
        size = rest @ gram @ rest
        if size > 1e-9 * max(1.0, gram[place, place]):
            error = float(np.sqrt(count / (count - 1) * max(rest @ spread @ rest, 0.0)) / size) if count > 1 else None
            found[i] = (float(rest @ target / size), error)
    rows_of = lambda g, i: int(by_group[g][f"n{i}"]) if g in by_group else 0
    return [(periods[i], rows_of(1, i), rows_of(0, i), *found.get(i, (None, None))) for i in span if rows_of(0, i) + rows_of(1, i)]
