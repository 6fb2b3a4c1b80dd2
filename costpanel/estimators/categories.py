"""The effect of a treatment by least squares, holding any number of categories constant.

A category's indicators are never made for rows. Two categories' product is the number of rows that have
both, so one aggregate over combinations gives the sparse table of products. A factorisation of that
table finds which indicators depend on others; only its size, the number of distinct categories, is held on
the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of an indicator that must be left, once others are taken out, for it to count as independent.
INDEPENDENT = 1e-9


class Effect(NamedTuple):
    effect: float | None
    std_error: float | None
    parameters: int
    n: int


def independent_columns(products: np.ndarray) -> list[int]:
    """Columns that span all, from the table of their products (Cholesky with the largest rest first)."""
    scale = np.sqrt(np.diag(products))
    rest = products / np.outer(scale, scale)
    found: list[int] = []
    for _ in range(len(rest)):
        at = int(np.argmax(np.diag(rest)))
        if rest[at, at] <= INDEPENDENT:
            break
        found.append(at)
        rest = rest - np.outer(rest[at], rest[at]) / rest[at, at]
        rest[at] = rest[:, at] = 0
    return found


def effect_given_categories(df: DataFrame, y: str, d: str, categories: list[str]) -> Effect:
    """The coefficient of ``d`` in the regression of ``y`` on a constant, ``d`` and all ``categories``.

    NULL is a category of its own. The standard error is the classical one. ``parameters`` counts linearly
    independent regressors. The effect is None where the categories determine ``d``, the error also where
    no degree of freedom is left. Rows without ``y`` or ``d`` are left out.
    """
    rows = df.select(F.col(y).cast("double").alias("y"), F.col(d).cast("double").alias("d"), *[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(categories)])
    rows = rows.dropna(subset=["y", "d"])
    n, mean = rows.agg(F.count(F.lit(1)), F.avg("y")).first()
    if not n:
        return Effect(None, None, 0, 0)
    # about their mean, squares of y keep their digits
    y_, d_ = F.col("y") - mean, F.col("d")
    sums = {"n": F.count(F.lit(1)), "d": F.sum(d_), "y": F.sum(y_), "dd": F.sum(d_ * d_), "dy": F.sum(d_ * y_), "yy": F.sum(y_ * y_)}
    cells = rows.groupBy(*[f"c{i}" for i in range(len(categories))]).agg(*[v.alias(k) for k, v in sums.items()])
    kind = lambda i, value: F.struct(F.lit(i).alias("i"), value.cast("string").alias("value"))
    cells = cells.withColumn("all", F.array(kind(-1, F.lit(None)), *[kind(i, F.col(f"c{i}")) for i in range(len(categories))]))
    one = cells.withColumn("a", F.explode("all"))
    totals = one.groupBy("a").agg(*[F.sum(k).alias(k) for k in ("d", "y", "dd", "dy", "yy")]).collect()
    pairs = one.withColumn("b", F.explode("all")).groupBy("a", "b").agg(F.sum("n").alias("n")).collect()

    totals.sort(key=lambda r: (r.a.i, r.a.value is None, r.a.value or ""))
    number = {tuple(r.a): i for i, r in enumerate(totals)}
    products = np.zeros((len(totals), len(totals)))
    for r in pairs:
        products[number[tuple(r.a)], number[tuple(r.b)]] = r.n
    used = independent_columns(products)
    with_d, with_y = (np.array([getattr(r, k) for r in totals])[used] for k in ("d", "y"))
    all_ = totals[0]  # the constant's sums are those of all rows
    out_d, out_y = np.linalg.solve(products[np.ix_(used, used)], np.stack([with_d, with_y], axis=1)).T
    dd, dy, yy = all_.dd - with_d @ out_d, all_.dy - with_y @ out_d, all_.yy - with_y @ out_y
    if dd <= INDEPENDENT * max(all_.dd, 1e-300):
        return Effect(None, None, len(used), n)
    free = n - len(used) - 1
    error = float(np.sqrt(max(0.0, yy - dy * dy / dd) / free / dd)) if free > 0 else None
    return Effect(float(dy / dd), error, len(used) + 1, n)
