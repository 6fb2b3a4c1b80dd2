"""A treatment's effect from changes within units, with an effect per unit and per period."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_effect(df: DataFrame, y: str, d: str, unit: str, period: str, periods: list[int]) -> tuple[float | None, float | None, int, int]:
    """Least-squares effect of ``d`` on ``y``, its standard error clustered by unit, rows and units.

    One aggregate per unit gives the products of all variables' deviations from the unit's means. Their
    sums solve the regression, and each unit's products give its share of the clustered variance, so no
    row is read with its residual. The effect is None if units and periods explain ``d`` fully.
    """
    columns = [F.col(d), F.col(y), *[F.col(period) == p for p in periods]]
    rows = df.select(F.col(unit).alias("unit"), *[c.cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    k, count = len(columns), F.count(F.lit(1))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    product = lambda i, j: F.sum(F.col(f"v{i}") * F.col(f"v{j}")) - F.sum(f"v{i}") * F.sum(f"v{j}") / count
    per_unit = rows.groupBy("unit").agg(count.alias("n"), *[product(i, j).alias(f"p{i}_{j}") for i, j in pairs])
    whole = per_unit.agg(F.sum("n").alias("n"), count.alias("units"), *[F.sum(f"p{i}_{j}").alias(f"p{i}_{j}") for i, j in pairs]).first()
    n, units = int(whole["n"] or 0), int(whole["units"])
    if not n:
        return None, None, 0, 0

    gram = np.zeros((k, k))
    for i, j in pairs:
        gram[i, j] = gram[j, i] = whole[f"p{i}_{j}"]
    inverse = np.linalg.pinv(gram[2:, 2:], rcond=1e-10, hermitian=True)
    rest = np.concatenate([[1, 0], -inverse @ gram[2:, 0]])  # of d, as weights of the variables
    spread = rest @ gram @ rest
    if spread <= 1e-9 * max(1.0, gram[0, 0]):
        return None, None, n, units
    effect = rest @ gram[:, 1] / spread
    residual = np.concatenate([[-effect, 1], -inverse @ (gram[2:, 1] - effect * gram[2:, 0])])
    weight = np.outer(rest, residual)
    terms = [F.col(f"p{i}_{j}") * float(weight[i, j] + (weight[j, i] if i != j else 0)) for i, j in pairs]
    score = sum(terms[1:], terms[0])
    squares = per_unit.agg(F.sum(score * score)).first()[0]
    error = float(np.sqrt(units / (units - 1) * squares) / spread) if units > 1 else None
    return float(effect), error, n, units
