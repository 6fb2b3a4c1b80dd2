"""Weighted least squares from distributed sufficient statistics.

Each fit is two aggregates over the rows: the first collects Z'WZ and Z'WY (k
is at most a handful, so k(k+1)/2 + k sums), the driver solves the k x k
system, and the second collects the residual terms needed for the standard
errors (classical: sum of w e^2; HC0: Z' diag(w^2 e^2) Z). Both aggregates are
single-stage with map-side partial sums; no row reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearFit:
    names: list[str]
    beta: np.ndarray
    cov: np.ndarray
    n: int

    def coef(self, name: str) -> float:
        return float(self.beta[self.names.index(name)])

    def se(self, name: str) -> float:
        i = self.names.index(name)
        return float(np.sqrt(self.cov[i, i]))


class SingularDesign(ValueError):
    """The design matrix does not have full column rank."""


def _sym_index(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def gram(df: DataFrame, z: dict[str, Column], y: Column, w: Column | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """(Z'WZ, Z'WY, n) over the rows of ``df`` in one aggregate."""
    names = list(z)
    k = len(names)
    wt = w if w is not None else F.lit(1.0)
    pairs = _sym_index(k)
    exprs = [F.sum(wt * z[names[i]] * z[names[j]]).alias(f"g{i}_{j}") for i, j in pairs]
    exprs += [F.sum(wt * z[names[i]] * y).alias(f"b{i}") for i in range(k)]
    exprs.append(F.count(F.lit(1)).alias("n"))
    row = df.agg(*exprs).first()
    G = np.zeros((k, k))
    for i, j in pairs:
        G[i, j] = G[j, i] = row[f"g{i}_{j}"] or 0.0
    b = np.array([row[f"b{i}"] or 0.0 for i in range(k)])
    return G, b, int(row["n"])


def complete_rows(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Rows where every given expression is non-NULL (the rows a regression uses)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return df.where(cond)


def wls(
    df: DataFrame,
    y: Column,
    z: dict[str, Column],
    w: Column | None = None,
    se: str = "classical",
    rcond: float = 1e-10,
) -> LinearFit:
    """Least squares of ``y`` on the columns ``z`` (include an intercept yourself), weighted by ``w``.

    ``se='classical'``: cov = (Z'WZ)^-1 * sum(w e^2) / (n - k).
    ``se='hc0'``: cov = B (sum w^2 e^2 z z') B with B = (Z'WZ)^-1.
    Raises :class:`SingularDesign` when Z'WZ is singular.
    """
    rows = complete_rows(df, [y, *z.values()] + ([w] if w is not None else []))
    G, b, n = gram(rows, z, y, w)
    k = len(z)
    if n == 0 or np.linalg.matrix_rank(G, tol=rcond * max(1.0, float(np.abs(G).max()))) < k:
        raise SingularDesign("design matrix is singular")
    B = np.linalg.inv(G)
    beta = B @ b
    names = list(z)
    fitted = F.lit(0.0)
    for i, nm in enumerate(names):
        fitted = fitted + F.lit(float(beta[i])) * z[nm]
    e = y - fitted
    wt = w if w is not None else F.lit(1.0)
    if se == "classical":
        sse = rows.agg(F.sum(wt * e * e).alias("s")).first()["s"] or 0.0
        cov = B * (sse / (n - k)) if n > k else np.full((k, k), np.nan)
    elif se == "hc0":
        pairs = _sym_index(k)
        exprs = [F.sum(wt * wt * e * e * z[names[i]] * z[names[j]]).alias(f"m{i}_{j}") for i, j in pairs]
        row = rows.agg(*exprs).first()
        M = np.zeros((k, k))
        for i, j in pairs:
            M[i, j] = M[j, i] = row[f"m{i}_{j}"] or 0.0
        cov = B @ M @ B
    else:
        raise ValueError("se must be 'classical' or 'hc0'")
    return LinearFit(names, beta, cov, n)
