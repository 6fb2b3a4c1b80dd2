"""Covariate cells: sufficient statistics of discrete designs.

When covariates are discrete (stratum indicators), every estimator in this
package depends on the rows only through per-cell counts and sums of the
outcome. One grouped aggregate over (treatment, covariates) reduces any number
of rows to at most 2 x (number of covariate patterns) cells; the estimators
then work on those cells. The number of cells is checked before anything is
collected, so the driver never receives data that grows with the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of (treatment, covariate) cells collected to the driver.
MAX_CELLS = 4096


class TooManyCells(ValueError):
    """The covariates take too many distinct values for a cell-level estimator."""


@dataclass
class Cells:
    """Per (arm, covariate pattern): count, outcome sums, and the first row's outcome by key."""

    d: np.ndarray  # 0/1 treatment per cell
    x: np.ndarray  # cells x k covariate values
    n: np.ndarray  # rows per cell
    sy: np.ndarray  # sum of outcome
    syy: np.ndarray  # sum of squared outcome
    first_y: np.ndarray  # outcome of the row with the smallest key (NaN when no key)

    @property
    def total(self) -> int:
        return int(self.n.sum())


def collect_cells(df: DataFrame, y: str, d: str, x: list[str], key: list[str] | None = None) -> Cells:
    """Aggregate rows with non-NULL outcome, treatment and covariates into cells."""
    rows = df.where(F.col(y).isNotNull() & F.col(d).isNotNull())
    for c in x:
        rows = rows.where(F.col(c).isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(y).cast("double")).alias("sy"),
        F.sum(F.col(y).cast("double") * F.col(y).cast("double")).alias("syy"),
    ]
    if key:
        aggs.append(F.min_by(F.col(y).cast("double"), F.struct(*[F.col(k) for k in key])).alias("first_y"))
    else:
        aggs.append(F.lit(None).cast("double").alias("first_y"))
    grouped = rows.groupBy(F.col(d).cast("int").alias("_d"), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(x)]).agg(*aggs)
    got = grouped.limit(MAX_CELLS + 1).collect()
    if len(got) > MAX_CELLS:
        raise TooManyCells(f"more than {MAX_CELLS} (treatment, covariate) cells; covariates must be discrete")
    got.sort(key=lambda r: (r["_d"], *[r[f"_x{i}"] for i in range(len(x))]))
    k = len(x)
    return Cells(
        d=np.array([r["_d"] for r in got], dtype=int),
        x=np.array([[r[f"_x{i}"] for i in range(k)] for r in got], dtype=float).reshape(len(got), k),
        n=np.array([r["n"] for r in got], dtype=float),
        sy=np.array([r["sy"] for r in got], dtype=float),
        syy=np.array([r["syy"] for r in got], dtype=float),
        first_y=np.array([np.nan if r["first_y"] is None else r["first_y"] for r in got], dtype=float),
    )


def covariate_moments(cells: Cells) -> tuple[np.ndarray, np.ndarray]:
    """Mean vector and sample covariance (n-1 divisor) of the covariates over all rows."""
    N = cells.n.sum()
    mean = (cells.n[:, None] * cells.x).sum(axis=0) / N
    dev = cells.x - mean
    cov = (cells.n[:, None, None] * dev[:, :, None] * dev[:, None, :]).sum(axis=0) / (N - 1)
    return mean, cov
