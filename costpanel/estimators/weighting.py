"""Inverse propensity weighting estimators (Rosenbaum and Rubin 1983; Hirano and Imbens 2001)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.estimators.linear import LinearFit, wls


def add_ipw(df: DataFrame, d: str = "penalty", ps: str = "ps", name: str = "ipw") -> DataFrame:
    """ipw = 1/ps for treated rows and 1/(1-ps) for controls; NULL when that divisor is 0. No clipping."""
    treated = F.col(d) == 1
    w = F.when(treated, F.try_divide(F.lit(1.0), F.col(ps))).when(F.col(d) == 0, F.try_divide(F.lit(1.0), F.lit(1.0) - F.col(ps)))
    return df.withColumn(name, w)


@dataclass
class WeightedMeans:
    mean_treated: float | None
    mean_control: float | None
    ate: float | None


def weighted_mean_difference(df: DataFrame, y: str, d: str, w: str) -> WeightedMeans:
    """Difference of the arms' weighted mean outcomes; an arm with a missing weight has no mean."""
    aggs = []
    for arm in (1, 0):
        inside = F.col(d) == arm
        aggs += [
            F.sum(F.when(inside, F.col(w) * F.col(y))).alias(f"swy{arm}"),
            F.sum(F.when(inside, F.col(w))).alias(f"sw{arm}"),
            F.count_if(inside & F.col(w).isNull()).alias(f"miss{arm}"),
        ]
    row = df.agg(*aggs).first()

    def mean(arm: int) -> float | None:
        if row[f"miss{arm}"] or not row[f"sw{arm}"]:
            return None
        return row[f"swy{arm}"] / row[f"sw{arm}"]

    t, c = mean(1), mean(0)
    return WeightedMeans(t, c, None if t is None or c is None else t - c)


def weighted_regression(df: DataFrame, y: str, d: str, w: str, x: list[str] | None = None, se: str = "classical") -> LinearFit:
    """Weighted least squares of ``y`` on (1, d, x...) with weights ``w``."""
    z = {"intercept": F.lit(1.0), d: F.col(d).cast("double")}
    z.update({c: F.col(c).cast("double") for c in (x or [])})
    return wls(df, F.col(y).cast("double"), z, F.col(w).cast("double"), se=se)
