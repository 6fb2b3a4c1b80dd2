"""Nearest-neighbour matching estimators of the average treatment effect.

Each row is matched, with replacement, to the rows of the opposite arm at the
smallest distance (x_i - x_j)' V (x_i - x_j); all rows at that distance are kept
as matches (ties kept). V is the inverse of the covariates' diagonal sample
variances (``metric='inverse_variance'``) or of their sample covariance matrix
(``metric='mahalanobis'``), over all rows.

With discrete covariates all rows of one covariate cell share the same match
set, so the estimator and its standard error follow exactly from per-cell counts
and outcome sums (see :mod:`costpanel.estimators.cells`): one Spark aggregate,
then arithmetic over at most a few thousand cells. No pair of rows is formed,
so the cost is one scan however large the strata are.

Formulas (Abadie and Imbens 2006): tau_i = (2D_i - 1)(Y_i - mean of Y_j over
J(i)); the ATE is the mean of tau_i. K_j = sum of 1/m_i over rows i using j and
K'_j = sum of 1/m_i^2. Pooled variance: sigma2 = (1/2N) sum_i mean_j
((2D_i - 1)(Y_i - Y_j) - ate)^2 and Var = sum_i [(tau_i - ate)^2 +
(K_i^2 + 2K_i - K'_i) sigma2] / N^2. Per-arm variance: Var = sum_i (1 + K_i)^2
v_i / N^2 with v_i the population variance of tau within row i's arm. Bias
adjustment (Abadie and Imbens 2011) replaces Y_j by Y_j + mu(x_i) - mu(x_j), mu
the least-squares fit of Y on X over j's arm weighted by K_j.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from costpanel.estimators.cells import MAX_CELLS, Cells, TooManyCells, collect_cells, covariate_moments
from costpanel.estimators.row_matching import first_match_outcomes, match_rows

METRICS = ("inverse_variance", "mahalanobis")


class EmptyArm(ValueError):
    """One treatment arm has no rows, so no row has a match."""


@dataclass
class MatchResult:
    ate: float
    std_error: float
    n: int


def metric_matrix(cells: Cells, metric: str) -> np.ndarray:
    _, cov = covariate_moments(cells)
    if metric == "inverse_variance":
        v = np.diag(cov)
        return np.diag(np.where(v > 0, 1.0 / np.where(v > 0, v, 1.0), 0.0))
    if metric == "mahalanobis":
        return np.linalg.pinv(cov)
    raise ValueError(f"metric must be one of {METRICS}")


def nearest_cells(cells: Cells, V: np.ndarray, rel_tol: float = 1e-9) -> list[np.ndarray]:
    """For each cell, the indices of the opposite-arm cells at the minimum distance."""
    out: list[np.ndarray] = []
    for c in range(len(cells.n)):
        opp = np.flatnonzero(cells.d != cells.d[c])
        if opp.size == 0:
            raise EmptyArm("one treatment arm is empty; matching needs both arms")
        diff = cells.x[opp] - cells.x[c]
        dist = np.einsum("ij,jk,ik->i", diff, V, diff)
        best = dist.min()
        out.append(opp[dist <= best + rel_tol * max(1.0, abs(best))])
    return out


def _match_weights(cells: Cells, nearest: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    m = np.array([cells.n[idx].sum() for idx in nearest])
    K = np.zeros(len(cells.n))
    K2 = np.zeros(len(cells.n))
    for c, idx in enumerate(nearest):
        K[idx] += cells.n[c] / m[c]
        K2[idx] += cells.n[c] / m[c] ** 2
    return m, K, K2


def _arm_fit(cells: Cells, arm: int, K: np.ndarray) -> np.ndarray:
    """Coefficients of the K-weighted least-squares fit of Y on (1, X) over one arm (minimum norm)."""
    idx = np.flatnonzero(cells.d == arm)
    Z = np.hstack([np.ones((idx.size, 1)), cells.x[idx]])
    w = K[idx] * cells.n[idx]
    G = (Z * w[:, None]).T @ Z
    b = Z.T @ (K[idx] * cells.sy[idx])
    return np.linalg.pinv(G) @ b


def match_cells(cells: Cells, metric: str, bias_adjust: bool = False, se: str = "pooled") -> MatchResult:
    """Matching ATE and standard error from covariate cells."""
    V = metric_matrix(cells, metric)
    nearest = nearest_cells(cells, V)
    m, K, K2 = _match_weights(cells, nearest)
    N = cells.n.sum()
    s = 2.0 * cells.d - 1.0
    fits = {arm: _arm_fit(cells, arm, K) for arm in (0, 1)} if bias_adjust else None

    def mu(arm: int, x: np.ndarray) -> float:
        return float(fits[arm][0] + fits[arm][1:] @ x) if fits else 0.0

    # Per cell: sum and sum of squares of the (adjusted) matched outcomes.
    SJ = np.zeros(len(cells.n))
    QJ = np.zeros(len(cells.n))
    for c, idx in enumerate(nearest):
        arm = 1 - cells.d[c]
        for o in idx:
            delta = mu(arm, cells.x[c]) - mu(arm, cells.x[o])
            SJ[c] += cells.sy[o] + cells.n[o] * delta
            QJ[c] += cells.syy[o] + 2.0 * delta * cells.sy[o] + cells.n[o] * delta * delta
    ybar_j = SJ / m
    ate = float((s * (cells.sy - cells.n * ybar_j)).sum() / N)
    if se == "pooled":
        sigma_terms = (
            cells.syy - 2.0 * s * ate * cells.sy + cells.n * ate**2 - 2.0 * ybar_j * (cells.sy - s * cells.n * ate) + cells.n * QJ / m
        )
        sigma2 = sigma_terms.sum() / (2.0 * N)
        a = s * ybar_j + ate
        dev2 = cells.syy - 2.0 * a * s * cells.sy + cells.n * a * a
        var = (dev2 + cells.n * (K**2 + 2.0 * K - K2) * sigma2).sum() / N**2
    elif se == "per_arm":
        # tau_i = s (Y_i - ybar_j) within a cell; its arm-level population variance.
        sum_tau = s * (cells.sy - cells.n * ybar_j)
        sum_tau2 = cells.syy - 2.0 * ybar_j * cells.sy + cells.n * ybar_j**2
        v_arm = {}
        for arm in (0, 1):
            idx = cells.d == arm
            n_a = cells.n[idx].sum()
            mean_a = sum_tau[idx].sum() / n_a
            v_arm[arm] = sum_tau2[idx].sum() / n_a - mean_a**2
        v = np.array([v_arm[int(a)] for a in cells.d])
        var = (cells.n * (1.0 + K) ** 2 * v).sum() / N**2
    else:
        raise ValueError("se must be 'pooled' or 'per_arm'")
    return MatchResult(float(ate), float(np.sqrt(max(var, 0.0))), int(N))


def match_ate(
    df: DataFrame,
    y: str,
    d: str,
    x: list[str],
    metric: str = "inverse_variance",
    bias_adjust: bool = False,
    se: str = "pooled",
) -> MatchResult:
    """Matching estimate of the ATE of ``d`` on ``y`` with covariates ``x``.

    Rows that share few covariate patterns are summed up by pattern; otherwise each row is matched on its own.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    try:
        cells = collect_cells(df, y, d, x)
    except TooManyCells:
        found = match_rows(df, y, d, x, metric, bias_adjust, se)
        if found is None:
            raise EmptyArm("one treatment arm is empty; matching needs both arms") from None
        return MatchResult(*found)
    return match_cells(cells, metric, bias_adjust, se)


@dataclass
class PotentialOutcomes:
    mean_treated: float
    mean_control: float
    ate: float
    n: int


def matched_potential_outcomes(df: DataFrame, y: str, d: str, x: list[str], key: list[str], metric: str = "mahalanobis") -> PotentialOutcomes:
    """Potential-outcome means by one-neighbour matching without tie averaging.

    A row's own outcome fills its observed arm; the other arm is filled with the
    outcome of one nearest opposite row, the one with the smallest ``key`` among
    all rows at the minimum distance.
    """
    try:
        cells = collect_cells(df, y, d, x, key)
    except TooManyCells:
        found = first_match_outcomes(df, y, d, x, key, metric)
        if found is None:
            raise EmptyArm("one treatment arm is empty; matching needs both arms") from None
        return PotentialOutcomes(found[0], found[1], found[0] - found[1], found[2])
    key_order = _first_key_order(df, y, d, x, key)
    V = metric_matrix(cells, metric)
    nearest = nearest_cells(cells, V)
    N = cells.n.sum()
    fill = np.zeros(len(cells.n))
    for c, idx in enumerate(nearest):
        pick = min(idx, key=lambda o: key_order[o])
        fill[c] = cells.first_y[pick]
    treated = cells.d == 1
    y1 = cells.sy[treated].sum() + (cells.n[~treated] * fill[~treated]).sum()
    y0 = cells.sy[~treated].sum() + (cells.n[treated] * fill[treated]).sum()
    return PotentialOutcomes(float(y1 / N), float(y0 / N), float((y1 - y0) / N), int(N))


def _first_key_order(df: DataFrame, y: str, d: str, x: list[str], key: list[str]) -> list[int]:
    """Rank of each cell's smallest row key among all cells (cells sorted as in collect_cells)."""
    from pyspark.sql import functions as F

    rows = df.where(F.col(y).isNotNull() & F.col(d).isNotNull())
    for c in x:
        rows = rows.where(F.col(c).isNotNull())
    grouped = rows.groupBy(F.col(d).cast("int").alias("_d"), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(x)]).agg(
        F.min(F.struct(*[F.col(k) for k in key])).alias("_k")
    )
    got = grouped.limit(MAX_CELLS + 1).collect()
    if len(got) > MAX_CELLS:
        raise TooManyCells(f"more than {MAX_CELLS} (treatment, covariate) cells; covariates must be discrete")
    got.sort(key=lambda r: (r["_d"], *[r[f"_x{i}"] for i in range(len(x))]))
    order = sorted(range(len(got)), key=lambda i: tuple(got[i]["_k"]))
    rank = [0] * len(got)
    for pos, i in enumerate(order):
        rank[i] = pos
    return rank
