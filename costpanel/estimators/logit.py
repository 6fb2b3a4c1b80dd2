"""Logistic propensity models fitted by Newton's method on distributed sufficient statistics.

Each Newton step is one aggregate over the rows: the gradient and the curvature, a few sums for a few
covariates. Rows are then scored by an expression, so covariates may be continuous.

Where there are no more covariate patterns than coefficients, the fit works on the patterns' counts. A
saturated model (as many independent parameters as patterns) has the closed form p = treated share of
the pattern, which also covers patterns with a single arm (p = 0 or 1), where the unpenalised
maximum-likelihood coefficients do not exist.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


class SeparatedData(ValueError):
    """The covariates tell some treated and untreated rows apart for sure, so the unpenalised fit has no end."""


def _patterns(df: DataFrame, d: str, x: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Covariate patterns with their rows and treated rows; None if there are more than coefficients."""
    rows = df.where(F.col(d).isNotNull())
    for c in x:
        rows = rows.where(F.col(c).isNotNull())
    grouped = rows.groupBy(*[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(x)]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(d).cast("double")).alias("n1")
    )
    got = grouped.limit(len(x) + 2).collect()
    if len(got) > len(x) + 1:
        return None
    got.sort(key=lambda r: tuple(r[f"_x{i}"] for i in range(len(x))))
    X = np.array([[r[f"_x{i}"] for i in range(len(x))] for r in got], dtype=float).reshape(len(got), len(x))
    return X, np.array([r["n"] for r in got], dtype=float), np.array([r["n1"] for r in got], dtype=float)


def newton_logit(Z: np.ndarray, n: np.ndarray, n1: np.ndarray, l2: np.ndarray, max_iter: int = 100, tol: float = 1e-12) -> np.ndarray:
    """Coefficients minimising sum of log-losses + sum(l2 * b^2) / 2 over grouped binomial data."""
    b = np.zeros(Z.shape[1])
    for _ in range(max_iter):
        eta = Z @ b
        p = 1.0 / (1.0 + np.exp(-eta))
        grad = Z.T @ (n1 - n * p) - l2 * b
        H = (Z * (n * p * (1 - p))[:, None]).T @ Z + np.diag(l2)
        step = np.linalg.solve(H, grad)
        b = b + step
        if np.max(np.abs(step)) < tol * (1 + np.max(np.abs(b))):
            break
    return b


def newton_logit_rows(df: DataFrame, d: str, x: list[str], l2: float = 0.0, max_iter: int = 60, tol: float = 1e-10) -> np.ndarray:
    """Intercept and coefficients of a logit of ``d`` on ``x``, one aggregate over the rows per Newton step.

    ``l2`` penalises every coefficient except the intercept by l2 * b^2 / 2. Steps that don't help are
    halved. Raises :class:`SeparatedData` where coefficients grow without end.
    """
    rows = df.select(F.col(d).cast("double").alias("_d"), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(x)]).dropna()
    found = rows.agg(*[F.avg(f"_x{i}") for i in range(len(x))], *[F.stddev_pop(f"_x{i}") for i in range(len(x))]).first()
    mean, scale = np.array(found[: len(x)]), np.array([s or 1.0 for s in found[len(x) :]])
    z = [F.lit(1.0), *[(F.col(f"_x{i}") - float(mean[i])) / float(scale[i]) for i in range(len(x))]]
    k, penalty = len(z), np.append(0.0, l2 / scale**2)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]

    def at(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        eta = sum((float(c) * v for c, v in zip(b, z)), F.lit(0.0))
        p = 1 / (1 + F.exp(-eta))
        # log(1 + exp(eta)) without overflow
        loss = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))) - F.col("_d") * eta
        row = rows.agg(F.sum(loss), *[F.sum((F.col("_d") - p) * v) for v in z], *[F.sum(p * (1 - p) * z[i] * z[j]) for i, j in pairs]).first()
        curve = np.zeros((k, k))
        for (i, j), value in zip(pairs, row[1 + k :]):
            curve[i, j] = curve[j, i] = value
        return row[0] + (penalty * b * b).sum() / 2, np.array(row[1 : 1 + k]) - penalty * b, curve + np.diag(penalty)

    b = np.zeros(k)
    loss, gradient, curve = at(b)
    for _ in range(max_iter):
        step = np.linalg.pinv(curve, rcond=1e-12, hermitian=True) @ gradient
        if np.abs(step).max() < tol * (1 + np.abs(b).max()):
            break
        new = at(b + step)
        while new[0] > loss * (1 + 1e-12) and np.abs(step).max() > tol:
            step = step / 2
            new = at(b + step)
        b, (loss, gradient, curve) = b + step, new
        if l2 == 0 and np.abs(b).max() > 1e3:
            raise SeparatedData("the covariates separate treated from untreated rows; use a penalty")
    else:
        raise SeparatedData("the coefficients grow without end; use a penalty")
    slopes = b[1:] / scale
    return np.append(b[0] - slopes @ mean, slopes)


def fit_pattern_scores(X: np.ndarray, n: np.ndarray, n1: np.ndarray, l2: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """(patterns, fitted probability per pattern) of a logit on the patterns ``X`` with intercept.

    ``l2`` penalises every coefficient except the intercept by l2 * b^2 / 2.
    """
    Z = np.hstack([np.ones((len(n), 1)), X])
    if len(n) == 0:
        return X, n1
    if (l2 == 0.0 and np.linalg.matrix_rank(Z) == len(n)) or n1.sum() in (0.0, n.sum()):
        # Saturated model, or a single arm overall: the fit is the treated share per pattern.
        return X, n1 / n
    pen = np.full(Z.shape[1], float(l2))
    pen[0] = 0.0
    b = newton_logit(Z, n, n1, pen)
    return X, 1.0 / (1.0 + np.exp(-(Z @ b)))


def score_rows(df: DataFrame, x: list[str], patterns: np.ndarray, probs: np.ndarray, name: str = "ps") -> DataFrame:
    """Attach each row's pattern probability by a broadcast join on the covariates."""
    spark: SparkSession = df.sparkSession
    schema = StructType([StructField(f"_x{i}", DoubleType()) for i in range(len(x))] + [StructField(name, DoubleType())])
    table = spark.createDataFrame([(*map(float, row), float(p)) for row, p in zip(patterns, probs)], schema)
    keyed = df.withColumns({f"_x{i}": F.col(c).cast("double") for i, c in enumerate(x)})
    cond = [keyed[f"_x{i}"] == table[f"_x{i}"] for i in range(len(x))]
    joined = keyed.join(F.broadcast(table), cond, "left")
    return joined.select(*df.columns, table[name])


def propensity_scores(df: DataFrame, d: str, x: list[str], l2: float = 0.0, name: str = "ps") -> DataFrame:
    """Fit P(d = 1 | x) by (optionally L2-penalised) logistic regression and score every row.

    Rows without a covariate have no score.
    """
    patterns = _patterns(df, d, x)
    if patterns is not None:
        return score_rows(df, x, *fit_pattern_scores(*patterns, l2), name)
    b = newton_logit_rows(df, d, x, l2)
    eta = sum((float(c) * F.col(v).cast("double") for c, v in zip(b[1:], x)), F.lit(float(b[0])))
    return df.withColumn(name, 1 / (1 + F.exp(-eta)))
