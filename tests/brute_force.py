"""Row-level NumPy formulations of the estimators, used only to check the distributed versions."""

from __future__ import annotations

import numpy as np


def metric(X: np.ndarray, kind: str) -> np.ndarray:
    cov = np.cov(X, rowvar=False, ddof=1).reshape(X.shape[1], X.shape[1])
    if kind == "inverse_variance":
        v = np.diag(cov)
        return np.diag([1.0 / x if x > 0 else 0.0 for x in v])
    return np.linalg.pinv(cov)


def nearest(X: np.ndarray, d: np.ndarray, V: np.ndarray, tol: float = 1e-9) -> list[np.ndarray]:
    out = []
    for i in range(len(d)):
        opp = np.flatnonzero(d != d[i])
        diff = X[opp] - X[i]
        dist = np.einsum("ij,jk,ik->i", diff, V, diff)
        best = dist.min()
        out.append(opp[dist <= best + tol * max(1.0, abs(best))])
    return out


def match(y, d, X, kind="inverse_variance", bias_adjust=False, se="pooled"):
    y = np.asarray(y, float)
    d = np.asarray(d, int)
    X = np.asarray(X, float)
    N = len(y)
    J = nearest(X, d, metric(X, kind))
    m = np.array([len(j) for j in J], float)
    K = np.zeros(N)
    K2 = np.zeros(N)
    for i, j in enumerate(J):
        K[j] += 1.0 / m[i]
        K2[j] += 1.0 / m[i] ** 2
    fits = {}
    if bias_adjust:
        for arm in (0, 1):
            idx = np.flatnonzero(d == arm)
            Z = np.hstack([np.ones((idx.size, 1)), X[idx]])
            w = K[idx]
            fits[arm] = np.linalg.pinv((Z * w[:, None]).T @ Z) @ (Z.T @ (w * y[idx]))
    s = 2 * d - 1
    tau = np.zeros(N)
    matched = []
    for i, j in enumerate(J):
        yj = y[j].copy()
        if bias_adjust:
            b = fits[1 - d[i]]
            yj = yj + (b[0] + X[i] @ b[1:]) - (b[0] + X[j] @ b[1:])
        matched.append(yj)
        tau[i] = s[i] * (y[i] - yj.mean())
    ate = tau.mean()
    if se == "pooled":
        sigma2 = sum(np.mean((s[i] * (y[i] - matched[i]) - ate) ** 2) for i in range(N)) / (2 * N)
        var = np.sum((tau - ate) ** 2 + (K**2 + 2 * K - K2) * sigma2) / N**2
    else:
        v = np.zeros(N)
        for arm in (0, 1):
            v[d == arm] = tau[d == arm].var()
        var = np.sum((1 + K) ** 2 * v) / N**2
    return ate, float(np.sqrt(var))


def first_neighbour_outcomes(y, d, X, keys, kind="mahalanobis"):
    y = np.asarray(y, float)
    d = np.asarray(d, int)
    X = np.asarray(X, float)
    J = nearest(X, d, metric(X, kind))
    y1 = np.where(d == 1, y, 0.0)
    y0 = np.where(d == 0, y, 0.0)
    for i, j in enumerate(J):
        pick = min(j, key=lambda k: keys[k])
        if d[i] == 1:
            y0[i] = y[pick]
        else:
            y1[i] = y[pick]
    return y1.mean(), y0.mean(), y1.mean() - y0.mean()


def wls(y, Z, w=None, se="classical"):
    y = np.asarray(y, float)
    Z = np.asarray(Z, float)
    w = np.ones(len(y)) if w is None else np.asarray(w, float)
    B = np.linalg.inv((Z * w[:, None]).T @ Z)
    beta = B @ (Z.T @ (w * y))
    e = y - Z @ beta
    if se == "classical":
        cov = B * np.sum(w * e * e) / (len(y) - Z.shape[1])
    else:
        cov = B @ ((Z * (w * w * e * e)[:, None]).T @ Z) @ B
    return beta, np.sqrt(np.diag(cov))


def penalized_logit(d, X, l2=1.0, iters=100):
    d = np.asarray(d, float)
    Z = np.hstack([np.ones((len(d), 1)), np.asarray(X, float)])
    b = np.zeros(Z.shape[1])
    pen = np.full(Z.shape[1], l2)
    pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Z @ b))
        g = Z.T @ (d - p) - pen * b
        H = (Z * (p * (1 - p))[:, None]).T @ Z + np.diag(pen)
        b = b + np.linalg.solve(H, g)
    return 1 / (1 + np.exp(-Z @ b))
