"""Estimators on a hand-made stratified sample and on random discrete designs, against NumPy."""

import numpy as np
import pytest

import brute_force as bf
from costpanel.estimators.logit import propensity_scores
from costpanel.estimators.matching import match_ate, matched_potential_outcomes
from costpanel.estimators.regression import interacted_ols
from costpanel.estimators.linear import SingularDesign
from costpanel.estimators.stratified import stratified_difference
from costpanel.estimators.weighting import add_ipw, weighted_mean_difference, weighted_regression

X3 = ["bed_size1", "bed_size2", "bed_size3"]
STRATA = {1: ([10, 12, 14], [15]), 2: ([20, 22], [24, 28]), 3: ([30], [31, 33, 38]), 4: ([40, 44], [49, 51, 53])}
ATE = 93 / 17


@pytest.fixture(scope="module")
def sample(spark):
    rows = []
    k = 0
    for s, (control, treated) in STRATA.items():
        for arm, prices in ((0, control), (1, treated)):
            for p in prices:
                k += 1
                rows.append((f"{k:06d}", s, arm, float(p), *[int(s == i) for i in range(1, 5)]))
    schema = "provider_number string, bed_quart int, penalty int, price double, bed_size1 int, bed_size2 int, bed_size3 int, bed_size4 int"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("metric", ["inverse_variance", "mahalanobis"])
def test_matching_on_strata(sample, metric):
    r = match_ate(sample, "price", "penalty", X3, metric=metric)
    assert r.ate == pytest.approx(ATE) and r.n == 17
    assert r.std_error == pytest.approx(1.251172, abs=1e-6)
    r = match_ate(sample, "price", "penalty", X3, metric=metric, bias_adjust=True, se="per_arm")
    assert r.ate == pytest.approx(ATE)
    assert r.std_error == pytest.approx(1.569564, abs=1e-6)


def test_propensity_and_weighting(sample):
    scored = add_ipw(propensity_scores(sample, "penalty", X3), "penalty", "ps")
    ps = {r["bed_quart"]: r["ps"] for r in scored.collect()}
    assert ps == pytest.approx({1: 0.25, 2: 0.5, 3: 0.75, 4: 0.6})
    means = weighted_mean_difference(scored, "price", "penalty", "ipw")
    assert means.ate == pytest.approx(ATE)
    fit = weighted_regression(scored, "price", "penalty", "ipw", se="classical")
    assert fit.coef("penalty") == pytest.approx(ATE) and fit.se("penalty") == pytest.approx(6.518161, abs=1e-6)
    fit = weighted_regression(scored, "price", "penalty", "ipw", se="hc0")
    assert fit.se("penalty") == pytest.approx(6.637780, abs=1e-6)
    fit = weighted_regression(scored, "price", "penalty", "ipw", x=X3, se="classical")
    assert fit.coef("penalty") == pytest.approx(ATE) and fit.se("penalty") == pytest.approx(1.199609, abs=1e-6)
    fit = weighted_regression(scored, "price", "penalty", "ipw", x=X3, se="hc0")
    assert fit.se("penalty") == pytest.approx(0.988724, abs=1e-6)


def test_interacted_ols(sample):
    fit = interacted_ols(sample, "price", "penalty", X3, se="classical")
    assert fit.coef("penalty") == pytest.approx(ATE) and fit.se("penalty") == pytest.approx(1.354219, abs=1e-6)
    assert interacted_ols(sample, "price", "penalty", X3, se="hc0").se("penalty") == pytest.approx(0.772957, abs=1e-6)


def test_interacted_ols_singular_without_an_arm(sample):
    from pyspark.sql import functions as F

    with pytest.raises(SingularDesign):
        interacted_ols(sample.where(~((F.col("bed_quart") == 3) & (F.col("penalty") == 0))), "price", "penalty", X3)


def test_stratified_difference(sample):
    row = stratified_difference(sample, "price", "penalty", "bed_quart").first()
    assert row["ate"] == pytest.approx(ATE) and row["n"] == 17 and row["strata"] == 4


def _random_design(spark, seed, n=70):
    rng = np.random.default_rng(seed)
    X = rng.integers(0, 3, size=(n, 2)).astype(float)
    d = rng.integers(0, 2, size=n)
    # Leave some covariate cells with a single arm so matches cross cells (with ties).
    d[(X[:, 0] == 2) & (X[:, 1] == 0)] = 1
    d[(X[:, 0] == 0) & (X[:, 1] == 2)] = 0
    y = 10 + 3 * X[:, 0] - 2 * X[:, 1] + 4 * d + rng.normal(0, 1, n)
    keys = [f"{i:04d}" for i in rng.permutation(n)]
    rows = [(keys[i], int(d[i]), float(y[i]), float(X[i, 0]), float(X[i, 1])) for i in range(n)]
    df = spark.createDataFrame(rows, "key string, d int, y double, x1 double, x2 double")
    return df, y, d, X, keys


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("metric", ["inverse_variance", "mahalanobis"])
@pytest.mark.parametrize("bias_adjust, se", [(False, "pooled"), (True, "per_arm"), (True, "pooled"), (False, "per_arm")])
def test_matching_against_row_level_numpy(spark, seed, metric, bias_adjust, se):
    df, y, d, X, _ = _random_design(spark, seed)
    got = match_ate(df, "y", "d", ["x1", "x2"], metric=metric, bias_adjust=bias_adjust, se=se)
    ate, std = bf.match(y, d, X, metric, bias_adjust, se)
    assert got.ate == pytest.approx(ate, rel=1e-9)
    assert got.std_error == pytest.approx(std, rel=1e-9)


@pytest.mark.parametrize("seed", [3, 4])
def test_first_neighbour_outcomes_against_numpy(spark, seed):
    df, y, d, X, keys = _random_design(spark, seed)
    got = matched_potential_outcomes(df, "y", "d", ["x1", "x2"], key=["key"])
    want = bf.first_neighbour_outcomes(y, d, X, keys)
    assert (got.mean_treated, got.mean_control, got.ate) == pytest.approx(want)


def test_penalized_logit_against_numpy(sample):
    dummies = ["bed_size1", "bed_size2", "bed_size3", "bed_size4"]
    scored = propensity_scores(sample, "penalty", dummies, l2=1.0).collect()
    X = np.array([[r[c] for c in dummies] for r in scored], float)
    d = np.array([r["penalty"] for r in scored])
    want = bf.penalized_logit(d, X)
    assert [r["ps"] for r in scored] == pytest.approx(list(want), rel=1e-9)


def test_regressions_against_numpy(spark):
    rng = np.random.default_rng(9)
    n = 80
    x = rng.normal(size=(n, 2))
    dd = rng.integers(0, 2, n)
    w = rng.uniform(0.5, 3, n)
    y = 1 + 2 * dd + x @ np.array([0.5, -1.0]) + rng.normal(size=n)
    df = spark.createDataFrame([(float(y[i]), int(dd[i]), float(x[i, 0]), float(x[i, 1]), float(w[i])) for i in range(n)], "y double, d int, a double, b double, w double")
    Z = np.column_stack([np.ones(n), dd, x])
    for se in ("classical", "hc0"):
        beta, std = bf.wls(y, Z, w, se)
        fit = weighted_regression(df, "y", "d", "w", x=["a", "b"], se=se)
        assert fit.coef("d") == pytest.approx(beta[1]) and fit.se("d") == pytest.approx(std[1])
    xc = x - x.mean(axis=0)
    Z = np.column_stack([np.ones(n), dd, x, dd[:, None] * xc])
    for se in ("classical", "hc0"):
        beta, std = bf.wls(y, Z, None, se)
        fit = interacted_ols(df, "y", "d", ["a", "b"], se=se)
        assert fit.coef("d") == pytest.approx(beta[1]) and fit.se("d") == pytest.approx(std[1])


@pytest.fixture(scope="module")
def continuous(spark):
    """Made-up hospitals whose size and payer mix bear on penalty and price; some rows repeat."""
    rng, rows = np.random.default_rng(5), []
    for i in range(240):
        x = [float(rng.normal(200, 80)), float(rng.random()), float(rng.integers(0, 3))]
        d = int(rng.random() < 1 / (1 + np.exp(-(x[0] - 200) / 60 + x[1])))
        rows.append((f"h{i:03d}", d, float(5000 + 10 * x[0] - 800 * d + rng.normal() * 300), *x))
    rows += rows[:9]
    df = spark.createDataFrame([*rows, ("none", 1, 1.0, None, 0.5, 1.0)], "id string, d int, y double, a double, b double, c double").repartition(4)
    d, y, X = (np.array([r[i] for r in rows], float) for i in (1, 2, slice(3, 6)))
    return df, y, d.astype(int), X, [r[0] for r in rows]


@pytest.mark.parametrize("metric", ["inverse_variance", "mahalanobis"])
@pytest.mark.parametrize("options", [{}, {"se": "per_arm"}, {"bias_adjust": True}, {"bias_adjust": True, "se": "per_arm"}])
def test_matching_on_continuous_covariates(continuous, monkeypatch, metric, options):
    monkeypatch.setattr("costpanel.estimators.cells.MAX_CELLS", 50)  # more patterns than are summed up
    df, y, d, X, _ = continuous
    got = match_ate(df, "y", "d", ["a", "b", "c"], metric=metric, **options)
    want = bf.match(y, d, X, kind=metric, **options)
    assert (got.ate, got.std_error, got.n) == pytest.approx((*want[:2], len(y)), rel=1e-6)


def test_first_matches_on_continuous_covariates(continuous, monkeypatch):
    monkeypatch.setattr("costpanel.estimators.cells.MAX_CELLS", 50)
    df, y, d, X, ids = continuous
    got = matched_potential_outcomes(df, "y", "d", ["a", "b", "c"], ["id", "y"])
    near = bf.nearest(X, d, bf.metric(X, "mahalanobis"))
    other = np.array([y[min(j, key=lambda k: (ids[k], y[k]))] for j in near])
    assert got.mean_treated == pytest.approx(np.where(d == 1, y, other).mean()) and got.mean_control == pytest.approx(np.where(d == 0, y, other).mean())


@pytest.mark.parametrize("l2", [0.0, 1.0])
def test_logit_on_continuous_covariates(continuous, l2):
    df, _, d, X, ids = continuous
    got = {r.id: r.ps for r in propensity_scores(df, "d", ["a", "b", "c"], l2=l2).collect()}
    z, b = np.column_stack([np.ones(len(d)), X]), np.zeros(4)
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ b))
        pen = np.array([0, l2, l2, l2])
        b = b + np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(pen), z.T @ (d - p) - pen * b)
    assert got.pop("none") is None
    assert [got[i] for i in ids] == pytest.approx((1 / (1 + np.exp(-z @ b))).tolist(), rel=1e-7)


def test_separated_rows_need_a_penalty(spark):
    from costpanel.estimators.logit import SeparatedData

    df = spark.createDataFrame([(i / 7, int(i > 20)) for i in range(50)], "a double, d int")
    with pytest.raises(SeparatedData):
        propensity_scores(df, "d", ["a"])
    assert all(0 < r.ps < 1 for r in propensity_scores(df, "d", ["a"], l2=1.0).collect())


def test_an_empty_arm_has_no_match(spark):
    from costpanel.estimators.cells import MAX_CELLS
    from costpanel.estimators.matching import EmptyArm

    rows = spark.range(MAX_CELLS + 10).selectExpr("id / 7D AS a", "1 AS d", "1.5D AS y")
    with pytest.raises(EmptyArm):
        match_ate(rows, "y", "d", ["a"])
