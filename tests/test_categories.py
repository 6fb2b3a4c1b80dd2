"""Effects given categories against least squares on indicator columns."""

import numpy as np
import pytest

from costpanel.estimators.categories import effect_given_categories
from costpanel.plans.estimates import penalty_effect_by_covariates


def by_indicators(rows, categories):
    """(y, d, categories...) rows; NumPy's least squares and rank."""
    y, d = (np.array([r[i] for r in rows], float) for i in (0, 1))
    columns = [np.ones(len(rows))]
    for c in range(categories):
        columns += [np.array([r[2 + c] == v for r in rows], float) for v in {r[2 + c] for r in rows}]
    others = np.stack(columns, axis=1)
    x = np.column_stack([d, others])
    rank = np.linalg.matrix_rank(x)
    if rank == np.linalg.matrix_rank(others):
        return None, None, rank, len(rows)
    fit = np.linalg.pinv(x) @ y
    free = len(rows) - rank
    error = np.sqrt(((y - x @ fit) ** 2).sum() / free * np.linalg.pinv(x.T @ x)[0, 0]) if free else None
    return fit[0], error, rank, len(rows)


@pytest.mark.parametrize("n", [400, 30, 6, 2, 1, 0])
def test_equals_least_squares(spark, n):
    rng, rows = np.random.default_rng(n), []
    for _ in range(n):
        a, b = int(rng.integers(0, 5)), int(rng.integers(0, 40))
        state = None if b == 3 else f"s{b}"
        rows.append((float(9000 + 500 * a + rng.normal() * 100), int(rng.random() < 0.2 + 0.1 * a), a, state, state and state.upper()))  # the last repeats the one before
    df = spark.createDataFrame(rows, "y double, d int, a int, b string, c string")
    for k, names in enumerate(([], ["a"], ["a", "b"], ["a", "b", "c"])):
        got, want = effect_given_categories(df, "y", "d", names), by_indicators(rows, k) if rows else (None, None, 0, 0)
        assert got[2:] == want[2:]
        assert [x if x is None else pytest.approx(x, rel=1e-6, abs=1e-6) for x in want[:2]] == list(got[:2])


def test_hospital_effects(spark, data_root):
    got = penalty_effect_by_covariates(spark, str(data_root / "sf0.01")).collect()
    assert [r.covariates for r in got] == ["none", "beds", "beds, ownership", "beds, ownership, state"]
    assert got[0].parameters == 2 and got[1].parameters == 5 and got[1].parameters < got[2].parameters < got[3].parameters
    assert len({r.n for r in got}) == 1
