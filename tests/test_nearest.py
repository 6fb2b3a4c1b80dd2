"""Nearest untreated rows against comparing every two rows."""

import numpy as np
import pytest

from costpanel.estimators.nearest import matched_controls
from costpanel.plans.estimates import matched_control_hospitals
from costpanel.plans.prices import price_screen_panel


def all_pairs(rows):
    """(year, arm, covariates, id) rows -> the pairs, by the definition."""
    for year in {r[0] for r in rows if r[0] is not None}:
        here = [r for r in rows if r[0] == year and r[1] is not None and None not in r[2]]
        x = np.array([r[2] for r in here], float)
        v = x.var(axis=0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
        controls = [i for i, r in enumerate(here) if r[1] == 0]
        for i, r in enumerate(here):
            if r[1] == 1 and controls:
                apart = np.array([sum((x[i, c] - x[j, c]) ** 2 / v[c] for c in range(x.shape[1]) if v[c] > 0) for j in controls])
                near = np.flatnonzero(apart <= apart.min() * (1 + 1e-9))
                yield from ((year, r[3], here[controls[j]][3], round(float(apart[j]), 9), 1 / len(near)) for j in near)


@pytest.mark.parametrize("cell_points", [3, 40, 2000])
def test_equals_all_pairs(spark, cell_points):
    rng, rows = np.random.default_rng(cell_points), []
    for year, n in ((2010, 400), (2011, 150), (2012, 3)):
        for i in range(n):
            x = [float(rng.integers(0, 12)), float(rng.normal()), float(rng.normal() ** 3)] if i % 3 else [5.0, 0.5, -1.0]
            rows.append((year, int(rng.random() < 0.3), x, f"{year}-{i}"))
    rows += [(2013, 1, [1.0, 1.0, 1.0], "no control"), (2014, 1, [9.0, 9.0, 9.0], "a"), (2014, 0, [9.0, 9.0, 9.0], "b")]
    rows += [(2010, None, [1.0, 1.0, 1.0], "c"), (2010, 0, [1.0, None, 1.0], "d"), (None, 1, [1.0, 1.0, 1.0], "e"), rows[1], rows[2]]
    rows += [(2010, 1, [500.0, -80.0, 90.0], "far away"), (2010, 1, [-500.0, 80.0, -90.0], "far away")]
    table = spark.createDataFrame([(y, a, *x, i) for y, a, x, i in rows], "year int, arm int, p double, q double, r double, id string")
    got = matched_controls(table, "arm", "year", ["p", "q", "r"], ["id"], cell_points=cell_points).collect()
    assert sorted((r.year, r.id, r.control_id, round(r.distance, 9), r.weight) for r in got) == sorted(all_pairs(rows))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_hospitals(spark, data_root, folder):
    screened = [r for r in price_screen_panel(spark, str(data_root / folder)).collect() if r.tot_discharges]
    share = lambda a, b: None if a is None else a / b
    rows = [(r.year, r.penalty, [r.beds, share(r.mcare_discharges, r.tot_discharges), share(r.mcaid_discharges, r.tot_discharges)], (r.provider_number, r.price)) for r in screened]
    got = matched_control_hospitals(spark, str(data_root / folder)).collect()
    key = lambda r: (r[0], r[1], r[2])
    want = sorted(all_pairs(rows), key=key)
    have = sorted(((r.year, (r.provider_number, r.price), (r.control_provider_number, r.control_price), r.distance, r.weight) for r in got), key=key)
    assert [w[:3] for w in want] == [h[:3] for h in have] and want
    assert np.allclose([w[3:] for w in want], [h[3:] for h in have])
