"""Price, screens, penalties, trimming, densities and quartile bins on small hand-made rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from costpanel.operators.pricing import SCREENS, estimate_price, flag_penalty, screen_drop_counts, screen_panel, trim_by_group
from costpanel.operators.strata import quartile_sample
from costpanel.operators.summaries import density_by_group, median_by_group

BASE = dict(
    tot_charges=10_000_000.0, tot_discounts=5_000_000.0, ip_charges=2_000_000.0, icu_charges=500_000.0,
    ancillary_charges=2_500_000.0, tot_mcare_payment=1_000_000.0, tot_discharges=700.0, mcare_discharges=300.0,
    beds=100.0, hvbp_payment=None, hrrp_payment=None,
)
COLS = list(BASE)


def _frame(spark, rows):
    schema = ", ".join(f"{c} double" for c in ["id"] + COLS)
    return spark.createDataFrame([(float(i), *[r[c] for c in COLS]) for i, r in enumerate(rows)], schema)


def test_price_of_the_base_row(spark):
    row = estimate_price(_frame(spark, [BASE])).first()
    assert row["price"] == pytest.approx(3750.0)


@pytest.mark.parametrize(
    "change",
    [
        {"tot_charges": 0.0},
        {"icu_charges": None},
        {"tot_discharges": 400.0},
        {"tot_mcare_payment": 2_500_000.0},
        {"ip_charges": 79_000_000.0},
        {"beds": 30.0},
        {"beds": None},
    ],
)
def test_screen_removes_implausible_rows(spark, change):
    row = dict(BASE, **change)
    assert screen_panel(_frame(spark, [row])).count() == 0


def test_drop_counts_name_the_first_failed_screen(spark):
    rows = [
        BASE,  # kept
        dict(BASE, tot_discharges=400.0),  # denominator 100 fails first
        dict(BASE, tot_discharges=None),  # NULL denominator fails the first screen
        dict(BASE, tot_mcare_payment=2_500_000.0),  # numerator not positive
        dict(BASE, ip_charges=79_000_000.0, beds=10.0),  # price too high, then too few beds: counted once, as price
        dict(BASE, beds=30.0),  # few beds
    ]
    df = _frame(spark, rows).withColumn("year", F.lit(2012))
    got = screen_drop_counts(df, ["year"]).first().asDict()
    assert got == {
        "year": 2012, "panel_rows": 6, "low_denominator": 2, "nonpositive_numerator": 1, "high_price": 1, "few_beds": 1, "kept": 1,
    }
    assert sum(got[s] for s in SCREENS) == got["panel_rows"] - got["kept"]
    assert screen_panel(df).count() == got["kept"]


def test_penalty_flags(spark):
    cases = [(None, None, 0, 0), (10.0, -10.0, 1, 0), (5.0, -10.0, 1, 1), (-1.0, None, 0, 1)]
    rows = [dict(BASE, hvbp_payment=h, hrrp_payment=r) for h, r, _, _ in cases]
    got = {r["id"]: (r["hrrp_penalty"], r["penalty"]) for r in flag_penalty(_frame(spark, rows)).collect()}
    assert [got[float(i)] for i in range(len(cases))] == [(a, b) for _, _, a, b in cases]


def _values(spark, vals, year=2012):
    return spark.createDataFrame([(year, v) for v in vals], "year int, v double")


def test_trim_is_strict_and_skips_nulls(spark):
    df = _values(spark, [1.0, 2.0, 4.0, 10.0, None])
    kept = sorted(r["v"] for r in trim_by_group(df, "v", ["year"]).collect())
    assert kept == [2.0, 4.0]


def test_median_and_density(spark):
    df = _values(spark, [1.0, 2.0, 4.0, 10.0, None])
    assert median_by_group(df, "v", ["year"], "m").first()["m"] == pytest.approx(3.0)
    dens = {r["point"]: r for r in density_by_group(df, "v", ["year"], points=3).collect()}
    assert [dens[p]["x"] for p in (1, 2, 3)] == pytest.approx([1.0, 5.5, 10.0])
    assert [dens[p]["density"] for p in (1, 2, 3)] == pytest.approx([0.084173, 0.067942, 0.038876], abs=1e-6)
    vals = np.array([1.0, 2.0, 4.0, 10.0])
    h = vals.std(ddof=1) * len(vals) ** -0.2
    assert h == pytest.approx(3.055024, abs=1e-6)
    assert dens[1]["n"] == 4 and dens[1]["median_value"] == pytest.approx(3.0)


def test_density_of_constant_group_is_null(spark):
    df = _values(spark, [5.0, 5.0, 5.0])
    rows = density_by_group(df, "v", ["year"], points=4).collect()
    assert len(rows) == 4 and all(r["density"] is None for r in rows)


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(10, 2, 57)
    df = _values(spark, [float(v) for v in vals])
    got = sorted((r["point"], r["x"], r["density"]) for r in density_by_group(df, "v", ["year"]).collect())
    h = vals.std(ddof=1) * len(vals) ** -0.2
    xs = np.linspace(vals.min(), vals.max(), 100)
    want = np.exp(-0.5 * ((xs[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (len(vals) * h * math.sqrt(2 * math.pi))
    assert [g[1] for g in got] == pytest.approx(list(xs))
    assert [g[2] for g in got] == pytest.approx(list(want))


@pytest.mark.parametrize(
    "edges, want",
    [
        ("drop_q3", [1, 1, 2, 2, 3, 3, None, 4, 4]),
        ("drop_q3_max", [1, 1, 2, 2, 3, 3, None, 4, None]),
        ("closed", [1, 1, 2, 2, 3, 3, 4, 4, 4]),
    ],
)
def test_quartile_bins(spark, edges, want):
    beds = [40.0, 50.0, 60.0, 70.0, 80.0, 90.0, 100.0, 110.0, 120.0]
    df = spark.createDataFrame([(2012, b) for b in beds], "year int, beds double")
    out = quartile_sample(df, edges=edges)
    got = {r["beds"]: r for r in out.collect()}
    assert [got[b]["bed_quart"] if b in got else None for b in beds] == want
    row = next(iter(got.values()))
    assert (row["beds_q1"], row["beds_q2"], row["beds_q3"], row["beds_q4"]) == (60.0, 80.0, 100.0, 120.0)
    for r in got.values():
        assert [r[f"bed_size{i}"] for i in range(1, 5)] == [int(r["bed_quart"] == i) for i in range(1, 5)]


def test_density_equals_the_sum_of_all_kernels(spark):
    draw = np.random.default_rng(11)
    groups = {1: np.exp(draw.normal(9, 1.5, 800)), 2: np.append(draw.normal(size=300), 60.0), 3: np.array([4.0, 4.0]), 4: np.array([1.0, 2.0])}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g int, v double")
    got = {}
    for r in density_by_group(rows, "v", ["g"]).orderBy("point").collect():
        got.setdefault(r.g, []).append((r.x, r.density))
    assert {d for _, d in got.pop(3)} == {None}
    for g, found in got.items():
        x, density = np.array(found).T
        v = groups[g]
        h = v.std(ddof=1) * len(v) ** -0.2
        want = np.exp(-(((x[:, None] - v) / h) ** 2) / 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
        assert np.allclose(density, want, rtol=1e-9, atol=1e-12 * want.max())
