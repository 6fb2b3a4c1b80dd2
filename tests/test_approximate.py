"""Approximate jobs stay within their stated rank or relative error of the exact answer."""

import numpy as np
from pyspark.sql import functions as F

from costpanel.plans import estimates, prices
from costpanel.plans.workspace import shared_workspace

FOLDER = "sf0.01"


def _rank_ok(values, q, p, tol):
    v = np.sort(np.asarray(values, float))
    n = len(v)
    positions = np.flatnonzero(v == q) + 1
    allowed = max(1.0, tol * n)
    return positions.size > 0 and np.min(np.abs(positions - p * n)) <= allowed + 1


def test_approx_median_price(spark, data_root):
    base = str(data_root / FOLDER)
    screened = shared_workspace(spark, base).screened()
    by_year = {}
    for r in screened.select("year", "price").collect():
        by_year.setdefault(r["year"], []).append(r["price"])
    for r in prices.approx_median_price_by_year(spark, base).collect():
        vals = by_year[r["year"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["median_price"], 0.5, 0.01)


def test_approx_charge_bounds(spark, data_root):
    base = str(data_root / FOLDER)
    panel = shared_workspace(spark, base).panel().where(F.col("year").between(2008, 2015) & F.col("tot_charges").isNotNull())
    by_year = {}
    for r in panel.select("year", "tot_charges").collect():
        by_year.setdefault(r["year"], []).append(r["tot_charges"])
    for r in prices.approx_charge_trim_bounds(spark, base).collect():
        vals = by_year[r["year"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p01"], 0.01, 0.001)
        assert _rank_ok(vals, r["p99"], 0.99, 0.001)


def test_approx_quartiles_and_distinct(spark, data_root):
    base = str(data_root / FOLDER)
    rows = shared_workspace(spark, base).screened().where(F.col("year") == 2012).select("beds").collect()
    beds = [r["beds"] for r in rows]
    got = estimates.approx_bed_quartile_cutpoints(spark, base).first()
    assert got["n"] == len(beds) and got["q4"] == max(beds)
    for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        assert _rank_ok(beds, got[name], p, 0.01)
    exact = {
        r["year"]: r["c"]
        for r in shared_workspace(spark, base).panel().where(F.col("year").isNotNull()).groupBy("year").agg(F.count_distinct("provider_number").alias("c")).collect()
    }
    for r in prices.approx_distinct_hospitals_by_year(spark, base).collect():
        assert abs(r["hospitals"] - exact[r["year"]]) <= 0.05 * exact[r["year"]]
