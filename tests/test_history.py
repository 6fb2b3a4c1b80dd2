"""Histories, panel comparisons, strict dates and within-hospital effects, on rows made up for the tests."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from costpanel.estimators.within import within_effect
from costpanel.operators.harmonize import harmonize
from costpanel.operators.history import panel_changes
from costpanel.operators.quality import unreadable_dates
from costpanel.plans import build, history


def test_changes_turn_the_earlier_panel_into_the_later(spark, data_root):
    folder = str(data_root / "odd")
    changes = history.panel_changes_since(spark, folder)
    after = build.build_hospital_panel(spark, folder)
    from costpanel.plans.workspace import shared_workspace

    before = shared_workspace(spark, folder).panel_as_of(history.EARLIER)
    rows = lambda df: Counter(tuple(r) for r in df.select(after.columns).collect())
    out, new = (rows(changes.where(F.col("build") == b)) for b in ("before", "after"))
    assert new and rows(before) - out + new == rows(after)


def test_changes_by_kind(spark):
    schema = "provider_number string, year int, beds double, city string"
    before = [("a", 2010, 1.0, "x"), ("a", 2010, 2.0, "x"), ("b", None, 1.0, None), ("c", 2010, 1.0, "x"), ("d", 2010, 3.0, "x")]
    after = [("a", 2010, 2.0, "x"), ("a", 2010, 1.0 + 1e-12, "x"), ("b", None, 1.0, "y"), ("d", 2010, 3.0, "x"), ("d", 2010, 3.0, "x"), ("e", 2010, None, None)]
    got = panel_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    found = Counter((r.provider_number, r.change, r.build) for r in got.collect())
    assert found == {
        ("b", "changed", "before"): 1, ("b", "changed", "after"): 1, ("c", "removed", "before"): 1,
        ("d", "changed", "before"): 1, ("d", "changed", "after"): 2, ("e", "added", "after"): 1,
    }


def test_history_holds_every_report_and_panel_row(spark, data_root):
    folder = str(data_root / "odd")
    got = history.hospital_history(spark, folder)
    panel = build.build_hospital_panel(spark, folder)
    tiers = build.report_tier_assignment(spark, folder)
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    both = ["provider_number", "year", "fy_start", "beds", "tot_charges", "street"]
    assert rows(got.where("record = 'panel'").select(*both, "outcome")) == rows(panel.select(*both, "source"))
    assert rows(got.where("record = 'report'").select("form_version", "report", "year", "outcome", "weight")) == rows(
        tiers.select("form_version", "report", "fyear", "tier", "weight")
    )


INDEX = "form_version int, file_year int, rpt_rec_num bigint, fy_bgn_dt string, fy_end_dt string, proc_dt string, fi_creat_dt string"


def test_unreadable_dates_by_file(spark):
    rows = [
        (2010, 2012, 1, "1/1/2012", "12/31/2012", None, ""),
        (2010, 2012, 2, "2012-01-01", "12/31/2012", " ", "02/30/2012"),
        (2010, 2012, 2, "2012-01-01", "12/31/2012", " ", "02/30/2012"),
        (1996, 2005, 1, None, "", None, None),
    ]
    got = {tuple(r) for r in unreadable_dates(spark.createDataFrame(rows, INDEX)).collect()}
    assert got == {(2010, 2012, 2, 1, 0, 1, 1, False), (1996, 2005, 1, 0, 0, 0, 0, True)}


def test_strict_dates(spark):
    wide = lambda end: spark.createDataFrame(
        [("1", None, end, "", "1/2/2013", 5.0, -1.0)],
        "provider_number string, fy_start string, fy_end string, date_processed string, date_created string, tot_discounts double, hrrp_payment double",
    )
    (row,) = harmonize(wide("12/31/2012"), dates="strict").collect()
    assert (row.fy_start, row.fy_end, row.date_processed, row.fyear) == (None, dt.date(2012, 12, 31), None, 2012)
    with pytest.raises(Exception, match="unreadable date"):
        harmonize(wide("31.12.2012"), dates="strict").collect()


def test_within_effect_equals_a_regression_on_all_indicators(spark):
    draw = np.random.default_rng(3)
    rows = [(int(u), int(t), int(draw.random() < 0.4), 100.0 * u + 7 * t + draw.normal()) for u in range(12) for t in range(4) if draw.random() < 0.8]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "u int, t int, d int, y double")
    effect, error, n, units = within_effect(df, "y", "d", "u", "t", [0, 1, 2, 3])
    u, t, d, y = (np.array(c, float) for c in zip(*rows))
    fixed = np.column_stack([u[:, None] == np.unique(u), t[:, None] == np.unique(t)]).astype(float)
    left = lambda v, x: v - x @ np.linalg.lstsq(x, v, rcond=None)[0]
    r, e = left(d, fixed), left(y, np.column_stack([d, fixed]))
    g = len(np.unique(u))
    want = np.sqrt(g / (g - 1) * sum((r * e)[u == i].sum() ** 2 for i in np.unique(u))) / (r @ r)
    assert (n, units) == (len(rows), g) and np.allclose([effect, error], [(r @ y) / (r @ r), want], rtol=1e-7)
    assert within_effect(df.withColumn("d", F.col("u") % 2), "y", "d", "u", "t", [0, 1, 2, 3])[:2] == (None, None)
    assert within_effect(df.limit(0), "y", "d", "u", "t", [0, 1, 2, 3]) == (None, None, 0, 0)
