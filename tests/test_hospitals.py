"""Directories, markets, filing gaps, linked numbers, the coordinate catalogue and price trends, on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from costpanel.estimators.trends import group_gaps
from costpanel.operators.catalogue import coordinate_catalogue, medians
from costpanel.operators.coverage import gaps_and_overlaps
from costpanel.operators.directory import attributes_over_time, concentration
from costpanel.operators.linked import linked_providers

day = dt.date.fromisoformat


@pytest.fixture
def store(spark, tmp_path):
    from costpanel.sources.sinks import write_parquet

    count = iter(range(1000))
    return lambda df: write_parquet(df, str(tmp_path / f"step-{next(count)}"))


def test_attributes_over_time(spark):
    schema = "provider_number string, form_version int, report bigint, fy_end date, street string, city string, state string, zip string, county string"
    reports = [
        ("1", 1996, 1, day("2008-12-31"), None, "Café ", "tx", "123", None),
        ("1", 1996, 2, day("2009-12-31"), "A st", " CAF\u00c9", "TX", "00123-4567", " "),
        ("1", 1996, 2, day("2009-12-31"), "B st", " CAF\u00c9", "TX", "00123-4567", " "),
        ("1", 1996, 9, day("2010-12-31"), "x", "x", "x", "x", "x"),
        ("1", 2010, 3, day("2010-12-31"), None, None, None, "123456", "Bell"),
        ("2", 2010, 4, None, "x", "x", "x", "x", "x"),
    ]
    owners = spark.createDataFrame([(1996, 1, "2"), (2010, 3, " 2")], "form_version int, report bigint, ownership string")
    got = attributes_over_time(spark.createDataFrame(reports, schema), owners).orderBy("valid_from").collect()
    assert [tuple(r) for r in got] == [
        ("1", day("2008-12-31"), day("2010-12-30"), "2", "A ST", "CAF\u00c9", "TX", "00123", "BELL", 2),
        ("1", day("2010-12-31"), None, "2", "A ST", "CAF\u00c9", "TX", "123456", "BELL", 1),
    ]


def test_concentration(spark):
    end = day("2010-12-31")
    panel = [("1", 2010, 30.0, end), ("1", 2010, 10.0, end), ("2", 2010, 60.0, end), ("3", 2010, 0.0, end), ("4", 2010, None, end), ("5", 2010, 5.0, end), ("6", 2010, 7.0, end)]
    panel = spark.createDataFrame(panel, "provider_number string, year int, tot_discharges double, fy_end date")
    places = [(str(i), end, None, "TX", "BELL" if i < 5 else "CLAY" if i == 5 else None) for i in range(1, 7)]
    places = spark.createDataFrame(places, "provider_number string, valid_from date, valid_to date, state string, county string")
    priced = spark.createDataFrame([("1", 2010, 5.0), ("1", 2010, 7.0)], "provider_number string, year int, price double")
    got = {r.county: (r.hospitals, r.hhi, r.mean_price) for r in concentration(panel, priced, places).collect()}
    assert got["CLAY"] == (1, 10000.0, None)
    assert got["BELL"][::2] == (2, 6.0) and got["BELL"][1] == pytest.approx(25**2 + 75**2)


def test_gaps_and_overlaps(spark):
    rows = [
        ("1", 1996, 1, "2010-01-01", "2010-06-30"), ("1", 1996, 2, "2010-07-01", "2010-12-31"),  # meet
        ("1", 2010, 1, "2010-12-01", "2011-01-31"), ("1", 2010, 2, "2010-12-31", "2011-01-10"),  # the overlap goes on, with others
        ("1", 2010, 3, "2011-02-02", "2011-02-02"), ("2", 2010, 4, "2010-01-02", "2010-01-01"), ("3", 2010, 5, "2010-01-01", "2010-01-03"),
        ("3", 2010, 5, "2010-01-01", "2010-01-03"), ("4", 2010, 6, None, "2010-01-01"),
    ]
    rows = [(*r[:3], *[d and day(d) for d in r[3:]]) for r in rows]
    got = gaps_and_overlaps(spark.createDataFrame(rows, "provider_number string, form_version int, report bigint, fy_start date, fy_end date"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", day("2010-12-01"), day("2011-01-10"), "overlap", 41, 3),
        ("1", day("2011-02-01"), day("2011-02-01"), "gap", 1, 0),
    ]


def test_linked_providers_follow_chains_of_any_length(spark, store):
    draw = np.random.default_rng(5)
    names = [f"{i:06d}" for i in draw.permutation(60)]
    ids = lambda i: f"{i + 10**9}"
    chain = [(names[i + d], ids(i), "12/31/2010") for i in range(40) for d in (0, 1)]
    odd = [(names[50], "123", "1/1/2011"), (names[51], "123", "x"), (names[52], None, None), (names[53], f" {ids(99)} ", None), (names[54], ids(99), None)]
    got = linked_providers(spark.createDataFrame(chain + odd + odd, "prvdr_num string, npi string, fy_end_dt string"), store)
    found = {r.provider_number: tuple(r)[1:] for r in got.collect()}
    end = day("2010-12-31")
    assert len(found) == 46 and all(found[n] == (min(names[:41]), 41, end, end) for n in names[:41])
    assert found[names[50]] == (names[50], 1, day("2011-01-01"), day("2011-01-01"))
    assert found[names[51]] == (names[51], 1, None, None) and found[names[52]] == (names[52], 1, None, None)
    assert found[names[53]] == found[names[54]] == (min(names[53:55]), 2, None, None)


def test_medians(spark):
    draw = np.random.default_rng(7)
    groups = {"a": draw.normal(size=101) * 1e6, "b": draw.integers(-3, 3, 50).astype(float), "c": np.array([5.0]), "d": np.array([-1e300, 1e300]), "e": np.array([-2.5, -2.5, 0.0, 7.0])}
    rows = [(g, float(v), int(n)) for g, values in groups.items() for v, n in zip(*np.unique(values, return_counts=True))]
    got = {r.g: r["median"] for r in medians(spark.createDataFrame(rows, "g string, value double, cells bigint"), ["g"]).collect()}
    assert got == {g: float(np.median(v)) for g, v in groups.items()}


def test_the_catalogue_reads_texts_as_numbers_once(spark, store):
    index = spark.createDataFrame([(1996, 1), (1996, 2)], "form_version int, rpt_rec_num bigint")
    cells = [(1996, r, "A", "1", "1", text, 2000) for r, text in ((1, "1.0"), (2, "1"), (2, " 1"), (2, "-0"), (1, "n/a"), (3, "9"))]
    schema = "form_version int, rpt_rec_num bigint, wksht_cd string, line_num string, clmn_num string, itm_val_num string, file_year int"
    fields = spark.createDataFrame([], "form_version int, kind string, wksht_cd string, line_num string, clmn_num string, variable string")
    got = coordinate_catalogue(index, spark.createDataFrame(cells, schema), spark.createDataFrame(cells[4:], schema), fields, store)
    assert "RLIKE" not in got._jdf.queryExecution().optimizedPlan().toString()
    rows = {r.kind: tuple(r)[6:] for r in got.collect()}
    assert rows == {"numeric": (2, 1.0, 2000, 2000, 5, 0.0, 1.0, 1.0), "alpha": (1, 0.5, 2000, 2000, 1, None, None, None)}


def test_group_gaps_equal_a_regression_on_all_indicators(spark, store):
    draw = np.random.default_rng(3)
    rows = [(u, t, int(u % 3 == 0), 100.0 * u + 7 * t * (u % 3 == 0) + draw.normal()) for u in range(15) for t in range(5) if draw.random() < 0.8]
    rows.append(rows[0])
    schema = "u int, t int, d int, y double"
    got = group_gaps(spark.createDataFrame(rows, schema), "y", "d", "u", "t", list(range(6)), 2, store)
    u, t, d, y = (np.array(c, float) for c in zip(*rows))
    units = np.unique(u)
    fixed = np.column_stack([u[:, None] == units, t[:, None] == np.arange(5)]).astype(float)
    own = {p: d * (t == p) for p in (0, 1, 3, 4)}
    left = lambda v, x: v - x @ np.linalg.lstsq(x, v, rcond=None)[0]
    e, g = left(y, np.column_stack([fixed, *own.values()])), len(units)
    assert [r[0] for r in got] == [0, 1, 2, 3, 4] and got[2][3:] == (0.0, None)
    for p, treated, others, gap, error in got:
        assert (treated, others) == (((t == p) & (d == 1)).sum(), ((t == p) & (d == 0)).sum())
        if p != 2:
            r = left(own[p], np.column_stack([fixed, *[x for q, x in own.items() if q != p]]))
            want = np.sqrt(g / (g - 1) * sum((r * e)[u == i].sum() ** 2 for i in units)) / (r @ r)
            assert np.allclose([gap, error], [(r @ y) / (r @ r), want], rtol=1e-7)


def test_group_gaps_that_nothing_identifies(spark, store):
    schema = "u int, t int, d int, y double"
    gaps = lambda rows: group_gaps(spark.createDataFrame(rows, schema), "y", "d", "u", "t", [0, 1, 2], 1, store)
    assert gaps([]) == []
    alone = gaps([(1, 0, 1, 5.0), (1, 1, 1, 6.0), (2, 2, 0, 6.0)])
    assert [r[3:] for r in alone] == [(None, None), (0.0, None), (None, None)]
