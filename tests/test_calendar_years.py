from collections import defaultdict
from datetime import date, timedelta

import pytest

from costpanel import presets
from costpanel.operators.calendar_years import restate_by_calendar_year

ROWS = [
    ("a", date(2009, 7, 1), date(2010, 6, 30), 100.0, 3650.0),
    ("a", date(2010, 7, 1), date(2011, 6, 30), None, 730.0),
    ("a", date(2011, 4, 1), date(2012, 2, 29), 50.0, None),
    ("b", date(2010, 1, 1), date(2010, 12, 31), 10.0, 365.0),
    ("b", date(2010, 1, 1), date(2010, 12, 31), 10.0, 365.0),
    ("b", date(2010, 12, 31), date(2010, 12, 31), 30.0, 7.0),
    ("b", date(2013, 5, 5), date(2013, 5, 5), None, None),
    ("c", None, date(2010, 12, 31), 1.0, 1.0),
    ("c", date(2011, 1, 1), date(2010, 12, 31), 1.0, 1.0),
]


def day_by_day(rows):
    """provider and year: covered days, mean beds, summed charges."""
    said = defaultdict(list)
    for provider, start, end, beds, charges in rows:
        for i in range((end - start).days + 1 if start and end else 0):
            said[provider, start + timedelta(i)].append((beds, None if charges is None else charges / ((end - start).days + 1)))
    out = defaultdict(lambda: [0, [], []])
    for (provider, day), values in said.items():
        year = out[provider, day.year]
        year[0] += 1
        for k in (0, 1):
            some = [v[k] for v in values if v[k] is not None]
            year[k + 1] += [sum(some) / len(some)] if some else []
    return {key: (n, sum(b) / len(b) if b else None, sum(c) if c else None) for key, (n, b, c) in out.items()}


def test_equals_a_count_day_by_day(spark):
    others = [f"CAST(NULL AS DOUBLE) {m}" for m in presets.SUMMED_MEASURES if m != "tot_charges"]
    table = spark.createDataFrame(ROWS, "provider_number string, fy_start date, fy_end date, beds double, tot_charges double").selectExpr("*", *others)
    got = {(r.provider_number, r.year): r for r in restate_by_calendar_year(table).collect()}
    want = day_by_day(ROWS)
    assert got.keys() == want.keys()
    for key, (n, beds, charges) in want.items():
        assert (got[key].covered_days, got[key].beds, got[key].tot_charges) == (n, pytest.approx(beds), pytest.approx(charges))
        assert got[key].hrrp_payment is None
