"""The panel and the report from CSV files, against the same steps over tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from costpanel.plans import audit, build, estimates, prices
from costpanel.plans.files import panel_from_files, report_from_files, sorted_panel_export
from costpanel.sources.csv_files import read_csv, write_csv
from costpanel.sources.raw_files import FILE_KINDS
from costpanel.sources.tables import read_table

TEXTS = [None, "", " ", " a ", "a,b", 'say "x"', '"', "\\", "a\\", '\\"', "two\nlines", "two\r\nlines", "\r", "é", "00123", "NA", "null", "#", "\t", " no", "'"]


def test_csv_keeps_any_text(spark, tmp_path):
    rows = [(i, a, b, i / 3) for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS[:8])] + [(None, None, None, None)]
    df = spark.createDataFrame(rows, "i int, a string, b string, d double")
    write_csv(df.select("b", "d", "i", "a"), str(tmp_path / "x"))
    assert Counter(map(tuple, read_csv(spark, str(tmp_path / "x"), df.schema).collect())) == Counter(rows)
    write_csv(df.limit(0), str(tmp_path / "none"))
    assert read_csv(spark, str(tmp_path / "none"), df.schema).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_panel_from_yearly_files(spark, data_root, tmp_path, folder):
    base, out = str(data_root / folder), str(tmp_path / "published")
    for name, kind in FILE_KINDS.items():
        table = read_table(spark, base, name).withColumn("f", F.format_string("hosp%s_%d_" + kind, F.when(F.col("form_version") == 2010, "10").otherwise(""), "file_year"))
        write_csv(table.drop("form_version", "file_year"), out, header=False, partition_by=["f"], mode="append")
    got = panel_from_files(spark, out, read_table(spark, base, "field_map"))
    want = build.build_hospital_panel(spark, base)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_report_from_exports(spark, data_root, tmp_path):
    base, paths = str(data_root / "sf0.001"), [str(tmp_path / x) for x in "abc"]
    for path, job in zip(paths, (build.extract_reports_1996, build.extract_reports_2010, build.build_hospital_panel)):
        write_csv(job(spark, base), path)
    got = {tuple(r)[:5]: r.value for r in report_from_files(spark, *paths).collect()}
    want = {}
    for item, job, value in (
        ("duplicate_reports", audit.duplicate_reports_per_year, "duplicates"), ("hospitals", audit.panel_rows_per_year, "hosp_count"),
        ("median_log_charge", prices.median_log_charge_by_year, "median_log_charge"), ("median_price", prices.median_price_by_year, "median_price"),
        ("penalty_rate", prices.penalty_rate_by_year, "penalty_rate"), ("distinct_hospitals", audit.distinct_hospitals, "hospitals"),
        ("mean_price", estimates.mean_price_by_penalty, "mean_price"), ("ate", estimates.penalty_effect_table, "ate"), ("std_error", estimates.penalty_effect_table, "std_error"),
    ):
        for r in job(spark, base).collect():
            r = r.asDict()
            want[item, r.get("year", r.get("fyear")), None, r.get("penalty"), r.get("estimator")] = r[value]
    for r in estimates.mean_price_by_quartile_penalty(spark, base).collect():
        want |= {("quartile_mean_price", None, r.bed_quart, p, None): r[f"price_{p}"] for p in (0, 1)}
    assert got == pytest.approx({k: v for k, v in want.items() if v is not None})


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sorted_export(spark, data_root, folder):
    rows = sorted_panel_export(spark, str(data_root / folder)).collect()
    keys = [(r.provider_number.encode(), r.year is None, r.year or 0) for r in rows]
    assert keys == sorted(keys) and [r.position for r in rows] == [keys.index(k) + 1 for k in keys]
    assert Counter(tuple(r)[1:] for r in rows) == Counter(map(tuple, build.build_hospital_panel(spark, str(data_root / folder)).collect()))
