"""Plan shape: one scan per cell table, filters reach the scan, no Python, no window over a whole table, one exchange to consolidate."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costpanel.operators.consolidate import consolidate_periods
from costpanel.operators.extract import extract_from_mapped, mapped_cells, mapped_variables
from costpanel.plans.catalog import jobs
from costpanel.plans.workspace import Workspace
from costpanel.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_cell_tables_are_scanned_once_with_pushed_filters(spark, data_root):
    folder = str(data_root / "sf0.001")
    numeric, text, fm = (read_table(spark, folder, n) for n in ("cell_numbers", "cell_texts", "field_map"))
    plan = _plan(mapped_cells(numeric, text, fm))
    cell_scans = [s for s in _scans(plan) if "itm_val_num" in s]
    assert len(cell_scans) == 2  # one per cell table, serving both forms
    assert all("In(wksht_cd" in s and "In(line_num" in s for s in cell_scans)


def test_forms_extract_from_the_stored_match(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    ws = Workspace(spark, folder, str(tmp_path / "stages"))
    fm = ws.table("field_map")
    for fv in (1996, 2010):
        plan = _plan(extract_from_mapped(ws.table("report_index"), ws.mapped_cells(), fv, None, mapped_variables(fm, fv)))
        # The raw cell tables (the only ones with worksheet codes) are not read again.
        assert not [s for s in _scans(plan) if "wksht_cd" in s]


@pytest.fixture(scope="module")
def job_plans(spark, data_root):
    folder = str(data_root / "sf0.001")
    return {name: _plan(fn(spark, folder)) for name, fn in sorted(jobs().items())}


def test_no_python_evaluation_in_any_job(job_plans):
    for name, plan in job_plans.items():
        assert not [n for n in PYTHON_NODES if n in plan], name


def test_every_window_has_a_partition_key(job_plans):
    for name, plan in job_plans.items():
        for line in plan.splitlines():
            if " Window [" in line:
                spec = line[line.rindex(")") if "ORDER" in line else 0 :]
                assert "windowspecdefinition(" in line and "], [" in spec, (name, line)


@pytest.mark.parametrize("rules", [{}, {"nulls": "skip", "residual": "row"}])
def test_consolidation_takes_one_exchange_and_one_scan(spark, data_root, tmp_path, rules):
    reports = Workspace(spark, str(data_root / "sf0.001"), str(tmp_path / "stages")).harmonized()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(consolidate_periods(reports, **rules))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange ") == 1 and len(_scans(plan)) == 1


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 9))
def test_quartile_sample_ignores_row_order_and_partitioning(spark, seed, parts):
    from costpanel.operators.strata import quartile_sample

    # Bed counts with ties at the cut points and a NULL, over two years.
    rows = [(i, 2012 if i % 3 else 2013, float(v)) for i, v in enumerate([10, 20, 20, 30, 40, 40, 40, 50, 60, 70, 80, 90, 90])]
    rows.append((99, 2012, None))
    df = spark.createDataFrame(rows, "id int, year int, beds double")
    want = sorted(tuple(r) for r in quartile_sample(df).select("id", "bed_quart").collect())
    shuffled = df.repartition(parts).orderBy(F.rand(seed))
    got = sorted(tuple(r) for r in quartile_sample(shuffled).select("id", "bed_quart").collect())
    assert got == want
