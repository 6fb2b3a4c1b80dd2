"""Stored stages follow their input, results outlive later calls, and an empty year gives one row."""

import shutil

import pytest

from costpanel.plans import audit, build, estimates
from costpanel.session import STAGE_DIR_CONF, new_run_dir


@pytest.fixture
def folder(data_root, tmp_path):
    """A copy of the smallest raw tables, each a folder that files can be added to."""
    for name in ("report_index", "cell_numbers", "cell_texts", "field_map"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copyfile(data_root / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet")
    return tmp_path


def test_added_files_are_seen_in_the_same_session(spark, folder):
    before = build.harmonize_reports(spark, str(folder)).count()
    # made-up late filings: known reports under new numbers
    index = spark.read.parquet(str(folder / "report_index.parquet")).where("file_year = 2005").limit(3)
    late = index.withColumn("rpt_rec_num", index.rpt_rec_num + 10_000_000).collect()
    spark.createDataFrame(late, index.schema).coalesce(1).write.mode("append").parquet(str(folder / "report_index.parquet"))
    assert build.harmonize_reports(spark, str(folder)).count() == before + len({r.rpt_rec_num for r in late}) > before


def test_results_outlive_later_calls(spark, folder):
    for job in (build.quarantine_bad_report_dates, build.quarantine_bad_cell_values, estimates.penalty_effect_table):
        first = job(spark, str(folder))
        second = job(spark, str(folder))
        assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_empty_year_gives_one_row(spark, folder):
    whole = spark.read.parquet(str(folder / "report_index.parquet")).where("file_year < 2005").collect()
    schema = spark.read.parquet(str(folder / "report_index.parquet")).schema
    spark.createDataFrame(whole, schema).coalesce(1).write.mode("overwrite").parquet(str(folder / "report_index.parquet"))
    assert audit.panel_rows_per_year(spark, str(folder)).where("year = 2012").count() == 0
    for job in (estimates.bed_quartile_cutpoints, estimates.approx_bed_quartile_cutpoints, estimates.stratified_mean_difference):
        (row,) = job(spark, str(folder)).collect()
        assert row.n == 0


def test_stage_folder_names_its_store(spark, tmp_path):
    spark.conf.set(STAGE_DIR_CONF, str(tmp_path))
    try:
        assert new_run_dir(spark, "x").startswith(f"file:{tmp_path}/x-")
    finally:
        spark.conf.unset(STAGE_DIR_CONF)
