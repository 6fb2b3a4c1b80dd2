"""Streaming jobs over files arriving in several batches, with stops and restarts in between."""

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from costpanel.plans.workspace import Workspace
from costpanel.sources.tables import read_table
from costpanel.streaming.duplicates import DuplicateFilingCounter
from costpanel.streaming.filings import FilingStream
from costpanel.streaming.jobs import incremental_filing_ingest, streaming_duplicate_filings, streaming_panel_refresh
from costpanel.streaming.upserts import current_rows, upsert

PARTS = 4


def _land(spark, base, landing, part):
    """Write one slice of each raw table into the landing folders (a new file per slice)."""
    for name in ("report_index", "cell_numbers", "cell_texts"):
        df = read_table(spark, base, name)
        # Slices by a hash of the whole row, so one report's index row and cells land in different slices.
        sliced = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)) == part)
        sliced.coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def _batch_workspace(spark, base, tmp):
    ws = Workspace(spark, base, str(tmp / "batch"))
    return ws


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    base = str(data_root / "odd")
    tmp = tmp_path_factory.mktemp("arrivals")
    return base, tmp


def _stream(spark, base, landing, state, **kw):
    return FilingStream(
        spark,
        f"{landing}/report_index",
        f"{landing}/cell_numbers",
        f"{landing}/cell_texts",
        read_table(spark, base, "field_map"),
        state,
        max_files_per_trigger=1,
        **kw,
    )


def test_filing_stream_with_restarts(spark, arrivals):
    base, tmp = arrivals
    landing, state = str(tmp / "landing"), str(tmp / "state")
    # Slices arrive in an order that puts cells before their index rows for some reports.
    for part in (2, 0):
        _land(spark, base, landing, part)
    _stream(spark, base, landing, state, keep_panel=True).run_available()
    # Restart: a new query object on the same state; one slice is landed twice (a replayed file).
    _land(spark, base, landing, 3)
    _land(spark, base, landing, 3)
    _stream(spark, base, landing, state, keep_panel=True).run_available()
    _land(spark, base, landing, 1)
    stream = _stream(spark, base, landing, state, keep_panel=True)
    stream.run_available()
    assert stream.run_available() == 0  # nothing new: no change

    ws = _batch_workspace(spark, base, tmp)
    w96 = ws.wide_reports(1996).withColumn("hvbp_payment", F.lit(None).cast("double")).withColumn("hrrp_payment", F.lit(None).cast("double"))
    want_wide = w96.select(*stream.wide_reports().columns).unionByName(ws.wide_reports(2010).select(*stream.wide_reports().columns))
    assert not diff_rows([tuple(r) for r in stream.wide_reports().collect()], [tuple(r) for r in want_wide.collect()])
    assert not diff_rows([tuple(r) for r in stream.panel().collect()], [tuple(r) for r in ws.panel().collect()])


def test_jobs_read_only_new_files(spark, arrivals, monkeypatch):
    base, tmp = arrivals
    read, whole, one = [], tmp / "whole", str(tmp / "growing")
    for cls in (FilingStream, DuplicateFilingCounter):
        run = cls.run_available
        monkeypatch.setattr(cls, "run_available", lambda self, run=run: read.append(run(self)))
    read_table(spark, base, "field_map").write.parquet(f"{one}/field_map.parquet")
    land = {name: [read_table(spark, base, name).where(F.pmod(F.xxhash64("rpt_rec_num"), F.lit(3)) == i) for i in range(2)] for name in ("report_index", "cell_numbers", "cell_texts")}
    for i in range(2):
        for name, parts in land.items():
            parts[i].coalesce(1).write.mode("append").parquet(f"{one}/{name}.parquet")
        got = [job(spark, one).collect() for job in (incremental_filing_ingest, streaming_panel_refresh, streaming_duplicate_filings)]
        new = {name: parts[i].count() for name, parts in land.items()}
        # a batch of filings is read twice, for its reports and its cells
        assert read[-3:] == [2 * sum(new.values()), 2 * sum(new.values()), new["report_index"]]
    ws = Workspace(spark, one, str(whole))
    assert len(got[0]) == ws.wide_reports(1996).count() + ws.wide_reports(2010).count()
    assert not diff_rows([tuple(r) for r in got[1]], [tuple(r) for r in ws.panel().collect()])


def test_upserts(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, "k string, v int")
    path, schema = str(tmp_path / "t"), frame([]).schema
    current = lambda: sorted(tuple(r) for r in current_rows(spark, path, ["k"], schema).collect())
    assert current() == []
    upsert(frame([("a", 1), ("b", 1), (None, 1)]), frame([("a", 0), ("b", 0), (None, 0)]), ["k"], path, 0)
    for _ in range(2):  # a batch may run again
        upsert(frame([("a", 2), ("a", 3)]), frame([("a", 0), ("b", 0), ("a", 1)]), ["k"], path, 1)
    upsert(frame([(None, 5)]), frame([(None, 0)]), ["k"], path, 2)
    assert [r for r in map(tuple, current_rows(spark, path, ["k"], schema).collect()) if r[0] is None] == [(None, 5)]
    upsert(frame([]), frame([(None, 0)]), ["k"], path, 3)
    assert current() == [("a", 2), ("a", 3)]
