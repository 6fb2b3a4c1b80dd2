"""Workspace: the stage tables of one input folder, built once and stored.

The pipeline runs raw tables → wide reports (per form) → harmonised reports →
hospital-year panel → screened prices → estimation sample. Each stage that
later steps read more than once is written as Parquet under a run folder in the
session's shared stage folder and read back, so lineage is cut at every stage
and a lost executor costs at most the stage being computed.

A workspace remembers what it has built; several reports that need the panel
share one build. :func:`shared_workspace` returns one workspace per session and
input folder so separate jobs in the same session reuse stored stages.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.functions.aggregates import PROPAGATE
from costpanel.operators.consolidate import consolidate_periods
from costpanel.operators.directory import attributes_over_time
from costpanel.operators.extract import extract_from_mapped, mapped_cells, mapped_variables
from costpanel.operators.harmonize import harmonize
from costpanel.operators.history import trace_filings
from costpanel.operators.pricing import group_percentiles, screen_panel
from costpanel.operators.strata import quartile_sample
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet
from costpanel.sources.tables import read_table


class Workspace:
    """Lazily built, stored stage tables over one folder of raw tables."""

    def __init__(self, spark: SparkSession, input_dir: str, out_dir: str | None = None, tables: dict[str, DataFrame] | None = None, stages: dict[tuple, DataFrame] | None = None):
        """``tables`` stand in for raw tables of ``input_dir``, ``stages`` for stages that would be built from them."""
        self.spark = spark
        self.input_dir = input_dir.rstrip("/")
        self.tables = tables or {}
        self.out_dir = (out_dir or new_run_dir(spark, "stages")).rstrip("/")
        self._stages: dict[tuple, DataFrame] = dict(stages or {})
        self._lock = threading.RLock()

    # raw inputs
    def table(self, name: str) -> DataFrame:
        known = self.tables.get(name)
        return read_table(self.spark, self.input_dir, name) if known is None else known

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def new_path(self, name: str) -> str:
        """A path of its own for one call's result, so that earlier results stay readable."""
        return f"{self.path(name)}-{uuid.uuid4().hex[:12]}"

    def store(self, df: DataFrame) -> DataFrame:
        """``df`` written to a path of its own and read back."""
        return write_parquet(df, self.new_path("step"))

    def _stage(
        self, key: tuple, build, name: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None
    ) -> DataFrame:
        """Build, store and remember a stage.

        ``cluster_by`` sorts rows within each write task (after the partition
        columns, which the partitioned writer sorts by anyway), so each stored
        file holds runs of one hospital and Parquet row-group statistics let a
        reader filtering on it skip the rest. It is a local sort, not a shuffle.
        """
        with self._lock:
            if key not in self._stages:
                df = build()
                if cluster_by:
                    df = df.sortWithinPartitions(*(partition_by or []), *cluster_by)
                self._stages[key] = write_parquet(df, self.path(name), partition_by)
            return self._stages[key]

    # stages
    def mapped_cells(self) -> DataFrame:
        """Cells of every form at mapped coordinates, stored by form version.

        One scan of each cell table serves both forms; what is stored is a small
        fraction of the cells (a few dozen coordinates out of thousands per report).
        """

        def build() -> DataFrame:
            fm = self.table("field_map")
            mapped_variables(fm)  # checks the map before it is broadcast into the scan
            return mapped_cells(self.table("cell_numbers"), self.table("cell_texts"), fm)

        return self._stage(("mapped_cells",), build, "mapped_cells", ["form_version"])

    def wide_reports(self, form_version: int) -> DataFrame:
        """Wide report table of one form, stored partitioned by file year."""

        def build() -> DataFrame:
            return extract_from_mapped(
                self.table("report_index"),
                self.mapped_cells(),
                form_version,
                file_years=presets.FORM_FILE_YEARS.get(form_version),
                variables=mapped_variables(self.table("field_map"), form_version),
            )

        return self._stage(("wide", form_version), build, f"wide_reports_{form_version}", ["file_year"], ["provider_number"])

    def harmonized(self) -> DataFrame:
        """Both forms' reports in one typed table with fiscal year."""
        build = lambda: harmonize(self.wide_reports(presets.FORM_1996), self.wide_reports(presets.FORM_2010))
        return self._stage(("harmonized",), build, "harmonized_reports", cluster_by=["provider_number", "fyear"])

    def panel(self, nulls: str = PROPAGATE, residual: str = "key") -> DataFrame:
        """Hospital-year panel, stored partitioned by year."""
        build = lambda: consolidate_periods(self.harmonized(), nulls=nulls, residual=residual)
        return self._stage(("panel", nulls, residual), build, f"panel_{nulls}_{residual}", ["year"], ["provider_number"])

    def panel_as_of(self, date: str) -> DataFrame:
        """The panel that the reports processed by ``date`` (year-month-day) alone give."""
        build = lambda: consolidate_periods(self.harmonized().where(F.col("date_processed") <= F.lit(date).cast("date")))
        return self._stage(("panel", date), build, f"panel_{date}", ["year"], ["provider_number"])

    def history(self) -> DataFrame:
        """Reports and panel rows of every hospital, stored by hospital."""
        build = lambda: trace_filings(self.harmonized(), self.panel())
        return self._stage(("history",), build, "history", cluster_by=["provider_number", "year"])

    def directory(self) -> DataFrame:
        """Ownership and address of every hospital over time, stored by hospital."""

        def build() -> DataFrame:
            owners = self.table("report_index").groupBy("form_version", F.col("rpt_rec_num").alias("report"))
            owners = owners.agg(F.first("prvdr_ctrl_type_cd").alias("ownership"))
            return attributes_over_time(self.harmonized(), owners)

        return self._stage(("directory",), build, "hospital_directory", cluster_by=["provider_number", "valid_from"])

    def charge_bounds(self) -> DataFrame:
        """Per year of the analysis window, the percentiles that trim total charges; stored, one row per year."""
        window = lambda: self.panel().where(F.col("year").between(*presets.PANEL_YEARS))
        probs = [presets.TRIM_LOW, presets.TRIM_HIGH]
        build = lambda: group_percentiles(window(), "tot_charges", ["year"], probs, ["p01", "p99"])
        return self._stage(("charge_bounds",), build, "charge_bounds")

    def screened(self) -> DataFrame:
        """Priced, screened and penalty-flagged panel rows of the analysis window."""
        panel = self.panel().where(F.col("year").between(*presets.PANEL_YEARS))
        return screen_panel(panel)

    def sample(self, year: int = presets.SAMPLE_YEAR, edges: str = "drop_q3") -> DataFrame:
        """Estimation sample of one year with bed-size quartile strata, stored."""
        build = lambda: quartile_sample(self.screened().where(F.col("year") == year), edges=edges)
        return self._stage(("sample", year, edges), build, f"sample_{year}_{edges}")


SOURCES = ("report_index", "cell_numbers", "cell_texts", "field_map")

_SHARED: dict[tuple[str, str], tuple[tuple, Workspace]] = {}
_SHARED_LOCK = threading.Lock()


def input_state(spark: SparkSession, input_dir: str) -> tuple:
    """A summary of the raw tables' files: paths, lengths and modification times, not their content."""
    paths = [f"{input_dir.rstrip('/')}/{name}.parquet" for name in SOURCES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    hashed = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum("length")).first())


def shared_workspace(spark: SparkSession, input_dir: str) -> Workspace:
    """One workspace per application, input folder and state of its files.

    Jobs in one session share stored stages; once a file is added, replaced or removed, the next job
    builds them anew. Results read from earlier stages stay valid.
    """
    key, state = (spark.sparkContext.applicationId, input_dir.rstrip("/")), input_state(spark, input_dir)
    with _SHARED_LOCK:
        known, ws = _SHARED.get(key, (None, None))
        if ws is None or ws.spark is not spark or known != state:
            ws = Workspace(spark, input_dir)
            _SHARED[key] = (state, ws)
        return ws


def forget_workspaces() -> None:
    """Drop remembered workspaces, e.g. after the input folder has changed."""
    with _SHARED_LOCK:
        _SHARED.clear()
