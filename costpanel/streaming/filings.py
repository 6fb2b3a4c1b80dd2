"""Filings arriving as files: keep the wide report table and the panel current.

Report-index, numeric-cell and text-cell files land over time, in any order and
split across batches. One Structured Streaming query reads all three sources
(as a union with a common schema) and, per micro-batch:

1. appends the batch's index rows and its cells at mapped coordinates to
   append-only raw stores (one folder per batch id, overwritten on replay);
2. finds the reports the batch touched (new index rows or new cells);
3. re-extracts only those reports from the stores and records their complete
   wide rows (see :mod:`costpanel.streaming.upserts`);
4. optionally finds the hospital-years those reports belong to and
   re-consolidates only those, recording the panel rows per hospital-year.

The touched keys and the touched hospital-years' wide rows are written to a
per-batch work folder and read back, which keeps each step's plan small (the
optimiser would otherwise plan extraction, harmonisation and consolidation as
one query) and lets a retried task re-read a stored input. The batch removes
its own work folder when it is done.

The query checkpoint records which files were processed, so a stop and restart
neither loses nor repeats input; every write is keyed by the batch id, so a
replayed batch rewrites the same folders. Reports whose index row has not
arrived have no rows yet; late cells replace the rows of reports already
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType

from costpanel import presets
from costpanel.functions.joins import filter_by_keys
from costpanel.functions.parsing import parse_mdy_date
from costpanel.operators.consolidate import consolidate_periods
from costpanel.operators.extract import COORDINATE, REPORT_KEY, coordinate_filter, extract_fields, mapped_variables
from costpanel.operators.harmonize import harmonize, pad_columns
from costpanel.session import remove_own_folder
from costpanel.sources.tables import CELL_SCHEMA, REPORT_INDEX_SCHEMA
from costpanel.streaming.upserts import BATCH, current_rows, read_batches, upsert, write_batch

_INDEX_TEXT = [f.name for f in REPORT_INDEX_SCHEMA.fields if f.name not in ("rpt_rec_num", "form_version", "file_year")]
_CELL_TEXT = ["wksht_cd", "line_num", "clmn_num", "itm_val_num"]
_EVENT_COLUMNS = ["kind", "form_version", "rpt_rec_num", "file_year", *_INDEX_TEXT, *_CELL_TEXT]


def table_source(folder: str, name: str) -> str:
    """Stream path for a table stored as ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    # A glob matches the table whether it is one file or a directory of files.
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _wide_schema() -> StructType:
    fields = [
        StructField("report", LongType()),
        *[StructField(n, StringType()) for n in ["provider_number", "npi", "status", "fy_start", "fy_end", "date_processed", "date_created"]],
    ]
    from pyspark.sql.types import DoubleType, IntegerType

    fields += [StructField("file_year", IntegerType()), StructField("form_version", IntegerType())]
    fields += [StructField(v, DoubleType()) for v in presets.NUMERIC_VARIABLES]
    fields += [StructField(v, StringType()) for v in presets.ALPHA_VARIABLES]
    return StructType(fields)


WIDE_SCHEMA = _wide_schema()


def _panel_schema() -> StructType:
    from pyspark.sql.types import DateType, DoubleType, IntegerType

    fields = [StructField("provider_number", StringType()), StructField("year", IntegerType())]
    fields += [StructField(c, DateType()) for c in presets.DATE_COLUMNS]
    fields += [StructField(v, DoubleType()) for v in presets.NUMERIC_VARIABLES]
    fields += [StructField(v, StringType()) for v in presets.ALPHA_VARIABLES]
    fields.append(StructField("source", StringType()))
    return StructType(fields)


PANEL_SCHEMA = _panel_schema()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> int:
    """Run a stream over all input that its checkpoint doesn't know yet; returns how many rows were read, each as often as it was."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(step["numInputRows"] for step in query.recentProgress)


class FilingStream:
    """Incremental extraction (and optionally consolidation) of arriving filing files."""

    def __init__(
        self,
        spark: SparkSession,
        index_path: str,
        numeric_path: str,
        text_path: str,
        field_map: DataFrame,
        state_dir: str,
        keep_wide: bool = True,
        keep_panel: bool = False,
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.paths = {"index": index_path, "numeric": numeric_path, "alpha": text_path}
        self.field_map = field_map
        self.state_dir = state_dir.rstrip("/")
        self.keep_wide = keep_wide
        self.keep_panel = keep_panel
        self.max_files = max_files_per_trigger
        self.variables = {fv: mapped_variables(field_map, fv) for fv in (presets.FORM_1996, presets.FORM_2010)}

    # folders
    def _dir(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    # input
    def _read(self, kind: str) -> DataFrame:
        reader = self.spark.readStream.schema(REPORT_INDEX_SCHEMA if kind == "index" else CELL_SCHEMA)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        df = reader.parquet(self.paths[kind])
        cols = []
        for c in _EVENT_COLUMNS:
            if c == "kind":
                cols.append(F.lit(kind).alias("kind"))
            elif c in df.columns:
                cols.append(F.col(c))
            else:
                cols.append(F.lit(None).cast("string").alias(c))
        return df.select(*cols)

    def events(self) -> DataFrame:
        return self._read("index").unionByName(self._read("numeric")).unionByName(self._read("alpha"))

    # stores
    def _store(self, name: str, schema: StructType) -> DataFrame:
        """All rows stored so far."""
        return read_batches(self.spark, self._dir(name), schema).drop(BATCH)

    def _cell_store_schema(self) -> StructType:
        return StructType(list(CELL_SCHEMA.fields) + [StructField("kind", StringType())])

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        work = self._dir(f"batch_work/{BATCH}={batch_id}")
        index_dir, cell_dir = (f"{self._dir(name)}/{BATCH}={batch_id}" for name in ("index_store", "cell_store"))
        # The batch is a union of the three sources with a constant kind per
        # branch, so each filter below reads only its own source.
        write_batch(batch.where(F.col("kind") == "index").select(*REPORT_INDEX_SCHEMA.names), self._dir("index_store"), batch_id)
        # The map is a checked lookup of a few dozen coordinates (see mapped_variables).
        mapping = F.broadcast(self.field_map.select("form_version", *COORDINATE, "kind").distinct())
        cells = batch.where((F.col("kind") != "index") & coordinate_filter(self.field_map))
        mapped = cells.join(mapping, ["form_version", *COORDINATE, "kind"], "left_semi")
        write_batch(mapped.select(*CELL_SCHEMA.names, "kind"), self._dir("cell_store"), batch_id)
        new_index = self.spark.read.schema(REPORT_INDEX_SCHEMA).parquet(index_dir)
        new_cells = self.spark.read.schema(self._cell_store_schema()).parquet(cell_dir)
        touched_keys = new_index.select(*REPORT_KEY).unionByName(new_cells.select(*REPORT_KEY)).distinct()
        touched_keys.write.mode("overwrite").parquet(f"{work}/touched")
        # Each step below reads the previous step's written table, so every
        # plan stays small and a lost executor recomputes one step, not the batch.
        touched = self.spark.read.parquet(f"{work}/touched")
        index_store = self._store("index_store", REPORT_INDEX_SCHEMA)
        cell_store = self._store("cell_store", self._cell_store_schema())
        if self.keep_wide:
            wide = self._extract(
                filter_by_keys(index_store, touched, REPORT_KEY, "left_semi"), filter_by_keys(cell_store, touched, REPORT_KEY, "left_semi")
            )
            keys = touched.select("form_version", F.col("rpt_rec_num").alias("report"))
            upsert(wide, keys, ["form_version", "report"], self._dir("wide"), batch_id)
        if self.keep_panel:
            self._refresh_panel(index_store, cell_store, touched, work, batch_id)
        remove_own_folder(self.spark, work)

    def _extract(self, index: DataFrame, cells: DataFrame) -> DataFrame:
        numeric = cells.where(F.col("kind") == "numeric").drop("kind")
        text = cells.where(F.col("kind") == "alpha").drop("kind")
        parts = [
            extract_fields(index, numeric, text, self.field_map, fv, presets.FORM_FILE_YEARS[fv], self.variables[fv])
            for fv in (presets.FORM_1996, presets.FORM_2010)
        ]
        columns = [f.name for f in WIDE_SCHEMA.fields]
        types = {f.name: f.dataType.simpleString() for f in WIDE_SCHEMA.fields}
        padded = [pad_columns(p, columns, types) for p in parts]
        return padded[0].unionByName(padded[1])

    def _refresh_panel(self, index_store: DataFrame, cell_store: DataFrame, touched: DataFrame, work: str, batch_id: int) -> None:
        with_year = index_store.withColumn("_fyear", F.year(parse_mdy_date("fy_end_dt")).cast("int"))
        with_year.join(touched, REPORT_KEY, "left_semi").select(
            F.col("prvdr_num").alias("provider_number"), F.col("_fyear").alias("year")
        ).distinct().write.mode("overwrite").parquet(f"{work}/touched_years")
        touched_years = self.spark.read.parquet(f"{work}/touched_years")
        years = touched_years.select(F.col("provider_number").alias("_p"), F.col("year").alias("_y"))
        cond = (F.col("prvdr_num") == F.col("_p")) & F.col("_fyear").eqNullSafe(F.col("_y"))
        group_index = with_year.join(years, cond, "left_semi").drop("_fyear")
        group_index.select(*REPORT_KEY).distinct().write.mode("overwrite").parquet(f"{work}/group_reports")
        group_cells = filter_by_keys(cell_store, self.spark.read.parquet(f"{work}/group_reports"), REPORT_KEY, "left_semi")
        self._extract(group_index, group_cells).write.mode("overwrite").parquet(f"{work}/group_wide")
        wide = self.spark.read.schema(WIDE_SCHEMA).parquet(f"{work}/group_wide")
        w96 = wide.where(F.col("form_version") == presets.FORM_1996)
        w10 = wide.where(F.col("form_version") == presets.FORM_2010)
        panel = consolidate_periods(harmonize(w96, w10))
        upsert(panel, touched_years, ["provider_number", "year"], self._dir("panel"), batch_id)

    # running
    def run_available(self) -> int:
        """Process every file that is new since the last call, then stop; returns how many rows were read."""
        return run_to_end(self.events().writeStream.foreachBatch(self._process), self._dir("checkpoint"))

    # results
    def wide_reports(self) -> DataFrame:
        """Current wide report rows of both forms (1996 rows have NULL payment adjustments)."""
        return current_rows(self.spark, self._dir("wide"), ["form_version", "report"], WIDE_SCHEMA)

    def panel(self) -> DataFrame:
        """Current hospital-year panel rows."""
        return current_rows(self.spark, self._dir("panel"), ["provider_number", "year"], PANEL_SCHEMA)
