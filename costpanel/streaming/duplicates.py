"""Running counts of hospitals filing more than one report per fiscal year, as index files arrive.

The stream de-duplicates reports on (form_version, report) in checkpointed
state, so repeated rows and replays after a restart count once, then counts
reports per (fiscal year, hospital) in a streaming aggregate. Changed counts
replace the old ones in a table that the stream keeps current; the per-year summary is a small
batch aggregate over the current counts. Only fiscal years of interest enter
the state, so it holds one entry per report and per hospital-year in range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from costpanel import presets
from costpanel.functions.parsing import parse_mdy_date
from costpanel.sources.tables import REPORT_INDEX_SCHEMA
from costpanel.streaming.filings import run_to_end
from costpanel.streaming.upserts import current_rows, upsert

COUNT_SCHEMA = StructType(
    [StructField("fyear", IntegerType()), StructField("prvdr_num", StringType()), StructField("n", LongType())]
)


class DuplicateFilingCounter:
    def __init__(
        self,
        spark: SparkSession,
        index_path: str,
        state_dir: str,
        years: tuple[int, int] = presets.PANEL_YEARS,
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.index_path = index_path
        self.state_dir = state_dir.rstrip("/")
        self.years = years
        self.max_files = max_files_per_trigger

    def counts_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(REPORT_INDEX_SCHEMA)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        reports = reader.parquet(self.index_path).select(
            "form_version", "rpt_rec_num", "prvdr_num", F.year(parse_mdy_date("fy_end_dt")).cast("int").alias("fyear")
        )
        in_range = reports.where(F.col("fyear").between(*self.years))
        unique = in_range.dropDuplicates(["form_version", "rpt_rec_num"])
        return unique.groupBy("fyear", "prvdr_num").agg(F.count(F.lit(1)).alias("n"))

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch.select("fyear", "prvdr_num"), ["fyear", "prvdr_num"], f"{self.state_dir}/counts", batch_id)

    def run_available(self) -> int:
        """Count the reports of every file that is new since the last call; returns how many rows were read."""
        return run_to_end(self.counts_stream().writeStream.outputMode("update").foreachBatch(self._record), f"{self.state_dir}/checkpoint")

    def summary(self) -> DataFrame:
        """Per fiscal year: hospitals with more than one report, and their reports."""
        counts = current_rows(self.spark, f"{self.state_dir}/counts", ["fyear", "prvdr_num"], COUNT_SCHEMA)
        return counts.groupBy("fyear").agg(
            F.count_if(F.col("n") > 1).alias("hospitals"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("reports"),
        )
