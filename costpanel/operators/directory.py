"""A hospital's ownership and address over time, and the markets that hospitals share."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ADDRESS = ["street", "city", "state", "zip", "county"]
ATTRIBUTES = ["ownership", *ADDRESS]
ZIP = r"^([0-9]{1,5})(-[0-9]{4})?$"


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in composed Unicode (NFC), which Spark has no function for."""
    return pa.array([t and unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def plain_spelling(text: str | Column) -> Column:
    """Upper case, composed, without surrounding blanks; NULL if nothing is left."""
    spelled = composed(F.upper(F.trim(text)))
    return F.when(spelled != "", spelled)


def five_digits(code: Column) -> Column:
    """A zip code as five digits, with lost leading zeros and without the extension; other text as it is."""
    return F.when(code.rlike(ZIP), F.lpad(F.regexp_extract(code, ZIP, 1), 5, "0")).otherwise(code)


def attributes_over_time(reports: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per longest run of a hospital's reports with equal ownership and address.

    ``reports`` are harmonised; those without end date are left out. ``owners`` gives ownership by
    form_version and report. Of several spellings on a report the smallest counts, and of several reports
    for one end date that of the latest form, then the highest number. A missing field is taken from the
    report before, else from the next that has it. ``valid_to`` is the day before the next row begins,
    NULL for a hospital's last row, so that every date from the first on lies in exactly one row.
    """
    key = ["form_version", "report"]
    dated = reports.where(F.col("fy_end").isNotNull()).join(owners, key, "left")
    dated = dated.select("provider_number", "fy_end", *key, *[plain_spelling(c).alias(c) for c in ATTRIBUTES]).withColumn("zip", five_digits(F.col("zip")))
    filed = dated.groupBy("provider_number", "fy_end", *key).agg(*[F.min(c).alias(c) for c in ATTRIBUTES])
    latest = F.max_by(F.struct(*ATTRIBUTES), F.struct(*key)).alias("latest")
    ends = filed.groupBy("provider_number", "fy_end").agg(latest).select("provider_number", "fy_end", "latest.*")

    hospital = Window.partitionBy("provider_number").orderBy("fy_end")
    upto, after = hospital.rowsBetween(Window.unboundedPreceding, 0), hospital.rowsBetween(1, Window.unboundedFollowing)
    known = {c: F.coalesce(F.last(c, ignorenulls=True).over(upto), F.first(c, ignorenulls=True).over(after)) for c in ATTRIBUTES}
    fields = F.struct(*ATTRIBUTES)
    filled = ends.withColumns(known).withColumn("_new", (~fields.eqNullSafe(F.lag(fields).over(hospital))).cast("int"))
    runs = filled.withColumn("_run", F.sum("_new").over(upto)).groupBy("provider_number", "_run", *ATTRIBUTES)
    runs = runs.agg(F.min("fy_end").alias("valid_from"), F.count(F.lit(1)).alias("reports"))
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("provider_number").orderBy("valid_from")), 1)
    return runs.select("provider_number", "valid_from", until.alias("valid_to"), *ATTRIBUTES, "reports")


def at_date(rows: DataFrame, directory: DataFrame, date: str, attributes: list[str]) -> DataFrame:
    """``rows`` with the named attributes that held for their hospital at ``date``, NULL where none did."""
    held = directory.select(F.col("provider_number").alias("_hospital"), "valid_from", "valid_to", *[F.col(c).alias(f"_{c}") for c in attributes])
    holds = (F.col(date) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(date) <= F.col("valid_to")))
    found = rows.drop(*attributes).join(held, (F.col("provider_number") == F.col("_hospital")) & holds, "left")
    return found.drop("_hospital", "valid_from", "valid_to").withColumnsRenamed({f"_{c}": c for c in attributes})


def concentration(panel: DataFrame, priced: DataFrame, directory: DataFrame) -> DataFrame:
    """Per county and year: hospitals, their Herfindahl index by discharges, and their mean price.

    A hospital with several panel rows a year counts once, with its mean discharges and price, where it was
    at the latest of their end dates. One without discharges or without a known county is left out.
    """
    key = ["provider_number", "year"]
    yearly = panel.groupBy(*key).agg(F.avg("tot_discharges").alias("size"), F.max("fy_end").alias("fy_end")).where("size > 0")
    placed = at_date(yearly, directory, "fy_end", ["state", "county"]).where("state IS NOT NULL AND county IS NOT NULL")
    prices = priced.groupBy(*key).agg(F.avg("price").alias("price"))
    size = F.sum("size")
    return placed.join(prices, key, "left").groupBy("state", "county", "year").agg(
        F.count(F.lit(1)).alias("hospitals"),
        (F.sum(F.col("size") * F.col("size")) / (size * size) * 10000.0).alias("hhi"),
        F.avg("price").alias("mean_price"),
    )
