"""Provider numbers that belong to one hospital, joined by the national provider ids they share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.functions.parsing import parse_mdy_date

NATIONAL_ID = r"^[0-9]{10}$"


def smallest_linked(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For every node with a link to another, the smallest node that links of any number lead to: node, first.

    ``links`` has two text columns a and b. By turns, each node hands its larger neighbours, then its
    smaller ones, to the smallest of its neighbourhood, until every group is a star. A chain's length
    shrinks by a factor each time, and a node with many links is reduced by partial minima. ``store``
    writes a table and reads it back, which cuts the lineage of each step.
    """
    ordered = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = lambda df: tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
    star, seen = store(ordered(links)), None
    while (now := state(star)) != seen:
        seen = now
        both = star.union(star.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        star = store(ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))))
        least = star.groupBy("a").agg(F.min("b").alias("least"))
        moved = star.join(least, "a")
        star = store(ordered(moved.select("b", "least").union(least.select("a", "least")).toDF("a", "b")))
    return star.select(F.col("a").alias("node"), F.col("b").alias("first"))


def linked_providers(report_index: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every provider number with the smallest one of its hospital, the hospital's count of numbers, and its own period.

    Two numbers belong together if reports of both carry one national provider id, directly or through
    further numbers. Ids that aren't ten digits link nothing. Repeated rows change nothing.
    """
    end = parse_mdy_date("fy_end_dt")
    own = report_index.groupBy(F.col("prvdr_num").alias("provider_number")).agg(F.min(end).alias("first_end"), F.max(end).alias("last_end"))
    carried = report_index.select(F.col("prvdr_num").alias("a"), F.trim("npi").alias("id")).where(F.col("id").rlike(NATIONAL_ID)).distinct()
    links = carried.join(carried.groupBy("id").agg(F.min("a").alias("b")), "id").select("a", "b")
    firsts = smallest_linked(links, store).withColumnRenamed("node", "provider_number")
    hospital = F.coalesce("first", "provider_number")
    placed = own.join(firsts, "provider_number", "left").select("provider_number", hospital.alias("hospital"), "first_end", "last_end")
    sizes = placed.groupBy("hospital").agg(F.count(F.lit(1)).alias("provider_numbers"))
    return placed.join(sizes, "hospital").select("provider_number", "hospital", "provider_numbers", "first_end", "last_end")
