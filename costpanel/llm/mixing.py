"""Mixing sources to target weights: capped water-filling, then whole and fractional repetitions.

DataFrame functions only. The per-source table has one row per source; everything that has a row per
document is dealt out by source and hash slot, so a source with a third of all documents is spread
over :data:`SLOTS` groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def water_fill(sources: DataFrame, total: Column | float, max_epochs: float) -> DataFrame:
    """Share ``total`` among sources by ``weight``, none above ``max_epochs`` times its ``source_size``.

    What a clamped source can't take goes to the others in proportion to their weights, again and again
    until none is above its limit. The fixed point needs no rounds: sources reach their limits in the
    order of limit / weight, so the level of the others after clamping the first k follows from running
    sums over the sources (one row each), and the first level that holds is the answer. If all limits
    together are below ``total``, every source gets its limit. A weight of 0 gets 0.
    """
    takes = F.col("weight") > 0
    order = Window.orderBy(F.col("ratio").asc_nulls_last(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    # after the first source whose own limit is above the level, levels only fall, so the highest that holds is it
    return (
        sources.withColumn("total", total if isinstance(total, Column) else F.lit(float(total)))
        .withColumn("limit", F.when(takes, F.col("source_size") * F.lit(float(max_epochs))))
        .withColumn("ratio", F.col("limit") / F.when(takes, F.col("weight")))
        .withColumn("level", F.when(takes, level))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.lit(0.0)))
        .drop("limit", "ratio", "total", "level")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0, seed: int = 7
) -> DataFrame:
    """How many words of every document a mix takes: doc_id, size, source_size, target, taken.

    ``docs`` needs doc_id, source and text. Sources in code-point order, NULL last, weigh ``weights`` in
    turn and share ``share`` times all words. A source's target is met by whole repetitions of all its
    documents and one fractional repetition: its documents in an order drawn from ``seed`` until the
    rest is reached, the last one in part. So a source's words differ from its target by rounding only.
    A document without words (empty or NULL text) has size 0 and takes 0. Reruns agree; repeated rows
    count as documents of their own, and ``doc_id`` may be NULL.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    drawn = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = sized.withColumns({"drawn": drawn, "slot": F.pmod(F.xxhash64("drawn", F.lit("slot")), F.lit(SLOTS))})
    sized = write_parquet(sized, f"{new_run_dir(spark, 'sizes')}/sizes")

    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"), F.count("*").alias("slot_rows"))
    slots = write_parquet(slots, f"{new_run_dir(spark, 'slots')}/slots")
    table = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(table, (rank % len(weights) + 1).cast("int")))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    targets = water_fill(sources.withColumn("wanted", total), F.col("wanted"), max_epochs).drop("wanted")

    size = F.greatest("source_size", F.lit(1))
    rest = (F.round("target") - F.floor(F.col("target") / size) * F.col("source_size")).cast("long")
    running = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (
        slots.withColumn("before_slot", F.coalesce(F.sum("slot_size").over(running), F.lit(0)))
        .withColumnRenamed("source", "of_source")
        .join(targets, F.col("of_source").eqNullSafe(F.col("source")))
        .select("of_source", F.col("slot").alias("of_slot"), "before_slot", "source_size", "target", F.floor(F.col("target") / size).alias("whole"), rest.alias("rest"))
    )
    within = Window.partitionBy("source", "slot").orderBy("drawn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_slot") + F.coalesce(F.col("before_doc"), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before))
    return (
        sized.withColumn("before_doc", F.sum("size").over(within))
        .join(dealt, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slot") == F.col("of_slot")))
        .select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + part).cast("long").alias("taken"))
    )
