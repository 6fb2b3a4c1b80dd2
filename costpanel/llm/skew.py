"""Joining rows with facts about their keys when a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one row in this many. So at most this many keys are hot, at any size.
HOT_SHARE = 1000
#: Parts that the rows of a hot key are dealt to.
PARTS = 64


def join_facts(rows: DataFrame, facts: DataFrame, key: str, spread: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per ``key`` and ``_rows``, how many rows hold it.

    NULL keys meet. Rows of hot keys and of none are dealt to parts by ``spread``, and their facts go to each
    part, so that no task gets all rows of one key. Only the hot keys' names are broadcast, ``HOT_SHARE`` at most.
    """
    total = facts.agg(F.sum("_rows")).first()[0] or 0
    hot = facts.where(F.col("_rows") * HOT_SHARE > total).select(F.col(key).alias("_hot"), F.lit(True).alias("_is_hot"))
    part = F.when(F.col("_is_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(spread), F.lit(PARTS))).otherwise(0).cast("int")
    dealt = rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot")), "left").withColumn("_part", part).drop("_hot", "_is_hot")
    parts = F.when((F.col("_rows") * HOT_SHARE > total) | F.col(key).isNull(), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    spread_facts = facts.withColumn("_to", F.explode(parts)).withColumnRenamed(key, "_key").drop("_rows")
    met = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_to"))
    return dealt.join(spread_facts, met, "left").drop("_key", "_part", "_to")
