"""Joins of rows with one-row-per-group results, and with the keys of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_group_rows(rows: DataFrame, groups: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups`` (at most one row per key of ``by``) on ``by``.

    For groups that number as many as the years of an analysis window, while each holds a large share of
    the rows: the groups are broadcast, since a shuffle on the key would send a whole year to one task.
    """
    return rows.join(F.broadcast(groups), by, how)


def filter_by_keys(rows: DataFrame, keys: DataFrame, on: list[str], how: str) -> DataFrame:
    """``rows`` semi- or anti-joined to the distinct ``keys`` on ``on``.

    Adaptive execution broadcasts the keys where they turn out small, and splits skewed partitions.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError("how must be 'left_semi' or 'left_anti'")
    return rows.join(keys.select(*on).distinct(), on, how)
