"""Aggregate expressions with explicit missing-value rules.

Spark's ``sum``/``min``/``max`` skip NULLs and return NULL for an empty input.
Consolidation needs two other rules: *propagate* (one missing input makes the
result missing) and *skip* (missing inputs are ignored and an all-missing sum is
zero). Both are built from partial-aggregatable functions, so Spark still
combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROPAGATE = "propagate"
SKIP = "skip"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _no_nulls(x: Column) -> Column:
    return F.count(x) == F.count(F.lit(1))


def total(x: str | Column, nulls: str = PROPAGATE) -> Column:
    """Sum under the chosen missing-value rule."""
    x = _col(x)
    if nulls == PROPAGATE:
        return F.when(_no_nulls(x), F.sum(x))
    return F.coalesce(F.sum(x), F.lit(0).cast("double"))


def largest(x: str | Column, nulls: str = PROPAGATE) -> Column:
    x = _col(x)
    return F.when(_no_nulls(x), F.max(x)) if nulls == PROPAGATE else F.max(x)


def smallest(x: str | Column, nulls: str = PROPAGATE) -> Column:
    x = _col(x)
    return F.when(_no_nulls(x), F.min(x)) if nulls == PROPAGATE else F.min(x)


def first_by(value: str | Column, order: Column, nulls: str = PROPAGATE) -> Column:
    """Value of the row with the smallest ``order``; with ``skip``, the first non-missing value."""
    value = _col(value)
    if nulls == PROPAGATE:
        return F.min_by(value, order)
    return F.min_by(value, F.when(value.isNotNull(), order))


def nulls_last(*cols: str | Column) -> Column:
    """An ascending sort key over ``cols`` that places missing values after all others."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        c = _col(c)
        parts.extend([c.isNull().alias(f"missing_{i}"), c.alias(f"value_{i}")])
    return F.struct(*parts)
