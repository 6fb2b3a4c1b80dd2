"""The nearest untreated rows of every treated row by continuous covariates, exactly.

No row is compared with all others. Untreated rows are dealt to cells of about equal numbers: first by one
covariate, then within each slab by the next. A treated row meets its own cell first. That bounds how far
its nearest row can be, so it then meets only those cells that reach into this distance. Equal rows count as
one point throughout, so neither many equal rows nor a dense region fills a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costpanel.functions.joins import join_group_rows
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet

CELL_POINTS = 2000
BLOCK_POINTS = 20_000  # treated points that meet a cell in one task
TILE = 512
TIE = 1e-9


def _below(cuts: str, value: Column) -> Column:
    """How many of the cuts are smaller than the value."""
    return F.size(F.filter(cuts, lambda c: c < value))


class Cells:
    """The cells of untreated points within each value of ``by``, one level of slabs per covariate."""

    def __init__(self, points: DataFrame, by: str, on: list[str], folder: str, cell_points: int):
        self.by, self.on = by, on
        self.keys = [by, *(f"_slab{i}" for i in range(len(on)))]
        most = points.groupBy(by).count().agg(F.max("count")).first()[0] or 0
        slabs = max(1, int(np.ceil((most / cell_points) ** (1 / len(on)))))
        probs = F.array(*[F.lit(i / slabs) for i in range(1, slabs)]) if slabs > 1 else None
        self.levels: list[DataFrame] = []
        for i, x in enumerate(on):
            cuts = F.percentile_approx(x, probs) if slabs > 1 else F.array().cast("array<double>")
            level = points.groupBy(*self.keys[: i + 1]).agg(*([cuts.alias("_cuts")] if slabs > 1 else []), F.max(x).alias("_top"))
            level = level if slabs > 1 else level.withColumn("_cuts", cuts)
            self.levels.append(write_parquet(level, f"{folder}/slabs-{i}"))
            points = self._placed(points, i)
        self.points = points

    def _placed(self, points: DataFrame, i: int) -> DataFrame:
        met = points.join(self.levels[i], self.keys[: i + 1])
        return met.withColumn(self.keys[i + 1], _below("_cuts", F.least(self.on[i], "_top"))).drop("_cuts", "_top")

    def own(self, points: DataFrame) -> DataFrame:
        """Each point with its cell, which holds an untreated point."""
        for i in range(len(self.on)):
            points = self._placed(points, i)
        return points

    def within_reach(self, points: DataFrame) -> DataFrame:
        """Each point with every cell that may hold an untreated one within the distance ``_reach``."""
        for i, x in enumerate(self.on):
            far = F.sqrt(F.col("_reach") * F.col(f"_var{i}")) * (1 + 1e-6)
            first, last = _below("_cuts", F.col(x) - far), _below("_cuts", F.least(F.col(x) + far, F.col("_top")))
            met = points.join(self.levels[i], self.keys[: i + 1])
            points = met.withColumn(self.keys[i + 1], F.explode(F.sequence(first, F.greatest(first, last)))).drop("_cuts", "_top")
        return points


def _search(points: DataFrame, cells: Cells, ties: bool) -> DataFrame:
    """The nearest untreated points of each point in the cells it is placed in.

    With ``ties``, all at the least distance, else only that distance, as ``_reach``.
    """
    by, on, keys = cells.by, cells.on, cells.keys
    variances = [f"_var{i}" for i in range(len(on))]
    found = [f"_near{i}" for i in range(len(on))]

    def nearest(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        there, scale = others[on].to_numpy(float), own[variances].iloc[0].to_numpy(float) if len(own) else None
        used = np.flatnonzero(scale > 0) if len(own) else []
        for at in range(0, len(own) if len(others) else 0, TILE):
            some = own.iloc[at : at + TILE]
            here = some[on].to_numpy(float)
            apart = np.zeros((len(some), len(there)))
            for i in used:
                apart += (here[:, i, None] - there[:, i]) ** 2 / scale[i]
            least = apart.min(axis=1)
            if not ties:
                out.append(some[[by, *on, *variances]].assign(_reach=least))
                continue
            i, j = np.nonzero(apart <= least[:, None] * (1 + TIE))
            pairs = some[[by, *on]].iloc[i].reset_index(drop=True)
            pairs[found] = there[j]
            out.append(pairs.assign(distance=apart[i, j], _rows=others["_rows"].to_numpy()[j]))
        columns = [by, *on, *(found + ["distance", "_rows"] if ties else variances + ["_reach"])]
        return pd.concat(out)[columns] if out else pd.DataFrame(columns=columns)

    kind = points.schema[by].dataType.simpleString()
    doubles = on + (found + ["distance"] if ties else variances + ["_reach"])
    schema = ", ".join([f"`{by}` {kind}", *(f"`{c}` double" for c in doubles), *(["_rows long"] if ties else [])])
    blocks = points.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_POINTS)).cast("int").alias("_blocks"))
    own = points.join(blocks, keys).withColumn("_block", F.pmod(F.xxhash64(*on), "_blocks").cast("int")).drop("_blocks")
    others = cells.points.join(blocks, keys).withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")
    group = lambda df: df.groupBy(*keys, "_block")
    return group(own).cogroup(group(others)).applyInPandas(nearest, schema)


def matched_controls(rows: DataFrame, treatment: str, by: str, on: list[str], keep: list[str], cell_points: int = CELL_POINTS) -> DataFrame:
    """Every row with ``treatment`` 1, paired with the nearest rows of the same ``by`` with ``treatment`` 0.

    The distance is the sum of squared differences in the covariates ``on``, each divided by the covariate's
    sample variance over all rows of that ``by``; covariates that don't vary are left out. All rows within a
    relative 1e-9 of the least distance are kept. Rows without ``by``, treatment or a covariate take no part.

    Returns ``by``, the columns ``keep`` of the treated row, the same of the control prefixed ``control_``,
    ``distance``, and ``weight``, one over the number of the row's controls. Repeated rows pair each on their own.
    """
    folder = new_run_dir(rows.sparkSession, "nearest")
    kept = [F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)]
    rows = rows.select(F.col(by), F.col(treatment).cast("int").alias("_arm"), *[F.col(c).cast("double").alias(c) for c in on], *kept).dropna(subset=[by, "_arm", *on])
    rows = write_parquet(rows, f"{folder}/rows")
    scale = rows.groupBy(by).agg(*[F.coalesce(F.var_samp(c), F.lit(0.0)).alias(f"_var{i}") for i, c in enumerate(on)])

    controls = rows.where("_arm = 0").groupBy(by, *on).agg(F.count(F.lit(1)).alias("_rows"))
    cells = Cells(write_parquet(controls, f"{folder}/controls"), by, on, folder, cell_points)
    treated = join_group_rows(rows.where("_arm = 1").select(by, *on).distinct(), scale, [by])
    bounded = write_parquet(_search(cells.own(treated), cells, ties=False), f"{folder}/bounded")
    found = _search(cells.within_reach(bounded), cells, ties=True)

    one = Window.partitionBy(by, *on)  # a treated point
    found = found.withColumn("_least", F.min("distance").over(one)).where(F.col("distance") <= F.col("_least") * (1 + TIE))
    found = found.withColumn("weight", 1 / F.sum("_rows").over(one)).drop("_least", "_rows")

    mine = rows.where("_arm = 1").select(by, *on, *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)])
    theirs = rows.where("_arm = 0").select(by, *[F.col(c).alias(f"_near{i}") for i, c in enumerate(on)], *[F.col(f"_keep{i}").alias(f"control_{c}") for i, c in enumerate(keep)])
    pairs = mine.join(found, [by, *on]).join(theirs, [by, *(f"_near{i}" for i in range(len(on)))])
    return pairs.select(by, *keep, *(f"control_{c}" for c in keep), "distance", "weight")
