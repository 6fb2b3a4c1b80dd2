"""Matching estimates on continuous covariates, from a stored table of matched rows.

The formulas are those of :mod:`costpanel.estimators.matching`. Here rows can't be summed up by covariate
pattern, so each row's matches are found exactly (:mod:`costpanel.estimators.nearest`), once in either
direction, and stored. How often a row serves as a match, the bias adjustment and both variances are then
aggregates over that table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpanel.estimators.linear import gram
from costpanel.estimators.nearest import matched_controls
from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet


def _whitened(rows: DataFrame, x: list[str]) -> DataFrame:
    """Covariates turned so that each varies by one and none with another; what doesn't vary stays zero."""
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    found = rows.agg(*[F.covar_samp(x[i], x[j]) for i, j in pairs], *[F.avg(c) for c in x]).first()
    cov = np.zeros((len(x), len(x)))
    for (i, j), value in zip(pairs, found):
        cov[i, j] = cov[j, i] = value or 0.0
    values, vectors = np.linalg.eigh(cov)
    used = values > 1e-12 * max(values.max(), 1e-300)
    turn = np.where(used, vectors / np.sqrt(np.where(used, values, 1.0)), 0.0)
    terms = lambda i: sum(((F.col(c) - F.lit(found[len(pairs) + k])) * float(turn[k, i]) for k, c in enumerate(x)), F.lit(0.0))
    return rows.withColumns({f"_m{i}": terms(i) for i in range(len(x))})


def matched_rows(df: DataFrame, y: str, d: str, x: list[str], metric: str, key: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """All complete rows (_id, _d, _y, _x0...) and their matches in the other arm (the same of both, and ``_w``)."""
    folder = new_run_dir(df.sparkSession, "matches")
    own = [f"_x{i}" for i in range(len(x))]
    rows = df.select(F.col(d).cast("int").alias("_d"), F.col(y).cast("double").alias("_y"), *[F.col(c).cast("double").alias(n) for c, n in zip(x, own)], F.struct(*(key or [F.lit(0).alias("none")])).alias("_key"))
    rows = rows.dropna(subset=["_d", "_y", *own]).withColumn("_id", F.monotonically_increasing_id())
    rows = write_parquet(rows, f"{folder}/rows")  # ids must not change
    placed = _whitened(rows, own) if metric == "mahalanobis" else rows.withColumns({f"_m{i}": F.col(c) for i, c in enumerate(own)})
    placed, keep = placed.withColumn("_all", F.lit(1)), ["_id", "_d", "_y", "_key", *own]
    by = [f"_m{i}" for i in range(len(x))]
    one = matched_controls(placed.withColumn("_arm", F.col("_d")), "_arm", "_all", by, keep)
    other = matched_controls(placed.withColumn("_arm", 1 - F.col("_d")), "_arm", "_all", by, keep)
    return rows, write_parquet(one.union(other).withColumnRenamed("weight", "_w"), f"{folder}/pairs")


def _outcome_models(rows: DataFrame, uses: DataFrame, k: int) -> list[np.ndarray]:
    """Least squares of the outcome on the covariates in either arm, weighted by a row's uses as a match."""
    z = {"1": F.lit(1.0)} | {f"_x{i}": F.col(f"_x{i}") for i in range(k)}
    used, found = rows.join(uses, "_id"), []
    for arm in (0, 1):
        g, b, _ = gram(used.where(F.col("_d") == arm), z, F.col("_y"), F.col("_k"))
        found.append(np.linalg.pinv(g) @ b)
    return found


def match_rows(df: DataFrame, y: str, d: str, x: list[str], metric: str, bias_adjust: bool = False, se: str = "pooled") -> tuple[float, float, int] | None:
    """Effect, standard error and number of rows; None if an arm is empty."""
    rows, pairs = matched_rows(df, y, d, x, metric)
    n, treated = rows.agg(F.count(F.lit(1)), F.sum("_d")).first()
    if not n or treated in (0, n):
        return None
    uses = pairs.groupBy(F.col("control__id").alias("_id")).agg(F.sum("_w").alias("_k"), F.sum(F.col("_w") ** 2).alias("_k2"))
    outcome = F.col("control__y")
    if bias_adjust:
        models = _outcome_models(rows, uses, len(x))
        slope = lambda arm: sum((float(models[arm][1 + i]) * (F.col(f"_x{i}") - F.col(f"control__x{i}")) for i in range(len(x))), F.lit(0.0))
        outcome = outcome + F.when(F.col("_d") == 1, slope(0)).otherwise(slope(1))
    sign: Column = 2 * F.col("_d") - 1
    apart = pairs.select("_id", "_d", "_w", (sign * (F.col("_y") - outcome)).alias("_apart"))
    # the mean over a row's matches, and the mean of squares, which gives every spread about the effect
    each = apart.groupBy("_id", "_d").agg(F.sum(F.col("_w") * F.col("_apart")).alias("tau"), F.sum(F.col("_w") * F.col("_apart") ** 2).alias("square"))
    each = write_parquet(each.join(uses, "_id", "left").na.fill(0.0, ["_k", "_k2"]), f"{new_run_dir(df.sparkSession, 'matches')}/rows")
    ate = each.agg(F.avg("tau")).first()[0]
    if se == "pooled":
        about = F.sum(F.col("square") - 2 * ate * F.col("tau") + ate * ate) / (2 * n)
        own, again = F.sum((F.col("tau") - ate) ** 2), F.sum(F.col("_k") ** 2 + 2 * F.col("_k") - F.col("_k2"))
        sigma, own, again = each.agg(about, own, again).first()
        variance = own + again * sigma
    elif se == "per_arm":
        arms = each.groupBy("_d").agg(F.var_pop("tau").alias("v"), F.sum((1 + F.col("_k")) ** 2).alias("k")).collect()
        variance = sum(r.v * r.k for r in arms)
    else:
        raise ValueError("se must be 'pooled' or 'per_arm'")
    return float(ate), float(np.sqrt(max(variance, 0.0)) / n), int(n)


def first_match_outcomes(df: DataFrame, y: str, d: str, x: list[str], key: list[str], metric: str) -> tuple[float, float, int] | None:
    """Mean outcome if all were treated and if none, each row's other outcome taken from its match with the smallest ``key``."""
    rows, pairs = matched_rows(df, y, d, x, metric, key)
    n, treated = rows.agg(F.count(F.lit(1)), F.sum("_d")).first()
    if not n or treated in (0, n):
        return None
    first = pairs.groupBy("_id", "_d", "_y").agg(F.min_by("control__y", "control__key").alias("other"))
    if_treated, if_not = (F.avg(F.when(F.col("_d") == arm, F.col("_y")).otherwise(F.col("other"))) for arm in (1, 0))
    return (*first.agg(if_treated, if_not).first(), int(n))
