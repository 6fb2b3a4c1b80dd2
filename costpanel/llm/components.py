"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.session import new_run_dir
from costpanel.sources.sinks import write_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: node, root.

    ``edges`` has two long columns a and b. Every node moves to its smallest neighbour, edges follow, and
    what has become one point drops out, until no edge is left. Each step reduces nodes by partial
    minima, so a node with very many neighbours is no hot spot, and is stored before the next begins.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = write_parquet(edges.where("a <> b").select("a", "b").distinct(), f"{folder}/edges-0")
    roots, step = None, 0
    while not left.isEmpty():
        step += 1
        moved = both(left).groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
        moved = write_parquet(moved, f"{folder}/moves-{step}")
        if roots is None:
            roots = moved
        else:
            new = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(new, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            roots = write_parquet(roots, f"{folder}/roots-{step}")
        to = lambda c: moved.select(F.col("node").alias(c), F.col("root").alias(f"{c}_new"))
        left = left.join(to("a"), "a").join(to("b"), "b").select(F.least("a_new", "b_new").alias("a"), F.greatest("a_new", "b_new").alias("b"))
        left = write_parquet(left.where("a <> b").distinct(), f"{folder}/edges-{step}")
    return roots if roots is not None else left.select(F.col("a").alias("node"), F.col("b").alias("root"))
