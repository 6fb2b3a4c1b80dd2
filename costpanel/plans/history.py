"""History jobs: hospitals' filings end to end, and what later filings changed in the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costpanel.operators.history import panel_changes
from costpanel.plans.workspace import shared_workspace

EARLIER = "2013-12-31"


def hospital_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every report of every hospital, what became of it, and the panel rows it led to; stored by hospital."""
    return shared_workspace(spark, input_dir).history()


def panel_changes_since(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital-years whose panel rows differ between the reports processed by the end of 2013 and all."""
    ws = shared_workspace(spark, input_dir)
    return panel_changes(ws.panel_as_of(EARLIER), ws.panel())
