"""Catalog of named jobs, for the command line and for tests.

Every job takes (spark, folder of raw tables) and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from costpanel.plans import audit, build, estimates, files, history, hospitals, prices
from costpanel.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [build, history, hospitals, files, audit, prices, estimates, streaming]


def jobs() -> dict[str, Job]:
    """Every public function of the plan modules that takes a session and an input folder, by name."""
    out: dict[str, Job] = {}
    for module in _MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            own = inspect.isfunction(fn) and fn.__module__ == module.__name__
            if own and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "input_dir"]:
                out[name] = fn
    return out
