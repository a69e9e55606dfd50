"""Shipping Python task code to executors.

Functions that run inside Spark tasks (``mapInPandas`` and friends) are sent
by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
