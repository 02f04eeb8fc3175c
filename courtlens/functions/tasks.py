"""Shipping Python task code to executors.

Modules whose functions run inside Spark tasks (``mapInPandas`` and the like)
register here so their code travels with each task by value; executors then
need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle ``module_name``'s functions and classes by value in task closures."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
