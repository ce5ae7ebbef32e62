"""Ship executor-side Python code with the job, so executors do not need this package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the given module's functions by value. They may only call each other and installed libraries."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
