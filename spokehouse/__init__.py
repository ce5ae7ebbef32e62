"""A Spark warehouse for docked bike-share trips that tracks stations across id changes."""

from spokehouse.errors import ConcurrentCommitError, DataQualityError
from spokehouse.plans.warehouse import Warehouse, build_warehouse
from spokehouse.rules import Rules
from spokehouse.runtime.session import open_session

__all__ = [
    "ConcurrentCommitError",
    "DataQualityError",
    "Rules",
    "Warehouse",
    "build_warehouse",
    "open_session",
]
