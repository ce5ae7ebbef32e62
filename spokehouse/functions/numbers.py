"""Rounding, percentage and aggregate functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, percentile, rint, try_divide, when

from spokehouse.functions import ColumnOrName, as_column

# Large enough to offset the floating-point error of a short calculation, too small to affect measured digits.
_ROUNDING_CORRECTION_FACTOR = 1 + 1e-13


def round_half_away(value: ColumnOrName, places: int) -> Column:
    """Round half away from zero, compensating for floating-point error.

    For example, the mean of 6.1 and 6.6 is exactly 6.35 but 6.3499999999999996 as a double; it still rounds to 6.4.
    The result is never negative zero.
    """
    scale = 10.0**places
    return rint(as_column(value) * (scale * _ROUNDING_CORRECTION_FACTOR)) / scale + 0.0


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return try_divide(as_column(numerator) * 100.0, as_column(denominator))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``where``, returning zero if there are none."""
    filtered_value = (
        as_column(value) if where is None else when(where, as_column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))


def weighted_median(value: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Aggregate function: return the exact median of ``value`` weighted by ``frequency``.

    Keeps one counter per distinct value, so it is best suited to rounded measures with a bounded range.
    """
    return percentile(value, 0.5, as_column(frequency))
