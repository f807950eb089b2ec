"""Durations and calendar periods. A day is 24 elapsed hours, so 23:00 to 01:00 is 0 days."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, to_date, trunc, unix_micros

from tallyhouse.functions import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", elapsed_micros(start, end), lit(MICROS_PER_SECOND))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of days from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", elapsed_micros(start, end), lit(MICROS_PER_DAY))


def fractional_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional days."""
    return elapsed_micros(start, end) / MICROS_PER_DAY


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return trunc(to_date(timestamp), "month")
