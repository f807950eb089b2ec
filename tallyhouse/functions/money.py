"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on the order of addition, so totals can vary between runs and break ties arbitrarily. Amounts
are therefore summed as decimals and cast back to double only in the final result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def to_decimal(amount: ColumnOrName) -> Column:
    """Cast an amount to decimal."""
    return as_column(amount).cast("decimal(24, 6)")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a decimal amount to two places (half away from zero) and cast it to double."""
    return F.round(amount, 2).cast("double")
