"""Ratios and correlations that return null when undefined, instead of raising in ANSI mode."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regr_sxx, regr_sxy, regr_syy, sqrt, try_divide, when

from tallyhouse.functions import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding, returning null when ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


class BivariateStats(NamedTuple):
    """Centred sums of squares and cross-products of two variables."""

    xx: Column
    yy: Column
    xy: Column

    def correlation(self) -> Column:
        """Return the Pearson correlation, or null if either variable is constant."""
        return clamp(try_divide(self.xy, sqrt(self.xx * self.yy)), -1.0, 1.0)

    def slope(self) -> Column:
        """Return the slope of the least-squares regression of y on x, or null if x is constant."""
        return try_divide(self.xy, self.xx)


def bivariate_stats(x: ColumnOrName, y: ColumnOrName) -> BivariateStats:
    """Aggregate sums of squares and cross-products over rows where both values are non-null.

    Merging partial aggregates leaves a tiny variance even on a constant column, so constant columns are detected by
    comparing min and max.
    """
    x, y = as_column(x), as_column(y)
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    x_varies = F.min(paired_x) < F.max(paired_x)
    y_varies = F.min(paired_y) < F.max(paired_y)
    return BivariateStats(
        xx=when(x_varies, regr_sxx(y, x)).otherwise(0.0),
        yy=when(y_varies, regr_syy(y, x)).otherwise(0.0),
        xy=when(x_varies & y_varies, regr_sxy(y, x)).otherwise(0.0),
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate the Pearson correlation, returning null for fewer than two non-null pairs or a constant column."""
    return bivariate_stats(x, y).correlation()
