"""Deterministic aggregate expressions that handle edge cases such as empty or constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_mean(score: Column) -> Column:
    """Return the mean of small-magnitude scores, with a result that does not depend on row order.

    Decimal summation is exact, so identical sets of scores tie exactly in rankings and differences.
    """
    return F.try_divide(
        F.sum(score.cast("decimal(28,22)")).cast("double"), F.count(score)
    )


def pearson(x: Column, y: Column, tolerance: float = 0.0) -> Column:
    """Return Pearson's r over rows where both columns are non-null, or null if either is constant on those rows.

    A column counts as constant if its range is at most ``tolerance``. The range is tested instead
    of the variance, which can be slightly above zero due to rounding error.
    """
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    x_varies, y_varies = (
        F.max(col) - F.min(col) > tolerance for col in (paired_x, paired_y)
    )
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(paired_y))
    return F.when(
        x_varies & y_varies, F.when(F.abs(r) > 1 - 1e-14, F.signum(r)).otherwise(r)
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * part, total)
