"""Aggregate and ratio expressions that never raise on empty or flat input.

Sums stay exact in decimal; a ratio casts to double and divides once.
Division goes through ``try_divide`` so a zero denominator gives NULL under
ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(c) -> Column:
    """Exact sum that ignores NULLs and is 0 when nothing is summed."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def nonneg_zero(c) -> Column:
    """Turn ``-0.0`` into ``0.0``; other values are unchanged."""
    return _col(c) + F.lit(0.0)


def safe_ratio(num, den) -> Column:
    """``num / den`` as DOUBLE, NULL when ``den`` is 0 or NULL."""
    return nonneg_zero(F.try_divide(_col(num).cast("double"), _col(den).cast("double")))


def exact(number: float, dtype: str = "decimal(9,6)") -> Column:
    """A limit such as 0.001 as the decimal that it is written as, for comparing with exact sums."""
    return F.lit(str(number)).cast(dtype)


def exact_mean(c) -> Column:
    """Mean of the non-NULL values: exact sum over count, as DOUBLE."""
    return F.try_divide(F.sum(_col(c)).cast("double"), F.count(_col(c)))


# Decimal places kept in a correlation: far below any meaningful digit, and
# enough to turn floating noise around an exact 0 (e.g. -4e-18) into 0.
CORRELATION_DIGITS = 12


def pearson(x, y, min_pairs: int = 2) -> Column:
    """Pearson correlation of paired values as an aggregate.

    Only pairs with both values present count.  NULL when there are fewer
    than ``min_pairs`` pairs or either side is constant, so a flat series
    never divides by zero.  Rounded to ``CORRELATION_DIGITS`` places.
    """
    x0, y0 = _col(x).cast("double"), _col(y).cast("double")
    both = x0.isNotNull() & y0.isNotNull()
    xc, yc = F.when(both, x0), F.when(both, y0)
    varying = (F.min(xc) < F.max(xc)) & (F.min(yc) < F.max(yc))
    corr = F.try_divide(F.covar_pop(xc, yc), F.sqrt(F.var_pop(xc) * F.var_pop(yc)))
    return F.when((F.count(xc) >= min_pairs) & varying, nonneg_zero(F.round(corr, CORRELATION_DIGITS)))


def slope_and_r2(x, y, window: WindowSpec | None = None) -> tuple[Column, Column]:
    """Least-squares slope of ``y`` on ``x`` and its r-squared.

    Aggregates over a group, or over ``window`` when given (each statistic
    then repeats on every row of the window partition).  A single point
    (or constant ``x``) gives NULL for both; a flat ``y`` over several
    ``x`` gives slope 0 and r-squared 1.
    """

    def agg(c: Column) -> Column:
        return c.over(window) if window is not None else c

    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    var_x, var_y, cov = agg(F.var_pop(xc)), agg(F.var_pop(yc)), agg(F.covar_pop(xc, yc))
    x_varies = agg(F.min(xc)) < agg(F.max(xc))
    y_varies = agg(F.min(yc)) < agg(F.max(yc))
    slope = F.when(x_varies, nonneg_zero(F.try_divide(cov, var_x)))
    r2 = F.when(
        x_varies,
        F.when(y_varies, F.try_divide(cov * cov, var_x * var_y)).otherwise(F.lit(1.0)),
    )
    return slope, r2
