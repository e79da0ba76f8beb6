"""Correlation and least-squares fits as ordinary Spark aggregates.

The statistics are built from ``covar_samp`` and ``var_samp``, which Spark computes with
mergeable partial states, so a fit over millions of points, or one fit per group, needs a
single aggregation. A constant input or fewer than two points gives null instead of a
division error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def pearson_r(x, y, digits: int | None = 6) -> Column:
    """Sample Pearson correlation of two columns over rows where both are set.

    Null with fewer than two such rows or when either side is constant.
    """
    x, y = _c(x).cast("double"), _c(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xb), F.stddev_samp(yb)
    r = F.when((sx > 0) & (sy > 0), F.covar_samp(xb, yb) / (sx * sy))
    # Rounding can leave |r| a hair above 1; clamp to the valid range.
    r = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return F.round(r, digits) if digits is not None else r


def pair_count(x, y) -> Column:
    """Number of rows where both columns are set, as a bigint."""
    return F.count(F.when(_c(x).isNotNull() & _c(y).isNotNull(), F.lit(1))).cast("bigint")


def ols_slope(x, y) -> Column:
    """Least-squares slope of ``y`` on ``x``; null for fewer than two points or constant x."""
    x, y = _c(x).cast("double"), _c(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    vx = F.var_samp(xb)
    return F.when(vx > 0, F.covar_samp(xb, yb) / vx)


def ols_intercept(x, y) -> Column:
    """Least-squares intercept matching :func:`ols_slope`."""
    xc, yc = _c(x).cast("double"), _c(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xb, yb = F.when(both, xc), F.when(both, yc)
    return F.avg(yb) - ols_slope(x, y) * F.avg(xb)


def r_squared(x, y) -> Column:
    """Coefficient of determination of the least-squares line (squared correlation).

    Null when ``x`` is constant or there are fewer than two points; 0 when ``y`` is
    constant and ``x`` is not.
    """
    x, y = _c(x).cast("double"), _c(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    vx, vy = F.var_samp(xb), F.var_samp(yb)
    cov = F.covar_samp(xb, yb)
    return (F.when(vx > 0, F.when(vy > 0, (cov * cov) / (vx * vy)).otherwise(F.lit(0.0))))
