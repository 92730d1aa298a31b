"""Correlation and least-squares fits with explicit NULL rules.

Spark's ``corr`` raises on a constant series under ANSI mode; these guard the
division so a constant series gives NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Sample Pearson correlation; NULL for fewer than two pairs or a zero spread."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def linear_fit(x: str, y: str) -> dict[str, Column]:
    """Least-squares line ``y = intercept + slope * x`` and its r².

    slope, intercept and r2 are NULL when all x are equal; r2 is also NULL when
    all y are equal. r2 = 1 - SSres/SStot, which for a least-squares line is
    the squared correlation.
    """
    vx, vy, cxy = F.var_pop(x), F.var_pop(y), F.covar_pop(x, y)
    x_varies = vx > 0
    slope = F.when(x_varies, cxy / vx)
    intercept = F.when(x_varies, F.avg(y) - (cxy / vx) * F.avg(x))
    r2 = F.when(x_varies & (vy > 0), (cxy * cxy) / (vx * vy))
    return {"slope": slope, "intercept": intercept, "r2": r2}
