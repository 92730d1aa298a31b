"""Per-capita rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def per_capita(count: Column | str, population: Column | str, scale: float | None = 100000.0) -> Column:
    """``count`` as double divided by ``population``, then multiplied by ``scale``.

    Divide first, then scale: 14 / 100000 * 100000 is 13.999999999999998, and
    reports must agree to the last bit. A NULL operand gives NULL.
    """
    c = F.col(count) if isinstance(count, str) else count
    p = F.col(population) if isinstance(population, str) else population
    rate = c.cast("double") / p
    return rate * F.lit(float(scale)) if scale is not None else rate
