"""Joins of facts to small dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact to a dimension, broadcasting the dimension only when its size
    is checked to be small; otherwise the planner's shuffle join (with AQE's
    runtime re-planning and skew splitting) takes over.

    With ``how='left'`` unmatched and NULL keys stay, with NULL dimension columns.
    """
    if has_at_most_rows(dim, max_broadcast_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
