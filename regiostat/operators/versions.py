"""Tables restated by every snapshot, told apart by the snapshots that hold a value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_order(df: DataFrame, snapshot: str) -> DataFrame:
    """Every snapshot of ``df`` with the one before and after it.

    Returns ``snapshot``, ``previous_snapshot`` and ``next_snapshot``: one row for
    each snapshot that ever landed, so a single window over all of them stays small.
    """
    w = Window.partitionBy(F.lit(0)).orderBy(snapshot)
    days = df.select(snapshot).where(F.col(snapshot).isNotNull()).distinct()
    return days.select(snapshot, F.lag(snapshot).over(w).alias("previous_snapshot"), F.lead(snapshot).over(w).alias("next_snapshot"))


def versions(df: DataFrame, keys: Sequence[str], values: Sequence[str], snapshot: str, order: DataFrame) -> DataFrame:
    """One row for each longest run of successive snapshots that hold a key with equal values.

    ``df`` has at most one row for each key and snapshot, and ``order`` comes from
    :func:`snapshot_order`. ``valid_from`` is the run's first snapshot, ``valid_to``
    the next one after the run, NULL while the version is current. NULL equals NULL,
    in keys and values. A key that vanishes ends its version and starts a new one
    when it returns. All steps share one shuffle by the keys.
    """
    w = Window.partitionBy(*keys).orderBy(snapshot)
    content = F.struct(*values)
    continued = (F.lag("next_snapshot").over(w) == F.col(snapshot)) & F.lag(content).over(w).eqNullSafe(content)
    rows = df.join(F.broadcast(order.select(snapshot, "next_snapshot")), snapshot)
    rows = rows.withColumn("_starts", F.when(continued, 0).otherwise(1))
    return (
        rows.withColumn("_run", F.sum("_starts").over(w))
        .groupBy(*keys, "_run")
        .agg(
            F.min(snapshot).alias("valid_from"),
            F.max_by("next_snapshot", snapshot).alias("valid_to"),
            *[F.first(v).alias(v) for v in values],
        )
        .drop("_run")
    )


def version_at(history: DataFrame, day) -> DataFrame:
    """The rows of ``history`` that were current in the snapshot of ``day``."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
