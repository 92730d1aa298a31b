"""Trailing sums over time series keyed by district (or any partition key).

A time series here is a fact ordered by date within a key; missing days are
not filled. After the daily aggregation a key holds at most one row per
calendar day, so every window partition is bounded by the calendar, not by the
data volume: a hot district with a third of all raw rows still yields one row
per day here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def rolling_row_sum(
    df: DataFrame, value: str, partition_by: Sequence[str], order_by: str, rows: int, out: str
) -> DataFrame:
    """Sum of ``value`` over the current row and the ``rows - 1`` rows before it.

    Rows, not days: a missing date does not shorten the frame. Frames at the
    start are shorter and still give a value; NULLs are ignored and an
    all-NULL frame gives NULL. A row without a date comes last.
    """
    w = Window.partitionBy(*_cols(partition_by)).orderBy(F.asc_nulls_last(order_by)).rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.sum(value).over(w))


def rolling_day_sum(
    df: DataFrame, value: str, partition_by: Sequence[str], date_col: str, days: int, out: str
) -> DataFrame:
    """Sum of ``value`` over rows dated from ``date - (days - 1)`` to ``date``."""
    w = (
        Window.partitionBy(*_cols(partition_by))
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-(days - 1), 0)
    )
    return df.withColumn(out, F.sum(value).over(w))


def running_total(df: DataFrame, value: str, partition_by: Sequence[str], order_by: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` up to and including the current row.

    NULL until the first non-NULL value, then carried over NULL rows. NULL
    partition keys form one partition of their own.
    """
    w = (
        Window.partitionBy(*_cols(partition_by))
        .orderBy(F.col(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.sum(value).over(w))


def value_days_before(
    df: DataFrame, value: str, partition_by: Sequence[str], date_col: str, days: int, out: str
) -> DataFrame:
    """``value`` of the same key's row dated exactly ``days`` earlier, else NULL.

    A one-day range frame instead of a self-join: it reuses the partitioning
    of the earlier windows on the same key and shuffles nothing.
    """
    w = (
        Window.partitionBy(*_cols(partition_by))
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-days, -days)
    )
    return df.withColumn(out, F.first(value).over(w))


def calendar_window_totals(
    df: DataFrame,
    value: str,
    date_col: str,
    days: int,
    out: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Trailing ``days``-day totals per ``keys`` for every date present in ``df``.

    Each row contributes its value (NULL as 0) to the ``days`` dates it
    covers; the contributions are summed per target date. This spreads the
    work over the cluster even when ``keys`` is empty (a nationwide total),
    where a window would pull every row into one task. A row's contribution to
    its own date tells which dates are present, so ``df`` is read once.
    """
    contributions = df.where(F.col(date_col).isNotNull()).select(
        *keys,
        date_col,
        F.coalesce(F.col(value).cast("long"), F.lit(0)).alias("_v"),
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_later"),
    )
    totals = contributions.groupBy(*keys, F.date_add(date_col, F.col("_later")).alias(date_col)).agg(
        F.sum("_v").alias(out), F.min("_later").alias("_nearest")
    )
    return totals.where("_nearest = 0").drop("_nearest")


def week_start(date_col: str | Column) -> Column:
    """Monday on or before the date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_trunc("week", c).cast("date")
