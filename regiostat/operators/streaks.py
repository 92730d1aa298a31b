"""Runs of consecutive calendar days and gaps between dates, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_runs(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """For every key, the longest run of consecutive calendar days in ``df``.

    ``df`` holds at most one row per (key, date). Gaps and islands: within a
    run, ``date - row_number`` is constant. Ties go to the earliest start.
    Returns key, streak_start, streak_end, days, qualifying_days.

    The window and both aggregations share the hash partitioning on ``key``,
    so the whole operator costs one shuffle.
    """
    by_key = Window.partitionBy(key)
    numbered = df.select(key, date_col).withColumn(
        "_island", F.date_sub(F.col(date_col), F.row_number().over(by_key.orderBy(date_col)))
    )
    runs = numbered.groupBy(key, "_island").agg(
        F.min(date_col).alias("streak_start"),
        F.max(date_col).alias("streak_end"),
        F.count(F.lit(1)).alias("_n"),
    )
    ranked = runs.withColumn("qualifying_days", F.sum("_n").over(by_key)).withColumn(
        "_rank", F.row_number().over(by_key.orderBy(F.desc("_n"), F.asc("streak_start")))
    )
    return ranked.where(F.col("_rank") == 1).select(
        key,
        "streak_start",
        "streak_end",
        F.col("_n").cast("int").alias("days"),
        F.col("qualifying_days").cast("long"),
    )


def date_gaps(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Per key: first and last date, dates present, dates missing in between and
    the longest stretch of consecutive missing days."""
    w = Window.partitionBy(key).orderBy(date_col)
    with_gap = df.select(key, date_col).withColumn(
        "_gap", F.datediff(F.col(date_col), F.lag(date_col).over(w)) - 1
    )
    return with_gap.groupBy(key).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).alias("dates_present"),
        (F.datediff(F.max(date_col), F.min(date_col)) + 1 - F.count(F.lit(1))).cast("long").alias("dates_missing"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )
