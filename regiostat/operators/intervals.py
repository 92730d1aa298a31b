"""Periods of time: building them from single days, and finding those that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_days(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Every longest run of consecutive calendar days of a key as ``key, start, end``.

    ``df`` holds at most one row for each key and date.
    """
    numbered = df.select(
        key, date_col, F.date_sub(F.col(date_col), F.row_number().over(Window.partitionBy(key).orderBy(date_col))).alias("_run")
    )
    return numbered.groupBy(key, "_run").agg(F.min(date_col).alias("start"), F.max(date_col).alias("end")).drop("_run")


def overlapping_pairs(periods: DataFrame, scope: str, key: str, bin_days: int = 28) -> DataFrame:
    """Pairs of periods of different keys in one scope that share at least one day.

    ``periods`` has ``scope, key, start, end``, both ends included. Periods meet in
    the time bins that they touch, so only neighbours in time are compared, and a
    busy scope is spread over its bins. A pair that meets in several bins counts
    only in the one where its overlap starts. The smaller key comes first. Rows
    without a scope, a key or an end match nothing.
    """
    first, last = (F.floor(F.unix_date(c) / bin_days) for c in ("start", "end"))
    binned = periods.where(" and ".join(f"`{c}` is not null" for c in (scope, key, "start", "end"))).withColumn(
        "_bin", F.explode(F.sequence(first, last))
    )
    sides = [
        binned.select(scope, "_bin", *[F.col(c).alias(f"{c}_{side}") for c in (key, "start", "end")]) for side in ("a", "b")
    ]
    overlap_start, overlap_end = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    pairs = sides[0].join(sides[1], [scope, "_bin"]).where(F.col(f"{key}_a") < F.col(f"{key}_b"))
    return (
        pairs.where((overlap_start <= overlap_end) & (F.floor(F.unix_date(overlap_start) / bin_days) == F.col("_bin")))
        .withColumn("overlap_days", F.datediff(overlap_end, overlap_start) + 1)
        .drop("_bin")
    )
