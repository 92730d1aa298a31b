"""Dealing rows out to tasks before they are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` together, in as many partitions as the session's shuffles have.

    For keys that hardly repeat: counting them where they are read would fill those
    tasks' memory and save nothing. The number is given, since adaptive execution would
    merge partitions by their compressed size, far below what counting them takes.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
