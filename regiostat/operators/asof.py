"""Join each row to the value last known at its date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_last_known(left: DataFrame, right: DataFrame, key: str, date: str, right_date: str, values: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with ``right_date`` and ``values`` of the latest row of ``right`` on or before ``date``.

    Both sides meet in one window for each key, ordered by date; no row is paired
    with more than one other, however dense either side is. Every left row stays;
    without an earlier right row its new columns are NULL. Right rows without a key
    or date match nothing. Of several right rows with one key and date the one with
    the greatest values counts.
    """
    found = F.struct(right_date, *values)
    known = right.where(F.col(key).isNotNull() & F.col(right_date).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_date).alias("_date"), found.alias("_found")
    )
    asked = left.select(F.col(key).alias("_key"), F.col(date).alias("_date"), F.struct("*").alias("_row"))
    w = Window.partitionBy("_key").orderBy("_date", F.col("_row").isNotNull(), "_found").rowsBetween(Window.unboundedPreceding, 0)
    joined = known.unionByName(asked, allowMissingColumns=True).withColumn("_last", F.last("_found", ignorenulls=True).over(w))
    return joined.where("_row is not null").select("_row.*", *[F.col(f"_last.{c}").alias(c) for c in (right_date, *values)])
