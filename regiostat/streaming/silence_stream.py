"""Alarms for districts that stop reporting, raised while other districts go on.

Each district keeps its last report date and a timer. The timer runs in the time of
the reports, not of the clock: it goes off once any district's reports have
reached the last day of the silence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from regiostat.plans.cases import SNAPSHOT, case_reports, district_key, report_date, resolve_snapshot
from regiostat.schemas import STAGING_CASES
from regiostat.session import work_dir
from regiostat.sources.tables import CASE_REPORTS
from regiostat.streaming.state import state_dir, table_files

SILENT_DAYS = 7
MILLIS_PER_DAY = 86_400_000
# Days count from 1970-01-01. The same alarm comes again with `resumed` when the district reports again.
EVENTS = "district_id int, last_report int, resumed int"
ALARMS = T.StructType(
    [T.StructField("district_id", T.IntegerType()), *[T.StructField(c, T.DateType()) for c in ("last_report_date", "alarm_date", "resumed_on")]]
)


def silences(reports: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Events of silent districts from a stream of case records; rows of one report date arrive together."""

    def distinct_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop_duplicates()

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        events = []
        if state.hasTimedOut:
            events.append((key[0], last, None))
        else:
            for day in sorted({int(d) for batch in batches for d in batch["day"].unique()}):
                if last is not None and day > last + silent_days:
                    events.append((key[0], last, day))
                last = day if last is None else max(last, day)
            state.update((last,))
            # A timer goes off when the stream has moved past it.
            state.setTimeoutTimestamp((last + silent_days) * MILLIS_PER_DAY - 1)
        yield pd.DataFrame(events, columns=["district_id", "last_report", "resumed"]).astype("Int32")

    days = reports.select(district_key().alias("district_id"), F.unix_date(report_date()).alias("day")).where("district_id is not null and day is not null")
    # Each task passes on a district's day once, so a busy district doesn't fill one task.
    seen = days.mapInPandas(distinct_days, "district_id int, day int").withColumn("reached", F.timestamp_seconds(F.col("day").cast("long") * 86_400))
    grouped = seen.withWatermark("reached", "0 seconds").groupBy("district_id")
    return grouped.applyInPandasWithState(follow, EVENTS, "last_report int", "append", GroupStateTimeout.EventTimeTimeout)


def start_silence_watch(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    snapshot: str | None = None,
    silent_days: int = SILENT_DAYS,
    file_glob: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``landing_dir`` for case records (of one ``snapshot``, if given) and append events to ``out_dir``."""
    stream = spark.readStream.schema(STAGING_CASES).option("pathGlobFilter", file_glob).parquet(landing_dir)
    if snapshot is not None:
        stream = stream.where(F.col(SNAPSHOT) == snapshot)
    writer = silences(stream, silent_days).writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)


def read_alarms(spark: SparkSession, out_dir: str, silent_days: int = SILENT_DAYS) -> DataFrame:
    """One row for each alarm raised so far."""
    events = spark.read.schema(EVENTS).parquet(out_dir)
    alarms = events.groupBy("district_id", "last_report").agg(F.max("resumed").alias("resumed"))
    return alarms.select(
        "district_id",
        F.date_from_unix_date("last_report").alias("last_report_date"),
        F.date_from_unix_date(F.col("last_report") + silent_days).alias("alarm_date"),
        F.date_from_unix_date("resumed").alias("resumed_on"),
    ).to(ALARMS)


def silent_district_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the latest snapshot's case records and return the alarms of silent districts."""
    table, snapshot = table_files(source_dir, CASE_REPORTS), resolve_snapshot(case_reports(spark, source_dir), None)
    root = state_dir(spark, table, work_dir(spark, "silent_district_alarms", source_dir, snapshot))
    start_silence_watch(spark, table, f"{root}/events", f"{root}/checkpoint", snapshot).awaitTermination()
    return read_alarms(spark, f"{root}/events")


# ---------------------------------------------------------------- expected result in SQL (DuckDB), used by the tests

SILENT_DISTRICT_ALARMS_SQL = """
with days as (
  select distinct cast(idlandkreis as integer) as district_id, cast(meldedatumiso as date) as day
  from case_reports where datenstandiso = (select max(datenstandiso) from case_reports)),
following as (select *, lead(day) over (partition by district_id order by day) as next_day from days)
select district_id, day as last_report_date, day + 7 as alarm_date, next_day as resumed_on
from following where coalesce(next_day > day + 7, true) and day + 7 <= (select max(day) from days)"""
