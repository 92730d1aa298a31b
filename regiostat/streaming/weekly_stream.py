"""Weekly case totals that stay current as snapshots arrive, and close for good.

Each snapshot adds only its changes. A week closes once reports have moved on far
enough; what arrives for it afterwards goes to a table of late reports. The only
thing remembered between snapshots, beside the totals, is the newest report date
seen, so closed weeks cost nothing however long the stream runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regiostat.operators.rolling import week_start
from regiostat.plans.cases import CHANGED_FLAGS, PUBLISHED_FLAGS, SNAPSHOT, report_date
from regiostat.plans.warehouse import Warehouse
from regiostat.schemas import STAGING_CASES
from regiostat.session import work_dir
from regiostat.sources.tables import CASE_REPORTS
from regiostat.streaming.state import state_dir, table_files

CLOSING_DAYS = 14
KEYS = ["week_start", "idbundesland"]
TOTALS = ["num_cases", "late_rows", "late_cases"]
WEEKLY_CASES = T.StructType(
    [T.StructField("week_start", T.DateType()), T.StructField("idbundesland", T.IntegerType()), *[T.StructField(c, T.LongType()) for c in TOTALS]]
)
LATE = "late_reports_"


def add_snapshot(warehouse: Warehouse, rows: DataFrame, snapshot: str, closing_days: int = CLOSING_DAYS) -> None:
    """Add the rows of one snapshot to the weekly totals and publish these with its late reports.

    All tables change in one commit labelled with the snapshot, and a snapshot that is
    not newer than the last one changes nothing, so a repeated batch counts once.
    """
    last = warehouse.label("weekly_cases")
    if last is not None and snapshot <= last:
        return
    spark, run_id = warehouse.spark, warehouse.new_run_id(snapshot)
    newest_before = warehouse.read("newest_report").first()[0] if last else None
    flags = CHANGED_FLAGS if last else PUBLISHED_FLAGS
    closed = F.date_add("week_start", 7 + closing_days) <= F.lit(newest_before).cast("date")
    dated = (
        rows.withColumn("report_date", report_date())
        .withColumn("week_start", week_start("report_date"))
        .withColumns({"adds": F.col("neuerfall").isin(flags), "late": F.coalesce(closed, F.lit(False))})
    )

    def total(cases, condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), cases)), F.lit(0)).alias

    changes = dated.groupBy(*KEYS).agg(
        total(F.col("anzahlfall"), "adds and not late")("num_cases"),
        total(F.lit(1), "adds and late")("late_rows"),
        total(F.col("anzahlfall"), "adds and late")("late_cases"),
        F.bool_or("adds").alias("adds"),
        F.max("report_date").alias("newest"),
    )
    changes = spark.read.parquet(warehouse.stage(run_id, "changes", changes))
    newest = max(d for d in (newest_before, changes.select(F.max("newest")).first()[0], dt.date.min) if d)
    totals = changes.where("adds").select(*KEYS, *TOTALS)
    if last:
        totals = totals.unionByName(warehouse.read("weekly_cases"))
    tables = {
        "weekly_cases": totals.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS]).to(WEEKLY_CASES).coalesce(1),
        "newest_report": spark.createDataFrame([(newest,)], "newest_report date"),
        f"{LATE}{snapshot}": dated.where("adds and late").select("week_start", *STAGING_CASES.fieldNames()),
    }
    warehouse.publish(run_id, {name: warehouse.stage(run_id, name, df) for name, df in tables.items()}, label=snapshot)


def late_reports(warehouse: Warehouse) -> DataFrame:
    """The case records that came after their week had closed, of all snapshots."""
    found = [location for name, (location, _) in warehouse.current().items() if name.startswith(LATE)]
    return warehouse.spark.read.parquet(*found)


def start_weekly_cases(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    closing_days: int = CLOSING_DAYS,
    file_glob: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``landing_dir`` for case snapshots and keep the weekly totals published.

    Rows of one snapshot must land together. Several snapshots that land at once are
    added in their own order.
    """

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        for (snapshot,) in sorted(batch.select(SNAPSHOT).where(F.col(SNAPSHOT).isNotNull()).distinct().collect()):
            add_snapshot(warehouse, batch.where(F.col(SNAPSHOT) == snapshot), snapshot, closing_days)

    stream = spark.readStream.schema(STAGING_CASES).option("pathGlobFilter", file_glob).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def weekly_cases_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed snapshots and return the weekly totals of every state."""
    table = table_files(source_dir, CASE_REPORTS)
    root = state_dir(spark, table, work_dir(spark, "weekly_cases_stream", source_dir))
    warehouse = Warehouse(spark, f"{root}/warehouse")
    start_weekly_cases(spark, table, warehouse, f"{root}/checkpoint").awaitTermination()
    return warehouse.read("weekly_cases")


# ---------------------------------------------------------------- expected result in SQL (DuckDB), used by the tests

WEEKLY_CASES_STREAM_SQL = """
with newest as (select datenstandiso as s, max(cast(meldedatumiso as date)) as d from case_reports group by 1),
frontier as (select s, max(d) over (order by s rows between unbounded preceding and 1 preceding) as seen, row_number() over (order by s) as place from newest),
contributed as (
  select cast(date_trunc('week', cast(meldedatumiso as date)) as date) as week_start, idbundesland, anzahlfall,
         coalesce(cast(date_trunc('week', cast(meldedatumiso as date)) as date) + 7 <= seen - 14, false) as late
  from case_reports join frontier on datenstandiso = s
  where neuerfall = 1 or neuerfall = case when place = 1 then 0 else -1 end)
select week_start, idbundesland, cast(coalesce(sum(anzahlfall) filter (where not late), 0) as bigint) as num_cases,
       count(*) filter (where late) as late_rows, cast(coalesce(sum(anzahlfall) filter (where late), 0) as bigint) as late_cases
from contributed group by all"""
