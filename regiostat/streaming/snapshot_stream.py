"""Refresh the cases table whenever a newer case snapshot lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regiostat.plans.cases import CASES_TABLE_BUILD_SQL, SNAPSHOT, build_cases, snapshot_rows
from regiostat.plans.quality import Thresholds
from regiostat.plans.refresh import run_daily_refresh
from regiostat.plans.warehouse import Warehouse
from regiostat.schemas import CASES, STAGING_CASES
from regiostat.session import work_dir
from regiostat.sources.tables import CASE_REPORTS
from regiostat.streaming.state import state_dir, table_files


def publish_newest_snapshot(warehouse: Warehouse, batch: DataFrame) -> str | None:
    """Rebuild and publish ``cases`` from the newest snapshot in ``batch`` if it
    is newer than the published one; an older or equal snapshot changes
    nothing, so a replayed batch is harmless. Returns the published snapshot."""
    newest = batch.select(F.max(SNAPSHOT)).first()[0]
    if newest is None:
        return None
    current = warehouse.label("cases")
    if current is not None and newest <= current:
        return None
    run_id = warehouse.new_run_id(newest)
    location = warehouse.stage(run_id, "cases", build_cases(snapshot_rows(batch, newest)).to(CASES), ["district_id", "date"])
    warehouse.publish(run_id, {"cases": location}, label=newest)
    return newest


def start_snapshot_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``landing_dir`` for snapshot files and refresh ``cases`` per batch.

    Rows of one snapshot must land together (in one batch). The file source
    records processed files in the checkpoint, so only newly landed files are
    read after a restart.
    """
    stream = spark.readStream.schema(STAGING_CASES).option("pathGlobFilter", file_glob).parquet(landing_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda batch, _epoch: publish_newest_snapshot(warehouse, batch))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def snapshot_refresh_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed case snapshots, keep ``cases`` at the newest one, and
    return the published table once all landed input is processed."""
    table = table_files(source_dir, CASE_REPORTS)
    root = state_dir(spark, table, work_dir(spark, "snapshot_refresh_stream", source_dir))
    warehouse = Warehouse(spark, f"{root}/warehouse")
    start_snapshot_refresh(spark, table, warehouse, f"{root}/checkpoint").awaitTermination()
    return warehouse.read("cases")


# The final result equals the cases table built from the greatest snapshot.
SNAPSHOT_REFRESH_STREAM_SQL = CASES_TABLE_BUILD_SQL


def start_daily_refresh_stream(
    spark: SparkSession,
    landing_dir: str,
    source_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    thresholds=None,
    file_glob: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Run the full daily refresh (both facts, all checks, joint publish) for the
    newest case snapshot of each batch of landed snapshot files, if it is newer
    than the published one. The batch only names the run date; the refresh
    reads the snapshots from ``source_dir``."""
    limits = thresholds or Thresholds()

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        newest = batch.select(F.max(SNAPSHOT)).first()[0]
        current = warehouse.label("cases")
        if newest is None or (current is not None and newest <= current):
            return
        run_daily_refresh(spark, source_dir, newest, limits, warehouse)

    stream = spark.readStream.schema(STAGING_CASES).option("pathGlobFilter", file_glob).parquet(landing_dir)
    writer = stream.select(SNAPSHOT).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
