"""A path-based warehouse with all-or-nothing publishing.

Each run writes its tables into a new run folder; nothing there is visible to
readers. Publishing appends one small marker file that names the run folder of
every published table, so several tables are published together or not at
all, and a failed or half-written run never replaces what readers see. A
Spark ``overwrite`` deletes the old data before writing the new, which is why
published tables are never overwritten in place.

Readers resolve each table to the location of its newest marker.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.session import work_dir

MARKERS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


class Warehouse:
    """Tables below ``root``: run folders with staged tables and an append-only marker log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def markers_path(self) -> str:
        return f"{self.root}/_published"

    def new_run_id(self, label: str = "") -> str:
        return f"{time.time_ns() // 1000:020d}-{label or 'run'}-{uuid.uuid4().hex[:8]}"

    def run_location(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def stage(self, run_id: str, table: str, df: DataFrame, sort_by: list[str] | None = None) -> str:
        """Write ``df`` into the run folder (never over an existing folder)."""
        location = self.run_location(run_id, table)
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(location)
        return location

    def publish(self, run_id: str, locations: dict[str, str], label: str = "") -> None:
        """Make the staged tables current, together: one marker file, one commit."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        # Markers count up from the last one, so a driver whose clock is behind still publishes the newest tables.
        earlier = self.markers()
        seq = 1 + ((earlier.agg(F.max("seq")).first()[0] or 0) if earlier is not None else 0)
        rows = [(seq, run_id, name, loc, label, now) for name, loc in locations.items()]
        self.spark.createDataFrame(rows, MARKERS).coalesce(1).write.mode("append").parquet(self.markers_path)

    def markers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MARKERS).parquet(self.markers_path)
        except AnalysisException:
            return None

    def current(self) -> dict[str, tuple[str, str]]:
        """``table -> (location, label)`` of the newest published version of each table."""
        markers = self.markers()
        if markers is None:
            return {}
        latest = markers.groupBy("table_name").agg(F.max_by(F.struct("location", "label"), F.struct("seq", "run_id")).alias("m")).collect()
        return {r.table_name: (r.m.location, r.m.label) for r in latest}

    def publish_again(self, label: str) -> None:
        """Make the newest tables that were published under ``label`` current once more."""
        earlier = self.markers().where(F.col("label") == label)
        run_id, locations = None, {}
        for r in earlier.groupBy("table_name").agg(F.max_by(F.struct("run_id", "location"), "seq").alias("m")).collect():
            run_id, locations[r.table_name] = r.m.run_id, r.m.location
        self.publish(run_id, locations, label=label)

    def read(self, table: str) -> DataFrame:
        current = self.current()
        if table not in current:
            raise LookupError(f"table {table} has not been published under {self.root}")
        return self.spark.read.parquet(current[table][0])

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every published table as a temporary view of this session,
        so analysts can query the current tables with Spark SQL."""
        names = []
        for table, (location, _) in sorted(self.current().items()):
            self.spark.read.parquet(location).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    def label(self, table: str) -> str | None:
        entry = self.current().get(table)
        return entry[1] if entry else None


def warehouse_for(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """The warehouse that the jobs over ``source_dir`` publish to, below the
    shared work folder unless ``root`` is given."""
    return Warehouse(spark, root or work_dir(spark, "warehouse", source_dir))


def replace_table(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    sort_by: list[str] | None = None,
    label: str = "",
) -> DataFrame:
    """Replace one published table as a whole: stage it in a new run folder,
    publish it, and return the stored rows. A failed build publishes nothing."""
    run_id = warehouse.new_run_id(table)
    location = warehouse.stage(run_id, table, df, sort_by)
    warehouse.publish(run_id, {table: location}, label=label)
    return warehouse.spark.read.parquet(location)
