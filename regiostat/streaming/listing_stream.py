"""Keep the newest archive link per date while index pages keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regiostat.functions import date_substrings
from regiostat.plans.listing import LISTING_LINKS_SQL
from regiostat.plans.warehouse import Warehouse
from regiostat.session import work_dir
from regiostat.sources.links import dated_links
from regiostat.sources.tables import LISTING_PAGES
from regiostat.streaming.state import state_dir, table_files

LISTING_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)
NEWEST_LINKS = T.StructType([T.StructField("link_date", T.DateType()), T.StructField("href", T.StringType())])


def newest_links_aggregate(pages: DataFrame) -> DataFrame:
    """Per date: the greatest link containing it, and whether some link names it
    as its ``link_date``. Works on batch and streaming pages alike; as a
    streaming aggregation its state holds one running maximum per date."""
    links = dated_links(pages, "page_id")
    days = links.select(
        "href",
        F.date_format("link_date", "yyyy-MM-dd").alias("_named"),
        F.explode(F.array_distinct(date_substrings("href"))).alias("_day"),
    ).where(F.try_to_date("_day", "yyyy-MM-dd").isNotNull())
    return days.groupBy("_day").agg(
        F.max("href").alias("href"), F.max(F.coalesce(F.col("_named") == F.col("_day"), F.lit(False))).alias("_named")
    )


def merge_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Replace the rows of the dates touched by ``updates`` (each carrying the
    running maximum so far) in the published result; other dates are kept."""
    changed = updates.where("_named").select(F.to_date("_day", "yyyy-MM-dd").alias("link_date"), "href")
    try:
        current = warehouse.read("newest_links")
        kept = current.join(changed.select("link_date"), "link_date", "left_anti")
        result = kept.unionByName(changed)
    except LookupError:
        result = changed
    run_id = warehouse.new_run_id("links")
    # One row per calendar date named by any link: small and bounded, so one file. The shuffle
    # lets every part of the stream's state keep its own task; coalesce would read all in one.
    location = warehouse.stage(run_id, "newest_links", result.to(NEWEST_LINKS).repartition(1))
    warehouse.publish(run_id, {"newest_links": location})


def start_listing_watch(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``landing_dir`` for index pages and keep the newest link per date published."""
    pages = spark.readStream.schema(LISTING_PAGES_SCHEMA).option("pathGlobFilter", file_glob).parquet(landing_dir)
    writer = (
        newest_links_aggregate(pages)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _epoch: merge_updates(warehouse, batch))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def listing_watch_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the index pages and return the newest link per date seen so far."""
    table = table_files(source_dir, LISTING_PAGES)
    root = state_dir(spark, table, work_dir(spark, "listing_watch_stream", source_dir))
    warehouse = Warehouse(spark, f"{root}/warehouse")
    start_listing_watch(spark, table, warehouse, f"{root}/checkpoint").awaitTermination()
    try:
        return warehouse.read("newest_links")
    except LookupError:
        return spark.createDataFrame([], NEWEST_LINKS)


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests

_ALL_LINKS_SQL = LISTING_LINKS_SQL
LISTING_WATCH_STREAM_SQL = f"""
with l as ({_ALL_LINKS_SQL}),
d as (select distinct link_date from l where link_date is not null)
select d.link_date, max(l.href) as href
from d join l on contains(l.href, strftime(d.link_date, '%Y-%m-%d'))
group by d.link_date"""
