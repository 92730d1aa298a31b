"""What changed between successive case snapshots, record by record, and how many
records any range of snapshots held."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.functions import row_digest
from regiostat.operators.sharing import deal_out
from regiostat.operators.versions import snapshot_order
from regiostat.plans.cases import SNAPSHOT, case_reports
from regiostat.plans.snapshots import snapshot_date
from regiostat.schemas import CASE_COLUMNS
from regiostat.session import work_dir
from regiostat.sources.tables import CASE_REPORTS
from regiostat.streaming.state import state_dir, table_files

# Columns that change with every snapshot although the record stays the same.
PUBLICATION_COLUMNS = ["datenstand", "datenstandiso", "neuerfall", "neuertodesfall", "neugenesen"]
RECORD = [c for c in CASE_COLUMNS if c not in PUBLICATION_COLUMNS]

# 2 ** 15 registers estimate a distinct count with a standard error of about 0.6 percent.
SKETCH_BITS = 15


# 2 ** 20 words of 64 bits mark the digests of changed records: 64 million marks in a table that is small enough to broadcast.
MARK_BITS = 20


def _marked_at() -> tuple[Column, Column]:
    """The word that holds a digest's mark, and the mark's place in it."""
    return F.shiftrightunsigned("_hash1", 64 - MARK_BITS), F.col("_hash2").bitwiseAND(63).cast("int")


def record_changes(reports: DataFrame) -> DataFrame:
    """Records whose number of copies differs between a snapshot and the one before it.

    Every row counts as a copy after its own snapshot and before the next one. Digests
    and counts alone find what differs. Their marks, broadcast, let the other records
    drop out where they are read; the few that share a mark are told apart by content.
    """
    dated = reports.select(snapshot_date(), *RECORD, *row_digest(RECORD))
    order = F.broadcast(snapshot_order(dated, "snapshot_date"))
    times = F.array(
        F.struct(F.when(F.col("previous_snapshot").isNotNull(), F.col("snapshot_date")).alias("at"), F.lit(0).alias("before"), F.lit(1).alias("after")),
        F.struct(F.col("next_snapshot").alias("at"), F.lit(1).alias("before"), F.lit(0).alias("after")),
    )

    def both_sides(rows: DataFrame, *columns: str) -> DataFrame:
        sides = rows.join(order, "snapshot_date").select(*columns, F.explode(times).alias("t"))
        return sides.select(*columns, "t.*").where("at is not null")

    digest = ["_hash1", "_hash2"]
    # Dealt out by digest once; both counts below keep to that.
    digests = deal_out(dated.select("snapshot_date", *digest), *digest)
    counted = digests.groupBy("snapshot_date", *digest).agg(F.count(F.lit(1)).alias("n"))
    differing = (
        both_sides(counted, *digest, "n")
        .groupBy("at", *digest)
        .agg(F.sum((F.col("after") - F.col("before")) * F.col("n")).alias("n"))
        .where("n <> 0")
    )
    word, place = _marked_at()
    marks = differing.select(word.alias("_word"), place.alias("_place")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_marks"))
    changed = dated.withColumn("_word", word).join(F.broadcast(marks), "_word").where(F.getbit("_marks", place) == 1)
    return (
        both_sides(changed, *RECORD)
        .groupBy(F.col("at").alias("snapshot_date"), *RECORD)
        .agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"))
        .where("copies_before <> copies_after")
        .select("snapshot_date", "copies_before", "copies_after", *RECORD)
    )


def snapshot_record_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case records that each snapshot adds, drops or alters against the one before it."""
    return record_changes(case_reports(spark, source_dir))


# ---------------------------------------------------------------- distinct records by range of snapshots


def add_summaries(reports: DataFrame, table_dir: str) -> DataFrame:
    """Summarise the snapshots of ``reports`` that ``table_dir`` lacks, and return all summaries.

    A summary counts a state's rows in one snapshot and holds a mergeable sketch of
    their record ids. Stored snapshots are not read again: the filter on the
    snapshot reaches the scan.
    """
    spark = reports.sparkSession
    try:
        stored = {r[0] for r in spark.read.parquet(table_dir).select(SNAPSHOT).distinct().collect()}
    except AnalysisException:
        stored = set()
    landed = {r[0] for r in reports.select(SNAPSHOT).where(F.col(SNAPSHOT).isNotNull()).distinct().collect()}
    if landed - stored or not stored:
        new = reports.where(F.col(SNAPSHOT).isin(sorted(landed - stored)))
        summaries = new.groupBy(SNAPSHOT, "idbundesland").agg(
            F.hll_sketch_agg("objectid", F.lit(SKETCH_BITS)).alias("ids"), F.count(F.lit(1)).alias("row_count")
        )
        summaries.write.mode("append").parquet(table_dir)
    # A snapshot that two runs added at once still counts once.
    return spark.read.parquet(table_dir).dropDuplicates([SNAPSHOT, "idbundesland"])


def distinct_in_ranges(summaries: DataFrame) -> DataFrame:
    """Distinct records and rows of every state in every range of snapshots, from summaries alone.

    For each first snapshot one window merges the sketches of the later ones as it
    goes, so each range costs one merge.
    """
    dated = summaries.withColumn("snapshot_date", snapshot_date())
    all_days = Window.partitionBy(F.lit(0))
    numbered = dated.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.row_number().over(all_days.orderBy("snapshot_date")).alias("place"),
        F.array_sort(F.collect_list("snapshot_date").over(all_days)).alias("days"),
    )
    growing = Window.partitionBy("idbundesland", "first").orderBy("place")
    merged = (
        dated.join(F.broadcast(numbered), "snapshot_date")
        .select("idbundesland", "place", "days", "ids", "row_count", F.explode(F.sequence(F.lit(1), F.col("place"))).alias("first"))
        .select(
            "idbundesland",
            "first",
            "place",
            "days",
            F.lead("place").over(growing).alias("next_place"),
            F.hll_sketch_estimate(F.hll_union_agg("ids").over(growing)).alias("distinct_objectids"),
            F.sum("row_count").over(growing).alias("row_count"),
        )
    )
    # Until the state's next summary, later ranges hold the same rows.
    ends = F.sequence(F.col("place"), F.coalesce(F.col("next_place") - 1, F.size("days")))
    return merged.select("*", F.explode(ends).alias("end")).select(
        F.element_at("days", F.col("first")).alias("first_snapshot"),
        F.element_at("days", F.col("end")).alias("last_snapshot"),
        "idbundesland",
        "distinct_objectids",
        "row_count",
    )


def distinct_records_by_snapshot_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct case records, and rows, in every range of snapshots."""
    root = state_dir(spark, table_files(source_dir, CASE_REPORTS), work_dir(spark, "record_summaries", source_dir))
    return distinct_in_ranges(add_summaries(case_reports(spark, source_dir), f"{root}/summaries"))


# ---------------------------------------------------------------- expected result in SQL (DuckDB), used by the tests

_RECORD = ", ".join(RECORD)
SNAPSHOT_RECORD_CHANGES_SQL = f"""
with snapshots as (select s, lag(s) over (order by s) as previous from (select distinct cast(datenstandiso as date) as s from case_reports)),
counted as (select cast(datenstandiso as date) as s, {_RECORD}, count(*) as n from case_reports group by all),
sides as (
  select o.s as snapshot_date, 0 as copies_before, n as copies_after, {_RECORD} from counted c join snapshots o on c.s = o.s where o.previous is not null
  union all
  select o.s, n, 0, {_RECORD} from counted c join snapshots o on c.s = o.previous)
select snapshot_date, cast(sum(copies_before) as bigint) as copies_before, cast(sum(copies_after) as bigint) as copies_after, {_RECORD}
from sides group by all having sum(copies_before) <> sum(copies_after)"""
