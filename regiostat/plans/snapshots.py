"""Reports over the raw rows of the case snapshots: feed monitoring, the
source's change flags, repeated rows and corrections between snapshots.

They aggregate with a partial (map-side) step first, so the hot district or a
hot age group never concentrates raw rows in one task. Where nearly all keys
differ, only ids or digests of the rows are shuffled, and then counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.functions import row_digest, strict_date
from regiostat.operators.joins import join_dimension
from regiostat.operators.sharing import deal_out
from regiostat.plans.cases import (
    CHANGED_FLAGS,
    PUBLISHED_FLAGS,
    SNAPSHOT,
    case_reports,
    district_key,
    report_date,
    resolve_snapshot,
    snapshot_rows,
)
from regiostat.plans.vaccinations import file_rows, keyed_rows, place_is_reported, resolve_file_date, vaccination_reports
from regiostat.schemas import CASE_COLUMNS, STAGING_CASES
from regiostat.sources.tables import two_latest_values


def snapshot_date() -> Column:
    """The snapshot's date, read strictly from ``datenstandiso``."""
    return strict_date(SNAPSHOT, "snapshot date").alias("snapshot_date")


def flagged_sum(value: str, flag: str, flags: list[int]) -> Column:
    """Sum of ``value`` over rows whose ``flag`` is in ``flags``; 0 when none qualify."""
    return F.coalesce(F.sum(F.when(F.col(flag).isin(flags), F.col(value))), F.lit(0)).cast("long")


def _latest_rows(spark: SparkSession, source_dir: str, snapshot: str | None) -> DataFrame:
    reports = case_reports(spark, source_dir)
    return snapshot_rows(reports, resolve_snapshot(reports, snapshot))


def cases_by_age_sex(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Published cases, deaths and recoveries of one snapshot by age group and sex."""
    rows = _latest_rows(spark, source_dir, snapshot)
    return rows.groupBy("altersgruppe", "geschlecht").agg(
        flagged_sum("anzahlfall", "neuerfall", PUBLISHED_FLAGS).alias("cases"),
        flagged_sum("anzahltodesfall", "neuertodesfall", PUBLISHED_FLAGS).alias("deaths"),
        flagged_sum("anzahlgenesen", "neugenesen", PUBLISHED_FLAGS).alias("recovered"),
        F.count(F.lit(1)).alias("rows"),
    )


def case_fatality_by_age_group(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Share of published cases that died, per age group."""
    rows = _latest_rows(spark, source_dir, snapshot)
    totals = rows.groupBy("altersgruppe").agg(
        flagged_sum("anzahlfall", "neuerfall", PUBLISHED_FLAGS).alias("cases"),
        flagged_sum("anzahltodesfall", "neuertodesfall", PUBLISHED_FLAGS).alias("deaths"),
    )
    return totals.withColumn(
        "fatality", F.when(F.col("cases") != 0, F.col("deaths").cast("double") / F.col("cases"))
    )


def reporting_delay_distribution(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Days from disease onset to report, for published cases with a known onset."""
    rows = _latest_rows(spark, source_dir, snapshot).where(
        (F.col("isterkrankungsbeginn") == 1)
        & F.col("neuerfall").isin(PUBLISHED_FLAGS)
        & F.col("meldedatumiso").isNotNull()
        & F.col("refdatumiso").isNotNull()
    )
    delays = rows.select(
        F.datediff(report_date(), strict_date("refdatumiso", "onset date")).cast("int").alias("delay_days"),
        "anzahlfall",
    )
    per_delay = delays.groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("anzahlfall"), F.lit(0)).cast("long").alias("cases")
    )
    # The total over all delays is a scalar subquery over the (small) per-delay result.
    total = per_delay.select(F.sum("cases")).scalar()
    return per_delay.withColumn("share", F.when(total != 0, F.col("cases").cast("double") / total))


def late_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot and district, new cases whose report date is more than a day old."""
    rows = case_reports(spark, source_dir).where(F.col("neuerfall") == 1)
    dated = rows.select(
        SNAPSHOT, report_date().alias("report_date"), district_key().alias("district_id"), "anzahlfall"
    ).where(F.datediff(strict_date(SNAPSHOT, "snapshot date"), F.col("report_date")) > 1)
    return dated.groupBy(SNAPSHOT, "district_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("anzahlfall"), F.lit(0)).cast("long").alias("late_cases"),
        F.min("report_date").alias("oldest_report_date"),
    ).select(snapshot_date(), "district_id", "late_rows", "late_cases", "oldest_report_date")


def new_reports_per_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases and deaths newly reported (or withdrawn) in each snapshot, per district."""
    rows = case_reports(spark, source_dir).select(
        SNAPSHOT, district_key().alias("district_id"), "anzahlfall", "neuerfall", "anzahltodesfall", "neuertodesfall"
    )
    return rows.groupBy(SNAPSHOT, "district_id").agg(
        flagged_sum("anzahlfall", "neuerfall", CHANGED_FLAGS).alias("new_cases"),
        flagged_sum("anzahltodesfall", "neuertodesfall", CHANGED_FLAGS).alias("new_deaths"),
    ).select(snapshot_date(), "district_id", "new_cases", "new_deaths")


def snapshot_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, totals and NULL counts of every case snapshot and vaccination file."""
    cases = case_reports(spark, source_dir).groupBy(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("anzahlfall").cast("long").alias("total"),
        F.count_if(F.col("anzahlfall").isNull()).alias("null_counts"),
    ).select(F.lit("cases").alias("dataset"), snapshot_date(), "row_count", "total", "null_counts")
    vaccinations = vaccination_reports(spark, source_dir).groupBy("file_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("anzahl").cast("long").alias("total"),
        F.count_if(F.col("anzahl").isNull()).alias("null_counts"),
    ).select(F.lit("vaccinations").alias("dataset"), F.col("file_date").alias("snapshot_date"), "row_count", "total", "null_counts")
    return cases.unionByName(vaccinations)


def repeated_case_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows (all 21 columns equal, NULL equal to NULL) per snapshot.

    Only a digest of each row is shuffled, once. It is dealt out before counting: nearly
    all rows differ, so counting them in the reading tasks first would fill their memory.
    """
    place = [SNAPSHOT, "_hash1", "_hash2"]
    digests = case_reports(spark, source_dir).select(SNAPSHOT, *row_digest(CASE_COLUMNS))
    copies = deal_out(digests, *place).groupBy(*place).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(SNAPSHOT).agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_n") - 1).alias("extra_copies"),
        F.count_if(F.col("_n") > 1).alias("repeated_rows"),
    ).select(snapshot_date(), "row_count", "distinct_rows", "extra_copies", "repeated_rows")


def objectid_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record ids that occur more than once in a snapshot with differing contents.

    Digests stand for the contents. The rows of an id are dealt to one task, which
    counts its versions and then the id's rows without another shuffle.
    """
    rows = case_reports(spark, source_dir).where(F.col("objectid").isNotNull())
    digests = rows.select(SNAPSHOT, "objectid", "anzahlfall", *row_digest(CASE_COLUMNS))
    versions = (
        deal_out(digests, SNAPSHOT, "objectid")
        .groupBy(SNAPSHOT, "objectid", "_hash1", "_hash2")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("anzahlfall").alias("anzahlfall"))
    )
    per_id = versions.groupBy(SNAPSHOT, "objectid").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("anzahlfall").alias("min_anzahlfall"),
        F.max("anzahlfall").alias("max_anzahlfall"),
    )
    return per_id.where(F.col("versions") > 1).select(
        snapshot_date(), "objectid", "rows", "versions", "min_anzahlfall", "max_anzahlfall"
    )


def approx_distinct_case_records(spark: SparkSession, source_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct record ids per snapshot and state (HyperLogLog++), with exact row counts.

    Each group keeps a fixed-size sketch, so memory does not grow with the feed.
    """
    rows = case_reports(spark, source_dir)
    return rows.groupBy(SNAPSHOT, "idbundesland").agg(
        F.approx_count_distinct("objectid", rsd).alias("distinct_objectids"),
        F.count(F.lit(1)).alias("rows"),
    ).select(snapshot_date(), "idbundesland", "distinct_objectids", "rows")


def case_age_state_cube(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Published cases of one snapshot for every combination of state and age group,
    with all subtotals (a cube)."""
    rows = _latest_rows(spark, source_dir, snapshot)
    cube = rows.cube("idbundesland", "altersgruppe").agg(
        flagged_sum("anzahlfall", "neuerfall", PUBLISHED_FLAGS).alias("cases"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "state_age")
        .when(F.col("_level") == 1, "state")
        .when(F.col("_level") == 2, "age")
        .otherwise("all")
    )
    return cube.select(level.alias("grouped_by"), "idbundesland", "altersgruppe", "cases", "rows")


def _profile_columns(reports: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    rows = reports.select(F.col(SNAPSHOT).alias("_snapshot"), *[F.col(c).cast(value_type).alias(c) for c in columns])
    long_form = rows.unpivot("_snapshot", columns, "column_name", "_value")
    return _count_values(long_form)


def _count_values(long_form: DataFrame) -> DataFrame:
    per_value = long_form.groupBy("_snapshot", "column_name", "_value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("_snapshot", "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("_value").alias("distinct_count"),
    )


def case_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count and exact distinct count of every column of every snapshot.

    Columns are unpivoted to (column, value) and counted per distinct value
    first (with a map-side step); integer and text columns are unpivoted
    separately so values keep their own type, and text is compared exactly.
    Record ids hardly repeat, so they are dealt out before they are counted: each
    task then holds its share of them, and the reading tasks hold none.
    """
    reports = case_reports(spark, source_dir)
    integers = [f.name for f in STAGING_CASES.fields if not isinstance(f.dataType, T.StringType) and f.name != "objectid"]
    texts = [f.name for f in STAGING_CASES.fields if isinstance(f.dataType, T.StringType)]
    ids = reports.select(F.col(SNAPSHOT).alias("_snapshot"), F.col("objectid").alias("_value"))
    ids = deal_out(ids, "_snapshot", "_value").withColumn("column_name", F.lit("objectid"))
    profile = _profile_columns(reports, integers, "bigint").unionByName(_profile_columns(reports, texts, "string"))
    profile = profile.unionByName(_count_values(ids))
    return profile.select(
        strict_date("_snapshot", "snapshot date").alias("snapshot_date"), "column_name", "null_count", "distinct_count"
    )


def snapshot_corrections(
    spark: SparkSession, source_dir: str, before: str | None = None, after: str | None = None
) -> DataFrame:
    """Daily district case totals that changed between two snapshots.

    Both snapshots are aggregated in one pass: each row adds to the 'before' or
    'after' total of its key, so the comparison needs no join.
    """
    reports = case_reports(spark, source_dir)
    if before is None or after is None:
        before, after = two_latest_values(reports, SNAPSHOT)
    rows = reports.where(F.col(SNAPSHOT).isin(before, after)).select(
        SNAPSHOT, report_date().alias("date"), district_key().alias("district_id"), "anzahlfall"
    )
    totals = rows.groupBy("date", "district_id").agg(
        F.sum(F.when(F.col(SNAPSHOT) == before, F.col("anzahlfall"))).alias("num_cases_before"),
        F.sum(F.when(F.col(SNAPSHOT) == after, F.col("anzahlfall"))).alias("num_cases_after"),
    )
    changed = totals.where(~F.col("num_cases_before").eqNullSafe(F.col("num_cases_after")))
    return changed.withColumn(
        "difference",
        F.coalesce("num_cases_after", F.lit(0)) - F.coalesce("num_cases_before", F.lit(0)),
    )


def case_snapshot_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the change flags: start from the first snapshot's published records
    and, for each later snapshot in order, remove ids flagged -1 and add ids
    flagged 1. Lists every (snapshot, id) of each replayed state and whether
    that snapshot itself publishes the id.

    Per record id, the rows of its snapshots are ordered; each carries the
    membership after that snapshot (the latest add or remove so far). A
    member row stands for its own snapshot and the following ones in which
    the id has no row, so it is expanded up to the id's next row. One window
    per id, no arrays: the work is proportional to the output.
    """
    rows = case_reports(spark, source_dir).where(F.col("objectid").isNotNull())
    # The snapshot list is one value per landed day: resolve it once and keep
    # it as a small literal table instead of rescanning the reports per use.
    days = sorted(r[0] for r in rows.select(SNAPSHOT).distinct().collect())
    indexed = spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)], f"{SNAPSHOT} string, _idx int")

    flags = rows.groupBy("objectid", SNAPSHOT).agg(
        F.max(F.col("neuerfall").isin(PUBLISHED_FLAGS)).alias("_published"),
        F.max(F.col("neuerfall") == 1).alias("_added"),
        F.max(F.col("neuerfall") == -1).alias("_removed"),
    )
    flags = join_dimension(flags, indexed, SNAPSHOT, "inner")
    event = (
        F.when(F.col("_idx") == 1, F.when(F.col("_published"), F.lit(True)))
        .when(F.col("_added"), F.lit(True))
        .when(F.col("_removed"), F.lit(False))
    )
    by_id = Window.partitionBy("objectid").orderBy("_idx")
    # Membership after this snapshot: the latest flag event so far.
    per_id = flags.withColumn(
        "_member", F.last(event, ignorenulls=True).over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_next", F.lead("_idx").over(by_id))
    # A member row stands for its own snapshot and the following snapshots
    # without a row of this id, up to the id's next row.
    spans = per_id.where(F.col("_member")).select(
        "objectid",
        "_idx",
        "_published",
        F.explode(F.sequence(F.col("_idx"), F.coalesce(F.col("_next") - 1, F.lit(len(days))))).alias("_k"),
    )
    replayed = spans.select(
        "objectid",
        F.col("_k").alias("_idx"),
        ((F.col("_k") == F.col("_idx")) & F.col("_published")).alias("present_in_snapshot"),
    )
    with_date = join_dimension(replayed, indexed, "_idx", "inner")
    return with_date.select(
        strict_date(SNAPSHOT, "snapshot date").alias("snapshot_date"), "objectid", "present_in_snapshot"
    )


# ---------------------------------------------------------------- vaccination files


def vaccination_dose_mix_daily(spark: SparkSession, source_dir: str, file_date=None) -> DataFrame:
    """Nationwide doses per day split by dose type, for one vaccination file."""
    reports = vaccination_reports(spark, source_dir)
    rows = file_rows(reports, resolve_file_date(reports, file_date)).where(place_is_reported())
    t = F.col("impfschutz")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("anzahl"))), F.lit(0)).cast("long")

    other = ~t.isin(1, 2, 3) | t.isNull()
    daily = rows.groupBy(strict_date("impfdatum", "vaccination date").alias("vaccination_date")).agg(
        total(t == 1).alias("incomplete"),
        total(t == 2).alias("complete"),
        total(t == 3).alias("booster"),
        total(other).alias("other"),
    )
    return daily.withColumn("total", F.col("incomplete") + F.col("complete") + F.col("booster") + F.col("other"))


def vaccinations_by_age_group(spark: SparkSession, source_dir: str, file_date=None) -> DataFrame:
    """Doses per date, place, age group and dose type (the fact sums age groups away)."""
    reports = vaccination_reports(spark, source_dir)
    rows = keyed_rows(file_rows(reports, resolve_file_date(reports, file_date)), "altergruppe")
    return rows.groupBy(
        "vaccination_date",
        "district_id",
        F.col("altergruppe").alias("age_group"),
        F.col("impfschutz").alias("vaccination_type"),
    ).agg(F.sum("anzahl").alias("doses"), F.count(F.lit(1)).alias("rows"))


def vaccination_file_corrections(spark: SparkSession, source_dir: str, before=None, after=None) -> DataFrame:
    """Daily district dose counts that differ between two vaccination files.

    Both files are aggregated in one pass into before/after columns.
    """
    reports = vaccination_reports(spark, source_dir)
    if before is None or after is None:
        before, after = two_latest_values(reports, "file_date")
    rows = keyed_rows(reports.where(F.col("file_date").isin(before, after)), "file_date")
    cols = []
    for t, name in ((2, "complete"), (3, "booster"), (1, "incomplete")):
        for side, date in (("before", before), ("after", after)):
            cols.append(
                F.sum(F.when((F.col("file_date") == F.lit(date)) & (F.col("impfschutz") == t), F.col("anzahl"))).alias(
                    f"{name}_{side}"
                )
            )
    totals = rows.groupBy("vaccination_date", "district_id").agg(*cols)
    same = (
        F.col("complete_before").eqNullSafe(F.col("complete_after"))
        & F.col("booster_before").eqNullSafe(F.col("booster_after"))
        & F.col("incomplete_before").eqNullSafe(F.col("incomplete_after"))
    )
    return totals.where(~same)


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests

_LATEST = "datenstandiso = (select max(datenstandiso) from case_reports)"

CASES_BY_AGE_SEX_SQL = f"""
select altersgruppe, geschlecht,
       cast(coalesce(sum(case when neuerfall in (0, 1) then anzahlfall end), 0) as bigint) as cases,
       cast(coalesce(sum(case when neuertodesfall in (0, 1) then anzahltodesfall end), 0) as bigint) as deaths,
       cast(coalesce(sum(case when neugenesen in (0, 1) then anzahlgenesen end), 0) as bigint) as recovered,
       count(*) as rows
from case_reports where {_LATEST} group by all"""

CASE_FATALITY_BY_AGE_GROUP_SQL = f"""
with t as (
  select altersgruppe,
         cast(coalesce(sum(case when neuerfall in (0, 1) then anzahlfall end), 0) as bigint) as cases,
         cast(coalesce(sum(case when neuertodesfall in (0, 1) then anzahltodesfall end), 0) as bigint) as deaths
  from case_reports where {_LATEST} group by all)
select *, case when cases <> 0 then cast(deaths as double) / cases end as fatality from t"""

REPORTING_DELAY_DISTRIBUTION_SQL = f"""
with t as (
  select cast(cast(meldedatumiso as date) - cast(refdatumiso as date) as integer) as delay_days,
         count(*) as rows, cast(coalesce(sum(anzahlfall), 0) as bigint) as cases
  from case_reports
  where {_LATEST} and isterkrankungsbeginn = 1 and neuerfall in (0, 1)
    and meldedatumiso is not null and refdatumiso is not null
  group by all)
select *, case when (select sum(cases) from t) <> 0 then cast(cases as double) / (select sum(cases) from t) end as share
from t"""

LATE_REPORTS_SQL = """
select cast(datenstandiso as date) as snapshot_date, cast(idlandkreis as integer) as district_id,
       count(*) as late_rows, cast(coalesce(sum(anzahlfall), 0) as bigint) as late_cases,
       min(cast(meldedatumiso as date)) as oldest_report_date
from case_reports
where neuerfall = 1 and cast(datenstandiso as date) - cast(meldedatumiso as date) > 1
group by all"""

NEW_REPORTS_PER_SNAPSHOT_SQL = """
select cast(datenstandiso as date) as snapshot_date, cast(idlandkreis as integer) as district_id,
       cast(coalesce(sum(case when neuerfall in (1, -1) then anzahlfall end), 0) as bigint) as new_cases,
       cast(coalesce(sum(case when neuertodesfall in (1, -1) then anzahltodesfall end), 0) as bigint) as new_deaths
from case_reports group by all"""

SNAPSHOT_ROW_COUNTS_SQL = """
select 'cases' as dataset, cast(datenstandiso as date) as snapshot_date, count(*) as row_count,
       cast(sum(anzahlfall) as bigint) as total, count(*) filter (where anzahlfall is null) as null_counts
from case_reports group by all
union all
select 'vaccinations', file_date, count(*), cast(sum(anzahl) as bigint), count(*) filter (where anzahl is null)
from vaccination_reports group by all"""

_ALL_CASE_COLUMNS = ", ".join(CASE_COLUMNS)

REPEATED_CASE_ROWS_SQL = f"""
with c as (select {_ALL_CASE_COLUMNS}, count(*) as n from case_reports group by all)
select cast(datenstandiso as date) as snapshot_date, cast(sum(n) as bigint) as row_count, count(*) as distinct_rows,
       cast(sum(n) - count(*) as bigint) as extra_copies, count(*) filter (where n > 1) as repeated_rows
from c group by datenstandiso"""

OBJECTID_CONFLICTS_SQL = f"""
with c as (select {_ALL_CASE_COLUMNS}, count(*) as n from case_reports where objectid is not null group by all)
select cast(datenstandiso as date) as snapshot_date, objectid, cast(sum(n) as bigint) as rows, count(*) as versions,
       min(anzahlfall) as min_anzahlfall, max(anzahlfall) as max_anzahlfall
from c group by datenstandiso, objectid having count(*) > 1"""

CASE_AGE_STATE_CUBE_SQL = f"""
select case grouping(idbundesland, altersgruppe) when 0 then 'state_age' when 1 then 'state'
            when 2 then 'age' else 'all' end as grouped_by,
       idbundesland, altersgruppe,
       cast(coalesce(sum(case when neuerfall in (0, 1) then anzahlfall end), 0) as bigint) as cases,
       count(*) as rows
from case_reports where {_LATEST} group by cube (idbundesland, altersgruppe)"""

CASE_COLUMN_PROFILE_SQL = " union all ".join(
    f"select cast(datenstandiso as date) as snapshot_date, '{c}' as column_name, "
    f"count(*) filter (where {c} is null) as null_count, count(distinct {c}) as distinct_count "
    f"from case_reports group by datenstandiso"
    for c in CASE_COLUMNS
)

SNAPSHOT_CORRECTIONS_SQL = """
with s as (select distinct datenstandiso from case_reports order by 1 desc limit 2),
d as (
  select cast(meldedatumiso as date) as date, cast(idlandkreis as integer) as district_id,
         cast(sum(anzahlfall) filter (where datenstandiso = (select min(datenstandiso) from s)) as bigint) as num_cases_before,
         cast(sum(anzahlfall) filter (where datenstandiso = (select max(datenstandiso) from s)) as bigint) as num_cases_after
  from case_reports where datenstandiso in (select datenstandiso from s) group by all)
select *, coalesce(num_cases_after, 0) - coalesce(num_cases_before, 0) as difference
from d where num_cases_before is distinct from num_cases_after"""

_V_PLACE = "case when regexp_full_match(trim(landkreisid_impfort, ' '), '[0-9]+') then cast(trim(landkreisid_impfort, ' ') as integer) end"

VACCINATION_DOSE_MIX_DAILY_SQL = """
with t as (
  select cast(impfdatum as date) as vaccination_date,
         cast(coalesce(sum(anzahl) filter (where impfschutz = 1), 0) as bigint) as incomplete,
         cast(coalesce(sum(anzahl) filter (where impfschutz = 2), 0) as bigint) as complete,
         cast(coalesce(sum(anzahl) filter (where impfschutz = 3), 0) as bigint) as booster,
         cast(coalesce(sum(anzahl) filter (where impfschutz not in (1, 2, 3) or impfschutz is null), 0) as bigint) as other
  from vaccination_reports
  where file_date = (select max(file_date) from vaccination_reports) and landkreisid_impfort <> 'u'
  group by all)
select *, incomplete + complete + booster + other as total from t"""

VACCINATIONS_BY_AGE_GROUP_SQL = f"""
select cast(impfdatum as date) as vaccination_date, {_V_PLACE} as district_id, altergruppe as age_group,
       impfschutz as vaccination_type, cast(sum(anzahl) as bigint) as doses, count(*) as rows
from vaccination_reports
where file_date = (select max(file_date) from vaccination_reports) and landkreisid_impfort <> 'u'
group by all"""

VACCINATION_FILE_CORRECTIONS_SQL = f"""
with f as (select distinct file_date from vaccination_reports order by 1 desc limit 2),
t as (
  select cast(impfdatum as date) as vaccination_date, {_V_PLACE} as district_id,
  {", ".join(
      f"cast(sum(anzahl) filter (where impfschutz = {t} and file_date = (select {agg}(file_date) from f)) as bigint) as {n}_{side}"
      for t, n in ((2, "complete"), (3, "booster"), (1, "incomplete"))
      for side, agg in (("before", "min"), ("after", "max"))
  )}
  from vaccination_reports
  where file_date in (select file_date from f) and landkreisid_impfort <> 'u'
  group by all)
select * from t
where complete_before is distinct from complete_after or booster_before is distinct from booster_after
   or incomplete_before is distinct from incomplete_after"""

CASE_SNAPSHOT_REPLAY_SQL = """
with snaps as (select datenstandiso, row_number() over (order by datenstandiso) as idx
               from (select distinct datenstandiso from case_reports where objectid is not null)),
flags as (
  select objectid, s.idx,
         bool_or(neuerfall in (0, 1)) as published, bool_or(neuerfall = 1) as added, bool_or(neuerfall = -1) as removed
  from case_reports c join snaps s using (datenstandiso) where objectid is not null group by all),
events as (
  select objectid, idx,
         case when idx = 1 then (case when published then true end)
              when added then true when removed then false end as member
  from flags),
grid as (select s.idx as k, s.datenstandiso, e.objectid
         from snaps s, (select distinct objectid from events where member is not null) e),
replayed as (
  select g.*, (select arg_max(member, idx) from events e
               where e.objectid = g.objectid and e.idx <= g.k and e.member is not null) as member
  from grid g)
select cast(r.datenstandiso as date) as snapshot_date, r.objectid,
       coalesce(f.published, false) as present_in_snapshot
from replayed r left join flags f on f.objectid = r.objectid and f.idx = r.k
where r.member"""
