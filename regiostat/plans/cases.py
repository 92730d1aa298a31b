"""The ``cases`` fact and the reports read straight from case snapshots.

A case snapshot restates the whole history with corrections, so a fact is
always built from exactly one snapshot (one ``datenstandiso``) and never from
a union of snapshots.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions import strict_date, strict_int
from regiostat.operators.rolling import rolling_day_sum, rolling_row_sum, week_start
from regiostat.operators.streaks import date_gaps
from regiostat.plans.warehouse import replace_table, warehouse_for
from regiostat.schemas import CASES

if TYPE_CHECKING:
    from regiostat.plans.inputs import Inputs
from regiostat.sources.tables import CASE_REPORTS, latest_value, read_table

SNAPSHOT = "datenstandiso"
PUBLISHED_FLAGS = [0, 1]  # rows of the current publication: unchanged (0) or new (1)
CHANGED_FLAGS = [1, -1]  # rows that changed since the previous snapshot


def case_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed case records of every snapshot."""
    return read_table(spark, source_dir, CASE_REPORTS)


def resolve_snapshot(reports: DataFrame, snapshot: str | None) -> str:
    """The requested snapshot, or the latest one present."""
    if snapshot is None:
        snapshot = latest_value(reports, SNAPSHOT)
    if snapshot is None:
        raise ValueError("no case snapshot found")
    return snapshot


def snapshot_rows(reports: DataFrame, snapshot: str) -> DataFrame:
    """Rows of one snapshot; the equality filter is pushed into the Parquet scan."""
    return reports.where(F.col(SNAPSHOT) == F.lit(snapshot))


def report_date() -> F.Column:
    """The report date, read strictly from ``meldedatumiso``."""
    return strict_date("meldedatumiso", "report date")


def district_key() -> F.Column:
    """The district as an integer, read strictly from ``idlandkreis``."""
    return strict_int("idlandkreis", "district key")


def daily_totals(rows: DataFrame, value: str, out: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of ``value`` per (keys, date, district_id); every row counts, negative
    correction rows subtract, NULLs are ignored and an all-NULL group gives NULL.

    The partial aggregation before the shuffle collapses a hot district to one
    row per day and task, so skew in the raw rows does not reach the shuffle.
    """
    return (
        rows.select(*keys, report_date().alias("date"), district_key().alias("district_id"), F.col(value))
        .groupBy(*keys, "date", "district_id")
        .agg(F.sum(value).alias(out))
    )


def build_cases(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily case totals per district with a trailing sum over seven rows.

    ``rows`` are staging rows of one snapshot (or of several, told apart by
    ``keys``). Dates are read strictly and district keys as base-ten integers,
    so '02000' and '2000' are one district; a bad value fails the job.
    """
    daily = daily_totals(rows, "anzahlfall", "num_cases", keys)
    return rolling_row_sum(daily, "num_cases", [*keys, "district_id"], "date", 7, "new_cases_last_7_days")


def cases_for_snapshot(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """The cases fact built from one snapshot (default: the latest), as a lazy DataFrame."""
    reports = case_reports(spark, source_dir)
    return build_cases(snapshot_rows(reports, resolve_snapshot(reports, snapshot))).to(CASES)


def cases_table_build(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Replace the published cases table with the build from one case snapshot
    (default: the latest) and return it."""
    reports = case_reports(spark, source_dir)
    snapshot = resolve_snapshot(reports, snapshot)
    built = build_cases(snapshot_rows(reports, snapshot)).to(CASES)
    return replace_table(warehouse_for(spark, source_dir), "cases", built, ["district_id", "date"], label=snapshot)


def deaths_rolling_by_district(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Daily deaths per district by report date with a trailing seven-row sum."""
    reports = case_reports(spark, source_dir)
    rows = snapshot_rows(reports, resolve_snapshot(reports, snapshot))
    daily = daily_totals(rows, "anzahltodesfall", "num_deaths")
    return rolling_row_sum(daily, "num_deaths", ["district_id"], "date", 7, "deaths_last_7_days")


def _cases_table(spark: SparkSession, source_dir: str | None, snapshot: str | None, inputs: Inputs | None) -> DataFrame:
    return inputs.cases if inputs is not None else cases_for_snapshot(spark, source_dir, snapshot)


def cases_calendar_rolling(
    spark: SparkSession, source_dir: str | None, snapshot: str | None = None, inputs: Inputs | None = None
) -> DataFrame:
    """The cases table with a trailing seven-calendar-day sum next to the seven-row sum."""
    cases = _cases_table(spark, source_dir, snapshot, inputs)
    return rolling_day_sum(cases, "num_cases", ["district_id"], "date", 7, "new_cases_last_7_calendar_days")


def weekly_cases_by_district(
    spark: SparkSession, source_dir: str | None, snapshot: str | None = None, inputs: Inputs | None = None
) -> DataFrame:
    """Case totals per district and week (weeks start on Monday)."""
    cases = _cases_table(spark, source_dir, snapshot, inputs)
    return cases.groupBy("district_id", week_start("date").alias("week_start")).agg(
        F.sum("num_cases").alias("num_cases"), F.count(F.lit(1)).cast("int").alias("days")
    )


def district_date_gaps(
    spark: SparkSession, source_dir: str | None, snapshot: str | None = None, inputs: Inputs | None = None
) -> DataFrame:
    """Per district, calendar days missing between its first and last report date."""
    return date_gaps(_cases_table(spark, source_dir, snapshot, inputs), "district_id", "date")


# The cases fact of the latest snapshot in SQL (DuckDB), used by the tests.
CASES_CTE = """
case_daily as (
  select cast(strptime(meldedatumiso, '%Y-%m-%d') as date) as date,
         cast(idlandkreis as integer) as district_id,
         cast(sum(anzahlfall) as bigint) as num_cases
  from case_reports
  where datenstandiso = (select max(datenstandiso) from case_reports)
  group by all),
cases as (
  select date, district_id, num_cases,
         cast(sum(num_cases) over (partition by district_id order by date
              rows between 6 preceding and current row) as bigint) as new_cases_last_7_days
  from case_daily)"""
CASES_TABLE_BUILD_SQL = f"with {CASES_CTE} select * from cases"

DEATHS_ROLLING_BY_DISTRICT_SQL = """
with d as (
  select cast(strptime(meldedatumiso, '%Y-%m-%d') as date) as date, cast(idlandkreis as integer) as district_id,
         cast(sum(anzahltodesfall) as bigint) as num_deaths
  from case_reports where datenstandiso = (select max(datenstandiso) from case_reports) group by all)
select date, district_id, num_deaths,
       cast(sum(num_deaths) over (partition by district_id order by date rows between 6 preceding and current row) as bigint)
         as deaths_last_7_days
from d"""

CASES_CALENDAR_ROLLING_SQL = f"""with {CASES_CTE}
select a.date, a.district_id, a.num_cases, a.new_cases_last_7_days,
       cast(sum(b.num_cases) as bigint) as new_cases_last_7_calendar_days
from cases a join cases b on a.district_id = b.district_id and b.date between a.date - interval 6 day and a.date
group by a.date, a.district_id, a.num_cases, a.new_cases_last_7_days"""

WEEKLY_CASES_BY_DISTRICT_SQL = f"""with {CASES_CTE}
select district_id, cast(date_trunc('week', date) as date) as week_start, cast(sum(num_cases) as bigint) as num_cases,
       cast(count(*) as integer) as days
from cases group by all"""

DISTRICT_DATE_GAPS_SQL = f"""with {CASES_CTE},
g as (select district_id, date, date - lag(date) over (partition by district_id order by date) - 1 as gap from cases)
select district_id, min(date) as first_date, max(date) as last_date, count(*) as dates_present,
       cast(max(date) - min(date) + 1 - count(*) as bigint) as dates_missing,
       cast(coalesce(max(gap), 0) as integer) as longest_gap
from g group by district_id"""
