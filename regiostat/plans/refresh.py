"""Entry points of the warehouse: one-time setup, the daily refresh and a
resumable backfill over scheduled run dates."""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.functions import first_valid_date
from regiostat.operators.checks import ChecksFailed, raise_if_failed
from regiostat.plans.cases import SNAPSHOT, build_cases, case_reports, snapshot_rows
from regiostat.plans.districts import build_districts, districts_from_source
from regiostat.plans.feeds import load_case_file
from regiostat.plans.cases import CASES_CTE
from regiostat.plans.districts import DISTRICTS_CTE
from regiostat.plans.quality import CHECK_ROWS_TAIL, Thresholds, district_checks, fact_checks
from regiostat.plans.vaccinations import VACCINATIONS_CTE
from regiostat.plans.vaccinations import build_vaccinations, file_rows, read_vaccination_file, vaccination_reports
from regiostat.plans.warehouse import Warehouse, replace_table, warehouse_for
from regiostat.schemas import CASES, CHECK_REPORT, DECLARED_TABLES, DISTRICTS, VACCINATIONS
from regiostat.session import require_ansi
from regiostat.sources.archives import archives_as_feed, read_xz_archives
from regiostat.sources.tables import REFRESH_RUNS, latest_value, read_table
from regiostat.sources.workbooks import read_workbooks

COLUMN_LISTING = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


class MissingSnapshot(LookupError):
    """The run date has no case snapshot or no vaccination file."""


def _has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def run_daily_refresh(
    spark: SparkSession,
    source_dir: str,
    run_date: str | dt.date | None = None,
    thresholds: Thresholds = Thresholds(),
    warehouse: Warehouse | None = None,
) -> tuple[DataFrame, bool]:
    """Rebuild both facts from the run date's snapshots, check all three tables
    and publish them together only if every check passes.

    The new tables are written to a fresh run folder and checked there, each
    read once; the published tables change only through one marker commit, so
    a failed build or check leaves the previous tables readable. Returns the
    check report and whether the run was published.
    """
    require_ansi(spark)
    wh = warehouse or warehouse_for(spark, source_dir)
    cases_src = case_reports(spark, source_dir)
    if run_date is None:
        run_date = latest_value(cases_src, SNAPSHOT)
    day = run_date if isinstance(run_date, str) else run_date.isoformat()
    file_date = dt.date.fromisoformat(day)
    case_rows = snapshot_rows(cases_src, day)
    vaccination_rows = file_rows(vaccination_reports(spark, source_dir), file_date)
    if not _has_rows(case_rows) or not _has_rows(vaccination_rows):
        raise MissingSnapshot(f"no case snapshot or vaccination file for {day}")
    return publish_checked(wh, day, districts_from_source(spark, source_dir), case_rows, vaccination_rows, thresholds)


def publish_checked(
    wh: Warehouse, day: str, districts: DataFrame, case_rows: DataFrame, vaccination_rows: DataFrame, thresholds: Thresholds
) -> tuple[DataFrame, bool]:
    """Build both facts from staging rows, check all three tables and publish them if every check passes."""
    return stage_checked(wh, day, districts, case_rows, vaccination_rows, thresholds)[1:]


def stage_checked(
    wh: Warehouse, day: str, districts: DataFrame, case_rows: DataFrame, vaccination_rows: DataFrame, thresholds: Thresholds
) -> tuple[dict[str, DataFrame], DataFrame, bool]:
    """Like :func:`publish_checked`; also returns the stored tables, published or not."""
    spark = wh.spark
    run_id = wh.new_run_id(day)
    builds = {
        "districts": (districts, ["district_id"]),
        "cases": (build_cases(case_rows).to(CASES), ["district_id", "date"]),
        "vaccinations": (build_vaccinations(vaccination_rows).to(VACCINATIONS), ["district_id", "vaccination_date"]),
    }
    # The three tables are independent; their write jobs run concurrently.
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = {name: pool.submit(wh.stage, run_id, name, df, order) for name, (df, order) in builds.items()}
        locations = {name: future.result() for name, future in futures.items()}
    staged = {name: spark.read.parquet(loc) for name, loc in locations.items()}
    report_rows = (
        district_checks(staged["districts"], thresholds)
        .unionByName(fact_checks(staged["cases"], staged["vaccinations"], thresholds))
        .collect()
    )
    report = spark.createDataFrame(report_rows, CHECK_REPORT)
    published = all(r.passed for r in report_rows)
    if published:
        wh.publish(run_id, locations, label=day)
    return staged, report, published


# The three tables below each other, as a refresh from files returns them.
BUILT_TABLES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        *CASES.fields,
        *[f for f in VACCINATIONS.fields if f.name not in ("vaccination_date", "district_id")],
        *[f for f in DISTRICTS.fields if f.name != "district_id"],
    ]
)


def landed_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """The dated files of ``folder`` as ``day`` and ``path``; of several for one day the last by name.

    A file that Spark wrote as a folder of parts counts as one file.
    """
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    name = F.regexp_extract("path", rf"([^/]+{re.escape(suffix)})(/[^/]+)?$", 1)
    files = paths.select(first_valid_date(name).alias("day"), name.alias("name")).where("day is not null")
    return files.groupBy("day").agg(F.concat(F.lit(f"{folder.rstrip('/')}/"), F.max("name")).alias("path"))


def refresh_from_files(
    warehouse: Warehouse,
    archives: str,
    vaccination_files: str,
    register_workbooks: str,
    run_date: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> tuple[DataFrame, bool]:
    """The daily refresh straight from landed files: a folder of xz archives of case
    lines, one of comma-separated vaccination files, and the register's workbooks.

    ``run_date`` defaults to the greatest date with both an archive and a
    vaccination file; if either is missing, the job fails. Both files are first
    loaded into the staging tables, so each is parsed once. Returns the rows of all
    three tables and whether they passed the checks; without that nothing is published,
    and the earlier tables stay current.
    """
    spark = warehouse.spark
    require_ansi(spark)
    landed = landed_files(spark, archives, ".xz").join(
        landed_files(spark, vaccination_files, ".csv").withColumnRenamed("path", "vaccination_path"), "day"
    )
    if run_date is not None:
        landed = landed.where(F.col("day") == F.lit(run_date).cast("date"))
    newest = landed.orderBy(F.desc("day")).first()
    if newest is None:
        raise MissingSnapshot(f"no archive and vaccination file of {run_date or 'one day'} have landed")
    day = newest.day.isoformat()
    case_rows = load_case_file(warehouse, archives_as_feed(read_xz_archives(spark, newest.path)), day)
    doses = replace_table(warehouse, "staging_vaccinations", read_vaccination_file(spark, newest.vaccination_path), label=day)
    districts = build_districts(read_workbooks(spark, register_workbooks))
    staged, _, published = stage_checked(warehouse, day, districts, case_rows, doses, thresholds)
    tables = [df.withColumn("table_name", F.lit(name)) for name, df in staged.items()]
    tables = [df.withColumnRenamed("vaccination_date", "date") for df in tables]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).to(BUILT_TABLES), published


def daily_refresh(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Refresh for one run date (default: the latest case snapshot); returns the check report."""
    report, _ = run_daily_refresh(spark, source_dir, run_date)
    return report


def daily_refresh_or_fail(
    spark: SparkSession,
    source_dir: str,
    run_date=None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Scheduler entry point: like :func:`daily_refresh`, but a failed check fails the run."""
    report, published = run_daily_refresh(spark, source_dir, run_date, thresholds)
    if not published:
        raise_if_failed(report)
        raise ChecksFailed("refresh was not published")
    return report


# ---------------------------------------------------------------- backfill

LEDGER = T.StructType([T.StructField("run_date", T.DateType()), *CHECK_REPORT.fields, T.StructField("published", T.BooleanType())])
BACKFILL_REPORT = T.StructType([T.StructField("run_date", T.DateType()), *CHECK_REPORT.fields])


def runnable_dates(spark: SparkSession, source_dir: str) -> tuple[list[dt.date], list[dt.date]]:
    """Scheduled run dates split into those with both snapshots landed and the rest."""
    runs = read_table(spark, source_dir, REFRESH_RUNS).select("run_date").distinct()
    case_days = case_reports(spark, source_dir).select(F.col(SNAPSHOT).alias("_day")).distinct()
    vaccination_days = vaccination_reports(spark, source_dir).select(F.col("file_date").alias("run_date")).distinct()
    keyed = runs.withColumn("_day", F.date_format("run_date", "yyyy-MM-dd"))
    flagged = (
        keyed.join(case_days.withColumn("_c", F.lit(True)), "_day", "left")
        .join(vaccination_days.withColumn("_v", F.lit(True)), "run_date", "left")
        .select("run_date", (F.col("_c").isNotNull() & F.col("_v").isNotNull()).alias("runnable"))
        .collect()
    )
    runnable = sorted(r.run_date for r in flagged if r.runnable)
    skipped = sorted(r.run_date for r in flagged if not r.runnable)
    return runnable, skipped


def run_backfill(
    spark: SparkSession,
    source_dir: str,
    thresholds: Thresholds = Thresholds(),
    warehouse: Warehouse | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the daily refresh for every runnable scheduled date, oldest first.

    Finished dates are recorded in a ledger next to the warehouse, one commit
    per date, so a restarted backfill resumes after the last finished date
    without redoing it. ``stop_after`` ends the run early (to exercise resuming).
    Afterwards the tables of the greatest date that passed its checks are
    current, also when an older date landed late or the tables were set up anew.
    """
    wh = warehouse or warehouse_for(spark, source_dir)
    ledger_path = f"{wh.root}/_backfill_ledger"
    try:
        done = {r.run_date for r in spark.read.schema(LEDGER).parquet(ledger_path).select("run_date").distinct().collect()}
    except AnalysisException:
        done = set()
    runnable, skipped = runnable_dates(spark, source_dir)
    processed = 0
    for day in runnable:
        if day in done:
            continue
        if stop_after is not None and processed >= stop_after:
            break
        report, published = run_daily_refresh(spark, source_dir, day, thresholds, wh)
        report.select(F.lit(day).alias("run_date"), "*", F.lit(published).alias("published")).to(LEDGER).coalesce(
            1
        ).write.mode("append").parquet(ledger_path)
        processed += 1
    finished = None
    if done or processed:
        ledger = spark.read.schema(LEDGER).parquet(ledger_path)
        newest = ledger.where("published").select(F.max("run_date")).first()[0]
        labels = {label for name, (_, label) in wh.current().items() if name in ("cases", "vaccinations", "districts")}
        if newest and labels != {newest.isoformat()}:
            wh.publish_again(newest.isoformat())
        finished = ledger.drop("published")
    skipped_rows = spark.createDataFrame([(d, None, "skipped", None, None, None) for d in skipped], BACKFILL_REPORT)
    return finished.unionByName(skipped_rows) if finished is not None else skipped_rows


def refresh_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill every scheduled run date with landed snapshots; one report row per check."""
    return run_backfill(spark, source_dir)


# ---------------------------------------------------------------- one-time setup


def create_warehouse(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> dict[str, str]:
    """Create the declared tables with their fixed schemas, staging and facts
    empty and districts loaded from the register, and publish them together
    (replacing earlier tables of the same names)."""
    wh = warehouse or warehouse_for(spark, source_dir)
    run_id = wh.new_run_id("init")
    locations = {}
    for name, schema in DECLARED_TABLES.items():
        df = districts_from_source(spark, source_dir) if name == "districts" else spark.createDataFrame([], schema)
        locations[name] = wh.stage(run_id, name, df.to(schema))
    wh.publish(run_id, locations, label="init")
    return locations


def warehouse_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up the warehouse and list the columns of every created table, read
    back from the stored tables."""
    locations = create_warehouse(spark, source_dir)
    rows = []
    for name, location in locations.items():
        stored = spark.read.parquet(location).schema
        rows += [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(stored.fields)]
    return spark.createDataFrame(rows, COLUMN_LISTING)


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests

# The check rows of a refresh for the latest snapshot (run date = latest case snapshot = latest file).
DAILY_REFRESH_SQL = f"with {CASES_CTE}, {VACCINATIONS_CTE}, {DISTRICTS_CTE} {CHECK_ROWS_TAIL}"

# The declared columns, in order, that warehouse_init lists.
WAREHOUSE_INIT_SQL = "select * from (values " + ", ".join(
    f"('{table}', {i + 1}, '{field.name}', '{field.dataType.simpleString()}')"
    for table, schema in DECLARED_TABLES.items()
    for i, field in enumerate(schema.fields)
) + ") as t(table_name, position, column_name, data_type)"

# Check rows of every runnable scheduled date, and one 'skipped' row for the others.
REFRESH_BACKFILL_SQL = f"""with {DISTRICTS_CTE},
runs as (select distinct run_date from refresh_runs),
case_facts as (
  select datenstandiso as day, count(*) as n
  from (select distinct datenstandiso, cast(meldedatumiso as date), cast(idlandkreis as integer) from case_reports)
  group by 1),
vaccination_facts as (
  select file_date as day, count(*) as n
  from (select distinct file_date, cast(impfdatum as date),
               case when regexp_full_match(trim(landkreisid_impfort, ' '), '[0-9]+')
                    then cast(trim(landkreisid_impfort, ' ') as integer) end
        from vaccination_reports where landkreisid_impfort <> 'u')
  group by 1),
runnable as (
  select r.run_date, c.n as cases_n, v.n as vaccinations_n
  from runs r join case_facts c on c.day = strftime(r.run_date, '%Y-%m-%d') join vaccination_facts v on v.day = r.run_date),
district_rows as (
  select 'districts' as table_name, 'row_count' as check_name, count(*) as observed, 401 as threshold,
         count(*) >= 401 as passed from districts
  union all
  select 'districts', 'null_id_or_population', count(*) filter (where district_id is null or population is null), 0,
         count(*) filter (where district_id is null or population is null) <= 0 from districts
  union all
  select 'districts', 'duplicate_district_id', count(*), 0, count(*) <= 0
  from (select district_id from districts where district_id is not null group by 1 having count(*) > 1))
select r.run_date, d.table_name, d.check_name, d.observed, d.threshold, d.passed from runnable r, district_rows d
union all
select run_date, 'cases', 'row_count', cases_n, 8000, cases_n >= 8000 from runnable
union all
select run_date, 'vaccinations', 'row_count', vaccinations_n, 280000, vaccinations_n >= 280000 from runnable
union all
select run_date, null, 'skipped', null, null, null from runs where run_date not in (select run_date from runnable)"""
