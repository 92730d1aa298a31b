"""Loading the landed NDJSON case files: one day's scan, validation with a
quarantine, and a landing table partitioned by snapshot date."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.plans.warehouse import Warehouse, warehouse_for
from regiostat.schemas import STAGING_CASES
from regiostat.session import run_dir, work_dir
from regiostat.sources.ndjson import OK, daily_file_date, is_blank, parse_json_lines, with_line_status
from regiostat.sources.tables import CASE_FEED_LINES, read_table

LANDED_CASES = T.StructType([T.StructField("snapshot_date", T.DateType()), *STAGING_CASES.fields])
CLASSIFIED_LINES = (
    T.StructType().add("file_name", "string").add("line_no", "long").add("line", "string").add("row", STAGING_CASES).add("status", "string")
)
# One entry for each date of a load: where its rows are, and what its lines were.
LOADS = (
    T.StructType()
    .add("snapshot_date", "date")
    .add("seq", "long")
    .add("load", "string")
    .add("lines", "long")
    .add("digest", "decimal(30,0)")
)


def feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed lines of the NDJSON case files."""
    return read_table(spark, source_dir, CASE_FEED_LINES)


def latest_run_date(lines: DataFrame) -> str:
    """Greatest R such that some line comes from a file named exactly 'R.ndjson'."""
    names = lines.where(F.col("file_name").endswith(".ndjson")).select(
        F.regexp_extract("file_name", r"^(.*)\.ndjson\z", 1).alias("r")
    )
    run_date = names.select(F.max("r")).first()[0]
    if run_date is None:
        raise ValueError("no daily case file has landed")
    return run_date


class MalformedLine(ValueError):
    """A landed case line is not a loadable JSON object."""


def scan_case_file(lines: DataFrame, run_date: str) -> DataFrame:
    """Typed staging rows of the file ``<run_date>.ndjson``.

    Blank lines are skipped; every other line gives one row (repeated lines
    give repeated rows). A malformed line fails the job: the file is first
    validated with one aggregate (line count and first bad line), then parsed
    into rows. Filtering on the parse result instead would let the optimizer
    copy the whole parse into the pushed-down filter.
    """
    parsed = _parsed_file(lines, run_date)
    _require_loadable(parsed.agg(*_malformed_lines()).first().asDict(), run_date)
    return parsed.select("_row.*").to(STAGING_CASES)


def _parsed_file(lines: DataFrame, run_date: str) -> DataFrame:
    day = lines.where(F.col("file_name") == F.lit(f"{run_date}.ndjson")).where(~is_blank("line"))
    return parse_json_lines(day.select("line_no", "line"))


def _malformed_lines() -> list[Column]:
    return [F.count_if("_malformed").alias("n"), F.min(F.when(F.col("_malformed"), F.col("line_no"))).alias("first")]


def _require_loadable(malformed: dict, run_date: str) -> None:
    if malformed["n"]:
        raise MalformedLine(f"{malformed['n']} malformed line(s) in {run_date}.ndjson, first at line {malformed['first']}")


def load_case_file(warehouse: Warehouse, lines: DataFrame, run_date: str) -> DataFrame:
    """Replace the staging table with the rows of the file ``<run_date>.ndjson``.

    The lines are parsed once: malformed ones are counted while the rows are
    written, and the written rows are published only if there are none.
    """
    malformed = Observation()
    rows = _parsed_file(lines, run_date).observe(malformed, *_malformed_lines()).select("_row.*").to(STAGING_CASES)
    run_id = warehouse.new_run_id("staging_cases")
    location = warehouse.stage(run_id, "staging_cases", rows)
    _require_loadable(malformed.get, run_date)
    warehouse.publish(run_id, {"staging_cases": location}, label=run_date)
    return warehouse.spark.read.parquet(location)


def case_snapshot_scan(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Replace the staging table with the rows of one day's NDJSON case file
    (default: the latest landed day) and return it."""
    lines = feed_lines(spark, source_dir)
    return load_case_file(warehouse_for(spark, source_dir), lines, run_date or latest_run_date(lines))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its status and (for loadable lines) typed row."""
    classified = with_line_status(lines.select("file_name", "line_no", "line"))
    return classified.select("file_name", "line_no", "line", "status", F.col("_row").alias("row"))


def validate_feed(lines: DataFrame, out_dir: str) -> DataFrame:
    """Classify every line and write it once, below the new folder ``out_dir``.

    The folder is partitioned by status, so the rejected lines
    (``quarantined_lines``) and the typed rows of the loadable ones
    (``loadable_rows``) are tables of their own. Returns the line counts per
    file and status, read from there.
    """
    classified = classify_lines(lines)
    rejected_line = F.when(F.col("status") != OK, F.col("line")).alias("line")
    (
        classified.select("file_name", "line_no", rejected_line, "row", "status")
        .write.mode("errorifexists")
        .partitionBy("status")
        .parquet(f"{out_dir}/classified")
    )
    return _classified(lines.sparkSession, out_dir).groupBy("file_name", "status").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")
    )


def _classified(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(CLASSIFIED_LINES).parquet(f"{out_dir}/classified")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that ``validate_feed`` rejected, with the reason as their status."""
    return _classified(spark, out_dir).where(F.col("status") != OK).select("file_name", "line_no", "line", "status")


def loadable_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed rows of the lines that ``validate_feed`` found loadable."""
    rows = _classified(spark, out_dir).where(F.col("status") == OK)
    return rows.select(daily_file_date("file_name").alias("snapshot_date"), "row.*")


def case_feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts per landed file and status (ok, blank, malformed, foreign_file)."""
    out_dir = run_dir(spark, "case_feed_validation", source_dir)
    return validate_feed(feed_lines(spark, source_dir), out_dir)


def land_case_feed(lines: DataFrame, table_dir: str) -> dict[str, list]:
    """Parse every daily case file into ``table_dir``, partitioned by snapshot date.

    A date whose lines are those of its current rows (same number, same sum of
    hashes) isn't parsed again. The others are parsed and written once, into a
    partition of this load; then a small log entry makes the dates without a
    malformed line current. A rejected date keeps its earlier rows, a file that
    became blank empties its date, and dates that didn't land stay untouched.
    Returns the dates loaded, rejected and unchanged.
    """
    spark = lines.sparkSession
    loads = _current_loads(spark, table_dir)
    text = F.when(~is_blank("line"), F.col("line")).alias("line")
    dated = lines.select(daily_file_date("file_name").alias("snapshot_date"), text).where("snapshot_date is not null")
    line_hash = F.when(F.col("line").isNotNull(), F.xxhash64("line")).cast("decimal(20,0)")
    contents = dated.groupBy("snapshot_date").agg(F.count("line").alias("lines"), F.sum(line_hash).alias("digest")).collect()
    known = {day: (x.lines, x.digest) for day, x in loads.items()}
    changed = {r.snapshot_date: r for r in contents if known.get(r.snapshot_date) != (r.lines, r.digest)}
    unchanged = sorted(r.snapshot_date for r in contents if r.snapshot_date not in changed)
    if not changed:
        return {"loaded": [], "rejected": [], "unchanged": unchanged}

    load = f"run-{uuid.uuid4().hex}"
    candidates = dated.where(F.col("line").isNotNull() & F.col("snapshot_date").isin(list(changed)))
    parsed = parse_json_lines(candidates).select("snapshot_date", "_malformed", "_row.*")
    # Few files per date; a date larger than the others is split.
    parsed.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(f"{table_dir}/load={load}")
    flags = spark.read.schema("_malformed boolean, snapshot_date date").parquet(f"{table_dir}/load={load}")
    rejected = sorted(r.snapshot_date for r in flags.where("_malformed").select("snapshot_date").distinct().collect())
    loaded = sorted(set(changed) - set(rejected))
    if loaded:
        seq = 1 + max((x.seq for x in loads.values()), default=0)
        entries = [(day, seq, load, changed[day].lines, changed[day].digest) for day in loaded]
        spark.createDataFrame(entries, LOADS).coalesce(1).write.mode("append").parquet(f"{table_dir}/_loads")
    return {"loaded": loaded, "rejected": rejected, "unchanged": unchanged}


def _current_loads(spark: SparkSession, table_dir: str) -> dict[dt.date, Row]:
    """For each landed date the log entry of the load that holds its rows."""
    try:
        log = spark.read.schema(LOADS).parquet(f"{table_dir}/_loads")
    except AnalysisException:  # nothing has been loaded yet
        return {}
    newest = log.groupBy("snapshot_date").agg(F.max(F.struct("seq", "load", "lines", "digest")).alias("entry"))
    return {r.snapshot_date: r.entry for r in newest.collect()}


def read_landed_cases(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landing table, with ``snapshot_date`` taken from its partition folders."""
    loads = sorted(_current_loads(spark, table_dir).items())
    folders = [f"{table_dir}/load={x.load}/snapshot_date={day}" for day, x in loads if x.lines]
    if not folders:
        return spark.createDataFrame([], LANDED_CASES)
    return spark.read.schema(LANDED_CASES).option("basePath", table_dir).parquet(*folders).select(*LANDED_CASES.fieldNames())


def read_landed_snapshot(spark: SparkSession, table_dir: str, snapshot_date) -> DataFrame:
    """Staging rows of one landed snapshot; the date filter prunes the other
    partitions, so only that day's files are read."""
    return read_landed_cases(spark, table_dir).where(F.col("snapshot_date") == F.lit(snapshot_date)).drop("snapshot_date")


def case_feed_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed daily case file into the landing table and return its rows."""
    table_dir = work_dir(spark, "case_feed_landing", source_dir) + "/landed_cases"
    land_case_feed(feed_lines(spark, source_dir), table_dir)
    return read_landed_cases(spark, table_dir)


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests


def _json_field(name: str, sql_type: str) -> str:
    key = f"list_filter(json_keys(line), lambda k: lower(k) = '{name}')[1]"
    return f"cast(json_extract_string(line, '$.\"' || {key} || '\"') as {sql_type}) as {name}"


_SQL_TYPES = {T.IntegerType(): "integer", T.LongType(): "bigint", T.StringType(): "varchar"}
_TYPED_FIELDS = ",\n  ".join(_json_field(f.name, _SQL_TYPES[f.dataType]) for f in STAGING_CASES.fields)

CASE_SNAPSHOT_SCAN_SQL = f"""
select
  {_TYPED_FIELDS}
from case_feed_lines
where file_name = (select max(regexp_extract(file_name, '^(.*)\\.ndjson$', 1)) from case_feed_lines
                   where file_name like '%.ndjson') || '.ndjson'
  and not regexp_full_match(line, '\\s*')"""

CASE_FEED_LANDING_SQL = f"""
select cast(regexp_extract(file_name, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.ndjson$', 1) as date) as snapshot_date,
  {_TYPED_FIELDS}
from case_feed_lines
where regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.ndjson')
  and not regexp_full_match(line, '\\s*')"""

CASE_FEED_VALIDATION_SQL = """
with c as (
  select file_name, line_no,
         case when not regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}\\.ndjson')
                   or try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') is null then 'foreign_file'
              when regexp_full_match(line, '\\s*') then 'blank'
              when not coalesce(json_valid(line), false) or json_type(line) <> 'OBJECT' then 'malformed'
              when len(list_distinct(list_transform(json_keys(line), lambda k: lower(k)))) < len(json_keys(line)) then 'malformed'
              else 'ok' end as status
  from case_feed_lines)
select file_name, status, count(*) as lines, min(line_no) as first_line_no from c group by all"""
