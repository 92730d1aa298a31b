"""The ``vaccinations`` fact and reports read from vaccination files.

Each landed vaccination file restates all history, so a fact is built from
the rows of exactly one ``file_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions import digits_to_int, strict_date
from regiostat.plans.warehouse import replace_table, warehouse_for
from regiostat.schemas import STAGING_VACCINATIONS, VACCINATIONS
from regiostat.sources.delimited import read_delimited
from regiostat.sources.tables import VACCINATION_REPORTS, latest_value, read_table

FILE_DATE = "file_date"
UNKNOWN_PLACE = "u"
# Dose types of the source: 1 incomplete, 2 complete, 3 booster.
DOSE_COLUMNS = {
    1: "incomplete_vaccination_count",
    2: "complete_vaccination_count",
    3: "booster_vaccination_count",
}


def vaccination_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed rows of every vaccination file."""
    return read_table(spark, source_dir, VACCINATION_REPORTS)


def resolve_file_date(reports: DataFrame, file_date=None):
    """The requested file date, or the latest one present."""
    if file_date is None:
        file_date = latest_value(reports, FILE_DATE)
    if file_date is None:
        raise ValueError("no vaccination file found")
    return file_date


def file_rows(reports: DataFrame, file_date) -> DataFrame:
    """Rows of one vaccination file; the filter is pushed into the Parquet scan."""
    return reports.where(F.col(FILE_DATE) == F.lit(file_date))


def staging_rows(spark: SparkSession, source_dir: str, file_date=None) -> DataFrame:
    """The staging rows of one vaccination file, unchanged, in the declared layout."""
    reports = vaccination_reports(spark, source_dir)
    return file_rows(reports, resolve_file_date(reports, file_date)).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_VACCINATIONS.fields]
    )


def vaccination_staging_load(spark: SparkSession, source_dir: str, file_date=None) -> DataFrame:
    """Replace the staging table with the rows of one vaccination file (default:
    the latest) and return it."""
    return replace_table(warehouse_for(spark, source_dir), "staging_vaccinations", staging_rows(spark, source_dir, file_date))


def place_is_reported() -> Column:
    """Rows kept by the fact: the place is neither 'u' nor NULL (NULL fails the
    comparison under three-valued logic)."""
    return F.col("landkreisid_impfort") != F.lit(UNKNOWN_PLACE)


def keyed_rows(staging: DataFrame, *extra: str) -> DataFrame:
    """Staging rows with the fact's date and district key.

    A place that is not one or more digits after trimming spaces (' u', '',
    'n/a') is kept under a NULL district; an invalid date or an overflowing
    district number fails the job.
    """
    return staging.where(place_is_reported()).select(
        strict_date("impfdatum", "vaccination date").alias("vaccination_date"),
        digits_to_int("landkreisid_impfort", "place of vaccination").alias("district_id"),
        *extra,
        "impfschutz",
        "anzahl",
    )


def dose_sums(condition_by_type: dict[int, str] = DOSE_COLUMNS) -> list[Column]:
    """Fixed pivot: one sum per dose type, NULL when no row of that type has a count."""
    return [F.sum(F.when(F.col("impfschutz") == t, F.col("anzahl"))).alias(name) for t, name in condition_by_type.items()]


def build_vaccinations(staging: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Doses per date and place of vaccination, pivoted into the three dose types.

    Grouping and pivot are fused into one aggregation (one shuffle); rows of
    other or NULL dose types still create their group's row; age groups are
    summed away.
    """
    return keyed_rows(staging, *keys).groupBy(*keys, "vaccination_date", "district_id").agg(*dose_sums())


def vaccinations_for_file(spark: SparkSession, source_dir: str, file_date=None) -> DataFrame:
    """The vaccinations fact built from one file (default: the latest), as a lazy DataFrame."""
    reports = vaccination_reports(spark, source_dir)
    return build_vaccinations(file_rows(reports, resolve_file_date(reports, file_date))).to(VACCINATIONS)


def vaccinations_table_build(spark: SparkSession, source_dir: str, file_date=None) -> DataFrame:
    """Replace the published vaccinations table with the build from one
    vaccination file (default: the latest) and return it."""
    reports = vaccination_reports(spark, source_dir)
    day = resolve_file_date(reports, file_date)
    built = build_vaccinations(file_rows(reports, day)).to(VACCINATIONS)
    return replace_table(
        warehouse_for(spark, source_dir), "vaccinations", built, ["district_id", "vaccination_date"], label=str(day)
    )


# The vaccinations fact of the latest file in SQL (DuckDB), used by the tests.
VACCINATIONS_CTE = """
vaccinations as (
  select cast(strptime(impfdatum, '%Y-%m-%d') as date) as vaccination_date,
         case when regexp_full_match(trim(landkreisid_impfort, ' '), '[0-9]+')
              then cast(trim(landkreisid_impfort, ' ') as integer) end as district_id,
         cast(sum(case when impfschutz = 1 then anzahl end) as bigint) as incomplete_vaccination_count,
         cast(sum(case when impfschutz = 2 then anzahl end) as bigint) as complete_vaccination_count,
         cast(sum(case when impfschutz = 3 then anzahl end) as bigint) as booster_vaccination_count
  from vaccination_reports
  where file_date = (select max(file_date) from vaccination_reports)
    and landkreisid_impfort <> 'u'
  group by all)"""
VACCINATIONS_TABLE_BUILD_SQL = f"with {VACCINATIONS_CTE} select * from vaccinations"

VACCINATION_STAGING_LOAD_SQL = """
select impfdatum, landkreisid_impfort, altergruppe, impfschutz, anzahl from vaccination_reports
where file_date = (select max(file_date) from vaccination_reports)"""


def read_vaccination_file(spark: SparkSession, path: str) -> DataFrame:
    """Read landed comma-separated vaccination files into staging rows.

    One header line per file is skipped and fields bind by position. Quotes
    are ordinary characters, text keeps its spaces and an empty text field is
    the empty string; an empty number field is NULL and text in a number field
    fails the job.
    """
    return read_delimited(spark, path, STAGING_VACCINATIONS, sep=",", quote=False, empty_text=True)
