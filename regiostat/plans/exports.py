"""Delimited exports and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.plans.districts import DISTRICT_REGISTER_LOAD_SQL, districts_from_source
from regiostat.plans.vaccinations import UNKNOWN_PLACE, file_rows, resolve_file_date, vaccination_reports
from regiostat.schemas import DISTRICTS
from regiostat.session import run_dir
from regiostat.sources.delimited import read_delimited, write_delimited


def export_districts(districts: DataFrame, path: str) -> None:
    """Write the dimension as ';'-separated text with one header line to a new
    folder, so a failed export leaves earlier ones as they are. The dimension has a
    fixed, small size, so it is written as a single file."""
    write_delimited(districts.coalesce(1), path, sep=";")


def districts_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export districts as semicolon-separated text and read the export back."""
    path = run_dir(spark, "districts_csv_export", source_dir) + "/districts_csv"
    export_districts(districts_from_source(spark, source_dir), path)
    return read_delimited(spark, path, DISTRICTS, sep=";")


def place_outcome() -> F.Column:
    """Why a vaccination row has no usable district: 'dropped' (NULL or 'u') or
    'null_key' (not digits after trimming spaces); NULL for a usable key."""
    place = F.col("landkreisid_impfort")
    return (
        F.when(place.isNull() | (place == UNKNOWN_PLACE), F.lit("dropped"))
        .when(~F.trim(place).rlike(r"^[0-9]+\z"), F.lit("null_key"))
    )


def vaccination_key_quarantine(spark: SparkSession, source_dir: str, file_date=None) -> DataFrame:
    """Write the rows of one vaccination file whose place yields no district key
    to a quarantine table, and account for them per raw value."""
    reports = vaccination_reports(spark, source_dir)
    day = resolve_file_date(reports, file_date)
    affected = file_rows(reports, day).withColumn("outcome", place_outcome()).where(F.col("outcome").isNotNull())
    path = run_dir(spark, "vaccination_key_quarantine", source_dir, day) + "/quarantine"
    affected.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("landkreisid_impfort").alias("raw_value"), "outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("anzahl"), F.lit(0)).cast("long").alias("doses")
    )


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests

VACCINATION_KEY_QUARANTINE_SQL = """
select landkreisid_impfort as raw_value,
       case when landkreisid_impfort is null or landkreisid_impfort = 'u' then 'dropped' else 'null_key' end as outcome,
       count(*) as rows, cast(coalesce(sum(anzahl), 0) as bigint) as doses
from vaccination_reports
where file_date = (select max(file_date) from vaccination_reports)
  and (landkreisid_impfort is null or landkreisid_impfort = 'u'
       or not regexp_full_match(trim(landkreisid_impfort, ' '), '[0-9]+'))
group by all"""

# The export reads back exactly the districts dimension.
DISTRICTS_CSV_EXPORT_SQL = DISTRICT_REGISTER_LOAD_SQL
