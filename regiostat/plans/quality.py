"""Data checks of the register, the dimension and both facts.

Each table is read once for all of its checks; only the small report reaches
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators.checks import Check, evaluate_checks, raise_if_failed, row_count
from regiostat.plans.cases import CASES_CTE
from regiostat.plans.districts import DISTRICTS_CTE, district_rows, districts_from_source, register_null_cells
from regiostat.plans.inputs import Inputs
from regiostat.plans.vaccinations import VACCINATIONS_CTE
from regiostat.schemas import REGISTER_COLUMNS
from regiostat.sources.tables import DISTRICT_REGISTER, read_table


@dataclass(frozen=True)
class Thresholds:
    """Minimum row counts of the published tables and the districts' NULL budget."""

    districts: int = 401
    cases: int = 8000
    vaccinations: int = 280_000
    null_budget: int = 0


def district_checks(districts: DataFrame, t: Thresholds) -> DataFrame:
    """Row count, rows missing id or population, and ids that occur more than once."""
    per_id = districts.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("district_id").isNull() | F.col("population").isNull()).alias("_nulls"),
    )
    return evaluate_checks(
        per_id,
        "districts",
        [
            Check("row_count", F.coalesce(F.sum("_n"), F.lit(0)), t.districts, "min"),
            Check("null_id_or_population", F.coalesce(F.sum("_nulls"), F.lit(0)), t.null_budget, "max"),
            Check("duplicate_district_id", F.count_if((F.col("_n") > 1) & F.col("district_id").isNotNull()), 0, "max"),
        ],
    )


def fact_checks(cases: DataFrame, vaccinations: DataFrame, t: Thresholds) -> DataFrame:
    """Minimum row counts of the cases and vaccinations tables."""
    return evaluate_checks(cases, "cases", [row_count(t.cases)]).unionByName(
        evaluate_checks(vaccinations, "vaccinations", [row_count(t.vaccinations)])
    )


def register_checks(register: DataFrame) -> DataFrame:
    """NULL cells among the register's district rows (those with a nuts3 code)."""
    return evaluate_checks(
        district_rows(register),
        "district_register",
        [Check("null_cells", F.coalesce(F.sum(register_null_cells()), F.lit(0)), 0, "max")],
    )


def quality_checks(
    spark: SparkSession,
    source_dir: str,
    thresholds: Thresholds = Thresholds(),
    inputs: Inputs | None = None,
) -> DataFrame:
    """The check report over the latest snapshots (or the given ``inputs``),
    publishing nothing.

    The register load here does not fail on NULL cells; they are counted
    instead. Each table is scanned once for all of its checks.
    """
    register = read_table(spark, source_dir, DISTRICT_REGISTER)
    districts = districts_from_source(spark, source_dir, check_complete=False)
    facts = inputs or Inputs.from_source(spark, source_dir)
    return (
        register_checks(register)
        .unionByName(district_checks(districts, thresholds))
        .unionByName(fact_checks(facts.cases, facts.vaccinations, thresholds))
    )


def quality_report(spark: SparkSession, source_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """The data checks with default thresholds (facts from ``inputs`` when given)."""
    return quality_checks(spark, source_dir, inputs=inputs)


def assert_quality(spark: SparkSession, source_dir: str, thresholds: Thresholds = Thresholds()) -> None:
    """Raise :class:`regiostat.operators.checks.ChecksFailed` when any check fails."""
    raise_if_failed(quality_checks(spark, source_dir, thresholds))


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests

CHECK_ROWS_TAIL = f"""
select 'districts' as table_name, 'row_count' as check_name, count(*) as observed, 401 as threshold,
       count(*) >= 401 as passed from districts
union all
select 'districts', 'null_id_or_population', count(*) filter (where district_id is null or population is null), 0,
       count(*) filter (where district_id is null or population is null) <= 0 from districts
union all
select 'districts', 'duplicate_district_id', count(*), 0, count(*) <= 0
from (select district_id from districts where district_id is not null group by 1 having count(*) > 1)
union all
select 'cases', 'row_count', count(*), 8000, count(*) >= 8000 from cases
union all
select 'vaccinations', 'row_count', count(*), 280000, count(*) >= 280000 from vaccinations"""

_NULL_CELLS_SQL = " + ".join(
    f"count(*) filter (where {c} is null" + (f" or isnan({c})" if c in ("area_square_km", "population", "pop_male", "pop_female", "population_per_square_km") else "") + ")"
    for c in REGISTER_COLUMNS
)

QUALITY_REPORT_SQL = f"""with {CASES_CTE}, {VACCINATIONS_CTE}, {DISTRICTS_CTE}
select 'district_register' as table_name, 'null_cells' as check_name, cast({_NULL_CELLS_SQL} as bigint) as observed,
       0 as threshold, {_NULL_CELLS_SQL} <= 0 as passed
from district_register where nuts3 is not null
union all
{CHECK_ROWS_TAIL}"""

