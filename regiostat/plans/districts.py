"""The ``districts`` dimension, built from the raw district register.

The register is a fixed-size table (a few hundred rows), so it is broadcast
to every join; its size is still checked at join time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions import STATE_BY_PREFIX, state_from_id, strict_int
from regiostat.plans.warehouse import replace_table, warehouse_for
from regiostat.schemas import DISTRICTS, REGISTER_COLUMNS
from regiostat.sources.tables import DISTRICT_REGISTER, read_table

_DOUBLE_COLUMNS = ["area_square_km", "population", "pop_male", "pop_female", "population_per_square_km"]


def _is_missing(name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if name in _DOUBLE_COLUMNS else c.isNull()


def register_null_cells() -> Column:
    """Number of missing cells (NULL, or NaN in number columns) of a register row."""
    return reduce(lambda a, b: a + b, [_is_missing(c).cast("int") for c in REGISTER_COLUMNS])


def district_rows(register: DataFrame) -> DataFrame:
    """Register rows that describe a district: those with a statistical region code."""
    return register.where(F.col("nuts3").isNotNull())


def build_districts(register: DataFrame, check_complete: bool = True) -> DataFrame:
    """Turn raw register rows into the ``districts`` dimension.

    Keeps rows with a ``nuts3`` code; if any kept row has a missing cell the
    job fails (the check is a filter, so no projection can prune it away). The
    state comes from the first two characters of the *text* id, before the id
    is cast to an integer. Population and density are truncated toward zero.
    """
    kept = district_rows(register)
    if check_complete:
        kept = kept.where(
            F.when(
                register_null_cells() > 0,
                F.raise_error(F.concat(F.lit("incomplete register row for district '"), F.col("district_id"), F.lit("'"))),
            ).otherwise(F.lit(True))
        )
    return kept.select(
        strict_int("district_id", "district id").alias("district_id"),
        "type",
        "name",
        state_from_id("district_id").alias("state"),
        "area_square_km",
        F.col("population").cast("int").alias("population"),
        F.col("population_per_square_km").cast("int").alias("population_per_square_km"),
    ).to(DISTRICTS)


def districts_from_source(spark: SparkSession, source_dir: str, check_complete: bool = True) -> DataFrame:
    """The districts dimension built from the register in ``source_dir``."""
    return build_districts(read_table(spark, source_dir, DISTRICT_REGISTER), check_complete)


def district_register_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the published districts table with the dimension built from the
    raw register and return it; an incomplete register row fails the job and
    publishes nothing."""
    return replace_table(warehouse_for(spark, source_dir), "districts", districts_from_source(spark, source_dir), ["district_id"])


def register_consistency(register: DataFrame) -> DataFrame:
    """Per district row of the register: do sexes add up, does the density match
    population over area (within 0.5), is the id five ASCII digits, and is its
    state prefix known. Comparisons with NULL give NULL."""
    rows = district_rows(register)
    prefix = F.substring("district_id", 1, 2)
    return rows.select(
        "district_id",
        ((F.col("pop_male") + F.col("pop_female")) == F.col("population")).alias("sexes_add_up"),
        (F.abs(F.try_divide(F.col("population"), F.col("area_square_km")) - F.col("population_per_square_km")) <= 0.5).alias(
            "density_matches"
        ),
        F.col("district_id").rlike(r"^[0-9]{5}\z").alias("id_well_formed"),
        (prefix.rlike(r"^[0-9]{2}\z") & (prefix >= F.lit("01")) & (prefix <= F.lit("16"))).alias("state_known"),
    )


def register_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal consistency of every district row of the raw register."""
    return register_consistency(read_table(spark, source_dir, DISTRICT_REGISTER))


# The districts dimension in SQL (DuckDB), used by the tests.
_STATE_CASE_SQL = " ".join(
    f"when '{prefix}' then '{name}'"
    for prefix, name in STATE_BY_PREFIX.items()
)
DISTRICTS_CTE = f"""
districts as (
  select cast(district_id as integer) as district_id, type, name,
         case substr(district_id, 1, 2) {_STATE_CASE_SQL} end as state,
         area_square_km,
         cast(trunc(population) as integer) as population,
         cast(trunc(population_per_square_km) as integer) as population_per_square_km
  from district_register where nuts3 is not null)"""
DISTRICT_REGISTER_LOAD_SQL = f"with {DISTRICTS_CTE} select * from districts"

REGISTER_CONSISTENCY_CHECK_SQL = """
select district_id,
       pop_male + pop_female = population as sexes_add_up,
       abs(population / area_square_km - population_per_square_km) <= 0.5 as density_matches,
       regexp_full_match(district_id, '[0-9]{5}') as id_well_formed,
       regexp_full_match(substr(district_id, 1, 2), '[0-9]{2}') and substr(district_id, 1, 2) between '01' and '16' as state_known
from district_register where nuts3 is not null"""
