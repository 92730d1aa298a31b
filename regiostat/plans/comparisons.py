"""Reports that set districts, or the two facts, beside each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.functions import digits_to_int
from regiostat.operators.asof import join_last_known
from regiostat.operators.intervals import consecutive_days, overlapping_pairs
from regiostat.operators.joins import join_dimension
from regiostat.operators.rolling import running_total
from regiostat.plans.cases import CASES_CTE
from regiostat.plans.districts import DISTRICTS_CTE
from regiostat.plans.inputs import Inputs, resolve
from regiostat.plans.reports import COVERAGE_CTE, INCIDENCE_CTE, coverage, incidence
from regiostat.plans.vaccinations import VACCINATIONS_CTE
from regiostat.sources.tables import VACCINATION_RESIDENCES, read_table


def incidence_with_coverage(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Every district's daily incidence with the vaccination coverage last known on that day.

    Coverage that is older than the day still counts, with its age in days;
    coverage of a later day never does.
    """
    tables = resolve(spark, source_dir, inputs)
    known = coverage(tables.vaccinations, tables.districts).where("complete_vaccination_ratio is not null")
    known = known.withColumnRenamed("vaccination_date", "coverage_date")
    daily = incidence(tables.cases, tables.districts).select("date", "district_id", "incidence")
    joined = join_last_known(daily, known, "district_id", "date", "coverage_date", ["complete_vaccination_ratio"])
    return joined.withColumn("coverage_age_days", F.datediff("date", "coverage_date"))


def outbreaks(cases: DataFrame, times_mean: int = 2) -> DataFrame:
    """Periods in which a district's seven-row sum was above ``times_mean`` times its mean.

    The comparison multiplies whole numbers instead of dividing, so a sum equal to
    the limit is never above it.
    """
    recent, district = F.col("new_cases_last_7_days"), Window.partitionBy("district_id")
    compared = cases.withColumn("_above", recent * F.count(recent).over(district) > times_mean * F.sum(recent).over(district))
    return consecutive_days(compared.where("_above"), "district_id", "date")


def outbreak_overlaps(spark: SparkSession, source_dir: str | None, times_mean: int = 2, inputs: Inputs | None = None) -> DataFrame:
    """Outbreaks of different districts of one state that share at least one day."""
    tables = resolve(spark, source_dir, inputs)
    placed = join_dimension(outbreaks(tables.cases, times_mean), tables.districts.select("district_id", "state"), "district_id", "inner")
    pairs = overlapping_pairs(placed, "state", "district_id")
    return pairs.select(
        "state",
        F.col("district_id_a").alias("district_a"),
        "start_a",
        "end_a",
        F.col("district_id_b").alias("district_b"),
        "start_b",
        "end_b",
        "overlap_days",
    )


def residence_shares(residences: DataFrame) -> DataFrame:
    """How the doses of each place of vaccination spread over the districts where people live.

    Returns ``district_id`` (the place), ``residence`` and ``share``. A place whose
    doses don't add up to more than 0 is left out.
    """
    pairs = (
        residences.select(
            digits_to_int("landkreisid_impfort", "place of vaccination").alias("district_id"),
            digits_to_int("landkreisid_wohnort", "place of residence").alias("residence"),
            "anzahl",
        )
        .where("district_id is not null and residence is not null and anzahl is not null")
        .groupBy("district_id", "residence")
        .agg(F.sum("anzahl").alias("doses"))
    )
    total = F.sum("doses").over(Window.partitionBy("district_id"))
    return pairs.withColumn("total", total).where("total > 0").select("district_id", "residence", (F.col("doses") / F.col("total")).alias("share"))


def coverage_by_residence(spark: SparkSession, source_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Vaccination coverage of each district's own residents.

    Complete vaccinations move from the place of vaccination to the districts of
    residence, by the shares of all reports on residence. A place without such
    reports keeps its doses.
    """
    tables = resolve(spark, source_dir, inputs)
    given = tables.vaccinations.where("district_id is not null and complete_vaccination_count is not null").select(
        "vaccination_date", "district_id", "complete_vaccination_count"
    )
    shares = residence_shares(read_table(spark, source_dir, VACCINATION_RESIDENCES))
    moved = join_dimension(given, shares, "district_id", "left").select(
        "vaccination_date",
        F.coalesce("residence", "district_id").alias("district_id"),
        (F.col("complete_vaccination_count") * F.coalesce("share", F.lit(1.0))).alias("part"),
    )
    daily = moved.groupBy("district_id", "vaccination_date").agg(F.sum("part").alias("complete_vaccinations"))
    running = running_total(daily, "complete_vaccinations", ["district_id"], "vaccination_date", "complete_vaccination_cumulative")
    return join_dimension(running, tables.districts.select("district_id", "population"), "district_id", "left").select(
        "vaccination_date",
        "district_id",
        "complete_vaccinations",
        "complete_vaccination_cumulative",
        "population",
        F.try_divide("complete_vaccination_cumulative", "population").alias("complete_vaccination_ratio"),
    )


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests

INCIDENCE_WITH_COVERAGE_SQL = f"""with {INCIDENCE_CTE}, {COVERAGE_CTE.replace(DISTRICTS_CTE + ",", "")},
known as (select vaccination_date, district_id, complete_vaccination_ratio from coverage_ratio
          where complete_vaccination_ratio is not null and district_id is not null)
select i.date, i.district_id, i.incidence, k.vaccination_date as coverage_date, k.complete_vaccination_ratio,
       cast(i.date - k.vaccination_date as integer) as coverage_age_days
from incidence i asof left join known k on i.district_id = k.district_id and i.date >= k.vaccination_date"""

OUTBREAK_OVERLAPS_SQL = f"""with {CASES_CTE}, {DISTRICTS_CTE},
days as (
  select district_id, date from cases c
  where new_cases_last_7_days * (select count(new_cases_last_7_days) from cases m where m.district_id = c.district_id)
      > 2 * (select sum(new_cases_last_7_days) from cases m where m.district_id = c.district_id)),
islands as (select district_id, date, date - cast(row_number() over (partition by district_id order by date) as integer) as island from days),
periods as (
  select d.state, i.district_id, min(date) as first_day, max(date) as last_day
  from islands i join districts d using (district_id) where d.state is not null group by d.state, i.district_id, island)
select a.state, a.district_id as district_a, a.first_day as start_a, a.last_day as end_a,
       b.district_id as district_b, b.first_day as start_b, b.last_day as end_b,
       cast(least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1 as integer) as overlap_days
from periods a join periods b
  on a.state = b.state and a.district_id < b.district_id and a.first_day <= b.last_day and b.first_day <= a.last_day"""

COVERAGE_BY_RESIDENCE_SQL = f"""with {VACCINATIONS_CTE}, {DISTRICTS_CTE},
codes as (
  select case when regexp_full_match(trim(landkreisid_impfort, ' '), '[0-9]+') then cast(trim(landkreisid_impfort, ' ') as integer) end as place,
         case when regexp_full_match(trim(landkreisid_wohnort, ' '), '[0-9]+') then cast(trim(landkreisid_wohnort, ' ') as integer) end as residence,
         anzahl from vaccination_residences),
pairs as (
  select place, residence, sum(anzahl) as doses from codes
  where place is not null and residence is not null and anzahl is not null group by all),
shares as (
  select p.place, p.residence, p.doses / t.total as share
  from pairs p join (select place, sum(doses) as total from pairs group by place having sum(doses) > 0) t on p.place = t.place),
daily as (
  select v.vaccination_date, coalesce(s.residence, v.district_id) as district_id,
         sum(v.complete_vaccination_count * coalesce(s.share, 1)) as complete_vaccinations
  from vaccinations v left join shares s on v.district_id = s.place
  where v.district_id is not null and v.complete_vaccination_count is not null group by 1, 2),
running as (
  select *, sum(complete_vaccinations) over (partition by district_id order by vaccination_date) as complete_vaccination_cumulative from daily)
select r.vaccination_date, r.district_id, r.complete_vaccinations, r.complete_vaccination_cumulative, d.population,
       r.complete_vaccination_cumulative / nullif(d.population, 0) as complete_vaccination_ratio
from running r left join districts d on r.district_id = d.district_id"""
