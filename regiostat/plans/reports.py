"""Reports over the cases and vaccinations facts and the districts dimension.

The facts are (date x district)-sized after their daily aggregation, so every
report here works on bounded rows per key. The districts dimension is joined
with a size-checked broadcast; state totals come from the dimension itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.functions import per_capita
from regiostat.operators.joins import join_dimension
from regiostat.operators.ranking import dense_rank_within, top_k_per_group
from regiostat.operators.rolling import (
    calendar_window_totals,
    rolling_day_sum,
    running_total,
    value_days_before,
)
from regiostat.operators.stats import linear_fit, pearson
from regiostat.operators.streaks import longest_runs
from regiostat.plans.cases import CASES_CTE, SNAPSHOT, build_cases, case_reports, deaths_rolling_by_district
from regiostat.plans.districts import DISTRICTS_CTE
from regiostat.plans.inputs import Inputs, resolve
from regiostat.plans.vaccinations import (
    VACCINATIONS_CTE,
    file_rows,
    keyed_rows,
    resolve_file_date,
    vaccination_reports,
)

INCIDENCE_SCALE = 100000.0


# ---------------------------------------------------------------- incidence


def incidence(cases: DataFrame, districts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cases rows with their district's population and seven-day incidence per
    100,000 residents. Every cases row is kept; a district missing from the
    dimension gives NULL population and incidence."""
    dim = districts.select("district_id", "population", *extra)
    joined = join_dimension(cases, dim, "district_id", "left")
    return joined.select(
        "date",
        "district_id",
        "num_cases",
        "new_cases_last_7_days",
        "population",
        per_capita("new_cases_last_7_days", "population", INCIDENCE_SCALE).alias("incidence"),
        *extra,
    )


def incidence_from_source(
    spark: SparkSession, source_dir: str | None, extra: tuple[str, ...] = (), inputs: Inputs | None = None
) -> DataFrame:
    """Incidence rows (see :func:`incidence`) of the given or source-built inputs."""
    inp = resolve(spark, source_dir, inputs)
    return incidence(inp.cases, inp.districts, extra)


def incidence_report(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Seven-day incidence per district and date, ordered by date and district."""
    inp = resolve(spark, source_dir, inputs)
    return incidence_from_source(spark, source_dir, inputs=inp).orderBy(
        F.asc_nulls_last("date"), F.asc_nulls_last("district_id")
    )


def state_incidence(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Seven-day incidence per state and date over the districts that have a state."""
    with_state = districts.where(F.col("state").isNotNull())
    counted = join_dimension(cases, with_state.select("district_id", "state"), "district_id", "inner")
    daily = counted.groupBy("state", "date").agg(F.sum(F.coalesce("num_cases", F.lit(0))).alias("_n"))
    rolled = rolling_day_sum(daily, "_n", ["state"], "date", 7, "cases_7d")
    population = with_state.groupBy("state").agg(F.sum("population").cast("long").alias("population"))
    joined = join_dimension(rolled, population, "state", "left")
    return joined.select(
        "state",
        "date",
        F.col("cases_7d").cast("long").alias("cases_7d"),
        "population",
        F.when(F.col("population") > 0, per_capita("cases_7d", "population", INCIDENCE_SCALE)).alias("incidence"),
    )


def state_incidence_daily(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Seven-day incidence per 100,000 residents for each state and date."""
    inp = resolve(spark, source_dir, inputs)
    return state_incidence(inp.cases, inp.districts)


def national_incidence_daily(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Nationwide seven-day cases and incidence for every report date."""
    inp = resolve(spark, source_dir, inputs)
    cases = inp.cases
    districts = inp.districts
    daily = cases.groupBy("date").agg(F.sum(F.coalesce("num_cases", F.lit(0))).alias("_n"))
    totals = calendar_window_totals(daily, "_n", "date", 7, "cases_7d")
    population = districts.select(F.sum("population").cast("long")).scalar()
    return totals.select(
        "date",
        F.col("cases_7d").cast("long").alias("cases_7d"),
        population.alias("population"),
        per_capita("cases_7d", population, INCIDENCE_SCALE).alias("incidence"),
    )


def cases_rollup(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Case totals per state and date, with per-state subtotals and a grand total."""
    inp = resolve(spark, source_dir, inputs)
    cases = inp.cases
    districts = inp.districts
    joined = join_dimension(cases, districts.select("district_id", "state"), "district_id", "left")
    rolled = joined.rollup("state", "date").agg(
        F.sum("num_cases").alias("num_cases"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_level"),
    )
    level = F.when(F.col("_level") == 0, "state_date").when(F.col("_level") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "state", "date", "num_cases", "rows")


def incidence_top_districts(
    spark: SparkSession,
    source_dir: str | None,
    k: int = 10,
    inputs: Inputs | None = None,
) -> DataFrame:
    """The k districts with the highest seven-day incidence on each date."""
    inp = resolve(spark, source_dir, inputs)
    inc = incidence_from_source(spark, source_dir, inputs=inp).where(F.col("incidence").isNotNull())
    top = top_k_per_group(inc, ["date"], [F.desc("incidence"), F.asc("district_id")], k)
    return top.select("date", F.col("rank").cast("int"), "district_id", "incidence")


def incidence_threshold_streaks(
    spark: SparkSession,
    source_dir: str | None,
    threshold: float = 100.0,
    inputs: Inputs | None = None,
) -> DataFrame:
    """Per district, the longest run of consecutive days with incidence above the threshold."""
    inp = resolve(spark, source_dir, inputs)
    inc = incidence_from_source(spark, source_dir, inputs=inp).where(F.col("incidence") > F.lit(float(threshold)))
    return longest_runs(inc, "district_id", "date")


def incidence_week_over_week(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Each district's incidence against its value exactly seven days earlier."""
    inp = resolve(spark, source_dir, inputs)
    inc = incidence_from_source(spark, source_dir, inputs=inp).where(F.col("district_id").isNotNull())
    compared = value_days_before(inc, "incidence", ["district_id"], "date", 7, "incidence_week_before")
    return compared.select(
        "date",
        "district_id",
        "incidence",
        "incidence_week_before",
        F.when(
            F.col("incidence_week_before") != 0, F.col("incidence") / F.col("incidence_week_before") - 1
        ).alias("change_ratio"),
    )


def district_peak_incidence(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Per district, the highest incidence reached and the first date it was reached."""
    inp = resolve(spark, source_dir, inputs)
    inc = incidence_from_source(spark, source_dir, inputs=inp).where(F.col("incidence").isNotNull())
    # Highest incidence first, then the earliest date among equal values.
    order = F.struct(F.col("incidence"), -F.unix_date("date"))
    peaks = inc.groupBy("district_id").agg(
        F.max("incidence").alias("peak_incidence"),
        F.max_by(F.struct("date", "new_cases_last_7_days"), order).alias("_peak"),
        F.count(F.lit(1)).alias("days_reported"),
    )
    return peaks.select(
        "district_id",
        "peak_incidence",
        F.col("_peak.date").alias("peak_date"),
        F.col("_peak.new_cases_last_7_days").alias("peak_cases_7d"),
        "days_reported",
    )


def incidence_state_ranking(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """States ranked by seven-day incidence on each date (dense ranks)."""
    inp = resolve(spark, source_dir, inputs)
    states = state_incidence_daily(spark, source_dir, inputs=inp).where(F.col("incidence").isNotNull())
    ranked = dense_rank_within(states, ["date"], [F.desc("incidence")])
    return ranked.select("date", "state", "incidence", F.col("rank").cast("int"))


def approx_incidence_quantiles(
    spark: SparkSession,
    source_dir: str | None,
    accuracy: int = 10000,
    inputs: Inputs | None = None,
) -> DataFrame:
    """Approximate median and 90th percentile of district incidence per state and date.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most n / accuracy.
    """
    inp = resolve(spark, source_dir, inputs)
    inc = incidence_from_source(spark, source_dir, extra=("state",), inputs=inp)
    rows = inc.where(F.col("incidence").isNotNull() & F.col("state").isNotNull())
    q = rows.groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("incidence", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("state", "date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def published_incidence_history(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Every district's latest seven-day incidence as each case snapshot published it.

    All snapshots are built in one pass, keyed by snapshot; the latest row per
    (snapshot, district) is picked with a window on the partitioning the
    rolling sum already uses.
    """
    inp = resolve(spark, source_dir, inputs)
    reports = case_reports(spark, source_dir)
    built = build_cases(reports, keys=(SNAPSHOT,))
    w = Window.partitionBy(SNAPSHOT, "district_id")
    latest = built.withColumn("_last", F.max("date").over(w)).where(F.col("date") == F.col("_last"))
    districts = inp.districts
    joined = join_dimension(latest, districts.select("district_id", "population"), "district_id", "left")
    return joined.select(
        F.to_date(SNAPSHOT, "yyyy-MM-dd").alias("snapshot_date"),
        "district_id",
        "date",
        "new_cases_last_7_days",
        "population",
        per_capita("new_cases_last_7_days", "population", INCIDENCE_SCALE).alias("incidence"),
    )


# ---------------------------------------------------------------- coverage


def coverage(vaccinations: DataFrame, districts: DataFrame) -> DataFrame:
    """Vaccinations rows with population, cumulative complete doses per district
    and their ratio to the population (not capped at 1: doses are counted at
    the place of vaccination). Rows with NULL district form one district."""
    cumulative = running_total(
        vaccinations, "complete_vaccination_count", ["district_id"], "vaccination_date", "complete_vaccination_cumulative"
    )
    joined = join_dimension(cumulative, districts.select("district_id", "population"), "district_id", "left")
    return joined.select(
        "vaccination_date",
        "district_id",
        "incomplete_vaccination_count",
        "complete_vaccination_count",
        "booster_vaccination_count",
        "population",
        "complete_vaccination_cumulative",
        per_capita("complete_vaccination_cumulative", "population", None).alias("complete_vaccination_ratio"),
    )


def coverage_from_source(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Coverage rows (see :func:`coverage`) of the given or source-built inputs."""
    inp = resolve(spark, source_dir, inputs)
    return coverage(inp.vaccinations, inp.districts)


def vaccination_coverage_report(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Cumulative complete vaccinations per district and their population ratio."""
    inp = resolve(spark, source_dir, inputs)
    return coverage_from_source(spark, source_dir, inputs=inp)


def coverage_by_state(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Cumulative complete vaccinations per state and date as a share of its population."""
    inp = resolve(spark, source_dir, inputs)
    vaccinations = inp.vaccinations
    with_state = inp.districts.where(F.col("state").isNotNull())
    counted = join_dimension(vaccinations, with_state.select("district_id", "state"), "district_id", "inner")
    daily = counted.groupBy("state", "vaccination_date").agg(
        F.sum(F.coalesce("complete_vaccination_count", F.lit(0))).alias("_n")
    )
    cumulative = running_total(daily, "_n", ["state"], "vaccination_date", "complete_cumulative")
    population = with_state.groupBy("state").agg(F.sum("population").cast("long").alias("population"))
    joined = join_dimension(cumulative, population, "state", "left")
    return joined.select(
        "state",
        "vaccination_date",
        F.col("complete_cumulative").cast("long"),
        "population",
        per_capita("complete_cumulative", "population", None).alias("complete_ratio"),
    )


def coverage_milestones(
    spark: SparkSession,
    source_dir: str | None,
    thresholds: tuple[float, float] = (0.5, 0.7),
    inputs: Inputs | None = None,
) -> DataFrame:
    """Per district, the first dates on which coverage reached each threshold."""
    inp = resolve(spark, source_dir, inputs)
    cov = coverage_from_source(spark, source_dir, inputs=inp).where(
        F.col("district_id").isNotNull() & F.col("population").isNotNull()
    )
    ratio, day = F.col("complete_vaccination_ratio"), F.col("vaccination_date")
    low, high = thresholds
    return cov.groupBy("district_id").agg(
        F.min(F.when(ratio >= low, day)).alias("date_50"),
        F.min(F.when(ratio >= high, day)).alias("date_70"),
        F.max_by(ratio, day).alias("final_ratio"),
    )


def booster_share_by_district(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Per district, dose totals and boosters as a share of complete doses."""
    inp = resolve(spark, source_dir, inputs)
    v = inp.vaccinations.where(F.col("district_id").isNotNull())

    def total(c: str) -> F.Column:
        return F.sum(F.coalesce(c, F.lit(0))).cast("long")

    t = v.groupBy("district_id").agg(
        total("incomplete_vaccination_count").alias("incomplete_total"),
        total("complete_vaccination_count").alias("complete_total"),
        total("booster_vaccination_count").alias("booster_total"),
    )
    return t.withColumn(
        "booster_share",
        F.when(F.col("complete_total") != 0, F.col("booster_total").cast("double") / F.col("complete_total")),
    )


def monthly_vaccinations_by_state(
    spark: SparkSession,
    source_dir: str | None,
    inputs: Inputs | None = None,
) -> DataFrame:
    """Monthly dose totals per state, split by dose type."""
    inp = resolve(spark, source_dir, inputs)
    vaccinations = inp.vaccinations
    with_state = inp.districts.where(F.col("state").isNotNull())
    counted = join_dimension(vaccinations, with_state.select("district_id", "state"), "district_id", "inner")

    def total(c: str) -> F.Column:
        return F.sum(F.coalesce(c, F.lit(0))).cast("long")

    return counted.groupBy("state", F.trunc("vaccination_date", "month").alias("month")).agg(
        total("incomplete_vaccination_count").alias("incomplete"),
        total("complete_vaccination_count").alias("complete"),
        total("booster_vaccination_count").alias("booster"),
    )


# ---------------------------------------------------------------- both facts


def incidence_coverage_pairs(
    spark: SparkSession,
    source_dir: str | None,
    extra: tuple[str, ...] = (),
    inputs: Inputs | None = None,
) -> DataFrame:
    """District-days where both incidence and complete coverage are known.

    Both inputs hold one row per (district, date) and leave their rolling
    windows hash-partitioned by district, so the pairs are formed by a union
    and a grouping on (district, date), which reuses that partitioning; an
    inner join would shuffle both sides again.
    """
    inp = resolve(spark, source_dir, inputs)
    double_null = F.lit(None).cast("double")
    inc = incidence_from_source(spark, source_dir, extra, inputs=inp).where(
        F.col("incidence").isNotNull() & F.col("district_id").isNotNull()
    )
    cov = coverage_from_source(spark, source_dir, inputs=inp).where(F.col("complete_vaccination_ratio").isNotNull())
    left = inc.select("district_id", "date", double_null.alias("x"), F.col("incidence").alias("y"), *extra)
    right = cov.select(
        "district_id",
        F.col("vaccination_date").alias("date"),
        F.col("complete_vaccination_ratio").alias("x"),
        double_null.alias("y"),
        *[F.lit(None).cast("string").alias(c) for c in extra],
    )
    paired = left.unionByName(right).groupBy("district_id", "date").agg(
        F.max("x").alias("x"), F.max("y").alias("y"), *[F.max(c).alias(c) for c in extra]
    )
    return paired.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def coverage_incidence_correlation(
    spark: SparkSession,
    source_dir: str | None,
    inputs: Inputs | None = None,
) -> DataFrame:
    """Per district, Pearson correlation of complete coverage and seven-day incidence."""
    inp = resolve(spark, source_dir, inputs)
    pairs = incidence_coverage_pairs(spark, source_dir, inputs=inp)
    return pairs.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("pairs"), pearson("x", "y").alias("correlation")
    )


def incidence_coverage_regression(
    spark: SparkSession,
    source_dir: str | None,
    inputs: Inputs | None = None,
) -> DataFrame:
    """Per state, the least-squares line of incidence against complete coverage."""
    inp = resolve(spark, source_dir, inputs)
    pairs = incidence_coverage_pairs(spark, source_dir, extra=("state",), inputs=inp).where(F.col("state").isNotNull())
    fit = linear_fit("x", "y")
    return pairs.groupBy("state").agg(
        F.count(F.lit(1)).alias("pairs"),
        fit["slope"].alias("slope"),
        fit["intercept"].alias("intercept"),
        fit["r2"].alias("r2"),
    )


def district_daily_panel(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """One row per district and day with case and vaccination facts, population and state.

    Both facts hold one row per (district, date), so the outer combination is
    a union followed by one aggregation instead of a full outer join.
    """
    inp = resolve(spark, source_dir, inputs)
    cases = inp.cases
    vaccinations = inp.vaccinations.where(F.col("district_id").isNotNull())
    long_null = F.lit(None).cast("long")
    case_side = cases.select(
        "district_id",
        "date",
        F.lit(True).alias("_c"),
        "num_cases",
        "new_cases_last_7_days",
        long_null.alias("incomplete_vaccination_count"),
        long_null.alias("complete_vaccination_count"),
        long_null.alias("booster_vaccination_count"),
    )
    vacc_side = vaccinations.select(
        "district_id",
        F.col("vaccination_date").alias("date"),
        F.lit(False).alias("_c"),
        long_null.alias("num_cases"),
        long_null.alias("new_cases_last_7_days"),
        "incomplete_vaccination_count",
        "complete_vaccination_count",
        "booster_vaccination_count",
    )
    combined = case_side.unionByName(vacc_side).groupBy("district_id", "date").agg(
        F.max(F.when(F.col("_c"), F.col("num_cases"))).alias("num_cases"),
        F.max(F.when(F.col("_c"), F.col("new_cases_last_7_days"))).alias("new_cases_last_7_days"),
        *[
            F.max(F.when(~F.col("_c"), F.col(c))).alias(c)
            for c in ("incomplete_vaccination_count", "complete_vaccination_count", "booster_vaccination_count")
        ],
    )
    districts = inp.districts.select("district_id", "population", "state")
    return join_dimension(combined, districts, "district_id", "left")


def unmatched_district_keys(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Fact district keys without a row in the districts dimension."""
    inp = resolve(spark, source_dir, inputs)
    districts = inp.districts.select("district_id")
    cases = join_dimension(inp.cases, districts, "district_id", "left_anti")
    vaccinations = join_dimension(
        inp.vaccinations.withColumnRenamed("vaccination_date", "date"),
        districts,
        "district_id",
        "left_anti",
    )

    def summary(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("district_id").agg(
            F.count(F.lit(1)).alias("fact_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
        ).select(F.lit(name).alias("dataset"), "district_id", "fact_rows", "first_date", "last_date")

    return summary(cases, "cases").unionByName(summary(vaccinations, "vaccinations"))


def death_incidence_report(spark: SparkSession, source_dir: str | None, inputs: Inputs | None = None) -> DataFrame:
    """Seven-day deaths per 100,000 residents for every district and report date
    of the latest snapshot, built like the incidence report from the deaths
    counted in the case records."""
    inp = resolve(spark, source_dir, inputs)
    deaths = deaths_rolling_by_district(spark, source_dir)
    dim = inp.districts.select("district_id", "population")
    joined = join_dimension(deaths, dim, "district_id", "left")
    return joined.select(
        "date",
        "district_id",
        "num_deaths",
        "deaths_last_7_days",
        "population",
        per_capita("deaths_last_7_days", "population", INCIDENCE_SCALE).alias("death_incidence"),
    )


def vaccinations_by_state_and_age_group(
    spark: SparkSession,
    source_dir: str | None,
    inputs: Inputs | None = None,
) -> DataFrame:
    """Monthly doses per state and age group, split by dose type, for the latest
    vaccination file; places without a district with a state are left out."""
    inp = resolve(spark, source_dir, inputs)
    landed = vaccination_reports(spark, source_dir)
    rows = keyed_rows(file_rows(landed, resolve_file_date(landed)), "altergruppe")
    with_state = inp.districts.where(F.col("state").isNotNull()).select("district_id", "state")
    counted = join_dimension(rows, with_state, "district_id", "inner")

    def doses(kind: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("impfschutz") == kind, F.col("anzahl"))), F.lit(0)).cast("long")

    return counted.groupBy(
        "state", F.trunc("vaccination_date", "month").alias("month"), F.col("altergruppe").alias("age_group")
    ).agg(doses(1).alias("incomplete"), doses(2).alias("complete"), doses(3).alias("booster"))


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests

INCIDENCE_CTE = f"""{CASES_CTE}, {DISTRICTS_CTE},
incidence as (
  select c.date, c.district_id, c.num_cases, c.new_cases_last_7_days, d.population,
         cast(c.new_cases_last_7_days as double) / d.population * 100000 as incidence, d.state
  from cases c left join districts d using (district_id))"""
COVERAGE_CTE = f"""{VACCINATIONS_CTE}, {DISTRICTS_CTE},
coverage as (
  select v.*, d.population,
         cast(sum(complete_vaccination_count) over (partition by v.district_id order by vaccination_date
              rows between unbounded preceding and current row) as bigint) as complete_vaccination_cumulative
  from vaccinations v left join districts d using (district_id)),
coverage_ratio as (
  select vaccination_date, district_id, incomplete_vaccination_count, complete_vaccination_count,
         booster_vaccination_count, population, complete_vaccination_cumulative,
         cast(complete_vaccination_cumulative as double) / population as complete_vaccination_ratio
  from coverage)"""

INCIDENCE_REPORT_SQL = f"""with {INCIDENCE_CTE}
select date, district_id, num_cases, new_cases_last_7_days, population, incidence from incidence
order by date, district_id"""

VACCINATION_COVERAGE_REPORT_SQL = f"with {COVERAGE_CTE} select * from coverage_ratio"

STATE_INCIDENCE_DAILY_SQL = f"""with {CASES_CTE}, {DISTRICTS_CTE},
daily as (
  select d.state, c.date, sum(coalesce(c.num_cases, 0)) as n
  from cases c join districts d using (district_id) where d.state is not null group by all),
pop as (select state, cast(sum(population) as bigint) as population from districts where state is not null group by all)
select a.state, a.date, cast(sum(b.n) as bigint) as cases_7d, p.population,
       case when p.population > 0 then cast(sum(b.n) as double) / p.population * 100000 end as incidence
from daily a join daily b on a.state = b.state and b.date between a.date - interval 6 day and a.date
left join pop p on p.state = a.state
group by a.state, a.date, p.population"""

NATIONAL_INCIDENCE_DAILY_SQL = f"""with {CASES_CTE}, {DISTRICTS_CTE},
daily as (select date, sum(coalesce(num_cases, 0)) as n from cases group by all),
pop as (select cast(sum(population) as bigint) as population from districts)
select a.date, cast(sum(b.n) as bigint) as cases_7d, (select population from pop) as population,
       cast(sum(b.n) as double) / (select population from pop) * 100000 as incidence
from daily a join daily b on b.date between a.date - interval 6 day and a.date
group by a.date"""

CASES_ROLLUP_SQL = f"""with {CASES_CTE}, {DISTRICTS_CTE},
j as (select d.state, c.date, c.num_cases from cases c left join districts d using (district_id))
select case grouping(state, date) when 0 then 'state_date' when 1 then 'state' else 'total' end as level,
       state, date, cast(sum(num_cases) as bigint) as num_cases, count(*) as rows
from j group by rollup (state, date)"""

INCIDENCE_TOP_DISTRICTS_SQL = f"""with {INCIDENCE_CTE},
r as (select date, cast(row_number() over (partition by date order by incidence desc, district_id) as integer) as rank,
             district_id, incidence from incidence where incidence is not null)
select * from r where rank <= 10"""

INCIDENCE_WEEK_OVER_WEEK_SQL = f"""with {INCIDENCE_CTE}
select a.date, a.district_id, a.incidence, b.incidence as incidence_week_before,
       case when b.incidence <> 0 then a.incidence / b.incidence - 1 end as change_ratio
from incidence a left join incidence b on a.district_id = b.district_id and b.date = a.date - interval 7 day
where a.district_id is not null"""

DISTRICT_PEAK_INCIDENCE_SQL = f"""with {INCIDENCE_CTE},
r as (select *, row_number() over (partition by district_id order by incidence desc, date) as rn,
             count(*) over (partition by district_id) as days_reported
      from incidence where incidence is not null)
select district_id, incidence as peak_incidence, date as peak_date, new_cases_last_7_days as peak_cases_7d, days_reported
from r where rn = 1"""

INCIDENCE_STATE_RANKING_SQL = f"""with s as ({STATE_INCIDENCE_DAILY_SQL})
select date, state, incidence, cast(dense_rank() over (partition by date order by incidence desc) as integer) as rank
from s where incidence is not null"""

COVERAGE_BY_STATE_SQL = f"""with {VACCINATIONS_CTE}, {DISTRICTS_CTE},
daily as (select d.state, v.vaccination_date, sum(coalesce(v.complete_vaccination_count, 0)) as n
          from vaccinations v join districts d using (district_id) where d.state is not null group by all),
pop as (select state, cast(sum(population) as bigint) as population from districts where state is not null group by all),
cum as (select state, vaccination_date,
               cast(sum(n) over (partition by state order by vaccination_date) as bigint) as complete_cumulative from daily)
select c.state, c.vaccination_date, c.complete_cumulative, p.population,
       cast(c.complete_cumulative as double) / p.population as complete_ratio
from cum c left join pop p using (state)"""

COVERAGE_MILESTONES_SQL = f"""with {COVERAGE_CTE}
select district_id,
       min(case when complete_vaccination_ratio >= 0.5 then vaccination_date end) as date_50,
       min(case when complete_vaccination_ratio >= 0.7 then vaccination_date end) as date_70,
       arg_max(complete_vaccination_ratio, vaccination_date) as final_ratio
from coverage_ratio where district_id is not null and population is not null group by district_id"""

BOOSTER_SHARE_BY_DISTRICT_SQL = f"""with {VACCINATIONS_CTE},
t as (select district_id,
             cast(sum(coalesce(incomplete_vaccination_count, 0)) as bigint) as incomplete_total,
             cast(sum(coalesce(complete_vaccination_count, 0)) as bigint) as complete_total,
             cast(sum(coalesce(booster_vaccination_count, 0)) as bigint) as booster_total
      from vaccinations where district_id is not null group by district_id)
select *, case when complete_total <> 0 then cast(booster_total as double) / complete_total end as booster_share from t"""

MONTHLY_VACCINATIONS_BY_STATE_SQL = f"""with {VACCINATIONS_CTE}, {DISTRICTS_CTE}
select d.state, cast(date_trunc('month', v.vaccination_date) as date) as month,
       cast(sum(coalesce(incomplete_vaccination_count, 0)) as bigint) as incomplete,
       cast(sum(coalesce(complete_vaccination_count, 0)) as bigint) as complete,
       cast(sum(coalesce(booster_vaccination_count, 0)) as bigint) as booster
from vaccinations v join districts d using (district_id) where d.state is not null group by all"""

COVERAGE_INCIDENCE_CORRELATION_SQL = f"""with {INCIDENCE_CTE}, {VACCINATIONS_CTE},
coverage as (
  select v.*, d.population,
         cast(sum(complete_vaccination_count) over (partition by v.district_id order by vaccination_date
              rows between unbounded preceding and current row) as bigint) as complete_vaccination_cumulative
  from vaccinations v left join districts d using (district_id)),
pairs as (select i.district_id, i.state, cast(c.complete_vaccination_cumulative as double) / c.population as x, i.incidence as y
          from incidence i join coverage c on i.district_id = c.district_id and i.date = c.vaccination_date
          where i.incidence is not null and c.complete_vaccination_cumulative is not null and c.population is not null)
select district_id, count(*) as pairs,
       case when count(*) >= 2 and stddev_samp(x) > 0 and stddev_samp(y) > 0
            then covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) end as correlation
from pairs group by district_id"""

DISTRICT_DAILY_PANEL_SQL = f"""with {CASES_CTE}, {VACCINATIONS_CTE}, {DISTRICTS_CTE},
v as (select * from vaccinations where district_id is not null)
select coalesce(c.district_id, v.district_id) as district_id, coalesce(c.date, v.vaccination_date) as date,
       c.num_cases, c.new_cases_last_7_days, v.incomplete_vaccination_count, v.complete_vaccination_count,
       v.booster_vaccination_count, d.population, d.state
from cases c full outer join v on c.district_id = v.district_id and c.date = v.vaccination_date
left join districts d on d.district_id = coalesce(c.district_id, v.district_id)"""

UNMATCHED_DISTRICT_KEYS_SQL = f"""with {CASES_CTE}, {VACCINATIONS_CTE}, {DISTRICTS_CTE}
select 'cases' as dataset, district_id, count(*) as fact_rows, min(date) as first_date, max(date) as last_date
from cases where district_id not in (select district_id from districts where district_id is not null) group by district_id
union all
select 'vaccinations', district_id, count(*), min(vaccination_date), max(vaccination_date)
from vaccinations v where not exists (select 1 from districts d where d.district_id = v.district_id) group by district_id"""

PUBLISHED_INCIDENCE_HISTORY_SQL = f"""with {DISTRICTS_CTE},
daily as (select datenstandiso, cast(strptime(meldedatumiso, '%Y-%m-%d') as date) as date,
                 cast(idlandkreis as integer) as district_id, sum(anzahlfall) as num_cases
          from case_reports group by all),
rolled as (select *, cast(sum(num_cases) over (partition by datenstandiso, district_id order by date
                    rows between 6 preceding and current row) as bigint) as new_cases_last_7_days,
                  max(date) over (partition by datenstandiso, district_id) as last_date from daily)
select cast(r.datenstandiso as date) as snapshot_date, r.district_id, r.date, r.new_cases_last_7_days, d.population,
       cast(r.new_cases_last_7_days as double) / d.population * 100000 as incidence
from rolled r left join districts d using (district_id) where r.date = r.last_date"""

INCIDENCE_THRESHOLD_STREAKS_SQL = f"""with {INCIDENCE_CTE},
q as (select district_id, date, date - cast(row_number() over (partition by district_id order by date) as integer) as island
      from incidence where incidence > 100),
runs as (select district_id, min(date) as streak_start, max(date) as streak_end, count(*) as n from q group by district_id, island),
r as (select *, row_number() over (partition by district_id order by n desc, streak_start) as rk,
             sum(n) over (partition by district_id) as qualifying_days from runs)
select district_id, streak_start, streak_end, cast(n as integer) as days, cast(qualifying_days as bigint) as qualifying_days
from r where rk = 1"""

INCIDENCE_COVERAGE_REGRESSION_SQL = COVERAGE_INCIDENCE_CORRELATION_SQL.split("select district_id, count(*) as pairs")[0] + """
select state, count(*) as pairs,
       case when var_pop(x) > 0 then covar_pop(x, y) / var_pop(x) end as slope,
       case when var_pop(x) > 0 then avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) end as intercept,
       case when var_pop(x) > 0 and var_pop(y) > 0 then covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) end as r2
from pairs where state is not null group by state"""

DEATH_INCIDENCE_REPORT_SQL = f"""with {DISTRICTS_CTE},
d as (
  select cast(strptime(meldedatumiso, '%Y-%m-%d') as date) as date, cast(idlandkreis as integer) as district_id,
         cast(sum(anzahltodesfall) as bigint) as num_deaths
  from case_reports where datenstandiso = (select max(datenstandiso) from case_reports) group by all),
r as (select *, cast(sum(num_deaths) over (partition by district_id order by date rows between 6 preceding and current row) as bigint)
              as deaths_last_7_days from d)
select r.date, r.district_id, r.num_deaths, r.deaths_last_7_days, k.population,
       cast(r.deaths_last_7_days as double) / k.population * 100000 as death_incidence
from r left join districts k using (district_id)"""

VACCINATIONS_BY_STATE_AND_AGE_GROUP_SQL = f"""with {DISTRICTS_CTE},
v as (
  select cast(impfdatum as date) as vaccination_date,
         case when regexp_full_match(trim(landkreisid_impfort, ' '), '[0-9]+') then cast(trim(landkreisid_impfort, ' ') as integer) end
           as district_id,
         altergruppe, impfschutz, anzahl
  from vaccination_reports
  where file_date = (select max(file_date) from vaccination_reports) and landkreisid_impfort <> 'u')
select d.state, cast(date_trunc('month', v.vaccination_date) as date) as month, v.altergruppe as age_group,
       cast(coalesce(sum(anzahl) filter (where impfschutz = 1), 0) as bigint) as incomplete,
       cast(coalesce(sum(anzahl) filter (where impfschutz = 2), 0) as bigint) as complete,
       cast(coalesce(sum(anzahl) filter (where impfschutz = 3), 0) as bigint) as booster
from v join districts d using (district_id) where d.state is not null group by all"""
