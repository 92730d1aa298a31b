"""Every published version of both facts.

A snapshot restates all history, and the facts keep only the newest. The history
keeps each figure once for as long as successive snapshots repeat it, so the
figures of any earlier day can be read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.operators.versions import snapshot_order, version_at, versions
from regiostat.plans.cases import case_reports, daily_totals
from regiostat.plans.snapshots import snapshot_date
from regiostat.plans.vaccinations import DOSE_COLUMNS, FILE_DATE, build_vaccinations, vaccination_reports
from regiostat.schemas import CASES, VACCINATIONS

KEYS = ["district_id", "date"]
COUNTS = ["num_cases", *DOSE_COLUMNS.values()]
HISTORY = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("district_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        *[T.StructField(c, T.LongType()) for c in COUNTS],
    ]
)


def _history(dataset: str, facts: DataFrame, snapshot: str, order: DataFrame) -> DataFrame:
    values = [c for c in COUNTS if c in facts.columns]
    found = versions(facts, KEYS, values, snapshot, order).withColumn("dataset", F.lit(dataset))
    return found.withColumns({c: F.lit(None).cast("long") for c in COUNTS if c not in values}).to(HISTORY)


def fact_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each version of a figure of either fact, with the snapshots it was valid for."""
    reports = case_reports(spark, source_dir).withColumn("snapshot_date", snapshot_date())
    cases = daily_totals(reports, "anzahlfall", "num_cases", ("snapshot_date",))
    doses = vaccination_reports(spark, source_dir)
    vaccinations = build_vaccinations(doses, (FILE_DATE,)).withColumnRenamed("vaccination_date", "date")
    return _history("cases", cases, "snapshot_date", snapshot_order(reports, "snapshot_date")).unionByName(
        _history("vaccinations", vaccinations, FILE_DATE, snapshot_order(doses, FILE_DATE))
    )


def published_facts(history: DataFrame, dataset: str, day) -> DataFrame:
    """The counts of ``dataset`` ('cases' or 'vaccinations') as the snapshot of ``day`` stated them."""
    own = [f.name for f in (CASES if dataset == "cases" else VACCINATIONS).fields if f.name in COUNTS]
    return version_at(history.where(F.col("dataset") == dataset), day).select(*KEYS, *own)


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests

_PLACE = "case when regexp_full_match(trim(landkreisid_impfort, ' '), '[0-9]+') then cast(trim(landkreisid_impfort, ' ') as integer) end"
FACT_HISTORY_SQL = f"""
with f as (
  select 'cases' as dataset, cast(datenstandiso as date) as s, cast(idlandkreis as integer) as district_id,
         cast(meldedatumiso as date) as date, cast(sum(anzahlfall) as bigint) as num_cases,
         null::bigint as incomplete_vaccination_count, null::bigint as complete_vaccination_count, null::bigint as booster_vaccination_count
  from case_reports group by all
  union all
  select 'vaccinations', file_date, {_PLACE}, cast(impfdatum as date), null::bigint,
         cast(sum(anzahl) filter (where impfschutz = 1) as bigint), cast(sum(anzahl) filter (where impfschutz = 2) as bigint),
         cast(sum(anzahl) filter (where impfschutz = 3) as bigint)
  from vaccination_reports where landkreisid_impfort <> 'u' group by all),
snapshots as (
  select dataset, s, row_number() over (partition by dataset order by s) as place, lead(s) over (partition by dataset order by s) as next
  from (select distinct 'cases' as dataset, cast(datenstandiso as date) as s from case_reports
        union select distinct 'vaccinations', file_date from vaccination_reports)),
islands as (
  select f.*, place, next, place - row_number() over (
           partition by dataset, district_id, date, num_cases, incomplete_vaccination_count, complete_vaccination_count,
                        booster_vaccination_count order by place) as island
  from f join snapshots using (dataset, s))
select dataset, district_id, date, min(s) as valid_from, arg_max(struct_pack(n := next), place).n as valid_to,
       num_cases, incomplete_vaccination_count, complete_vaccination_count, booster_vaccination_count
from islands
group by dataset, district_id, date, island, num_cases, incomplete_vaccination_count, complete_vaccination_count,
         booster_vaccination_count"""
