"""Both facts by age group, on bands that the two sources share."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.plans.cases import case_reports, district_key, report_date, resolve_snapshot, snapshot_rows
from regiostat.plans.vaccinations import DOSE_COLUMNS, dose_sums, file_rows, keyed_rows, resolve_file_date, vaccination_reports

# The first age of every group, by the label each source gives it.
CASE_GROUPS = {"A00-A04": 0, "A05-A14": 5, "A15-A34": 15, "A35-A59": 35, "A60-A79": 60, "A80+": 80}
VACCINATION_GROUPS = {"05-11": 5, "12-17": 12, "18-59": 18, "60+": 60}
UNKNOWN = "unknown"
BANDED_FACTS = T.StructType(
    [
        T.StructField("district_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("num_cases", T.LongType()),
        *[T.StructField(c, T.LongType()) for c in DOSE_COLUMNS.values()],
    ]
)


def shared_bands(*groupings: dict[str, int]) -> dict[str, str]:
    """The band of every label: the narrowest bands whose limits all groupings share."""
    limits = sorted({0} | set.intersection(*[set(g.values()) for g in groupings]))
    names = [f"{a}-{b - 1}" for a, b in zip(limits, limits[1:], strict=False)] + [f"{limits[-1]}+"]
    return {label: names[sum(limit <= first for limit in limits) - 1] for g in groupings for label, first in g.items()}


BANDS = shared_bands(CASE_GROUPS, VACCINATION_GROUPS)


def age_band(group: str, labels: dict[str, int]) -> Column:
    """The shared band of an age group; any label outside ``labels`` and NULL give 'unknown'."""
    band_of = F.create_map(*[F.lit(x) for x in chain.from_iterable((label, BANDS[label]) for label in labels)])
    return F.coalesce(F.try_element_at(band_of, F.col(group)), F.lit(UNKNOWN))


def facts_by_age_band(spark: SparkSession, source_dir: str, snapshot: str | None = None, file_date=None) -> DataFrame:
    """Cases and vaccinations for each district, day and age band (default: the latest snapshots).

    Rows of both sources meet in one aggregation, so a key found in only one of them
    stays, with NULL for the other's counts.
    """
    reports, doses = case_reports(spark, source_dir), vaccination_reports(spark, source_dir)
    cases = snapshot_rows(reports, resolve_snapshot(reports, snapshot)).select(
        district_key().alias("district_id"), report_date().alias("date"), age_band("altersgruppe", CASE_GROUPS).alias("age_band"), "anzahlfall"
    )
    vaccinations = keyed_rows(file_rows(doses, resolve_file_date(doses, file_date)), "altergruppe").select(
        "district_id",
        F.col("vaccination_date").alias("date"),
        age_band("altergruppe", VACCINATION_GROUPS).alias("age_band"),
        "impfschutz",
        "anzahl",
    )
    rows = cases.unionByName(vaccinations, allowMissingColumns=True)
    return rows.groupBy("district_id", "date", "age_band").agg(F.sum("anzahlfall").alias("num_cases"), *dose_sums()).to(BANDED_FACTS)


# ---------------------------------------------------------------- expected result in SQL (DuckDB), used by the tests

FACTS_BY_AGE_BAND_SQL = """
with c as (
  select cast(idlandkreis as integer) as district_id, cast(meldedatumiso as date) as date,
         case when altersgruppe = 'A00-A04' then '0-4' when altersgruppe in ('A05-A14', 'A15-A34', 'A35-A59') then '5-59'
              when altersgruppe in ('A60-A79', 'A80+') then '60+' else 'unknown' end as age_band,
         cast(sum(anzahlfall) as bigint) as num_cases
  from case_reports where datenstandiso = (select max(datenstandiso) from case_reports) group by all),
v as (
  select case when regexp_full_match(trim(landkreisid_impfort, ' '), '[0-9]+') then cast(trim(landkreisid_impfort, ' ') as integer) end as district_id,
         cast(impfdatum as date) as date,
         case when altergruppe in ('05-11', '12-17', '18-59') then '5-59' when altergruppe = '60+' then '60+' else 'unknown' end as age_band,
         cast(sum(case when impfschutz = 1 then anzahl end) as bigint) as incomplete_vaccination_count,
         cast(sum(case when impfschutz = 2 then anzahl end) as bigint) as complete_vaccination_count,
         cast(sum(case when impfschutz = 3 then anzahl end) as bigint) as booster_vaccination_count
  from vaccination_reports
  where file_date = (select max(file_date) from vaccination_reports) and landkreisid_impfort <> 'u' group by all)
select coalesce(c.district_id, v.district_id) as district_id, coalesce(c.date, v.date) as date, coalesce(c.age_band, v.age_band) as age_band,
       num_cases, incomplete_vaccination_count, complete_vaccination_count, booster_vaccination_count
from c full join v on c.district_id is not distinct from v.district_id and c.date is not distinct from v.date and c.age_band = v.age_band"""
