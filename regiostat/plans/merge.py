"""Incremental updates of stored facts from a newer snapshot.

A stored fact consists of published parts. The first holds the whole fact; each
merge adds a part with all rows of the districts that changed, and no others.
Readers take every district from the newest part that names it. A part is
written to a new folder and counts once its marker is published, so a failed
merge changes nothing. Merges of one fact have to follow each other.

The merged table equals a full rebuild from the newer snapshot, row for row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.plans.cases import CASES_TABLE_BUILD_SQL, SNAPSHOT, build_cases, case_reports, snapshot_rows
from regiostat.plans.vaccinations import VACCINATIONS_TABLE_BUILD_SQL, build_vaccinations, file_rows, vaccination_reports
from regiostat.plans.warehouse import Warehouse
from regiostat.schemas import CASES, VACCINATIONS
from regiostat.session import run_dir
from regiostat.sources.tables import two_latest_values

PART = "part"


def _of_district(value: Column) -> Column:
    """An aggregate over all rows of a district: at most one per part and calendar day."""
    return value.over(Window.partitionBy("district_id"))


@dataclass(frozen=True)
class StoredFact:
    """A fact with one row per district and day, stored in parts; its first column is the day."""

    warehouse: Warehouse
    name: str
    schema: T.StructType

    @property
    def day(self) -> str:
        return self.schema.fieldNames()[0]

    def parts(self) -> list[str]:
        """The folders of all parts: one for the whole fact and one for each merge."""
        markers = self.warehouse.markers()
        return [r.location for r in markers.where(F.col("table_name") == self.name).collect()] if markers else []

    def add_part(self, rows: DataFrame) -> str:
        """Publish ``rows`` as the newest part and return its folder."""
        numbered = rows.select(*self.schema.fieldNames(), F.lit(len(self.parts())).alias(PART))
        run_id = self.warehouse.new_run_id(self.name)
        location = self.warehouse.stage(run_id, self.name, numbered, ["district_id", self.day])
        self.warehouse.publish(run_id, {self.name: location})
        return location

    def read(self) -> DataFrame:
        """The fact as the newest parts have it; rows without a day only mark what was removed."""
        stored = T.StructType([*self.schema.fields, T.StructField(PART, T.IntegerType())])
        rows = self.warehouse.spark.read.schema(stored).parquet(*self.parts())
        newest = rows.withColumn("_newest", _of_district(F.max(PART))).where(F.col(PART) == F.col("_newest"))
        return newest.where(F.col(self.day).isNotNull()).select(*self.schema.fieldNames())

    def merge(self, newer: DataFrame) -> str:
        """Correct the stored fact from ``newer``, the same fact of a later snapshot.

        For each district and day the first rule that fits applies:

        1. The newer fact lacks the day: its row is removed.
        2. The stored fact lacks the day: the newer row is added.
        3. Any value differs (NULL equals NULL): the newer row replaces the stored one.

        Districts to which no rule applies aren't written. Returns the new part's folder.
        """
        keys = ["district_id", self.day]
        values = [c for c in self.schema.fieldNames() if c not in keys]
        sides = [
            rows.select(*keys, F.lit(newer_side).alias("_newer"), F.struct(*values).alias("_row"))
            for rows, newer_side in ((self.read(), False), (newer, True))
        ]
        days = sides[0].union(sides[1]).groupBy(*keys).agg(
            F.max(F.when(~F.col("_newer"), F.col("_row"))).alias("_before"), F.max(F.when(F.col("_newer"), F.col("_row"))).alias("_after")
        )
        rule = (
            F.when(F.col("_after").isNull(), "removed")
            .when(F.col("_before").isNull(), "added")
            .when(~F.col("_before").eqNullSafe(F.col("_after")), "replaced")
        )
        changed = days.withColumn("_rules", _of_district(F.count(rule))).where("_rules > 0")
        kept_day = F.when(F.col("_after").isNotNull(), F.col(self.day)).alias(self.day)
        return self.add_part(changed.select("district_id", kept_day, *[F.col("_after")[v].alias(v) for v in values]))


def cases_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    older: str | None = None,
    newer: str | None = None,
) -> DataFrame:
    """Store the cases table of the older snapshot, merge the newer one into it,
    and return the merged table (equal to a rebuild from the newer snapshot)."""
    reports = case_reports(spark, source_dir)
    if older is None or newer is None:
        older, newer = two_latest_values(reports, SNAPSHOT)
    root = run_dir(spark, "cases_incremental_merge", source_dir, older, newer)
    fact = StoredFact(Warehouse(spark, root), "cases", CASES)
    fact.add_part(build_cases(snapshot_rows(reports, older)))
    fact.merge(build_cases(snapshot_rows(reports, newer)))
    return fact.read()


def vaccination_correction_rules(spark: SparkSession, source_dir: str, older=None, newer=None) -> DataFrame:
    """Correct the vaccinations table of the older file by the rules of
    :meth:`StoredFact.merge` from the newer file's restated counts, and return it."""
    reports = vaccination_reports(spark, source_dir)
    if older is None or newer is None:
        older, newer = two_latest_values(reports, "file_date")
    root = run_dir(spark, "vaccination_correction_rules", source_dir, older, newer)
    fact = StoredFact(Warehouse(spark, root), "vaccinations", VACCINATIONS)
    fact.add_part(build_vaccinations(file_rows(reports, older)))
    fact.merge(build_vaccinations(file_rows(reports, newer)))
    return fact.read()


# ---------------------------------------------------------------- expected results in SQL (DuckDB), used by the tests

# The merged tables equal full rebuilds from the newest snapshot or file.
CASES_INCREMENTAL_MERGE_SQL = CASES_TABLE_BUILD_SQL
VACCINATION_CORRECTION_RULES_SQL = VACCINATIONS_TABLE_BUILD_SQL
