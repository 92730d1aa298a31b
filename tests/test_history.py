"""Versions of the facts, record changes and distinct counts over successive snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from regiostat.plans import age_bands, history, record_changes
from regiostat.plans.cases import build_cases, case_reports, cases_for_snapshot
from regiostat.plans.vaccinations import vaccinations_for_file
from tests.tables import case_row, cases_df, vaccinations_df, write_tables


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_rebuilds_every_snapshot(spark, sf_small):
    found = history.fact_history(spark, sf_small).cache()
    for day in [r[0] for r in case_reports(spark, sf_small).select("datenstandiso").distinct().collect()]:
        cases = cases_for_snapshot(spark, sf_small, day).select("district_id", "date", "num_cases")
        doses = vaccinations_for_file(spark, sf_small, dt.date.fromisoformat(day)).withColumnRenamed("vaccination_date", "date")
        assert cases.count() > 0 and same(history.published_facts(found, "cases", day), cases)
        assert same(history.published_facts(found, "vaccinations", day), doses.select("district_id", "date", *history.COUNTS[1:]))


def test_a_figure_that_vanishes_and_returns(spark):
    counts = {"2022-03-01": 5, "2022-03-02": 5, "2022-03-04": 5, "2022-03-07": None}
    rows = [case_row("01001", n, "2022-02-01", day) for day, n in reversed(counts.items())]
    rows += [case_row("01002", 1, "2022-02-01", day) for day in ("2022-03-03", "2022-03-01", "2022-03-07")]
    folder = write_tables(spark, {"case_reports": cases_df(spark, rows), "vaccination_reports": vaccinations_df(spark, [])})
    found = history.fact_history(spark, folder).where("district_id = 1001").orderBy("valid_from").collect()
    day = dt.date
    assert [(r.valid_from, r.valid_to, r.num_cases) for r in found] == [
        (day(2022, 3, 1), day(2022, 3, 3), 5),
        (day(2022, 3, 4), day(2022, 3, 7), 5),
        (day(2022, 3, 7), None, None),
    ]


def test_bands_add_up_to_both_facts(spark, sf_small):
    assert set(age_bands.BANDS.values()) == {"0-4", "5-59", "60+"}
    bands = age_bands.facts_by_age_band(spark, sf_small)
    cases = bands.groupBy("date", "district_id").agg(F.sum("num_cases").alias("num_cases")).where("num_cases is not null")
    assert same(cases, cases_for_snapshot(spark, sf_small).select("date", "district_id", "num_cases").where("num_cases is not null"))
    doses = [F.sum(c).alias(c) for c in history.COUNTS[1:]]
    found = bands.groupBy().agg(*doses).first()
    assert found == vaccinations_for_file(spark, sf_small).groupBy().agg(*doses).first()


def test_record_changes_turn_one_snapshot_into_the_next(spark, sf_odd):
    reports = case_reports(spark, sf_odd)
    changes = record_changes.record_changes(reports).cache()
    days = sorted(r[0] for r in reports.select("datenstandiso").distinct().collect())
    for before, after in zip(days, days[1:]):
        old, new = (reports.where(F.col("datenstandiso") == d).select(record_changes.RECORD) for d in (before, after))
        listed = changes.where(F.col("snapshot_date") == after)

        def copies(column: str):
            """The listed records as often as ``column`` says."""
            rows = listed.where(F.col(column) > 0)
            return rows.select(F.explode(F.sequence(F.lit(1), column)), *record_changes.RECORD).drop("col")

        assert not listed.isEmpty() and same(old.exceptAll(copies("copies_before")).unionAll(copies("copies_after")), new)


def test_nulls_in_other_columns_are_other_records(spark):
    """The hash skips NULLs, so two records with one value in different columns must still differ."""
    rows = [case_row("01001", 1, "2022-02-01", "2022-03-01", altersgruppe="x"), case_row("01001", 1, "2022-02-01", "2022-03-02", geschlecht="x")]
    assert record_changes.record_changes(cases_df(spark, rows)).count() == 2


def test_distinct_records_in_ranges(spark, sf_small, scratch_dir):
    reports = case_reports(spark, sf_small)
    days = sorted(r[0] for r in reports.select("datenstandiso").distinct().collect())
    for some in ([days[-1]], days[:1], days, days):
        summaries = record_changes.add_summaries(reports.where(F.col("datenstandiso").isin(some)), f"{scratch_dir}/s")
    assert len(spark.read.parquet(f"{scratch_dir}/s").inputFiles()) <= 3 * len(days) * 4
    found = {(str(r.first_snapshot), str(r.last_snapshot), r.idbundesland): r for r in record_changes.distinct_in_ranges(summaries).collect()}
    n = 0
    for i, first in enumerate(days):
        for last in days[i:]:
            rows = reports.where(F.col("datenstandiso").between(first, last)).groupBy("idbundesland")
            for r in rows.agg(F.countDistinct("objectid").alias("ids"), F.count(F.lit(1)).alias("n")).collect():
                got, n = found[first, last, r.idbundesland], n + 1
                assert got.row_count == r.n
                assert abs(got.distinct_objectids - r.ids) <= (2 if r.ids < 70 else 0.03 * r.ids)
    assert n == len(found)


def test_ranges_of_a_state_that_reports_only_once(spark, scratch_dir):
    rows = [case_row("01001", 1, "2022-02-01", f"2022-03-0{d}", objectid=d) for d in (1, 2, 3)] + [case_row("02001", 1, "2022-02-01", "2022-03-02")]
    found = record_changes.distinct_in_ranges(record_changes.add_summaries(cases_df(spark, rows), f"{scratch_dir}/s"))
    once = found.where("idbundesland = 2").select(F.dayofmonth("first_snapshot"), F.dayofmonth("last_snapshot"), "distinct_objectids").collect()
    assert sorted(tuple(r) for r in once) == [(1, 2, 1), (1, 3, 1), (2, 2, 1), (2, 3, 1)]


def test_null_dates_come_last_in_the_row_sum(spark):
    rows = [case_row("01001", n, "2022-02-01") | {"meldedatumiso": day} for day, n in ((None, 100), ("2022-02-01", 1), ("2022-02-02", 2))]
    found = {r.date: r.new_cases_last_7_days for r in build_cases(cases_df(spark, rows)).collect()}
    assert found == {dt.date(2022, 2, 1): 1, dt.date(2022, 2, 2): 3, None: 103}
