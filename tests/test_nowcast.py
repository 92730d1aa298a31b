"""Estimates of cases still to be reported, against what was reported later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from regiostat.plans import nowcast
from regiostat.plans.cases import case_reports
from tests.tables import write_tables

LATEST = dt.date(2022, 3, 3)


def totals(df):
    return df.where("held_out").agg(*[F.sum(c).alias(c) for c in ("reported", "expected", "actual")]).first()


def test_held_out_days_are_estimated_well(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        t = totals(nowcast.onset_nowcast(spark, f"{data_dir}/{sf}"))
        assert t.reported < t.actual and abs(t.expected - t.actual) <= max(40, 0.1 * t.actual)


def test_growth_is_estimated_well(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    found = nowcast.reproduction_number(spark, source).where("held_out").collect()
    onsets, _ = nowcast._latest_onsets(spark, source)
    daily = {r.onset_date: r.n for r in onsets.groupBy("onset_date").agg(F.sum("cases").alias("n")).collect()}

    def week(last):
        return sum(daily.get(last - dt.timedelta(d), 0) for d in range(7))

    assert len(found) == 14
    for r in found:
        assert r.actual == week(r.onset_date) / week(r.onset_date - dt.timedelta(4))
        assert abs(r.expected - r.actual) <= (0.25 if daily[r.onset_date] < 500 else 0.1) * r.actual


def test_later_reports_do_not_reach_the_estimate(spark, sf_small):
    reports = case_reports(spark, sf_small)
    onsets = nowcast.onset_rows(reports.where("datenstandiso = '2022-03-03'"))
    known = onsets.where("report_date < '2022-02-03'")
    whole, cut = (nowcast.nowcast(o, LATEST, ["idbundesland"]).where("held_out").select("idbundesland", "onset_date", "reported", F.round("expected", 9)) for o in (onsets, known))
    assert whole.count() > 0 and whole.exceptAll(cut).isEmpty()


def test_a_snapshot_without_onsets_gives_no_rows(spark, sf_small):
    none = case_reports(spark, sf_small).withColumn("isterkrankungsbeginn", F.lit(0))
    folder = write_tables(spark, {"case_reports": none})
    assert nowcast.onset_nowcast(spark, folder).count() == 0
    assert {r.expected for r in nowcast.reproduction_number(spark, folder).collect()} == {None}
