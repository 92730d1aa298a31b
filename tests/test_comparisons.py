"""Joins in time, outbreaks and residence, on small tables and against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from regiostat.operators.asof import join_last_known
from regiostat.operators.intervals import consecutive_days, overlapping_pairs
from regiostat.plans import comparisons
from regiostat.plans.vaccinations import vaccinations_for_file

DAY = dt.date(2022, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def test_last_known_value_equals_brute_force(spark):
    rng = random.Random(3)
    left = [(rng.choice([1, 2, 3, None]), day(rng.randrange(40)), n) for n in range(300)]
    right = [(rng.choice([1, 2, None]), rng.choice([None, day(rng.randrange(40))]), float(n)) for n in range(60)]
    found = join_last_known(
        spark.createDataFrame(left, "k int, d date, n int"), spark.createDataFrame(right, "k int, seen date, v double"), "k", "d", "seen", ["v"]
    )
    expected = []
    for k, d, n in left:
        known = [(s, v) for key, s, v in right if key is not None and key == k and s is not None and s <= d]
        expected.append((k, d, n, *(max(known) if known else (None, None))))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == expected


def test_later_coverage_changes_nothing(spark, sf_small):
    from regiostat.plans.inputs import Inputs

    whole = Inputs.from_source(spark, sf_small)
    cut = Inputs(lambda: whole.cases, lambda: whole.vaccinations.where("vaccination_date <= '2021-06-30'"), lambda: whole.districts)
    a, b = (comparisons.incidence_with_coverage(spark, None, inputs=i).where("date <= '2021-06-30'") for i in (whole, cut))
    assert a.where("coverage_date is not null").count() > 0 and a.exceptAll(b).isEmpty()


def test_overlapping_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    periods = []
    for n in range(250):
        start = rng.randrange(200)
        periods.append((rng.choice(["x", "x", "y", None]), n % 40, day(start), day(start + rng.choice([0, 1, 5, 27, 28, 90]))))
    found = overlapping_pairs(spark.createDataFrame(periods, "s string, k int, start date, end date"), "s", "k", bin_days=28)
    expected = [
        (s, a, a1, a2, b, b1, b2, (min(a2, b2) - max(a1, b1)).days + 1)
        for s, a, a1, a2 in periods
        for t, b, b1, b2 in periods
        if s is not None and s == t and a < b and max(a1, b1) <= min(a2, b2)
    ]
    columns = ["s", "k_a", "start_a", "end_a", "k_b", "start_b", "end_b", "overlap_days"]
    assert sorted(map(tuple, found.select(columns).collect())) == sorted(expected)


def test_periods_end_at_missing_days(spark):
    days = spark.createDataFrame([(1, day(n)) for n in (0, 1, 2, 4, 9, 10)], "k int, d date")
    assert {(r.start, r.end) for r in consecutive_days(days, "k", "d").collect()} == {(day(0), day(2)), (day(4), day(4)), (day(9), day(10))}


def test_outbreaks_are_joined_without_a_cross_join(spark, sf_small):
    plan = comparisons.outbreak_overlaps(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_doses_are_moved_but_not_lost(spark, sf_small):
    found = comparisons.coverage_by_residence(spark, sf_small)
    given = vaccinations_for_file(spark, sf_small).where("district_id is not null")
    assert found.agg(F.sum("complete_vaccinations")).first()[0] == pytest.approx(given.agg(F.sum("complete_vaccination_count")).first()[0])
