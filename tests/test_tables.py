"""Hand-computed cases for the districts dimension, both facts and the two
headline reports. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regiostat.plans import cases, districts, reports, vaccinations
from tests.tables import case_row, cases_df, register_df, register_row, vaccinations_df

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def register(spark):
    return register_df(
        spark,
        [
            register_row("01", "Land", None, None, None, None, None, None, None),
            register_row("01001", "Stadt", "Alpha", "DEF01", 50.5, 100000.0, 49000.0, 51000.0, 1980.2),
            register_row("02000", "Stadt", "Beta", "DE600", 750.0, 2000000.0, 990000.0, 1010000.0, 2666.7),
            register_row("99001", "Kreis", "Gamma", "DEZ99", 10.0, 500.0, 250.0, 250.0, 50.0),
        ],
    )


@pytest.fixture(scope="module")
def case_rows(spark):
    rows = [
        case_row("01001", 2, "2022-01-01"),
        case_row("1001", 3, "2022-01-01"),
        case_row("01001", 4, "2022-01-02"),
        case_row("01001", -1, "2022-01-02"),
        case_row("01001", None, "2022-01-03"),
        case_row("01001", 1, "2022-01-04"),
        case_row("01001", 2, "2022-01-05"),
        case_row("01001", 3, "2022-01-06"),
        case_row("01001", 4, "2022-01-07"),
        case_row("01001", 10, "2022-01-20"),
        case_row("02000", None, "2022-01-01"),
        case_row("11001", 7, "2022-01-01"),
    ]
    return cases_df(spark, rows)


def test_districts_dimension(register):
    rows = {r.district_id: r for r in districts.build_districts(register).collect()}
    assert set(rows) == {1001, 2000, 99001}
    assert (rows[1001].state, rows[1001].population_per_square_km) == ("Schleswig-Holstein", 1980)
    assert (rows[2000].state, rows[2000].population_per_square_km) == ("Hamburg", 2666)
    assert rows[99001].state is None
    assert rows[99001].population == 500


def test_incomplete_register_row_fails(spark):
    bad = register_df(spark, [register_row("01001", "Stadt", "Alpha", "DEF01", 50.5, 100000.0, None, 51000.0, 1980.2)])
    with pytest.raises(PySparkException, match="incomplete register row"):
        districts.build_districts(bad).collect()
    assert districts.build_districts(bad, check_complete=False).count() == 1


def test_cases_seven_rows_not_days(case_rows, register):
    built = {(r.date, r.district_id): r for r in cases.build_cases(case_rows).collect()}
    expected = {
        (D("2022-01-01"), 1001): (5, 5),
        (D("2022-01-02"), 1001): (3, 8),
        (D("2022-01-03"), 1001): (None, 8),
        (D("2022-01-04"), 1001): (1, 9),
        (D("2022-01-05"), 1001): (2, 11),
        (D("2022-01-06"), 1001): (3, 14),
        (D("2022-01-07"), 1001): (4, 18),
        (D("2022-01-20"), 1001): (10, 23),
        (D("2022-01-01"), 2000): (None, None),
        (D("2022-01-01"), 11001): (7, 7),
    }
    assert {k: (v.num_cases, v.new_cases_last_7_days) for k, v in built.items()} == expected


def test_calendar_sum_differs_after_gap(case_rows):
    from regiostat.operators.rolling import rolling_day_sum

    built = rolling_day_sum(cases.build_cases(case_rows), "num_cases", ["district_id"], "date", 7, "cal")
    rows = {(r.date, r.district_id): r.cal for r in built.collect()}
    assert rows[(D("2022-01-20"), 1001)] == 10
    assert rows[(D("2022-01-07"), 1001)] == 18


def test_incidence_divides_then_scales(case_rows, register):
    inc = reports.incidence(cases.build_cases(case_rows), districts.build_districts(register))
    rows = {(r.date, r.district_id): r.incidence for r in inc.collect()}
    assert rows[(D("2022-01-06"), 1001)] == 13.999999999999998
    assert rows[(D("2022-01-20"), 1001)] == 23.0
    assert rows[(D("2022-01-01"), 2000)] is None
    assert rows[(D("2022-01-01"), 11001)] is None
    assert inc.count() == 10


def test_bad_case_key_and_date_fail(spark):
    with pytest.raises(PySparkException, match="invalid district key"):
        cases.build_cases(cases_df(spark, [case_row("u", 1, "2022-01-01")])).collect()
    for bad_date in ["2021-02-30", "2021-2-3", "", "2021-03-01 00:00:00"]:
        with pytest.raises(PySparkException, match="invalid report date"):
            cases.build_cases(cases_df(spark, [case_row("01001", 1, bad_date)])).collect()


@pytest.fixture(scope="module")
def vaccination_rows(spark):
    f = "2022-03-01"
    return vaccinations_df(
        spark,
        [
            (f, "2022-01-01", "01001", "18-59", 1, 10),
            (f, "2022-01-01", " 01001 ", "60+", 1, 5),
            (f, "2022-01-01", "01001", "18-59", 2, 20),
            (f, "2022-01-02", "01001", "18-59", 3, 7),
            (f, "2022-01-03", "01001", "18-59", 2, 30),
            (f, "2022-01-04", "01001", "18-59", 4, 9),
            (f, "2022-01-01", "x1", "18-59", 2, 4),
            (f, "2022-01-01", "-5", "18-59", 2, 6),
            (f, "2022-01-01", "17000", "18-59", 1, 3),
            (f, "2022-01-01", "u", "18-59", 2, 99),
            (f, "2022-01-01", None, "18-59", 2, 98),
        ],
    )


def test_vaccinations_pivot_and_keys(vaccination_rows, register):
    fact = vaccinations.build_vaccinations(vaccination_rows.drop("file_date"))
    got = {
        (r.vaccination_date, r.district_id): (
            r.incomplete_vaccination_count,
            r.complete_vaccination_count,
            r.booster_vaccination_count,
        )
        for r in fact.collect()
    }
    assert got == {
        (D("2022-01-01"), 1001): (15, 20, None),
        (D("2022-01-02"), 1001): (None, None, 7),
        (D("2022-01-03"), 1001): (None, 30, None),
        (D("2022-01-04"), 1001): (None, None, None),
        (D("2022-01-01"), None): (None, 10, None),
        (D("2022-01-01"), 17000): (3, None, None),
    }
    cov = {
        (r.vaccination_date, r.district_id): (r.complete_vaccination_cumulative, r.complete_vaccination_ratio)
        for r in reports.coverage(fact, districts.build_districts(register)).collect()
    }
    assert cov[(D("2022-01-02"), 1001)] == (20, 0.0002)
    assert cov[(D("2022-01-04"), 1001)] == (50, 0.0005)
    assert cov[(D("2022-01-01"), None)] == (10, None)
    assert cov[(D("2022-01-01"), 17000)] == (None, None)


def test_vaccination_overflow_and_bad_date_fail(spark):
    for place, date, message in [("99999999999", "2022-01-01", "place of vaccination"), ("01001", "2022-13-01", "vaccination date")]:
        rows = vaccinations_df(spark, [("2022-03-01", date, place, "18-59", 1, 1)]).drop("file_date")
        with pytest.raises(PySparkException, match=message):
            vaccinations.build_vaccinations(rows).collect()


def test_zero_population_raises(spark):
    df = spark.createDataFrame([(5, 0)], "n long, p int")
    from regiostat.functions import per_capita

    with pytest.raises(PySparkException):
        df.select(per_capita("n", "p")).collect()
    assert df.select(per_capita(F.lit(None).cast("long"), "p").alias("x")).first().x is None


def test_correlation_of_hand_built_facts(spark, case_rows, vaccination_rows, register):
    from regiostat.plans.inputs import Inputs

    inputs = Inputs(
        lambda: cases.build_cases(case_rows),
        lambda: vaccinations.build_vaccinations(vaccination_rows.drop("file_date")),
        lambda: districts.build_districts(register),
    )
    rows = {r.district_id: r for r in reports.coverage_incidence_correlation(spark, None, inputs=inputs).collect()}
    assert set(rows) == {1001}
    assert rows[1001].pairs == 4
    assert rows[1001].correlation == pytest.approx(2 / 3, rel=1e-12)
