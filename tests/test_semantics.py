"""Edge rules of keys, checks and publishing. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regiostat.functions import digits_to_int, state_from_id
from regiostat.operators.checks import Check, evaluate_checks, row_count
from regiostat.plans import refresh
from regiostat.plans.quality import Thresholds, district_checks
from regiostat.plans.warehouse import Warehouse
from tests.tables import case_row, cases_df, register_df, register_row, vaccinations_df, write_tables


@pytest.mark.parametrize(
    "text,expected",
    [("01001", 1001), (" 01001 ", 1001), (" u", None), ("", None), ("n/a", None), ("+5", None), ("-5", None), ("12\n", None), ("\t12", None)],
)
def test_guarded_district_key(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(digits_to_int("t").alias("k")).first().k == expected


def test_state_uses_the_text_prefix(spark):
    df = spark.createDataFrame([("01001",), ("1001",), ("17000",), ("1",)], "t string")
    assert [r.s for r in df.select(state_from_id("t").alias("s")).collect()] == ["Schleswig-Holstein", "Saarland", None, None]


def test_minimum_is_inclusive(spark):
    df = spark.range(401)
    rows = {r.threshold: r.passed for r in evaluate_checks(df, "t", [row_count(401)]).unionByName(evaluate_checks(df, "t", [row_count(402)])).collect()}
    assert rows == {401: True, 402: False}


def test_district_checks_count_nulls_and_duplicates(spark):
    districts = spark.createDataFrame(
        [(1, 10), (2, None), (3, 5), (3, 6), (None, 4)], "district_id int, population int"
    )
    report = {r.check_name: (r.observed, r.passed) for r in district_checks(districts, Thresholds(districts=5)).collect()}
    assert report == {"row_count": (5, True), "null_id_or_population": (2, False), "duplicate_district_id": (1, False)}


def test_custom_check(spark):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    (row,) = evaluate_checks(df, "t", [Check("nulls", F.count_if(F.col("x").isNull()), 0)]).collect()
    assert (row.observed, row.passed) == (1, False)


def test_failed_register_load_publishes_nothing(spark, scratch_dir):
    register = register_df(spark, [register_row("01001", "Stadt", None, "DEF01", 50.5, 100000.0, 49000.0, 51000.0, 1980.2)])
    source = write_tables(
        spark,
        {
            "district_register": register,
            "case_reports": cases_df(spark, [case_row("01001", 1, "2022-02-27", "2022-03-01")]),
            "vaccination_reports": vaccinations_df(spark, [("2022-03-01", "2022-02-27", "01001", "18-59", 2, 1)]),
        },
    )
    wh = Warehouse(spark, scratch_dir)
    with pytest.raises(Exception, match="incomplete register row"):
        refresh.create_warehouse(spark, source, wh)
    with pytest.raises(Exception, match="incomplete register row"):
        refresh.run_daily_refresh(spark, source, "2022-03-01", Thresholds(1, 1, 1), wh)
    assert wh.current() == {}


def test_register_consistency_flags(spark):
    from regiostat.plans.districts import register_consistency

    register = register_df(
        spark,
        [
            register_row("01001", "Stadt", "A", "N1", 10.0, 1000.0, 400.0, 600.0, 100.4),
            register_row("1001", "Stadt", "B", "N2", 10.0, 1000.0, 400.0, 500.0, 101.0),
            register_row("17001", "Kreis", "C", "N3", 0.0, 1000.0, None, 600.0, 5.0),
            register_row("01", "Land", None, None, None, None, None, None, None),
        ],
    )
    got = {r.district_id: (r.sexes_add_up, r.density_matches, r.id_well_formed, r.state_known) for r in register_consistency(register).collect()}
    assert got == {
        "01001": (True, True, True, True),
        "1001": (False, False, False, True),
        "17001": (None, None, True, False),
    }
