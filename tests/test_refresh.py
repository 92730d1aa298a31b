"""Publishing, refresh, backfill and setup on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from regiostat.operators.checks import ChecksFailed, raise_if_failed
from regiostat.plans import refresh
from regiostat.plans.quality import Thresholds, quality_checks
from regiostat.plans.warehouse import Warehouse
from regiostat.schemas import DECLARED_TABLES
from tests.tables import case_row, cases_df, register_df, register_row, vaccinations_df, write_tables

LOW = Thresholds(districts=1, cases=1, vaccinations=1)


@pytest.fixture()
def source(spark):
    register = register_df(
        spark,
        [
            register_row("01001", "Stadt", "Alpha", "DEF01", 50.5, 100000.0, 49000.0, 51000.0, 1980.2),
            register_row("02000", "Stadt", "Beta", "DE600", 750.0, 2000000.0, 990000.0, 1010000.0, 2666.7),
        ],
    )
    case_rows = [
        # First snapshot: two days of one district.
        case_row("01001", 2, "2022-02-27", "2022-03-01", objectid=1),
        case_row("01001", 3, "2022-02-28", "2022-03-01", objectid=2),
        # Second snapshot corrects the first day and drops the second.
        case_row("01001", 5, "2022-02-27", "2022-03-02", objectid=1),
        case_row("02000", 1, "2022-03-01", "2022-03-02", objectid=3),
    ]
    vacc = vaccinations_df(
        spark,
        [
            ("2022-03-01", "2022-02-27", "01001", "18-59", 2, 10),
            ("2022-03-02", "2022-02-27", "01001", "18-59", 2, 12),
            ("2022-03-02", "2022-03-01", "02000", "60+", 1, 4),
        ],
    )
    runs = spark.createDataFrame(
        [(1, dt.date(2022, 2, 28), dt.datetime(2022, 3, 1, 1)), (2, dt.date(2022, 3, 1), dt.datetime(2022, 3, 2, 1)),
         (3, dt.date(2022, 3, 2), dt.datetime(2022, 3, 3, 1)), (4, dt.date(2022, 3, 2), dt.datetime(2022, 3, 3, 2))],
        "run_id long, run_date date, started_at timestamp_ntz",
    )
    return write_tables(
        spark,
        {"district_register": register, "case_reports": cases_df(spark, case_rows), "vaccination_reports": vacc, "refresh_runs": runs},
    )


def cases_of(wh):
    return sorted((r.date.isoformat(), r.district_id, r.num_cases, r.new_cases_last_7_days) for r in wh.read("cases").collect())


def test_refresh_publishes_and_replaces(spark, source, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    report, published = refresh.run_daily_refresh(spark, source, "2022-03-01", LOW, wh)
    assert published and all(r.passed for r in report.collect())
    assert cases_of(wh) == [("2022-02-27", 1001, 2, 2), ("2022-02-28", 1001, 3, 5)]
    refresh.run_daily_refresh(spark, source, "2022-03-02", LOW, wh)
    # The second snapshot restates history: one day corrected, one removed.
    assert cases_of(wh) == [("2022-02-27", 1001, 5, 5), ("2022-03-01", 2000, 1, 1)]
    before = cases_of(wh)
    refresh.run_daily_refresh(spark, source, "2022-03-02", LOW, wh)
    assert cases_of(wh) == before
    assert wh.label("vaccinations") == "2022-03-02"


def test_failed_check_keeps_previous_tables(spark, source, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    refresh.run_daily_refresh(spark, source, "2022-03-01", LOW, wh)
    previous = cases_of(wh)
    report, published = refresh.run_daily_refresh(spark, source, "2022-03-02", Thresholds(districts=1, cases=100, vaccinations=1), wh)
    assert not published
    failed = [(r.table_name, r.check_name, r.observed, r.threshold) for r in report.collect() if not r.passed]
    assert failed == [("cases", "row_count", 2, 100)]
    assert cases_of(wh) == previous
    with pytest.raises(ChecksFailed, match="cases.row_count"):
        raise_if_failed(report)


def test_missing_snapshot_fails(spark, source, scratch_dir):
    with pytest.raises(refresh.MissingSnapshot):
        refresh.run_daily_refresh(spark, source, "2022-02-28", LOW, Warehouse(spark, scratch_dir))


def test_backfill_resumes_and_reports_skipped(spark, source, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    first = refresh.run_backfill(spark, source, LOW, wh, stop_after=1)
    assert {r.run_date for r in first.collect() if r.check_name != "skipped"} == {dt.date(2022, 3, 1)}
    final = refresh.run_backfill(spark, source, LOW, wh).collect()
    checked = [r for r in final if r.check_name != "skipped"]
    assert len(checked) == 10
    assert {r.run_date for r in final if r.check_name == "skipped"} == {dt.date(2022, 2, 28)}
    assert wh.label("cases") == "2022-03-02"
    assert refresh.run_backfill(spark, source, LOW, wh).count() == 11


def test_backfill_ends_on_the_greatest_passed_date(spark, source, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    refresh.run_backfill(spark, source, LOW, wh)
    refresh.create_warehouse(spark, source, wh)
    refresh.run_backfill(spark, source, LOW, wh)
    assert (wh.label("cases"), wh.read("cases").count()) == ("2022-03-02", 2)
    refresh.run_daily_refresh(spark, source, "2022-03-01", LOW, wh)  # as if this date had landed late
    refresh.run_backfill(spark, source, LOW, wh)
    assert wh.label("cases") == wh.label("vaccinations") == "2022-03-02"


def test_warehouse_init_lists_declared_columns(spark, source):
    listing = refresh.warehouse_init(spark, source).collect()
    expected = [(t, i + 1, f.name, f.dataType.simpleString()) for t, s in DECLARED_TABLES.items() for i, f in enumerate(s.fields)]
    assert sorted(tuple(r) for r in listing) == sorted(expected)


def test_quality_report_reads_incomplete_register(spark, source):
    report = {(r.table_name, r.check_name): (r.observed, r.passed) for r in quality_checks(spark, source, LOW).collect()}
    assert report[("district_register", "null_cells")] == (0, True)
    assert report[("districts", "duplicate_district_id")] == (0, True)
    assert report[("cases", "row_count")] == (2, True)


def test_scheduler_entry_points_fail_on_checks(spark, source):
    from regiostat.plans.quality import assert_quality

    with pytest.raises(ChecksFailed, match="vaccinations.row_count"):
        assert_quality(spark, source)
    assert_quality(spark, source, LOW)
    with pytest.raises(ChecksFailed):
        refresh.daily_refresh_or_fail(spark, source, "2022-03-02")


def test_reports_from_published_tables_equal_reports_from_source(spark, sf_small, scratch_dir):
    from regiostat.plans import reports
    from regiostat.plans.inputs import Inputs

    wh = Warehouse(spark, scratch_dir)
    _, published = refresh.run_daily_refresh(spark, sf_small, None, Thresholds(1, 1, 1), wh)
    assert published
    stored = Inputs.published(wh)
    for job in (reports.incidence_report, reports.coverage_by_state, reports.coverage_incidence_correlation, reports.cases_rollup):
        from_source = sorted(map(tuple, job(spark, sf_small).collect()), key=str)
        from_tables = sorted(map(tuple, job(spark, None, inputs=stored).collect()), key=str)
        assert from_source == from_tables, job.__name__


def test_analyst_sql_over_published_views(spark, sf_small, scratch_dir):
    from regiostat.plans import reports

    wh = Warehouse(spark, scratch_dir)
    refresh.run_daily_refresh(spark, sf_small, None, Thresholds(1, 1, 1), wh)
    assert wh.register_views("pub_") == ["pub_cases", "pub_districts", "pub_vaccinations"]
    # An analyst's query: named subqueries and an alias reused in the same select.
    sql = spark.sql(
        """
        with joined as (
          select c.*, d.population from pub_cases c left join pub_districts d on c.district_id = d.district_id
        )
        select date, district_id, num_cases, new_cases_last_7_days, population, incidence
        from (
          select *, cast(new_cases_last_7_days as double) / population as rate, rate * 100000 as incidence
          from joined
        )
        order by date, district_id
        """
    )
    assert [tuple(r) for r in sql.collect()] == [tuple(r) for r in reports.incidence_report(spark, sf_small).collect()]


def test_the_newest_marker_wins_whatever_the_clock(spark, scratch_dir, monkeypatch):
    from regiostat.plans import warehouse
    from regiostat.plans.warehouse import replace_table

    wh = Warehouse(spark, scratch_dir)
    replace_table(wh, "t", spark.range(1))
    monkeypatch.setattr(warehouse.time, "time_ns", lambda: 0)
    replace_table(wh, "t", spark.range(2))
    assert wh.read("t").count() == 2
