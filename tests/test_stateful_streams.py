"""Weekly totals and silent districts while snapshots and report days arrive one after another."""

from __future__ import annotations

import datetime as dt

from regiostat.plans.warehouse import Warehouse
from regiostat.streaming import silence_stream, weekly_stream
from tests.tables import case_row, cases_df


def land(spark, folder: str, rows: list[dict]) -> None:
    cases_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_late_reports_leave_closed_weeks_alone(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/warehouse")

    def totals() -> dict:
        weekly_stream.start_weekly_cases(spark, f"{scratch_dir}/landing", wh, f"{scratch_dir}/checkpoint").awaitTermination()
        return {str(r.week_start): tuple(r)[2:] for r in wh.read("weekly_cases").collect()}

    # 2022-01-03 is a Monday. Its week closes once reports have reached 2022-01-24.
    land(spark, f"{scratch_dir}/landing", [case_row("01001", 5, "2022-01-03"), case_row("01001", 1, "2022-01-23"), case_row("01001", 9, "2022-01-04", neuerfall=-1)])
    assert totals() == {"2022-01-03": (5, 0, 0), "2022-01-17": (1, 0, 0)}
    second = [case_row("01001", 2, "2022-01-09", "2022-03-02", neuerfall=1), case_row("01001", 3, "2022-01-24", "2022-03-02", neuerfall=0)]
    land(spark, f"{scratch_dir}/landing", second)
    assert totals()["2022-01-03"] == (7, 0, 0)
    third = [case_row("01001", n, "2022-01-05", "2022-03-03", neuerfall=f) for n, f in ((-4, -1), (1, 1), (None, 1), (8, 0))]
    land(spark, f"{scratch_dir}/landing", third)
    assert totals()["2022-01-03"] == (7, 3, -3)
    assert weekly_stream.late_reports(wh).count() == 3
    # The same snapshot once more, as after a crash before the checkpoint was written.
    weekly_stream.add_snapshot(wh, cases_df(spark, third), "2022-03-03")
    assert totals()["2022-01-03"] == (7, 3, -3) and weekly_stream.late_reports(wh).count() == 3


def test_alarms_are_raised_when_due(spark, scratch_dir):
    def alarms() -> set:
        out = f"{scratch_dir}/events"
        silence_stream.start_silence_watch(spark, f"{scratch_dir}/landing", out, f"{scratch_dir}/checkpoint").awaitTermination()
        return {(r.district_id, r.last_report_date.day, r.resumed_on and r.resumed_on.day) for r in silence_stream.read_alarms(spark, out).collect()}

    def reports(district: str, *days: int) -> list[dict]:
        return [case_row(district, 0, dt.date(2022, 1, d).isoformat()) for d in days for _ in range(2)]

    land(spark, f"{scratch_dir}/landing", reports("01001", 1) + reports("01002", 1, 7))
    assert alarms() == set()
    land(spark, f"{scratch_dir}/landing", reports("01002", 8))
    assert alarms() == {(1001, 1, None)}
    land(spark, f"{scratch_dir}/landing", reports("01002", 16))
    assert alarms() == {(1001, 1, None), (1002, 8, 16)}
    land(spark, f"{scratch_dir}/landing", reports("01001", 20))
    assert alarms() == {(1001, 1, 20), (1002, 8, 16)}
    assert alarms() == {(1001, 1, 20), (1002, 8, 16)}
