"""Generic operators against brute-force Python on generated rows (made up)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regiostat.operators.rolling import calendar_window_totals
from regiostat.operators.streaks import date_gaps, longest_runs

BASE = dt.date(2022, 1, 1)
PROPERTY = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keyed_days = st.sets(st.tuples(st.integers(1, 4), st.integers(0, 40)), min_size=1, max_size=60)


def frame(spark, pairs):
    return spark.createDataFrame([(k, BASE + dt.timedelta(days=d)) for k, d in sorted(pairs)], "key int, date date")


@PROPERTY
@given(pairs=keyed_days)
def test_longest_runs(spark, pairs):
    got = {r.key: (r.streak_start, r.streak_end, r.days, r.qualifying_days) for r in longest_runs(frame(spark, pairs), "key", "date").collect()}
    expected = {}
    for key in {k for k, _ in pairs}:
        days = sorted(d for k, d in pairs if k == key)
        runs, start = [], days[0]
        for prev, cur in zip(days, days[1:] + [None]):
            if cur != prev + 1:
                runs.append((start, prev))
                start = cur
        best = max(runs, key=lambda r: (r[1] - r[0], -r[0]))
        expected[key] = (BASE + dt.timedelta(days=best[0]), BASE + dt.timedelta(days=best[1]), best[1] - best[0] + 1, len(days))
    assert got == expected


@PROPERTY
@given(pairs=keyed_days)
def test_date_gaps(spark, pairs):
    got = {r.key: (r.dates_present, r.dates_missing, r.longest_gap) for r in date_gaps(frame(spark, pairs), "key", "date").collect()}
    expected = {}
    for key in {k for k, _ in pairs}:
        days = sorted(d for k, d in pairs if k == key)
        gaps = [b - a - 1 for a, b in zip(days, days[1:])]
        expected[key] = (len(days), days[-1] - days[0] + 1 - len(days), max(gaps, default=0))
    assert got == expected


@PROPERTY
@given(rows=st.dictionaries(st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 20)), min_size=1, max_size=25))
def test_calendar_window_totals(spark, rows):
    df = spark.createDataFrame([(BASE + dt.timedelta(days=d), v) for d, v in rows.items()], "date date, n long")
    got = {r.date: r.total for r in calendar_window_totals(df, "n", "date", 7, "total").collect()}
    expected = {
        BASE + dt.timedelta(days=d): sum((rows[x] or 0) for x in rows if d - 6 <= x <= d) for d in rows
    }
    assert got == expected
