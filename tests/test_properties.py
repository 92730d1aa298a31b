"""Properties of the fact builds on generated rows, checked against
brute-force Python computations. The generated rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regiostat.operators.rolling import rolling_day_sum
from regiostat.plans.cases import build_cases
from regiostat.plans.vaccinations import build_vaccinations
from tests.tables import case_row, cases_df, vaccinations_df

BASE = dt.date(2022, 1, 1)
DISTRICTS = ["01001", "1001", "02000", "11001", "16077"]

case_rows = st.lists(
    st.tuples(st.sampled_from(DISTRICTS), st.integers(0, 20), st.one_of(st.none(), st.integers(-3, 50))),
    min_size=1,
    max_size=40,
)
PROPERTY = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_cases(rows):
    daily = defaultdict(list)
    for district, day, count in rows:
        daily[(int(district), BASE + dt.timedelta(days=day))].append(count)
    totals = {k: (sum(v for v in vals if v is not None) if any(v is not None for v in vals) else None) for k, vals in daily.items()}
    out = {}
    for district in {k[0] for k in totals}:
        days = sorted(d for (k, d) in totals if k == district)
        for i, d in enumerate(days):
            frame = [totals[(district, x)] for x in days[max(0, i - 6) : i + 1]]
            known = [v for v in frame if v is not None]
            out[(d, district)] = (totals[(district, d)], sum(known) if known else None)
    return out


@PROPERTY
@given(rows=case_rows, partitions=st.integers(1, 5))
def test_cases_match_brute_force(spark, rows, partitions):
    df = cases_df(spark, [case_row(d, n, (BASE + dt.timedelta(days=day)).isoformat(), objectid=i) for i, (d, day, n) in enumerate(rows)])
    built = build_cases(df.repartition(partitions))
    got = {(r.date, r.district_id): (r.num_cases, r.new_cases_last_7_days) for r in built.collect()}
    assert got == expected_cases(rows)
    known = [n for _, _, n in rows if n is not None]
    assert sum(v[0] or 0 for v in got.values()) == sum(known)


@PROPERTY
@given(rows=st.lists(st.tuples(st.sampled_from(DISTRICTS), st.integers(0, 6), st.integers(0, 9)), min_size=1, max_size=30))
def test_row_and_calendar_sums_agree_without_gaps(spark, rows):
    # Fill every day 0..6 for each district so no district misses a date.
    filled = rows + [(d, day, 0) for d in {r[0] for r in rows} for day in range(7)]
    df = cases_df(spark, [case_row(d, n, (BASE + dt.timedelta(days=day)).isoformat()) for d, day, n in filled])
    both = rolling_day_sum(build_cases(df), "num_cases", ["district_id"], "date", 7, "calendar")
    assert all(r.calendar == r.new_cases_last_7_days for r in both.collect())


@PROPERTY
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["01001", " 02000 ", "u", None, "n/a", "", "17000"]),
            st.integers(0, 5),
            st.one_of(st.none(), st.integers(1, 4)),
            st.one_of(st.none(), st.integers(0, 30)),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_vaccination_pivot_conserves_doses(spark, rows):
    df = vaccinations_df(
        spark, [("2022-03-01", (BASE + dt.timedelta(days=day)).isoformat(), place, "18-59", kind, n) for place, day, kind, n in rows]
    ).drop("file_date")
    built = build_vaccinations(df).collect()
    kept = [(p, k, n) for p, _, k, n in rows if p is not None and p != "u"]
    for column, kind in (("incomplete_vaccination_count", 1), ("complete_vaccination_count", 2), ("booster_vaccination_count", 3)):
        assert sum(getattr(r, column) or 0 for r in built) == sum(n for _, k, n in kept if k == kind and n is not None)
    keys = {(BASE + dt.timedelta(days=day), int(p.strip()) if p.strip().isdigit() else None) for p, day, _, _ in rows if p is not None and p != "u"}
    assert {(r.vaccination_date, r.district_id) for r in built} == keys
