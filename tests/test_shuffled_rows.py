"""What the monitoring of whole snapshots moves between tasks. All rows are made up for the tests."""

from __future__ import annotations

import re

import pytest

from regiostat.plans import record_changes, snapshots
from tests.tables import case_row, cases_df, write_tables


@pytest.fixture()
def source(spark):
    rows = [case_row("01001", 1, "2022-02-20", day, objectid=i) for day in ("2022-03-01", "2022-03-02") for i in range(20)]
    rows += [rows[0], case_row("01001", 2, "2022-02-20", "2022-03-01", objectid=1, landkreis=""), case_row("01001", 5, "2022-02-21", "2022-03-02", objectid=99)]
    # Nothing is small enough for Spark itself to broadcast, as with large snapshots.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield write_tables(spark, {"case_reports": cases_df(spark, rows)})
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_shuffle_digests_only(spark, source):
    found = snapshots.repeated_case_rows(spark, source)
    assert "landkreis" not in "".join(re.findall(r"Exchange .*", plan(found))) and "SortMergeJoin" not in plan(found)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(21, 21, 0, 0), (22, 21, 1, 1)]


def test_id_conflicts_shuffle_digests_once(spark, source):
    found = snapshots.objectid_conflicts(spark, source)
    assert len(re.findall(r"Exchange hashpartitioning", plan(found))) == 1 and "SortMergeJoin" not in plan(found)
    assert [tuple(r)[1:] for r in found.collect()] == [(1, 2, 2, 1, 2)]


def test_unchanged_records_are_not_shuffled(spark, source):
    found = record_changes.snapshot_record_changes(spark, source)
    assert "SortMergeJoin" not in plan(found)
    changes = {(r.objectid, r.anzahlfall, r.copies_before, r.copies_after) for r in found.collect()}
    assert changes == {(0, 1, 2, 1), (1, 2, 1, 0), (99, 5, 0, 1)}


def test_record_ids_are_dealt_out_before_they_are_counted(spark, source):
    found = snapshots.case_column_profile(spark, source)
    assert re.search(r"REPARTITION_BY_NUM", plan(found))
    ids = {str(r.snapshot_date): (r.null_count, r.distinct_count) for r in found.where("column_name = 'objectid'").collect()}
    assert ids == {"2022-03-01": (0, 20), "2022-03-02": (0, 21)}
