"""Physical plan checks: the dimension is broadcast, the snapshot filter and
column pruning reach the Parquet scan, and the fact and report plans contain
no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from regiostat.plans import cases, reports, vaccinations


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "job",
    [cases.cases_for_snapshot, vaccinations.vaccinations_for_file, reports.incidence_report, reports.vaccination_coverage_report],
)
def test_no_python_in_fact_plans(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_dimension_is_broadcast(spark, sf_small):
    text = plan_text(reports.incidence_report(spark, sf_small))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_snapshot_filter_and_pruning_reach_the_scan(spark, sf_small):
    text = plan_text(cases.cases_for_snapshot(spark, sf_small))
    assert "PushedFilters: [IsNotNull(datenstandiso), EqualTo(datenstandiso," in text
    assert "ReadSchema: struct<anzahlfall:int,idlandkreis:string,meldedatumiso:string,datenstandiso:string>" in text


def test_cases_build_shuffles_aggregated_rows(spark, sf_small):
    text = plan_text(cases.cases_for_snapshot(spark, sf_small))
    # A partial aggregation runs before the first shuffle, so a hot district
    # reaches the exchange as one row per day and task.
    assert "Functions [1]: [partial_sum(anzahlfall" in text
    assert text.count("Arguments: hashpartitioning(") == 2


def test_pairs_reuse_window_partitioning(spark, sf_small):
    text = plan_text(reports.coverage_incidence_correlation(spark, sf_small))
    # Two shuffles per fact (daily aggregate, district window); none for pairing.
    assert text.count("Arguments: hashpartitioning(") == 4
    assert "SortMergeJoin" not in text


def test_pairs_survive_uneven_partition_coalescing(spark, sf_small):
    from tests.expected_sql import assert_same_rows

    settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert_same_rows(reports.coverage_incidence_correlation(spark, sf_small), sf_small, reports.COVERAGE_INCIDENCE_CORRELATION_SQL)
        assert_same_rows(reports.district_daily_panel(spark, sf_small), sf_small, reports.DISTRICT_DAILY_PANEL_SQL)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
