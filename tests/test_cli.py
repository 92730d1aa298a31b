"""The command-line runner, in-process against the test session."""

from __future__ import annotations

import os

from regiostat.__main__ import main


def test_writes_output(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["incidence_top_districts", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["date", "rank", "district_id", "incidence"]


def test_date_option_and_failed_checks(spark, sf_small, capsys):
    assert main(["cases_table_build", sf_small, "--date", "2022-03-01", "--show", "1"]) == 0
    # The default minimum row counts are far above the smallest data set.
    assert main(["daily_refresh", sf_small, "--date", "2022-03-02", "--show", "5"]) == 1
    assert "cases.row_count" in capsys.readouterr().err


def test_published_inputs(spark, sf_small):
    for job in ("cases_table_build", "vaccinations_table_build", "district_register_load"):
        assert main([job, sf_small, "--show", "1"]) == 0
    assert main(["coverage_by_state", sf_small, "--published", "--show", "1"]) == 0
