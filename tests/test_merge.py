"""Incremental merges equal full rebuilds and write only changed districts.
All rows are made up for the tests."""

from __future__ import annotations

from regiostat.plans.cases import build_cases
from regiostat.plans.merge import StoredFact
from regiostat.plans.vaccinations import build_vaccinations
from regiostat.plans.warehouse import Warehouse
from regiostat.schemas import CASES, VACCINATIONS
from tests.tables import case_row, cases_df, vaccinations_df


def rows(df, schema):
    return sorted((tuple(r) for r in df.select(*schema.fieldNames()).collect()), key=str)


def districts(spark, part):
    return {r.district_id for r in spark.read.parquet(part).collect()}


def test_cases_merges_equal_rebuilds(spark, scratch_dir):
    unchanged = case_row("01003", 7, "2022-02-01")
    first = [case_row("01001", 1, "2022-02-01"), case_row("01001", 2, "2022-02-02"), case_row("01002", 5, "2022-02-01"), unchanged]
    second = [case_row("01001", 1, "2022-02-01"), case_row("01001", 4, "2022-02-02"), case_row("01001", 1, "2022-02-03"), unchanged]
    third = [case_row("01001", 4, "2022-02-02"), case_row("01002", 6, "2022-02-04"), unchanged]
    fact = StoredFact(Warehouse(spark, scratch_dir), "cases", CASES)
    fact.add_part(build_cases(cases_df(spark, first)))
    for snapshot, written in ((second, {1001, 1002}), (third, {1001, 1002}), (third, set())):
        newer = build_cases(cases_df(spark, snapshot))
        assert districts(spark, fact.merge(newer)) == written
        assert rows(fact.read(), CASES) == rows(newer, CASES)


def test_vaccination_corrections_equal_rebuild(spark, scratch_dir):
    older = vaccinations_df(
        spark,
        [
            ("2022-03-01", "2022-02-01", "01001", "18-59", 2, 3),
            ("2022-03-01", "2022-02-01", "n/a", "18-59", 1, 1),
            ("2022-03-01", "2022-02-01", "01003", "18-59", 1, None),
        ],
    )
    newer = vaccinations_df(
        spark,
        [
            ("2022-03-02", "2022-02-01", "01001", "18-59", 2, 4),
            ("2022-03-02", "2022-02-02", "01002", "60+", 3, 1),
            ("2022-03-02", "2022-02-01", "01003", "18-59", 1, None),
        ],
    )
    fact = StoredFact(Warehouse(spark, scratch_dir), "vaccinations", VACCINATIONS)
    fact.add_part(build_vaccinations(older))
    assert districts(spark, fact.merge(build_vaccinations(newer))) == {None, 1001, 1002}
    assert rows(fact.read(), VACCINATIONS) == rows(build_vaccinations(newer), VACCINATIONS)
