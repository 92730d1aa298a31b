"""The three tables the reports read.

Reports are written against ``cases``, ``vaccinations`` and ``districts``.
``Inputs.from_source`` builds them lazily from the landed snapshots (latest
snapshot and file), which is what a report run against raw inputs needs;
``Inputs.published`` reads the tables a refresh published instead, so that
in production each report reads the (days x districts)-sized facts rather
than re-aggregating the raw snapshots. Each table is built at most once per
``Inputs``, so a report that needs it twice plans it once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regiostat.plans.cases import cases_for_snapshot
from regiostat.plans.districts import districts_from_source
from regiostat.plans.vaccinations import vaccinations_for_file
from regiostat.plans.warehouse import Warehouse


class Inputs:
    """Lazily built ``cases``, ``vaccinations`` and ``districts`` tables for the reports."""

    def __init__(
        self,
        cases: Callable[[], DataFrame],
        vaccinations: Callable[[], DataFrame],
        districts: Callable[[], DataFrame],
    ):
        self._cases, self._vaccinations, self._districts = cases, vaccinations, districts

    @cached_property
    def cases(self) -> DataFrame:
        return self._cases()

    @cached_property
    def vaccinations(self) -> DataFrame:
        return self._vaccinations()

    @cached_property
    def districts(self) -> DataFrame:
        return self._districts()

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> Inputs:
        return cls(
            lambda: cases_for_snapshot(spark, source_dir),
            lambda: vaccinations_for_file(spark, source_dir),
            lambda: districts_from_source(spark, source_dir),
        )

    @classmethod
    def published(cls, warehouse: Warehouse) -> Inputs:
        return cls(lambda: warehouse.read("cases"), lambda: warehouse.read("vaccinations"), lambda: warehouse.read("districts"))


def resolve(spark: SparkSession, source_dir: str | None, inputs: Inputs | None) -> Inputs:
    """The given inputs, or the tables built from ``source_dir``."""
    if inputs is not None:
        return inputs
    if source_dir is None:
        raise ValueError("give a source folder or inputs")
    return Inputs.from_source(spark, source_dir)
