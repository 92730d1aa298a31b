"""Data checks producing a report ``(table_name, check_name, observed, threshold, passed)``.

Each table is scanned once for all of its checks: the check expressions are
aggregates evaluated in a single ``agg``, and the one-row result is turned
into report rows with ``inline``. Only the report reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.schemas import CHECK_REPORT


@dataclass(frozen=True)
class Check:
    """One check: ``observed`` is an aggregate over the table.

    ``kind='min'`` passes when observed >= threshold (a minimum row count, so
    equality passes); ``kind='max'`` passes when observed <= threshold.
    """

    name: str
    observed: Column
    threshold: int
    kind: str = "max"


def row_count(threshold: int) -> Check:
    """A minimum row count check; equality passes."""
    return Check("row_count", F.count(F.lit(1)), threshold, "min")


def evaluate_checks(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregation and return their report rows."""
    aggregated = df.agg(*[c.observed.cast("long").alias(f"_c{i}") for i, c in enumerate(checks)])
    return report_rows(aggregated, table_name, checks)


def report_rows(aggregated: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Turn one row of observed values ``_c0, _c1, ...`` into report rows."""
    rows = []
    for i, c in enumerate(checks):
        observed = F.col(f"_c{i}")
        threshold = F.lit(c.threshold).cast("long")
        passed = observed >= threshold if c.kind == "min" else observed <= threshold
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c.name).alias("check_name"),
                observed.alias("observed"),
                threshold.alias("threshold"),
                F.coalesce(passed, F.lit(False)).alias("passed"),
            )
        )
    return aggregated.select(F.inline(F.array(*rows))).to(CHECK_REPORT)


class ChecksFailed(RuntimeError):
    """Raised when a check report holds a failed row."""


def raise_if_failed(report: DataFrame) -> None:
    """Raise :class:`ChecksFailed` listing every failed check of the report."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = "; ".join(
            f"{r.table_name}.{r.check_name}: observed {r.observed}, threshold {r.threshold}" for r in failed
        )
        raise ChecksFailed(f"{len(failed)} check(s) failed: {detail}")
