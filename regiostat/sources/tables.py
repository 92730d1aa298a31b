"""Access to the landed input tables, one Parquet dataset per table.

Callers select only the columns they need; Catalyst prunes the rest from the
Parquet scan and pushes snapshot filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CASE_REPORTS = "case_reports"
CASE_FEED_LINES = "case_feed_lines"
VACCINATION_REPORTS = "vaccination_reports"
DISTRICT_REGISTER = "district_register"
LISTING_PAGES = "listing_pages"
REFRESH_RUNS = "refresh_runs"
VACCINATION_RESIDENCES = "vaccination_residences"


def table_path(source_dir: str, name: str) -> str:
    """The Parquet dataset of table ``name`` in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table; columns and filters are pruned and pushed down by Catalyst."""
    return spark.read.parquet(table_path(source_dir, name))


def latest_value(df: DataFrame, column: str):
    """Greatest value of one column (for 'latest snapshot' defaults).

    A single-column aggregate; its result is one value on the driver, which is
    then used as a literal so the snapshot filter reaches the Parquet scan.
    """
    return df.select(F.max(column)).first()[0]


def two_latest_values(df: DataFrame, column: str):
    """The two greatest distinct values of a column, older first."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(F.desc(column)).limit(2).collect()
    if len(rows) < 2:
        raise ValueError(f"need two distinct values of {column}, found {len(rows)}")
    return rows[1][0], rows[0][0]
