"""Helpers that write small, hand-built input tables for the jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regiostat.schemas import RAW_REGISTER, STAGING_CASES

CASE_REPORTS = STAGING_CASES
VACCINATION_REPORTS = T.StructType(
    [
        T.StructField("file_date", T.DateType()),
        T.StructField("impfdatum", T.StringType()),
        T.StructField("landkreisid_impfort", T.StringType()),
        T.StructField("altergruppe", T.StringType()),
        T.StructField("impfschutz", T.IntegerType()),
        T.StructField("anzahl", T.IntegerType()),
    ]
)


def case_row(district: str, count, date: str, snapshot: str = "2022-03-01", **extra) -> dict:
    row = {f.name: None for f in STAGING_CASES.fields}
    row.update(
        idbundesland=int(district[:2]) if district[:2].isdigit() else 0,
        idlandkreis=district,
        anzahlfall=count,
        meldedatumiso=date,
        meldedatum=date.replace("-", "/") + " 00:00:00",
        datenstandiso=snapshot,
        datenstand="01.03.2022, 00:00 Uhr",
        neuerfall=0,
        objectid=extra.pop("objectid", 1),
    )
    row.update(extra)
    return row


def register_row(district_id, type_, name, nuts3, area, population, male, female, density) -> tuple:
    return (district_id, type_, name, nuts3, area, population, male, female, density)


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="regiostat-tables-")
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def cases_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in STAGING_CASES.fields) for r in rows], STAGING_CASES)


def register_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_REGISTER)


def vaccinations_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    import datetime as dt

    return spark.createDataFrame(
        [(dt.date.fromisoformat(r[0]), *r[1:]) for r in rows], VACCINATION_REPORTS
    )
