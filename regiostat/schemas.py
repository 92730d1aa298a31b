"""Fixed schemas of the staging, fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Staging layout of the daily case file, in file order, names in lower case.
STAGING_CASES = T.StructType(
    [
        T.StructField("idbundesland", T.IntegerType()),
        T.StructField("bundesland", T.StringType()),
        T.StructField("landkreis", T.StringType()),
        T.StructField("altersgruppe", T.StringType()),
        T.StructField("geschlecht", T.StringType()),
        T.StructField("anzahlfall", T.IntegerType()),
        T.StructField("anzahltodesfall", T.IntegerType()),
        T.StructField("objectid", T.LongType()),
        T.StructField("meldedatum", T.StringType()),
        T.StructField("idlandkreis", T.StringType()),
        T.StructField("datenstand", T.StringType()),
        T.StructField("neuerfall", T.IntegerType()),
        T.StructField("neuertodesfall", T.IntegerType()),
        T.StructField("refdatum", T.StringType()),
        T.StructField("neugenesen", T.IntegerType()),
        T.StructField("anzahlgenesen", T.IntegerType()),
        T.StructField("isterkrankungsbeginn", T.IntegerType()),
        T.StructField("altersgruppe2", T.StringType()),
        T.StructField("meldedatumiso", T.StringType()),
        T.StructField("datenstandiso", T.StringType()),
        T.StructField("refdatumiso", T.StringType()),
    ]
)
CASE_COLUMNS = [f.name for f in STAGING_CASES.fields]

# Staging layout of the daily vaccination file, bound by position.
STAGING_VACCINATIONS = T.StructType(
    [
        T.StructField("impfdatum", T.StringType()),
        T.StructField("landkreisid_impfort", T.StringType()),
        T.StructField("altergruppe", T.StringType()),
        T.StructField("impfschutz", T.IntegerType()),
        T.StructField("anzahl", T.IntegerType()),
    ]
)
VACCINATION_COLUMNS = [f.name for f in STAGING_VACCINATIONS.fields]

# Raw register rows: nine positional columns of the register workbook.
RAW_REGISTER = T.StructType(
    [
        T.StructField("district_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("nuts3", T.StringType()),
        T.StructField("area_square_km", T.DoubleType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("pop_male", T.DoubleType()),
        T.StructField("pop_female", T.DoubleType()),
        T.StructField("population_per_square_km", T.DoubleType()),
    ]
)
REGISTER_COLUMNS = [f.name for f in RAW_REGISTER.fields]

DISTRICTS = T.StructType(
    [
        T.StructField("district_id", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("area_square_km", T.DoubleType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("population_per_square_km", T.IntegerType()),
    ]
)

CASES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("district_id", T.IntegerType()),
        T.StructField("num_cases", T.LongType()),
        T.StructField("new_cases_last_7_days", T.LongType()),
    ]
)

VACCINATIONS = T.StructType(
    [
        T.StructField("vaccination_date", T.DateType()),
        T.StructField("district_id", T.IntegerType()),
        T.StructField("incomplete_vaccination_count", T.LongType()),
        T.StructField("complete_vaccination_count", T.LongType()),
        T.StructField("booster_vaccination_count", T.LongType()),
    ]
)

# The declared warehouse tables, in creation order.
DECLARED_TABLES = {
    "staging_cases": STAGING_CASES,
    "staging_vaccinations": STAGING_VACCINATIONS,
    "districts": DISTRICTS,
    "cases": CASES,
    "vaccinations": VACCINATIONS,
}

CHECK_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("threshold", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
