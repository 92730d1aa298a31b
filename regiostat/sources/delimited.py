"""Delimited text files: the source's comma-separated staging files and the
semicolon-separated district export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_delimited(df: DataFrame, path: str, sep: str = ";", quote: bool = True) -> None:
    """Write with a header line to the new folder ``path``; an existing one is never touched.

    Leading and trailing spaces are kept. NULL is written as an empty field.
    With ``quote=False`` no field is ever quoted, as in the source's files.
    """
    writer = (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
    )
    if quote:
        writer = writer.option("emptyValue", '""')
    else:
        writer = writer.option("quote", "").option("emptyValue", "")
    writer.csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ";", quote: bool = True, empty_text: bool = False
) -> DataFrame:
    """Read files with one header line each, binding fields by position to
    ``schema``; a value that does not fit its column fails the job.

    With ``empty_text=True`` an empty text field reads as '' rather than NULL
    (quotes are then ordinary characters, as in the source's files).
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
    )
    if not quote:
        reader = reader.option("quote", "")
    df = reader.csv(path)
    if empty_text:
        df = df.select(
            *[
                F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                for f in schema.fields
            ]
        )
    return df
