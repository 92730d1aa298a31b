"""NDJSON case files: one JSON object per line, keys matched ignoring case.

Spark's JSON reader matches keys case-sensitively and silently yields NULL for
a differently-cased key, so each line is parsed into a ``map<string,string>``
and its keys are lowered before binding to the declared columns. Values are
then checked against their column type: a line that is not a JSON object,
holds two keys equal ignoring case, or carries a value that does not fit its
column is *malformed*.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.schemas import STAGING_CASES

# A landed daily case file is named yyyy-MM-dd.ndjson; anything else (such as
# an interrupted transfer's .tmp file) is not loaded.
DAILY_FILE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\.ndjson\z"
BLANK_LINE = r"^\s*\z"
_INTEGER_TEXT = r"^-?[0-9]+\z"

OK, BLANK, MALFORMED, FOREIGN_FILE = "ok", "blank", "malformed", "foreign_file"


def daily_file_date(file_name: Column | str) -> Column:
    """The date a daily file name carries, or NULL for any other name or an invalid date."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(c.rlike(DAILY_FILE), F.try_to_date(F.regexp_extract(c, DAILY_FILE, 1), "yyyy-MM-dd"))


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of white space only."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(BLANK_LINE)


def _fits(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return raw.isNull() | (raw.rlike(_INTEGER_TEXT) & raw.try_cast(data_type).isNotNull())
    return F.lit(True)


def _single_object(line: Column) -> Column:
    """The line's JSON object as a map; NULL unless the line is exactly one object.

    The parser stops after the first value, so the line is parsed as the one
    element of an array: text or a second object behind it is then an error.
    Only a line that closes the array itself has to be parsed as a value too.
    """
    fields = T.MapType(T.StringType(), T.StringType())
    strict = {"allowSingleQuotes": "false"}
    elements = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(fields), strict)
    value = F.from_json(F.concat(F.lit('{"line":'), line, F.lit("}")), T.MapType(T.StringType(), fields), strict)
    closes = line.rlike(r"\}\s*\]")
    return F.when((F.size(elements) == 1) & (~closes | value["line"].isNotNull()), F.get(elements, F.lit(0)))


def parse_json_lines(df: DataFrame, line: str = "line", schema: T.StructType = STAGING_CASES) -> DataFrame:
    """Add ``_malformed`` and ``_row`` to ``df`` for its NDJSON ``line`` column.

    ``_row`` is a struct with the schema's fields (lower-case names); a missing
    key or a JSON null gives NULL and extra keys are ignored. ``_malformed`` is
    true for a line that is not a JSON object, has two keys equal ignoring
    case, or has a value that does not fit its column type.

    Each step is its own projection over the previous one, so the line is
    parsed once and the map is built once; the optimizer does not inline
    expensive expressions that later steps use many times.
    """
    parsed = df.withColumn("_json", _single_object(F.col(line)))
    lowered_keys = F.transform(F.map_keys("_json"), lambda k: F.lower(k))
    checked = parsed.withColumn("_clash", F.size(F.array_distinct(lowered_keys)) < F.size(lowered_keys))
    # Lower the keys only when they are distinct; the guard keeps a clash from raising.
    by_name = checked.withColumn("_fields", F.when(~F.col("_clash"), F.transform_keys("_json", lambda k, v: F.lower(k))))
    raw = by_name.withColumn(
        "_raw", F.struct(*[F.try_element_at("_fields", F.lit(f.name)).alias(f.name) for f in schema.fields])
    )
    fits = reduce(lambda a, b: a & b, [_fits(F.col(f"_raw.{f.name}"), f.dataType) for f in schema.fields])
    return raw.select(
        *[c for c in df.columns],
        (F.col("_json").isNull() | F.col("_clash") | ~fits).alias("_malformed"),
        F.struct(*[F.col(f"_raw.{f.name}").try_cast(f.dataType).alias(f.name) for f in schema.fields]).alias("_row"),
    )


def with_line_status(
    df: DataFrame,
    file_name: str = "file_name",
    line: str = "line",
    schema: T.StructType = STAGING_CASES,
) -> DataFrame:
    """Add ``status`` ('foreign_file', 'blank', 'malformed' or 'ok', in that order
    of precedence) and ``_row`` to a DataFrame of landed lines."""
    parsed = parse_json_lines(df, line, schema)
    status = (
        F.when(daily_file_date(file_name).isNull(), F.lit(FOREIGN_FILE))
        .when(is_blank(line), F.lit(BLANK))
        .when(F.col("_malformed"), F.lit(MALFORMED))
        .otherwise(F.lit(OK))
    )
    return parsed.withColumn("status", status).drop("_malformed")


def read_text_lines(spark, folder: str, file_glob: str = "*.ndjson*") -> DataFrame:
    """Landed NDJSON files of ``folder`` as ``(file_name, line_no, line)`` rows.

    Lines are split on '\\n' only; blank lines are rows too. The text source
    splits large files across tasks, so no line numbers are known (NULL).
    """
    lines = spark.read.option("pathGlobFilter", file_glob).option("lineSep", "\n").text(folder)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )
