"""Where a stream over one landed table keeps its state.

The file source remembers which paths it has read, not what they held. A table
whose files are replaced in place would so keep its old result for ever.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.sources.tables import table_path

FILE = ["path", "modificationTime", "length"]


def table_files(source_dir: str, name: str) -> str:
    """The table as a path to stream from, be it one file or a folder of part files.

    The braces make it a pattern; without one the file source takes folders only.
    """
    return table_path(source_dir, name).removesuffix("parquet") + "{parquet}"


def state_dir(spark: SparkSession, table: str, root: str) -> str:
    """Folder below ``root`` for the checkpoint and the results of a stream over ``table``.

    It stays the same while files are only added. Once a file seen by an earlier
    run was replaced or removed, it is a new one, and the stream starts over.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table).select(*FILE)
    log = f"{root}/files"
    seen, number = _last_seen(spark, log)
    if seen is None or not seen.join(files, FILE, "left_anti").isEmpty():
        new, number = files, number + 1
    else:
        new = files.join(seen, FILE, "left_anti")
    new.withColumn("number", F.lit(number)).coalesce(1).write.mode("append").parquet(log)
    return f"{root}/state-{number}"


def _last_seen(spark: SparkSession, log: str) -> tuple[DataFrame | None, int]:
    """The files noted for the newest state folder, and its number."""
    try:
        noted = spark.read.parquet(log)
    except AnalysisException:
        return None, 0
    number = noted.select(F.max("number")).first()[0] or 0
    return noted.where(F.col("number") == number).select(*FILE), number
