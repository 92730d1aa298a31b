"""Compressed daily case archives (``.xz``) as text lines.

Spark has no xz codec, so each archive is decompressed by a Python task: Spark
reads the compressed files as binary rows and hands them over in pieces, and each
task streams these through ``lzma`` and yields Arrow batches of bounded size. Its
Python memory grows neither with the archive nor with its text. A corrupt archive
fails its task and so the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions import first_valid_date

ARCHIVE_LINES = "archive string, line string"
PIECE_BYTES = 1 << 20


def _decompress_lines(batch_lines: int):
    """Build the per-partition function; self-contained so workers need no package import."""

    def run(batches):
        import io
        import itertools
        import lzma
        import posixpath

        import pyarrow as pa

        class Joined(io.RawIOBase):
            """The pieces of one archive as a file; each is drawn when it is read."""

            def __init__(self, pieces):
                self.pieces, self.rest = pieces, b""

            def readable(self):
                return True

            def readinto(self, target):
                if not self.rest:
                    self.rest = memoryview(next(self.pieces, b""))
                size = min(len(target), len(self.rest))
                target[:size], self.rest = self.rest[:size], self.rest[size:]
                return size

        rows = (
            (path.as_py(), piece.as_py())
            for batch in batches
            for path, piece in zip(batch.column("path"), batch.column("piece"), strict=True)
        )
        for path, same_archive in itertools.groupby(rows, key=lambda row: row[0]):
            name = posixpath.basename(path)
            lines = []
            with lzma.open(Joined(piece for _, piece in same_archive)) as xz:
                text = io.TextIOWrapper(xz, encoding="utf-8", newline="\n")
                for line in text:
                    lines.append(line[:-1] if line.endswith("\n") else line)
                    if len(lines) >= batch_lines:
                        yield pa.RecordBatch.from_pydict({"archive": [name] * len(lines), "line": lines})
                        lines = []
            if lines:
                yield pa.RecordBatch.from_pydict({"archive": [name] * len(lines), "line": lines})

    return run


def _in_pieces(archives: DataFrame, piece_bytes: int) -> DataFrame:
    """The binary files ``archives`` as ``(path, piece)``, the pieces of each file in order."""
    last = (F.col("length") - 1).cast("int")
    starts = archives.select("path", "content", F.explode(F.sequence(F.lit(0), last, F.lit(piece_bytes))).alias("start"))
    return starts.select("path", F.substring("content", F.col("start") + 1, F.lit(piece_bytes)).alias("piece"))


def read_xz_archives(spark: SparkSession, folder: str, file_glob: str = "*.xz", batch_lines: int = 8192) -> DataFrame:
    """One row per line of every archive in ``folder``: ``(archive, line)``.

    Lines are split on '\\n' only and kept byte for byte otherwise; blank lines
    are rows too. Spark reads the compressed bytes, so every file system that it
    knows will do; an archive of more than 2 GB fails the job.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
    return _in_pieces(archives, PIECE_BYTES).mapInArrow(_decompress_lines(batch_lines), ARCHIVE_LINES)


def archives_as_feed(lines: DataFrame) -> DataFrame:
    """Archive lines as landed feed lines: an archive such as
    'data_2022-03-01-14-30.ndjson.xz' holds the daily file '2022-03-01.ndjson'
    (the first date in its name). Archives without a date keep their own name,
    which the loaders treat as a foreign file."""
    day = first_valid_date("archive")
    return lines.select(
        F.when(day.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(".ndjson")))
        .otherwise(F.col("archive"))
        .alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        "line",
    )
