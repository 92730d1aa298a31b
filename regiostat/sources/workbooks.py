"""Spreadsheet workbooks (``.xlsx``) read by sheet position.

There is no spreadsheet source in Spark, so the folder of workbooks is read
as binary files and each workbook is unpacked in a Python task with the
standard library (``zipfile`` and ``xml.etree``). Only cell values are read:
the sheet order comes from the workbook and its relationships, shared and
inline strings are resolved, and cells are placed by their reference because
empty cells are left out of the file. Register workbooks are small (one row
per district), so a whole workbook fits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regiostat.schemas import RAW_REGISTER


def _parse_workbooks(sheet_index: int, skip_rows: int, schema: T.StructType):
    """Build the per-partition parser; self-contained so workers need no package import."""
    fields = [(f.name, isinstance(f.dataType, T.StringType)) for f in schema.fields]

    def run(batches):
        import io
        import posixpath
        import re
        import zipfile
        import xml.etree.ElementTree as ET

        import pyarrow as pa

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        pkg = "{http://schemas.openxmlformats.org/package/2006/relationships}"

        def column_index(ref: str) -> int:
            letters = re.match(r"[A-Z]+", ref).group(0)
            n = 0
            for ch in letters:
                n = n * 26 + (ord(ch) - 64)
            return n - 1

        def text_of(node) -> str:
            return "".join(t.text or "" for t in node.iter(f"{main}t"))

        def number_text(v: str) -> str:
            f = float(v)
            return str(int(f)) if f.is_integer() else repr(f)

        for batch in batches:
            for content in batch.column("content").to_pylist():
                book = zipfile.ZipFile(io.BytesIO(content))
                workbook = ET.fromstring(book.read("xl/workbook.xml"))
                sheets = workbook.find(f"{main}sheets").findall(f"{main}sheet")
                rel_id = sheets[sheet_index].get(f"{rel_ns}id")
                rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
                target = next(r.get("Target") for r in rels.iter(f"{pkg}Relationship") if r.get("Id") == rel_id)
                sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                shared = []
                if "xl/sharedStrings.xml" in book.namelist():
                    shared = [text_of(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{main}si")]
                columns = {name: [] for name, _ in fields}
                sheet = ET.fromstring(book.read(sheet_path))
                for row in sheet.iter(f"{main}row"):
                    if int(row.get("r")) <= skip_rows:
                        continue
                    values = [None] * len(fields)
                    for cell in row.iter(f"{main}c"):
                        pos = column_index(cell.get("r"))
                        if pos >= len(fields):
                            continue
                        kind = cell.get("t", "n")
                        v = cell.find(f"{main}v")
                        if kind == "s":
                            value, is_text = shared[int(v.text)], True
                        elif kind == "inlineStr":
                            value, is_text = text_of(cell.find(f"{main}is")), True
                        elif kind in ("str", "e"):
                            value, is_text = (v.text if v is not None else None), True
                        elif v is None or v.text is None:
                            value, is_text = None, False
                        else:
                            value, is_text = v.text, False
                        if value is None:
                            continue
                        wants_text = fields[pos][1]
                        if wants_text:
                            values[pos] = value if is_text else number_text(value)
                        else:
                            values[pos] = float(value)
                    if all(v is None for v in values):
                        continue
                    for (name, _), v in zip(fields, values):
                        columns[name].append(v)
                if any(columns.values()):
                    yield pa.RecordBatch.from_pydict(columns)

    return run


def read_workbooks(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = RAW_REGISTER,
    sheet_index: int = 1,
    skip_rows: int = 6,
    file_glob: str = "*.xlsx",
) -> DataFrame:
    """Rows of one sheet (by position, 0-based) of every workbook in ``folder``,
    after ``skip_rows`` preamble rows, bound to ``schema`` by column position.
    Text cells stay text; numeric cells become doubles (or their text form in
    a text column); empty cells are NULL; empty rows are skipped."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder).select("content")
    return files.mapInArrow(_parse_workbooks(sheet_index, skip_rows, schema), schema)
