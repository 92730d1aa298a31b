"""Round trips and edge cases of the file readers. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import lzma
import os
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regiostat.plans import feeds
from regiostat.plans.warehouse import Warehouse
from regiostat.schemas import RAW_REGISTER, STAGING_VACCINATIONS
from regiostat.sources.archives import PIECE_BYTES, _decompress_lines, _in_pieces, read_xz_archives
from regiostat.sources.delimited import read_delimited, write_delimited
from regiostat.sources.workbooks import read_workbooks


def feed(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_json_keys_bind_ignoring_case(spark):
    lines = feed(
        spark,
        [
            ("2022-03-01.ndjson", 1, '{"AnzahlFall": 1, "IdLandkreis": "01001"}'),
            ("2022-03-01.ndjson", 2, '{"anzahlfall": 2, "idlandkreis": "02000", "extra": true}'),
            ("2022-03-01.ndjson", 3, '{"ANZAHLFALL": 3, "ObjectId": 12345678901, "Landkreis": "SK M\\u00fchldorf"}'),
            ("2022-03-01.ndjson", 4, "   "),
            ("2022-03-01.ndjson", 5, '{"AnzahlFall": null}'),
            ("2022-03-01.ndjson.tmp", 1, '{"AnzahlFall": 9, "IdLand'),
        ],
    )
    rows = feeds.scan_case_file(lines, "2022-03-01").collect()
    assert sorted((r.anzahlfall or 0) for r in rows) == [0, 1, 2, 3]
    by_count = {r.anzahlfall: r for r in rows}
    assert by_count[1].idlandkreis == "01001"
    assert by_count[3].objectid == 12345678901
    assert by_count[3].landkreis == "SK Mühldorf"


# Deliberately malformed lines, made up for the test.
@pytest.mark.parametrize(
    "line",
    ['{"AnzahlFall": 1, "anzahlfall": 2}', '{"AnzahlFall": "x"}', '{"AnzahlFall": 1.5}', "[1, 2]", '{"AnzahlFall": 1,'],
)
def test_malformed_line_fails_the_scan(spark, line):
    lines = feed(spark, [("2022-03-01.ndjson", 1, '{"AnzahlFall": 1}'), ("2022-03-01.ndjson", 2, line)])
    with pytest.raises(feeds.MalformedLine, match="first at line 2"):
        feeds.scan_case_file(lines, "2022-03-01")


def test_feed_validation_statuses(spark, scratch_dir):
    lines = feed(
        spark,
        [
            ("2022-03-01.ndjson", 1, '{"AnzahlFall": 1}'),
            ("2022-03-01.ndjson", 2, ""),
            ("2022-03-01.ndjson", 3, '{"AnzahlFall": 1, "ANZAHLFALL": 1}'),
            ("2022-02-30.ndjson", 1, '{"AnzahlFall": 1}'),
            ("2022-03-01.ndjson.tmp", 7, '{"AnzahlFall": 1}'),
        ],
    )
    counts = {(r.file_name, r.status): (r.lines, r.first_line_no) for r in feeds.validate_feed(lines, scratch_dir).collect()}
    assert counts == {
        ("2022-03-01.ndjson", "ok"): (1, 1),
        ("2022-03-01.ndjson", "blank"): (1, 2),
        ("2022-03-01.ndjson", "malformed"): (1, 3),
        ("2022-02-30.ndjson", "foreign_file"): (1, 1),
        ("2022-03-01.ndjson.tmp", "foreign_file"): (1, 7),
    }
    quarantined = feeds.quarantined_lines(spark, scratch_dir).collect()
    assert sorted((r.line_no, r.line, r.status) for r in quarantined) == [
        (1, '{"AnzahlFall": 1}', "foreign_file"),
        (2, "", "blank"),
        (3, '{"AnzahlFall": 1, "ANZAHLFALL": 1}', "malformed"),
        (7, '{"AnzahlFall": 1}', "foreign_file"),
    ]
    assert [(r.snapshot_date, r.anzahlfall) for r in feeds.loadable_rows(spark, scratch_dir).collect()] == [(dt.date(2022, 3, 1), 1)]


def test_landing_replaces_only_reloaded_dates(spark, scratch_dir):
    table = f"{scratch_dir}/landed"
    first = feed(spark, [("2022-03-01.ndjson", 1, '{"AnzahlFall": 1}'), ("2022-03-02.ndjson", 1, '{"AnzahlFall": 2}')])
    assert feeds.land_case_feed(first, table)["loaded"] == [dt.date(2022, 3, 1), dt.date(2022, 3, 2)]
    again = feed(spark, [("2022-03-02.ndjson", 1, '{"AnzahlFall": 5}'), ("2022-03-02.ndjson", 2, '{"AnzahlFall": 6}')])
    feeds.land_case_feed(again, table)
    broken = feed(spark, [("2022-03-01.ndjson", 1, '{"AnzahlFall": 7}'), ("2022-03-01.ndjson", 2, "{oops")])
    assert feeds.land_case_feed(broken, table)["rejected"] == [dt.date(2022, 3, 1)]
    rows = sorted((r.snapshot_date.day, r.anzahlfall) for r in feeds.read_landed_cases(spark, table).collect())
    assert rows == [(1, 1), (2, 5), (2, 6)]
    assert feeds.land_case_feed(again, table) == {"loaded": [], "rejected": [], "unchanged": [dt.date(2022, 3, 2)]}
    assert feeds.read_landed_cases(spark, table).count() == 3
    blank = feed(spark, [("2022-03-02.ndjson", 1, " "), ("2022-03-02.ndjson", 2, None)])
    assert feeds.land_case_feed(blank, table)["loaded"] == [dt.date(2022, 3, 2)]
    assert [r.anzahlfall for r in feeds.read_landed_cases(spark, table).collect()] == [1]


def test_staging_load_publishes_whole_files_only(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    good = feed(spark, [("2022-03-01.ndjson", 1, '{"AnzahlFall": 1}'), ("2022-03-01.ndjson", 2, "")])
    assert [r.anzahlfall for r in feeds.load_case_file(warehouse, good, "2022-03-01").collect()] == [1]
    damaged = feed(spark, [("2022-03-02.ndjson", 1, '{"AnzahlFall": 1}'), ("2022-03-02.ndjson", 2, "{} {}")])  # made up
    with pytest.raises(feeds.MalformedLine, match="first at line 2"):
        feeds.load_case_file(warehouse, damaged, "2022-03-02")
    assert warehouse.label("staging_cases") == "2022-03-01"
    blank = feed(spark, [("2022-03-03.ndjson", 1, " ")])
    assert feeds.load_case_file(warehouse, blank, "2022-03-03").count() == 0


def test_source_csv_keeps_spaces_and_empty_text(spark, scratch_dir):
    rows = [("2022-01-01", " 01001 ", "18-59", 1, 5), ("2022-01-01", None, "", None, 3), ("2022-01-01", "u", "60+", 2, None)]
    df = spark.createDataFrame(rows, STAGING_VACCINATIONS)
    path = f"{scratch_dir}/v"
    write_delimited(df, path, sep=",", quote=False)
    back = read_delimited(spark, path, STAGING_VACCINATIONS, sep=",", quote=False, empty_text=True)
    assert sorted(back.collect(), key=str) == sorted(
        [("2022-01-01", " 01001 ", "18-59", 1, 5), ("2022-01-01", "", "", None, 3), ("2022-01-01", "u", "60+", 2, None)], key=str
    )


def test_source_csv_text_in_number_fails(spark, scratch_dir):
    path = f"{scratch_dir}/bad"
    os.makedirs(path)
    # Made-up file with text in a number field on purpose.
    with open(f"{path}/part.csv", "w") as f:
        f.write("Impfdatum,LandkreisId_Impfort,Altergruppe,Impfschutz,Anzahl\n2022-01-01,01001,18-59,eins,5\n")
    with pytest.raises(Exception, match="(?i)malformed|eins"):
        read_delimited(spark, path, STAGING_VACCINATIONS, sep=",", quote=False, empty_text=True).collect()


def test_xz_archives_round_trip(spark, scratch_dir):
    # Made-up archive contents, including a blank line, a carriage return and umlauts.
    contents = {"data_a.ndjson.xz": ["{}", "", "Grüße\r", "x"], "data_b.ndjson.xz": [f"line {i}" for i in range(20000)]}
    for name, lines in contents.items():
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(lzma.compress("".join(x + "\n" for x in lines).encode("utf-8")))
    got = read_xz_archives(spark, scratch_dir, batch_lines=1000)
    counts = {r.archive: r.n for r in got.groupBy("archive").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"data_a.ndjson.xz": 4, "data_b.ndjson.xz": 20000}
    assert sorted(r.line for r in got.where(F.col("archive") == "data_a.ndjson.xz").collect()) == sorted(contents["data_a.ndjson.xz"])


def test_archives_are_decompressed_piece_by_piece():
    # Made-up lines that hardly compress, in an archive of two streams.
    draw = random.Random(5)
    lines = [f"{draw.getrandbits(2000):x}" for _ in range(4000)]
    halves = (lines[:2000], lines[2000:])
    content = b"".join(lzma.compress("".join(x + "\n" for x in half).encode("utf-8")) for half in halves)
    starts, drawn = range(0, len(content), 50_000), []

    def batches():
        for start in starts:
            drawn.append(start)
            yield pa.RecordBatch.from_pydict({"path": ["file:/a/data_a.xz"], "piece": [content[start : start + 50_000]]})

    found = _decompress_lines(100)(batches())
    got = next(found)["line"].to_pylist()
    assert len(drawn) < len(starts) / 2
    for batch in found:
        got += batch["line"].to_pylist()
    assert got == lines


def test_archive_of_many_pieces_is_read_whole(spark, scratch_dir):
    # Made-up lines that hardly compress, so the archive is larger than one piece.
    draw = random.Random(6)
    contents = {f"data_{name}.xz": [f"{name} {draw.getrandbits(4000):x}" for _ in range(3000)] for name in "ab"}
    for name, lines in contents.items():
        with open(f"{scratch_dir}/{name}", "wb") as f:
            assert f.write(lzma.compress("".join(x + "\n" for x in lines).encode("utf-8"))) > PIECE_BYTES
    archives = spark.read.format("binaryFile").load(scratch_dir)
    sizes = _in_pieces(archives, PIECE_BYTES).select(F.length("piece").alias("n")).agg(F.max("n"), F.sum("n")).first()
    assert tuple(sizes) == (PIECE_BYTES, sum(os.path.getsize(f"{scratch_dir}/{name}") for name in contents))
    got = {(r.archive, r.line) for r in read_xz_archives(spark, scratch_dir).collect()}
    assert got == {(name, line) for name, lines in contents.items() for line in lines}


def test_corrupt_archive_fails(spark, scratch_dir):
    # A made-up archive, cut short and padded with junk on purpose.
    with open(f"{scratch_dir}/data_bad.ndjson.xz", "wb") as f:
        f.write(lzma.compress(b"ok\n")[:-8] + b"garbage!")
    with pytest.raises(Exception):
        read_xz_archives(spark, scratch_dir).collect()


def _workbook(path, rows):
    """A minimal made-up workbook: first sheet unrelated, second sheet with six
    preamble rows, then the given rows (None leaves the cell out)."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            shared.append(v)
            return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
        return f'<c r="{ref}"><v>{v!r}</v></c>'

    xml_rows = [f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>note {i}</t></is></c></row>' for i in range(1, 7)]
    for n, row in enumerate(rows, start=7):
        xml_rows.append(f'<row r="{n}">' + "".join(cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row)) + "</row>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="a" sheetId="1" r:id="rId1"/><sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")


def test_workbooks_by_position(spark, scratch_dir):
    _workbook(f"{scratch_dir}/one.xlsx", [("01001", "Stadt", "Ä-Stadt", "DEF01", 50.5, 100000.0, 49000.0, 51000.0, 1980.2)])
    _workbook(f"{scratch_dir}/two.xlsx", [("01", "Land", None, None, None, None, None, None, None), (None,) * 9])
    rows = read_workbooks(spark, scratch_dir).collect()
    assert sorted(rows, key=lambda r: r.district_id) == [
        ("01", "Land", None, None, None, None, None, None, None),
        ("01001", "Stadt", "Ä-Stadt", "DEF01", 50.5, 100000.0, 49000.0, 51000.0, 1980.2),
    ]
    assert read_workbooks(spark, scratch_dir).schema == RAW_REGISTER


def test_landed_snapshot_reads_one_partition(spark, scratch_dir):
    import contextlib
    import io

    table = f"{scratch_dir}/landed"
    lines = feed(spark, [("2022-03-01.ndjson", 1, '{"AnzahlFall": 1}'), ("2022-03-02.ndjson", 1, '{"AnzahlFall": 2}')])
    feeds.land_case_feed(lines, table)
    one = feeds.read_landed_snapshot(spark, table, dt.date(2022, 3, 2))
    assert [r.anzahlfall for r in one.collect()] == [2]
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        one.explain("formatted")
    assert "PartitionFilters: [isnotnull(snapshot_date" in buffer.getvalue()


def test_archives_to_landing_table(spark, scratch_dir):
    from regiostat.sources.archives import archives_as_feed
    from regiostat.sources.ndjson import read_text_lines

    archives = f"{scratch_dir}/archives"
    os.makedirs(archives)
    # Made-up archive contents: two days, one blank line.
    days = {"data_2022-03-01-14-30.ndjson.xz": ['{"AnzahlFall": 1}', "", '{"anzahlfall": 2}'], "data_2022-03-02-02-05.ndjson.xz": ['{"ANZAHLFALL": 3}']}
    for name, lines in days.items():
        with open(f"{archives}/{name}", "wb") as f:
            f.write(lzma.compress("".join(x + "\n" for x in lines).encode("utf-8")))
    table = f"{scratch_dir}/landed"
    report = feeds.land_case_feed(archives_as_feed(read_xz_archives(spark, archives)), table)
    assert report["loaded"] == [dt.date(2022, 3, 1), dt.date(2022, 3, 2)]
    rows = sorted((r.snapshot_date.day, r.anzahlfall) for r in feeds.read_landed_cases(spark, table).collect())
    assert rows == [(1, 1), (1, 2), (2, 3)]

    plain = f"{scratch_dir}/plain"
    os.makedirs(plain)
    with open(f"{plain}/2022-03-03.ndjson", "w") as f:
        f.write('{"AnzahlFall": 4}\n\n{"AnzahlFall": 5}\r\n')
    lines = read_text_lines(spark, plain)
    assert sorted(r.line for r in lines.collect()) == ["", '{"AnzahlFall": 4}', '{"AnzahlFall": 5}\r']
    assert sorted(r.anzahlfall for r in feeds.scan_case_file(lines, "2022-03-03").collect()) == [4, 5]
