"""Lines and anchors that look right at first sight; all made up for the tests."""

from __future__ import annotations

import pytest
from regiostat.sources.ndjson import with_line_status


@pytest.mark.parametrize(
    ("line", "status"),
    [
        ('{"anzahlfall": 1}', "ok"),
        (' {"anzahlfall": 1, "note": "[{}] ]"} ', "ok"),
        ('{"anzahlfall": 1} rubbish', "malformed"),
        ('{"anzahlfall": 1} {"anzahlfall": 2}', "malformed"),
        ('{"anzahlfall": 1}, {"anzahlfall": 2}', "malformed"),
        ('{"anzahlfall": 1}]', "malformed"),
        ('{"anzahlfall": 1}}', "malformed"),
        ("{'anzahlfall': 1}", "malformed"),
        ('[{"anzahlfall": 1}]', "malformed"),
    ],
)
def test_a_line_is_exactly_one_object(spark, line, status):
    rows = spark.createDataFrame([("2022-03-01.ndjson", line)], "file_name string, line string")
    assert with_line_status(rows).first().status == status
