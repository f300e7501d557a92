"""Snapshot text parsing against their SQL statements, and the sample-file example."""

from __future__ import annotations

from decimal import Decimal

import pytest

from quoteflow.plans import files as PF
from quoteflow.sources import snapshot_text as ST
from tests.oracle import assert_same, duck

CASES = [
    (PF.read_snapshot_text_job, PF.READ_SNAPSHOT_TEXT_SQL),
    (PF.snapshot_file_metrics_job, PF.SNAPSHOT_FILE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, small_dir, odd_dir, job, sql):
    for d in (small_dir, odd_dir):
        assert_same(job(spark, d), duck(d), sql)


def test_example_line(spark):
    # A made-up snapshot line, padded and with a full-width space in the name.
    line = "010|003456 |XY　Z\t|  500|21000.75 |40.00|\t41.50|44.00 |38.00|43.00\t|43.00 |T1|13:05:07.250 "
    lines = spark.createDataFrame(
        [("szse-stock-20251201.txt", 1, line), ("szse-stock-20251201.txt", 2, ""),
         ("szse-stock-20251201.txt", 3, "010|1|2|3|4|5|6|7|8|9|10|11")],
        "file_name string, line_no int, line string")
    raw = ST.parse_snapshot_lines(lines).collect()
    assert len(raw) == 1 and raw[0].symbol == "XY　Z" and raw[0].total_value_traded == 21000
    assert raw[0].quote_time == 1764565507250
    m = ST.snapshot_file_metrics(lines).collect()[0]
    assert (m.updown, m.increase, m.amplitude, m.avg_price) == (
        Decimal("3.0000"), Decimal("0.08"), Decimal("0.15"), Decimal("42.00"))
    assert ST.quarantined_lines(lines).count() == 2


def test_file_name_without_date_gives_no_time(spark):
    # A made-up line in a file whose name has no date.
    lines = spark.createDataFrame([("quotes.txt", 1, "010|000002|X|1|2.50|1|1|1|1|1|1|T0|09:31:00.000")],
                                  "file_name string, line_no int, line string")
    assert [r.quote_time for r in ST.parse_snapshot_lines(lines).collect()] == [None]


def test_reads_files(spark, tmp_path):
    (tmp_path / "szse-stock-20251202.txt").write_text(
        "010|000002|X|1|2.50|1|1|1|1|1|1|T0|09:31:00.000\n\n", encoding="utf-8")
    lines = ST.read_snapshot_files(spark, str(tmp_path))
    rows = ST.parse_snapshot_lines(lines).collect()
    assert [(r.security_id, r.line_no, r.total_value_traded) for r in rows] == [("000002", 1, 2)]
