"""Parsing raw export lines and the lossless CSV round trip, on made-up lines."""

from __future__ import annotations

from pyspark.sql import types as T
from winscore.schema import EXPORT_COLUMNS, EXPORT_HEADERS
from winscore.sources.export_lines import line_report, parse_export_lines
from winscore.sources.tables import read_table


def _line(values):
    return ";".join(values)


def test_parse_lines_binds_by_header_and_quarantines(spark):
    header = _line(EXPORT_HEADERS)
    # A second file lists its columns in reverse order.
    reversed_header = _line(reversed(EXPORT_HEADERS))
    good = [f"v{i}" for i in range(46)]
    quoted = list(good)
    quoted[25] = '"Competitor 02; see ""note"""'
    quoted[30] = ""
    lines = [
        ("a.csv", 1, header),
        ("a.csv", 2, _line(good)),
        ("a.csv", 3, ""),
        ("a.csv", 4, header),
        ("a.csv", 5, _line(quoted)),
        ("a.csv", 6, _line(good[:20])),
        ("a.csv", 7, _line(good + ["extra"])),
        ("b.csv", 1, reversed_header),
        ("b.csv", 2, _line(reversed(good))),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = parse_export_lines(df)
    rows = {(r.file_name, r.line_no): r for r in parsed.rows.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 5), ("b.csv", 2)}
    for key in rows:
        if key != ("a.csv", 5):
            assert [rows[key][c] for c in EXPORT_COLUMNS] == good
    assert rows[("a.csv", 5)]["competitor"] == 'Competitor 02; see "note"'
    assert rows[("a.csv", 5)]["status_reason"] is None
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [6, 7]
    report = {r.file_name: r for r in line_report(parsed.classified).collect()}
    a = report["a.csv"]
    assert (a.lines, a.data_rows, a.skipped_lines, a.malformed_lines) == (7, 2, 3, 2)


def test_stray_quotes_and_spaces_are_kept(spark):
    good = [f"v{i}" for i in range(46)]
    odd = ['12" pipe', " spaced ", '""', "", '6" and 8"', 'a "b" c', "\\"]
    lines = [("a.csv", 1, _line(EXPORT_HEADERS)), ("a.csv", 2, _line(odd + good[7:])), ("a.csv", 3, _line(['12" pipe'] + good[1:])),
             ("c.csv", 1, _line(EXPORT_HEADERS[:3])), ("c.csv", 2, 'a;12" pipe;b')]
    parsed = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    rows = {(r.file_name, r.line_no): [r[c] for c in EXPORT_COLUMNS] for r in parsed.rows.collect()}
    assert rows == {
        ("a.csv", 2): ['12" pipe', " spaced ", "", None, *odd[4:], *good[7:]],
        ("a.csv", 3): ['12" pipe', *good[1:]],
        ("c.csv", 2): ["a", '12" pipe', "b", *[None] * 43],
    }
    assert parsed.quarantine.isEmpty()


def test_ingest_accounts_for_every_line(spark, odd_dir):
    lines = read_table(spark, odd_dir, "crm_export_lines")
    parsed = parse_export_lines(lines)
    rep = line_report(parsed.classified).collect()
    assert sum(r.lines for r in rep) == lines.count()
    assert all(r.lines == r.data_rows + r.skipped_lines + r.malformed_lines for r in rep)
    assert sum(r.data_rows for r in rep) == parsed.rows.count()
