"""Damaged extract lines are set aside with their fault. All lines are made up for the tests."""

from __future__ import annotations

import csv
import gzip
import io

import pytest
from edge import EDGE_ZIPS, edge_rows, land_edge_file, zips_frame
from hypothesis import given, settings
from hypothesis import strategies as st

from mailscope.incremental.refresh import refresh_landing
from mailscope.incremental.store import EXACT, SummaryStore
from mailscope.schemas import EXTRACT_HEADER
from mailscope.sources.damaged import check_lines, csv_fields, load_damaged_lines

PLAIN = ",".join(EXTRACT_HEADER)


def faults(spark, *lines):
    raw = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "source_file string, line_no bigint, line string")
    return {r.line_no: r.fault for r in check_lines(raw).collect()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.text('a,"q ', max_size=6), min_size=1, max_size=5), min_size=1, max_size=200))
def test_written_fields_are_read_back(spark, rows):
    lines = []
    for i, row in enumerate(rows):
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL, lineterminator="").writerow(row)
        lines.append((i, out.getvalue()))
    got = spark.createDataFrame(lines, "i int, line string").select("i", csv_fields("line").alias("fields")).collect()
    assert {r.i: r.fields for r in got} == dict(enumerate(rows))


@pytest.mark.parametrize("line", ['a"b', '"a', '"a"b', 'a,"b" ', ' "a"', '"a","', '"a""', '"""'])
def test_misplaced_quotes_leave_no_fields(spark, line):
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).collect()[0][0] is None


def test_each_fault_is_named(spark):
    assert faults(
        spark, "note," + PLAIN, 'x,1,2,"a, ""b""",p,0.5,-3,2e-05,NaN', "x,,,,,,,,", "x,1,2,a,p,0.5,1", "", PLAIN, "x," + PLAIN,
        "x,1,2,a,p,93.1%,1,1,1", "x,1,2,a,p,0.,1,1,1", 'x,1,2,a,p,"0,93",1,1,1', '"' * 20_001,
    ) == {2: None, 3: None, 4: "fields", 5: "fields", 6: "fields", 7: "number", 8: "number", 9: "number", 10: "number", 11: "fields"}
    row = "1,2,a,p,1,1,1,1"
    assert faults(spark, "<html>", row) == faults(spark, PLAIN.replace("score,", "Score,", 1), row) == {2: "header"}
    assert faults(spark, PLAIN + ",score", row + ",1") == faults(spark, PLAIN + ',"', row) == {2: "header"}
    assert faults(spark, PLAIN) == {}


def test_values_follow_the_header_and_faulty_lines_are_quarantined(spark, tmp_path):
    raw = spark.createDataFrame(
        [("f", 1, ",".join(EXTRACT_HEADER[::-1])), ("f", 2, '0.01,NaN,1,0.5," ""P"", x ",,501,-1'), ("f", 3, "cut,sh"), ("g", 2, "no header")],
        "source_file string, line_no bigint, line string")
    got = {(r.source_file, r.line_no): tuple(r)[2:] for r in load_damaged_lines(raw, str(tmp_path / "aside")).collect()}
    assert got == {
        ("f", 2): ("-1", "501", None, ' "P", x ', 0.5, 1.0, None, 0.01, None),
        ("f", 3): (*[None] * 8, "fields"), ("g", 2): (*[None] * 8, "header")}
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert sorted(map(tuple, aside)) == [("f", 3, "cut,sh", "fields"), ("g", 2, "no header", "header")]


def test_refresh_folds_in_sound_lines_only(spark, tmp_path):
    landing, zips = tmp_path / "landing", zips_frame(spark, EDGE_ZIPS)
    for name in ("extract1.gz", "extract2.gz", "extract10.gz"):
        land_edge_file(landing, name)
    clean = SummaryStore(spark, str(tmp_path / "clean"))
    refresh_landing(spark, clean, str(landing), zips, EXACT)
    with gzip.open(landing / "extract10.gz", "at") as f:
        f.write("00501,10001,North,Letters,0.9\n00501,10001,North,Letters,0.9,x,1,0.01\n")
    (landing / "extract11.gz").write_bytes(gzip.compress(b"<html>\n<body>no such file</body>\n"))
    store = SummaryStore(spark, str(tmp_path / "store"))
    outcome = refresh_landing(spark, store, str(landing), zips, EXACT, quarantine=str(tmp_path / "aside"))
    assert (outcome.new_files, outcome.raw_rows) == (4, len(edge_rows()))
    assert sorted(map(tuple, store.class_summary().collect()), key=str) == sorted(map(tuple, clean.class_summary().collect()), key=str)
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert sorted((r.source_file, r.line_no, r.fault) for r in aside) == [
        ("extract10.gz", 3, "fields"), ("extract10.gz", 4, "number"), ("extract11.gz", 2, "header")]
