"""Extract files of several layouts load alike. All lines are made up for the tests."""

from __future__ import annotations

import csv
import gzip

import pytest
from edge import EDGE_ZIPS, edge_rows, lines_frame, write_extract, zips_frame

from mailscope.incremental.refresh import refresh_landing
from mailscope.incremental.store import EXACT, SummaryStore
from mailscope.operators.aggregates import class_summary
from mailscope.operators.classify import enrich
from mailscope.plans.full_analysis import full_analysis_from_extracts
from mailscope.schemas import EXTRACT_HEADER
from mailscope.sources.layouts import PLAIN_LAYOUT, Layout, scan_mixed_extracts

BACKWARDS = Layout(EXTRACT_HEADER[::-1])
WIDER = Layout(("note", "orgn_zip_5", "to_zip", *EXTRACT_HEADER[2:]), {"to_zip": "dest_zip_5"})
LAYOUTS = (PLAIN_LAYOUT, BACKWARDS, WIDER)

# Text that a careless reader changes, and numbers with all their digits.
HARD = [
    ["00501", " 501 ", 'The "North", so to say', "a\nb\r\nc\rd", "0.1", "1e-300", "3.3333333333333335", "0.05"],
    ["-1", "12345-6789", "Señor – \\ 漢", ", ", "NaN", "", "bad", "0"],
    ["", "7", "\\", '"', "1", "1", "1", "1"],
    ["", "", "", "", "", "", "", ""],
]


def land(folder, name, layout, rows):
    """Write rows, given in plain order, as one file of a layout."""
    with gzip.open(folder / name, "wt", encoding="utf-8", newline="") as f:
        out = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n")
        out.writerow(layout.columns)
        for row in rows:
            named = dict(zip(EXTRACT_HEADER, row)) | {"note": "x,\ny"}
            out.writerow([named[layout.renames.get(c, c)] for c in layout.columns])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_text_and_numbers_return_unchanged_from_every_layout(spark, tmp_path, layout):
    land(tmp_path, "extract7.gz", layout, HARD)
    land(tmp_path, "extract8.gz", layout, [])
    (tmp_path / "extract9.gz").write_bytes(gzip.compress(b""))
    got = [tuple(r) for r in scan_mixed_extracts(spark, str(tmp_path), LAYOUTS).collect()]
    assert got == [
        ("extract7.gz", *HARD[0][:4], 0.1, 1e-300, 3.3333333333333335, 0.05),
        ("extract7.gz", *HARD[1][:4], None, None, None, 0.0),
        ("extract7.gz", None, *HARD[2][1:4], 1.0, 1.0, 1.0, 1.0),
        ("extract7.gz", *[None] * 8),
    ]


@pytest.mark.parametrize("header", [
    (*EXTRACT_HEADER[:-1], "moe"), (*EXTRACT_HEADER, "more"), (*WIDER.columns, "more"), EXTRACT_HEADER[:-1],
])
def test_an_undeclared_header_fails_and_names_the_file(spark, tmp_path, header):
    land(tmp_path, "extract1.gz", PLAIN_LAYOUT, HARD)
    write_extract(tmp_path, "extract2.gz", [["1"] * len(header)], header=header)
    with pytest.raises(Exception, match="extract2.gz: no declared layout"):
        scan_mixed_extracts(spark, str(tmp_path), LAYOUTS).collect()


def test_a_layout_needs_every_column_once():
    with pytest.raises(ValueError, match="dest_zip_5"):
        Layout((*EXTRACT_HEADER, "to"), {"to": "dest_zip_5"})


def test_full_run_and_refresh_read_mixed_layouts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, layout in zip(("extract1.gz", "extract2.gz", "extract10.gz"), LAYOUTS):
        land(landing, name, layout, [r[1:] for r in edge_rows() if r[0] == name])
    zip_list = tmp_path / "zips.csv"
    zip_list.write_text("ZIP_CODE,FORHP_Rural_approximation\n" + "".join(f"{z},{f}\n" for z, f in EDGE_ZIPS))
    want = sorted(map(tuple, class_summary(enrich(lines_frame(spark), zips_frame(spark))).collect()), key=str)

    full = full_analysis_from_extracts(spark, str(landing), str(zip_list), str(tmp_path / "out"), layouts=LAYOUTS)
    assert sorted(map(tuple, full.class_report.collect()), key=str) == want
    store = SummaryStore(spark, str(tmp_path / "state"))
    refresh_landing(spark, store, str(landing), zips_frame(spark), EXACT, layouts=LAYOUTS)
    assert sorted(map(tuple, store.class_summary().collect()), key=str) == want
