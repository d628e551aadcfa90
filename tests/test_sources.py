"""Readers and writers: CSV extracts, the ZIP list, listings, ledgers, summary exports."""

from __future__ import annotations

import json
import os

import pytest
from edge import FILE_ORDER, land_edge_file, lines_frame, write_extract

from mailscope.schemas import EXTRACT_HEADER
from mailscope.sources.extracts import scan_extract_files, scan_extracts
from mailscope.sources.files import list_landed_files, scan_ledger, scan_manifest
from mailscope.sources.summaries import scan_summary, write_summary
from mailscope.sources.zips import scan_zip_classes


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_gzip_extracts_round_trip_to_the_lines(spark, tmp_path):
    for name in FILE_ORDER:
        land_edge_file(tmp_path, name)
    got = scan_extracts(spark, str(tmp_path))
    assert got.columns == lines_frame(spark).columns
    assert _rows(got) == _rows(lines_frame(spark))


def test_only_top_level_extract_names_are_read(spark, tmp_path):
    land_edge_file(tmp_path, "extract1.gz")
    row = [["00501", "10001", "North", "Letters", "0.5", "0.5", "3", "0.01"]]
    write_extract(tmp_path, "extract1.gz.tmp", row)
    write_extract(tmp_path, "Extract5.GZ", row)
    write_extract(tmp_path / "extracts", "extract9.gz", row)
    got = scan_extracts(spark, str(tmp_path))
    assert {r.source_file for r in got.collect()} == {"extract1.gz"}


def test_reordered_header_fails_the_read(spark, tmp_path):
    land_edge_file(tmp_path, "extract1.gz")
    swapped = list(EXTRACT_HEADER)
    swapped[0], swapped[1] = swapped[1], swapped[0]
    write_extract(tmp_path, "extract2.gz", [["10001", "00501", "N", "L", "0.5", "0.5", "3", "0.01"]], header=swapped)
    with pytest.raises(Exception, match="(?i)header|schema"):
        scan_extracts(spark, str(tmp_path)).collect()


def test_nan_and_bad_numbers_read_as_null(spark, tmp_path):
    rows = [["00501", "10001", "North", "Letters", "NaN", "oops", "NaN", "0.01"]]
    write_extract(tmp_path, "extract1.gz", rows)
    got = scan_extract_files(spark, [str(tmp_path / "extract1.gz")]).first()
    assert got.score is None and got.score_plus_1 is None and got.avg_days_to_delr is None


def test_spaces_and_case_are_kept(spark, tmp_path):
    rows = [[" 12345", "10001", "Oakhaven ", "Letters – Flats", "0.5", "0.5", "3", "0.01"]]
    write_extract(tmp_path, "extract1.gz", rows)
    got = scan_extract_files(spark, [str(tmp_path / "extract1.gz")]).first()
    assert got.orgn_zip_5 == " 12345" and got.orgn_dist_name == "Oakhaven " and got.prodt == "Letters – Flats"


def test_zip_list_csv_keeps_codes_as_strings(spark, tmp_path):
    path = tmp_path / "zips.csv"
    # A ZIP list made up for the test: a padded code, an unpadded one with a spaced flag, a missing flag.
    path.write_text("ZIP_CODE,FORHP_Rural_approximation\n00501,Yes\n501,No \n10001,\n")
    got = [tuple(r) for r in scan_zip_classes(spark, str(path)).collect()]
    assert got == [("00501", "Yes"), ("501", "No "), ("10001", None)]


def test_listing_reports_relative_names_sizes_and_times(spark, tmp_path):
    land_edge_file(tmp_path, "extract1.gz", mtime=1_600_000_000)
    land_edge_file(tmp_path / "extracts", "extract2.gz")
    got = {r.path: r for r in list_landed_files(spark, str(tmp_path)).collect()}
    assert set(got) == {"extract1.gz", "extracts/extract2.gz"}
    assert got["extract1.gz"].size_bytes == os.path.getsize(tmp_path / "extract1.gz")
    assert int(got["extract1.gz"].modified_at.timestamp()) == 1_600_000_000


def test_manifest_json_array_keeps_positions_and_repeats(spark, tmp_path):
    path = tmp_path / "index.json"
    # A published file list made up for the test, with a repeated name.
    path.write_text(json.dumps([{"path": "extract3.gz"}, {"path": "extract1.gz"}, {"path": "extract3.gz"}]))
    got = [tuple(r) for r in scan_manifest(spark, str(path)).orderBy("entry_no").collect()]
    assert got == [(0, "extract3.gz"), (1, "extract1.gz"), (2, "extract3.gz")]


def test_ledgers_json_and_lines(spark, tmp_path):
    js = tmp_path / "processed.json"
    # Ledgers made up for the test, with a repeat and a blank line.
    js.write_text(json.dumps(["extract1.gz", "extract2.gz", "extract1.gz"]))
    got = [r.path for r in scan_ledger(spark, str(js), "json").orderBy("entry_no").collect()]
    assert got == ["extract1.gz", "extract2.gz", "extract1.gz"]
    txt = tmp_path / "tracker.txt"
    txt.write_text("extract1.gz\n\nextract2.gz\n")
    got = [r.path for r in scan_ledger(spark, str(txt), "lines").orderBy("entry_no").collect()]
    assert got == ["extract1.gz", "", "extract2.gz"]


def test_missing_ledger_reads_empty(spark, tmp_path):
    assert scan_ledger(spark, str(tmp_path / "absent.json"), "json").count() == 0


def test_summary_csv_round_trip_keeps_nulls_and_spaces(spark, tmp_path):
    schema = "prodt string, rural_urban string, records bigint, avg_score double"
    rows = [("Letters ", "Yes", 3, 0.5), (None, None, 2, None), ("A, \"quoted\" name", "No", 1, 1.25)]
    df = spark.createDataFrame(rows, schema)
    write_summary(df, str(tmp_path / "mailtype_summary"))
    (tmp_path / "mailtype_summary" / "notes.txt").write_text("not a part file")
    back = scan_summary(spark, str(tmp_path / "mailtype_summary"), schema)
    assert _rows(back) == _rows(df)


def test_summary_csv_reads_an_empty_name_as_null(spark, tmp_path):
    # CSV cannot tell an empty string from a missing value once read back.
    schema = "prodt string, rural_urban string, records bigint, avg_score double"
    write_summary(spark.createDataFrame([("", "No", 1, 1.25)], schema), str(tmp_path / "m"))
    assert scan_summary(spark, str(tmp_path / "m"), schema).first().prodt is None


def test_missing_summary_folder_reads_empty(spark, tmp_path):
    schema = "prodt string, rural_urban string, records bigint, avg_score double"
    assert scan_summary(spark, str(tmp_path / "nothing"), schema).count() == 0


def test_measurement_table_round_trips_through_gzipped_extracts(spark, data_dir, tmp_path):
    from mailscope.sources.extracts import normalize_lines
    from mailscope.sources.tables import TableSet

    lines = TableSet(spark, str(data_dir / "sf0.001")).measurements
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    (
        lines.repartition("source_file")
        .write.partitionBy("source_file")
        .option("header", "true")
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(str(staging))
    )
    landing.mkdir()
    for part_dir in staging.glob("source_file=*"):
        (part,) = part_dir.glob("*.csv.gz")
        part.rename(landing / part_dir.name.split("=", 1)[1])
    back = scan_extracts(spark, str(landing))
    assert back.columns == lines.columns
    assert _rows(back) == _rows(normalize_lines(lines))


def test_summary_folder_with_a_different_header_fails_the_read(spark, tmp_path):
    folder = tmp_path / "mailtype_summary"
    folder.mkdir()
    # A summary part made up for the test, with its columns in another order.
    (folder / "part-00000.csv").write_text("rural_urban,prodt,records,avg_score\nYes,Letters,3,0.5\n")
    schema = "prodt string, rural_urban string, records bigint, avg_score double"
    with pytest.raises(Exception, match="(?i)header|schema"):
        scan_summary(spark, str(folder), schema).collect()


def test_listing_accepts_a_scheme_qualified_folder(spark, tmp_path):
    land_edge_file(tmp_path, "extract1.gz")
    land_edge_file(tmp_path / "extracts", "extract2.gz")
    got = {r.path for r in list_landed_files(spark, f"file://{tmp_path}").collect()}
    assert got == {"extract1.gz", "extracts/extract2.gz"}


def test_malformed_json_ledger_fails_instead_of_reading_empty(spark, tmp_path):
    path = tmp_path / "processed.json"
    # A deliberately truncated ledger, made up for the test.
    path.write_text('["extract1.gz", "extract2')
    with pytest.raises(Exception):
        scan_ledger(spark, str(path), "json").collect()


def test_listing_names_do_not_depend_on_how_the_folder_is_spelled(spark, tmp_path):
    land = tmp_path / "x" / "land"
    land.mkdir(parents=True)
    (land / "extract1.gz").write_bytes(b"a")
    for folder in (f"{tmp_path}//x/land", f"{tmp_path}/x/../x/land", f"{land}/", f"file://{land}"):
        assert [r.path for r in list_landed_files(spark, folder).collect()] == ["extract1.gz"]
