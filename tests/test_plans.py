"""Physical plans: broadcast lookups, pushed filters, pruned columns, top-k, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mailscope.operators.classify import lookup_join, zip_dimension
from mailscope.operators.filesets import lines_of_files
from mailscope.plans import dashboard, reports
from mailscope.plans.ingest import download_backlog_from_tables


def formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_quality_filter_reaches_the_parquet_scan(spark, folder):
    text = formatted(reports.class_report_from_tables(spark, folder))
    assert "PushedFilters: [IsNotNull(orgn_zip_5), Not(EqualTo(orgn_zip_5,-1)), IsNotNull(score)" in text
    assert "LessThanOrEqual(overall_moe,0.05)" in text


def test_scan_reads_only_the_needed_columns(spark, folder):
    text = formatted(reports.class_report_from_tables(spark, folder))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line and "orgn_zip_5" in line)
    for unused in ("prodt", "orgn_dist_name", "dest_zip_5", "source_file"):
        assert unused not in schema_line


def test_rankings_are_top_k(spark, folder):
    for df in (
        reports.worst_rural_districts_from_tables(spark, folder),
        reports.product_report_from_tables(spark, folder),
        dashboard.worst_rural_products_from_tables(spark, folder),
    ):
        assert "TakeOrderedAndProject" in formatted(df)


def test_summaries_aggregate_partially_before_the_shuffle(spark, folder):
    text = formatted(reports.district_class_summary_from_tables(spark, folder))
    assert "partial_count" in text and "partial_avg" in text


def test_direction_report_scans_the_lines_once(spark, folder):
    text = formatted(reports.sending_vs_receiving_from_tables(spark, folder))
    assert text.count("measurements.parquet") == 1


def test_global_rank_needs_no_single_partition_window_over_rows(spark, folder):
    text = formatted(download_backlog_from_tables(spark, folder))
    # Rows are numbered within their range; the window over everything sees one row per range.
    windows = re.findall(r"^Arguments: \[(\w+)\(.*? windowspecdefinition\(\w+#\d+L?( ASC|,)", text, re.M)
    assert sorted(windows) == [("row_number", ","), ("sum", " ASC")]


def test_lookup_reads_every_spelling_from_the_stored_column(spark, folder):
    lines = [(z,) for z in ("00501", "0501", "501", "0", "-1", "99999", "12345-6789", "10001", None)]
    facts = spark.createDataFrame(lines, "orgn_zip_5 string")
    listed = [("501", "Yes"), ("10001", "No"), ("10001", "Yes"), ("00000", "No"), ("12345", "Yes")]
    zips = spark.createDataFrame(listed, "zip_code string, forhp_rural_approximation string")
    want = sorted([("00501", "Yes"), ("0501", "Yes"), ("501", "Yes"), ("0", "No"), ("-1", None), ("99999", None),
                   ("12345-6789", None), ("10001", "No"), ("10001", "Yes"), (None, None)], key=str)
    for salt in (None, 4):
        joined = lookup_join(facts, "orgn_zip_5", zip_dimension(zips), salt_buckets=salt)
        assert sorted(((r.orgn_zip_5, r.rural_urban) for r in joined.collect()), key=str) == want
    scan = formatted(reports.class_report_from_tables(spark, folder))
    assert not re.search(r"RLIKE\(orgn_zip_5", scan)


def test_new_files_bound_the_scan(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(50).selectExpr("concat('extract', id % 5, '.gz') AS source_file", "id AS n").write.parquet(path)
    lines = spark.read.parquet(path)
    files = spark.createDataFrame([("extract1.gz",), ("extract3.gz",)], "source_file string")
    found = lines_of_files(lines, files)
    assert "GreaterThanOrEqual(source_file,extract1.gz)" in formatted(found)
    assert "LessThanOrEqual(source_file,extract3.gz)" in formatted(found)
    assert sorted(r.n for r in found.collect()) == [n for n in range(50) if n % 5 in (1, 3)]
    assert lines_of_files(lines, files.where("source_file = ''")).count() == 0
