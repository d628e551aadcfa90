"""The full run from gzipped CSV extracts, and the command line."""

from __future__ import annotations

import contextlib
import io

from edge import FILE_ORDER, land_edge_file, lines_frame, zips_frame

from mailscope.__main__ import main
from mailscope.operators.classify import enrich
from mailscope.plans.full_analysis import full_analysis_from_extracts
from mailscope.plans.publish import published_rows


def test_full_run_from_csv_writes_the_enriched_table_and_reports_from_it(spark, tmp_path):
    landing = tmp_path / "landing"
    for name in FILE_ORDER:
        land_edge_file(landing, name)
    zip_csv = tmp_path / "zips.csv"
    # A ZIP list made up for the test.
    zip_csv.write_text("ZIP_CODE,FORHP_Rural_approximation\n00501,Yes\n59001,Yes\n10001,No\n")
    out = tmp_path / "enriched"
    result = full_analysis_from_extracts(spark, str(landing), str(zip_csv), str(out))
    assert any(p.suffix == ".parquet" for p in out.iterdir())
    want = sorted(tuple(r) for r in enrich(lines_frame(spark), zips_frame(spark)).collect())
    assert sorted(tuple(r) for r in result.enriched.collect()) == want
    assert [r.rural_urban for r in result.class_report.collect()] == [None, "No", "Yes"]
    assert [r.orgn_dist_name for r in result.worst_rural_districts.collect()] == ["North", "West"]
    assert result.product_report.count() == 4
    # Rerunning overwrites the table rather than appending to it; spreading changes no row.
    again = full_analysis_from_extracts(spark, str(landing), str(zip_csv), str(out), spread=4)
    assert sorted(tuple(r) for r in again.enriched.collect()) == want


def test_command_line_report(spark, data_dir):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        code = main(["report", "class_report", "--tables", str(data_dir / "sf0.001")])
    assert code == 0 and "total_records" in buf.getvalue()


def test_command_line_dashboard_from_an_exact_store(spark, tmp_path):
    from mailscope.incremental.refresh import refresh_landing
    from mailscope.incremental.store import EXACT, SummaryStore

    landing = tmp_path / "landing"
    for name in FILE_ORDER:
        land_edge_file(landing, name)
    store_dir = str(tmp_path / "state")
    refresh_landing(spark, SummaryStore(spark, store_dir), str(landing), zips_frame(spark), mode=EXACT)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        code = main(["dashboard", "worst_rural_districts", "--state", store_dir])
    assert code == 0 and "North" in buf.getvalue() and "West" in buf.getvalue()


def test_command_line_full_run_refresh_export_and_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    for name in FILE_ORDER:
        land_edge_file(landing, name)
    zip_csv = tmp_path / "zips.csv"
    # A ZIP list made up for the test.
    zip_csv.write_text("ZIP_CODE,FORHP_Rural_approximation\n00501,Yes\n59001,Yes\n10001,No\n")
    common = ["--landing", str(landing), "--zips", str(zip_csv)]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["full-analysis", *common, "--out", str(tmp_path / "enriched")]) == 0
        assert main(["refresh", *common, "--state", str(tmp_path / "state"), "--mode", "exact", "--spread", "3"]) == 0
        assert main(["export", "--state", str(tmp_path / "state"), "--out", str(tmp_path / "results")]) == 0
        assert main(["stream", *common, "--checkpoint", str(tmp_path / "ck"), "--out", str(tmp_path / "out"),
                     "--spread", "3"]) == 0
        assert main(["export", "--state", str(tmp_path / "out"), "--out", str(tmp_path / "streamed")]) == 0
    text = buf.getvalue()
    assert "Worst rural districts" in text and "committed=True" in text
    for name in ("rural_urban_summary", "district_summary", "mailtype_summary", "origin_summary", "dest_summary"):
        assert any(p.suffix == ".csv" for p in (tmp_path / "results" / name).iterdir())
    # The stream keeps a store like the refresh, and both export the same rows.
    exported = [sorted(map(tuple, published_rows(spark, str(tmp_path / out)).collect()), key=str)
                for out in ("results", "streamed")]
    assert exported[0] == exported[1] and sum(r[0] == "rural_urban_summary" for r in exported[0]) == 3


def test_command_line_adopts_exported_summaries_and_a_json_ledger(spark, tmp_path):
    import json

    from mailscope.incremental.store import SummaryStore

    results = tmp_path / "results"
    # Stored summaries and a ledger made up for the test.
    for name, text in {
        "rural_urban_summary": "rural_urban,total_records,avg_score,avg_days,avg_score_plus_1\nYes,5,0.5,3.0,0.6\n,2,0.4,,0.5\n",
        "district_summary": "orgn_dist_name,rural_urban,records,avg_score,avg_days\nNorth,Yes,5,0.5,3.0\n",
        "mailtype_summary": "prodt,rural_urban,records,avg_score\nLetters,Yes,5,0.5\n",
    }.items():
        (results / name).mkdir(parents=True)
        (results / name / "part-00000.csv").write_text(text)
    ledger = tmp_path / "processed.json"
    ledger.write_text(json.dumps(["extract1.gz", "extract2.gz"]))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["adopt", "--results", str(results), "--ledger", str(ledger), "--state", str(tmp_path / "s")]) == 0
    store = SummaryStore(spark, str(tmp_path / "s"))
    assert store.committed_version() == 1
    assert sorted((r.rural_urban or "", r.total_records) for r in store.class_summary().collect()) == [("", 2), ("Yes", 5)]
    assert [r.path for r in store.ledger_report().collect()] == ["extract1.gz", "extract2.gz"]
