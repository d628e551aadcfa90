"""Published result folders, from a batch and from a stream. All lines are made up for the tests."""

from __future__ import annotations

import pytest
from edge import land_edge_file, lines_frame, write_extract, zips_frame

from mailscope.operators.aggregates import measure_state
from mailscope.operators.classify import classify_destination, enrich
from mailscope.plans import publish
from mailscope.streaming.refresh_stream import read_published_set, start_summary_stream

NAMES = [' spaced ', 'The "North", so to say', "a\nb\r\nc", "Señor – \\ 漢", ""]


def state_of(lines, zips):
    return measure_state(classify_destination(enrich(lines, zips), zips))


def test_text_returns_unchanged_and_old_results_are_overwritten(spark, tmp_path):
    out, zips = str(tmp_path / "results"), zips_frame(spark)
    publish.publish_results(state_of(lines_frame(spark), zips), out)
    rows = [["f.gz", "00501", "10001", name, name, "0.5", "0.5", "1", "0"] for name in NAMES]
    publish.publish_results(state_of(lines_frame(spark, rows), zips), out)
    got = publish.published_rows(spark, out).collect()
    for summary in ("district_summary", "mailtype_summary"):
        assert {r.name for r in got if r.summary == summary} == {n or None for n in NAMES}
    assert [(r["class"], r.records) for r in got if r.summary in ("origin_summary", "dest_summary")] == [
        ("Rural", 5), ("Urban", 5)]
    figures = publish.dashboard_figures(spark, out)
    figures.write(str(tmp_path / "figures"))
    assert spark.read.parquet(str(tmp_path / "figures" / "scorecard")).first().rural_pct == 50
    assert figures.worst_districts.count() == 5


def test_a_stop_between_writes_leaves_the_last_set_whole(spark, tmp_path, monkeypatch):
    landing, checkpoint, out = tmp_path / "landing", str(tmp_path / "ck"), str(tmp_path / "out")
    zips = zips_frame(spark)

    def run():
        start_summary_stream(spark, str(landing), zips, checkpoint, out, results=True).awaitTermination()

    def rows():
        return sorted(map(tuple, read_published_set(spark, out).collect()), key=str)

    land_edge_file(landing, "extract1.gz")
    run()
    before = rows()
    land_edge_file(landing, "extract2.gz")
    land_edge_file(landing, "extract10.gz")
    write_extract(landing, "extract11.gz", [])
    whole = publish.export_summaries

    def stopped(summaries, folder):
        whole(dict(list(summaries.items())[:2]), folder)
        raise RuntimeError("stopped between writes")

    monkeypatch.setattr(publish, "export_summaries", stopped)
    with pytest.raises(Exception, match="stopped between writes"):
        run()
    assert rows() == before
    monkeypatch.undo()
    run()
    publish.publish_results(state_of(lines_frame(spark), zips), str(tmp_path / "batch"))
    want = sorted(map(tuple, publish.published_rows(spark, str(tmp_path / "batch")).collect()), key=str)
    assert rows() == want != before
