"""Streams over a landing folder: restarts, old timestamps, exactly-once output."""

from __future__ import annotations

import math

from edge import FILE_ORDER, land_edge_file, lines_frame, write_extract, zips_frame

from mailscope.operators.aggregates import class_summary, district_summary
from mailscope.operators.classify import enrich
from mailscope.streaming.refresh_stream import read_stream_summary, start_enriched_stream, start_summary_stream


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _keyed(df, n_keys):
    return {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in df.collect()}


def _assert_close(got, want):
    assert set(got) == set(want)
    for k in want:
        for a, b in zip(got[k], want[k]):
            if isinstance(b, float) or isinstance(a, float):
                assert math.isclose(a, b, rel_tol=1e-12), (k, got[k], want[k])
            else:
                assert a == b, (k, got[k], want[k])


def test_summary_stream_restarts_reads_only_new_files_and_equals_full_run(spark, tmp_path):
    landing, checkpoint, out = tmp_path / "landing", str(tmp_path / "ck"), str(tmp_path / "out")
    zips = zips_frame(spark)
    land_edge_file(landing, "extract1.gz")
    _run(start_summary_stream(spark, str(landing), zips, checkpoint, out))
    first = _keyed(read_stream_summary(spark, out, "class"), 1)
    assert sum(v[0] for v in first.values()) == 3
    # A restart picks up a new file even when it carries a very old timestamp.
    land_edge_file(landing, "extract2.gz", mtime=946_684_800)
    land_edge_file(landing, "extract10.gz")
    write_extract(landing, "extract11.gz", [])
    _run(start_summary_stream(spark, str(landing), zips, checkpoint, out, max_files_per_trigger=1))
    full = enrich(lines_frame(spark), zips)
    _assert_close(_keyed(read_stream_summary(spark, out, "class"), 1), _keyed(class_summary(full), 1))
    _assert_close(_keyed(read_stream_summary(spark, out, "district"), 2), _keyed(district_summary(full), 2))
    # Nothing new: another run leaves the result as it is.
    _run(start_summary_stream(spark, str(landing), zips, checkpoint, out))
    _assert_close(_keyed(read_stream_summary(spark, out, "class"), 1), _keyed(class_summary(full), 1))


def test_enriched_stream_appends_each_line_once_across_restarts(spark, tmp_path):
    landing, checkpoint, out = tmp_path / "landing", str(tmp_path / "ck"), str(tmp_path / "out")
    zips = zips_frame(spark)
    for i, name in enumerate(FILE_ORDER):
        land_edge_file(landing, name)
        _run(start_enriched_stream(spark, str(landing), zips, checkpoint, out))
        if i == 0:
            # A second run with nothing new adds nothing.
            _run(start_enriched_stream(spark, str(landing), zips, checkpoint, out))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in enrich(lines_frame(spark), zips).collect())
    assert got == want


def test_stream_state_serves_the_state_reports(spark, tmp_path):
    from mailscope.operators.classify import classify_destination
    from mailscope.plans import reports
    from mailscope.plans import state_reports

    landing, checkpoint, out = tmp_path / "landing", str(tmp_path / "ck"), str(tmp_path / "out")
    zips = zips_frame(spark)
    for name in FILE_ORDER:
        land_edge_file(landing, name)
    _run(start_summary_stream(spark, str(landing), zips, checkpoint, out))
    state = read_stream_summary(spark, out, "state")
    lanes = classify_destination(enrich(lines_frame(spark), zips), zips)
    _assert_close(_keyed(state_reports.lane_summary(state), 2), _keyed(reports.lane_summary(lanes), 2))
    _assert_close(_keyed(state_reports.sending_vs_receiving(state), 2), _keyed(reports.sending_vs_receiving(lanes), 2))


def test_rewritten_file_name_is_not_read_again(spark, tmp_path):
    landing, checkpoint, out = tmp_path / "landing", str(tmp_path / "ck"), str(tmp_path / "out")
    zips = zips_frame(spark)
    land_edge_file(landing, "extract1.gz", mtime=1_700_000_000)
    _run(start_summary_stream(spark, str(landing), zips, checkpoint, out))
    before = _keyed(read_stream_summary(spark, out, "class"), 1)
    # Rewrite the same name with made-up rows and a newer time; the stream must ignore it.
    write_extract(landing, "extract1.gz", [["00501", "10001", "North", "Letters", "0.1", "0.1", "1", "0.01"]] * 5,
                  mtime=1_800_000_000)
    land_edge_file(landing, "extract2.gz", mtime=1_800_000_100)
    _run(start_summary_stream(spark, str(landing), zips, checkpoint, out))
    after = _keyed(read_stream_summary(spark, out, "class"), 1)
    assert sum(v[0] for v in after.values()) == sum(v[0] for v in before.values()) + 3
