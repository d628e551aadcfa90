"""State that later files, corrections and ZIP lists can still change. All lines are made up for the tests."""

from __future__ import annotations

import itertools
import random
from datetime import datetime

import pytest
from edge import edge_rows, lines_frame, zips_frame
from pyspark.sql import functions as F

from mailscope.incremental.corrections import corrected_class_summary, fold_landings
from mailscope.incremental.spread import fold_files, score_spread
from mailscope.incremental.store import SummaryStore
from mailscope.operators.aggregates import class_summary
from mailscope.operators.classify import enrich
from mailscope.plans.export import EXPORTS
from mailscope.plans.zip_release import export_under, zip_state
from mailscope.sources.summaries import scan_summary


def close(got, want):
    got, want = ({r[0]: tuple(r)[1:5] for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_landings_replace_earlier_ones_in_any_order(spark, tmp_path):
    zips = zips_frame(spark)
    lines = lines_frame(spark).withColumn("landed_at", F.lit(None).cast("timestamp"))
    again = [datetime(2026, 1, 2), datetime(2026, 1, 3)]
    later = [lines_frame(spark, [["extract1.gz", *row[1:]] for row in edge_rows()[:n]]).withColumn("landed_at", F.lit(at))
             for n, at in zip((1, 2), again)]
    empty = spark.createDataFrame([("extract2.gz", again[0])], "source_file string, landed_at timestamp")
    batches = [(df.select("source_file", "landed_at"), df) for df in later] + [(empty, lines.where("false"))]
    want = class_summary(enrich(lines_frame(
        spark, edge_rows()[:2] + [r for r in edge_rows() if r[0] == "extract10.gz"]), zips))
    for i, order in enumerate(itertools.permutations(batches)):
        if i % 2:
            continue
        store = SummaryStore(spark, str(tmp_path / f"state{i}"))
        fold_landings(store, lines.select("source_file", "landed_at"), lines, zips)
        for landings, rows in order:
            fold_landings(store, landings, rows, zips)
        assert not fold_landings(store, *batches[0], zips).committed
        found = corrected_class_summary(store)
        close(found.where("total_records > 0"), want)
        assert {r.rural_urban: r.record_change for r in found.collect()} == {"Yes": -3, "No": 0, None: -1}


def test_spread_stays_within_bounds_for_any_batches(spark, tmp_path):
    rnd = random.Random(8)
    rows = [[f"f{i % 12}.gz", f"{rnd.randint(10000, 14000)}", "1", "d", "p", str(round(rnd.random() ** 2, 3)), "1", "1", "0"]
            for i in range(24_000)]
    lines, zips = lines_frame(spark, rows).cache(), zips_frame(spark, [])
    store = SummaryStore(spark, str(tmp_path / "state"))
    for batch in (["f0.gz"], [f"f{i}.gz" for i in range(7)], [f"f{i}.gz" for i in range(12)], ["f3.gz"]):
        fold_files(store, spark.createDataFrame([(f,) for f in batch], "path string"), lines, zips)
    assert store.committed_version() == 3
    (found,) = score_spread(store.read("spread", 3)).collect()
    scores = sorted(float(r[5]) for r in rows)
    assert found.records == len(rows)
    for q, value in ((0.1, found.p10), (0.5, found.p50), (0.9, found.p90)):
        assert value in scores
        assert sum(s < value for s in scores) / len(scores) <= q + 0.01
        assert sum(s <= value for s in scores) / len(scores) >= q - 0.01
    assert abs(found.zip_count / len({r[1] for r in rows}) - 1) < 0.05


def test_a_new_zip_list_gives_the_full_runs_figures(spark, tmp_path):
    state = zip_state(lines_frame(spark)).cache()
    for i, listed in enumerate([[("501", "No"), ("99999", "Yes"), ("99999", "No")], [("00501", None)], []]):
        zips = zips_frame(spark, listed)
        export_under(state, zips, str(tmp_path / str(i)))
        written = scan_summary(spark, str(tmp_path / str(i) / "rural_urban_summary"), EXPORTS["rural_urban_summary"])
        close(written, class_summary(enrich(lines_frame(spark), zips)))
