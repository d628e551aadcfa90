"""The incremental refresh: merge semantics, batching laws, commits and faults."""

from __future__ import annotations

import math

import pytest
from edge import FILE_ORDER, land_edge_file, lines_frame, write_extract, zips_frame

from mailscope.incremental.refresh import refresh, refresh_landing, stage_refresh
from mailscope.incremental.store import EXACT, PAIRWISE, SummaryStore
from mailscope.operators.aggregates import class_summary, district_summary, product_summary
from mailscope.operators.classify import enrich
from mailscope.operators.merge import merge_pairwise, replay_pairwise


def _classes(df):
    return {r["rural_urban"]: tuple(r)[1:] for r in df.collect()}


def _close_rows(a: dict, b: dict):
    assert set(a) == set(b)
    for k in a:
        for x, y in zip(a[k], b[k]):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=1e-12), (k, a[k], b[k])
            else:
                assert x == y, (k, a[k], b[k])


def test_pairwise_refresh_one_file_per_run_known_answers(spark, tmp_path):
    landing, store = tmp_path / "landing", SummaryStore(spark, str(tmp_path / "state"))
    zips = zips_frame(spark)
    for name in FILE_ORDER:
        land_edge_file(landing, name)
        out = refresh_landing(spark, store, str(landing), zips, mode=PAIRWISE)
        assert out.committed and out.new_files == 1
    got = _classes(store.class_summary())
    assert got[None] == (1, 0.25, 5.0, 0.5)
    assert got["No"] == (1, 0.75, 2.0, 1.0)
    total, score, days, plus1 = got["Yes"]
    assert total == 5
    assert math.isclose(score, 0.458333333333, rel_tol=1e-9)
    assert math.isclose(days, 4.625, rel_tol=1e-12)
    assert math.isclose(plus1, 0.666666666667, rel_tol=1e-9)


def test_exact_refresh_equals_full_run_for_every_split_and_order(spark, tmp_path):
    zips = zips_frame(spark)
    lines = lines_frame(spark)
    full = _classes(class_summary(enrich(lines, zips)))
    assert math.isclose(full["Yes"][2], 3.75)  # weighting days by records would give 3.5
    splits = [[FILE_ORDER], [(f,) for f in FILE_ORDER], [("extract10.gz",), ("extract1.gz", "extract2.gz")]]
    for i, split in enumerate(splits):
        store = SummaryStore(spark, str(tmp_path / f"state{i}"))
        landed = []
        for batch in split:
            landed += batch
            listing = spark.createDataFrame([(p,) for p in landed], "path string").selectExpr(
                "path", "CAST(NULL AS BIGINT) AS size_bytes", "CAST(NULL AS TIMESTAMP) AS modified_at")
            refresh(store, listing, lines, zips, mode=EXACT)
        _close_rows(_classes(store.class_summary()), full)
        _close_rows({(r[0], r[1]): tuple(r)[2:] for r in store.district_summary().collect()},
                    {(r[0], r[1]): tuple(r)[2:] for r in district_summary(enrich(lines, zips)).collect()})
        _close_rows({(r[0], r[1]): tuple(r)[2:] for r in store.product_summary().collect()},
                    {(r[0], r[1]): tuple(r)[2:] for r in product_summary(enrich(lines, zips)).collect()})


def test_nothing_new_writes_nothing(spark, tmp_path):
    landing, store = tmp_path / "landing", SummaryStore(spark, str(tmp_path / "state"))
    land_edge_file(landing, "extract1.gz")
    first = refresh_landing(spark, store, str(landing), zips_frame(spark))
    again = refresh_landing(spark, store, str(landing), zips_frame(spark))
    assert first.committed and not again.committed and again.version == first.version == 1
    assert not (tmp_path / "state" / "class" / "version=2").exists()


def test_raw_rows_are_counted_before_cleaning(spark, tmp_path):
    landing, store = tmp_path / "landing", SummaryStore(spark, str(tmp_path / "state"))
    land_edge_file(landing, "extract1.gz")
    out = refresh_landing(spark, store, str(landing), zips_frame(spark))
    assert out.raw_rows == 8 and out.new_files == 1


def test_header_only_file_enters_ledger_and_changes_nothing(spark, tmp_path):
    landing, store = tmp_path / "landing", SummaryStore(spark, str(tmp_path / "state"))
    land_edge_file(landing, "extract1.gz")
    refresh_landing(spark, store, str(landing), zips_frame(spark))
    before = _classes(store.class_summary())
    write_extract(landing, "extract7.gz", [])
    out = refresh_landing(spark, store, str(landing), zips_frame(spark))
    assert out.committed and out.new_files == 1 and out.raw_rows == 0
    assert "extract7.gz" in {r.path for r in store.ledger().collect()}
    assert _classes(store.class_summary()) == before
    assert not refresh_landing(spark, store, str(landing), zips_frame(spark)).committed


def test_old_timestamp_file_is_processed(spark, tmp_path):
    landing, store = tmp_path / "landing", SummaryStore(spark, str(tmp_path / "state"))
    land_edge_file(landing, "extract1.gz")
    refresh_landing(spark, store, str(landing), zips_frame(spark))
    land_edge_file(landing, "extract2.gz", mtime=1_000_000_000)
    out = refresh_landing(spark, store, str(landing), zips_frame(spark))
    assert out.committed and out.new_files == 1


def test_stop_before_commit_keeps_old_state_and_retry_counts_once(spark, tmp_path):
    landing, store = tmp_path / "landing", SummaryStore(spark, str(tmp_path / "state"))
    zips, lines = zips_frame(spark), lines_frame(spark)

    def listing_of(names):
        return spark.createDataFrame([(n,) for n in names], "path string").selectExpr(
            "path", "CAST(NULL AS BIGINT) AS size_bytes", "CAST(NULL AS TIMESTAMP) AS modified_at")

    refresh(store, listing_of(["extract1.gz"]), lines, zips, mode=PAIRWISE)
    committed = _classes(store.class_summary())
    staged = stage_refresh(store, listing_of(["extract1.gz", "extract2.gz"]), lines, zips, mode=PAIRWISE)
    assert staged is not None and store.committed_version() == 1
    assert _classes(store.class_summary()) == committed
    refresh(store, listing_of(["extract1.gz", "extract2.gz"]), lines, zips, mode=PAIRWISE)
    refresh(store, listing_of(["extract1.gz", "extract2.gz"]), lines, zips, mode=PAIRWISE)
    ledger = [r.path for r in store.ledger().collect()]
    assert sorted(ledger) == ["extract1.gz", "extract2.gz"]
    uninterrupted = SummaryStore(spark, str(tmp_path / "clean"))
    refresh(uninterrupted, listing_of(["extract1.gz"]), lines, zips, mode=PAIRWISE)
    refresh(uninterrupted, listing_of(["extract1.gz", "extract2.gz"]), lines, zips, mode=PAIRWISE)
    assert _classes(store.class_summary()) == _classes(uninterrupted.class_summary())


def test_mode_is_fixed_per_store(spark, tmp_path):
    landing, store = tmp_path / "landing", SummaryStore(spark, str(tmp_path / "state"))
    land_edge_file(landing, "extract1.gz")
    refresh_landing(spark, store, str(landing), zips_frame(spark), mode=EXACT)
    land_edge_file(landing, "extract2.gz")
    with pytest.raises(ValueError, match="exact"):
        refresh_landing(spark, store, str(landing), zips_frame(spark), mode=PAIRWISE)


def test_corrupt_commit_log_raises(spark, tmp_path):
    landing, store = tmp_path / "landing", SummaryStore(spark, str(tmp_path / "state"))
    land_edge_file(landing, "extract1.gz")
    refresh_landing(spark, store, str(landing), zips_frame(spark))
    # Deliberately corrupt the commit log for the test.
    for part in (tmp_path / "state" / "commits").glob("*.parquet"):
        part.write_bytes(b"not parquet")
    with pytest.raises(Exception):
        store.committed_version()


def test_adopted_state_keeps_ledger_order_and_marks_new_names(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path / "state"))
    zips, lines = zips_frame(spark), lines_frame(spark)
    stored = class_summary(enrich(lines.where("source_file = 'extract1.gz'"), zips))
    ledger = spark.createDataFrame([(0, "extract1.gz"), (1, "extracts/x.gz"), (2, "extract1.gz")],
                                   "entry_no bigint, path string")
    store.adopt(stored, district_summary(enrich(lines, zips)).limit(0), product_summary(enrich(lines, zips)).limit(0),
                ledger)
    listing = spark.createDataFrame([(n,) for n in FILE_ORDER], "path string").selectExpr(
        "path", "CAST(NULL AS BIGINT) AS size_bytes", "CAST(NULL AS TIMESTAMP) AS modified_at")
    refresh(store, listing, lines, zips, mode=PAIRWISE)
    got = [tuple(r) for r in store.ledger_report().collect()]
    assert got[:3] == [("extract1.gz", False), ("extracts/x.gz", False), ("extract1.gz", False)]
    assert sorted(got[3:]) == [("extract10.gz", True), ("extract2.gz", True)]


def _fold(start, batches):
    """Brute force: one stacked mean per batch, merge by merge, in plain Python."""
    state = dict(start)
    for batch in batches:
        for key, (count, mean) in batch.items():
            if key not in state:
                state[key] = (count, mean)
                continue
            c0, m0 = state[key]
            vals = [v for v in (m0, mean) if v is not None]
            state[key] = (c0 + count, sum(vals) / len(vals) if vals else None)
    return state


@pytest.mark.parametrize("seed", range(5))
def test_replay_pairwise_equals_merge_by_merge(spark, seed):
    import random

    rnd = random.Random(seed)
    keys = ["a", "b", None]
    start = {k: (rnd.randint(1, 9), rnd.choice([None, rnd.random()])) for k in keys[:2]}
    batches = []
    for _ in range(6):
        batch = {}
        for k in keys:
            if rnd.random() < 0.7:
                batch[k] = (rnd.randint(1, 9), rnd.choice([None, rnd.random(), rnd.random()]))
        batches.append(batch)
    start_df = spark.createDataFrame([(k, c, m) for k, (c, m) in start.items()], "k string, n bigint, m double")
    batch_df = spark.createDataFrame(
        [(k, c, m, i) for i, b in enumerate(batches) for k, (c, m) in b.items()],
        "k string, n bigint, m double, pos bigint")
    got = {r.k: (r.n, r.m) for r in replay_pairwise(start_df, batch_df, ["k"], "n", ["m"], "pos").collect()}
    want = _fold(start, batches)
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]
        if want[k][1] is None:
            assert got[k][1] is None
        else:
            assert math.isclose(got[k][1], want[k][1], rel_tol=1e-12)


def test_one_replayed_batch_equals_one_pairwise_merge(spark):
    start = spark.createDataFrame([("Yes", 5, 0.5), (None, 2, 0.25)], "k string, n bigint, m double")
    batch = spark.createDataFrame([("Yes", 3, 0.75, 0), ("No", 1, 0.1, 0)], "k string, n bigint, m double, pos bigint")
    replayed = {r.k: (r.n, r.m) for r in replay_pairwise(start, batch, ["k"], "n", ["m"], "pos").collect()}
    merged = {r.k: (r.n, r.m) for r in merge_pairwise(start, batch.drop("pos"), ["k"], "n", ["m"]).collect()}
    assert replayed == merged


def _listing(spark, names):
    return spark.createDataFrame([(n,) for n in names], "path string").selectExpr(
        "path", "CAST(NULL AS BIGINT) AS size_bytes", "CAST(NULL AS TIMESTAMP) AS modified_at")


@pytest.mark.parametrize("seed", range(3))
def test_random_batching_exact_equals_full_run_and_summaries_agree(spark, tmp_path, seed):
    import random

    rnd = random.Random(seed)
    zips, lines = zips_frame(spark), lines_frame(spark)
    names = list(FILE_ORDER)
    rnd.shuffle(names)
    cuts = sorted(rnd.sample(range(1, len(names)), rnd.randint(0, len(names) - 1)))
    batches = [names[a:b] for a, b in zip([0, *cuts], [*cuts, len(names)])]
    store = SummaryStore(spark, str(tmp_path / "state"))
    landed = []
    for batch in batches:
        landed += batch
        refresh(store, _listing(spark, landed), lines, zips, mode=EXACT)
    assert not refresh(store, _listing(spark, landed), lines, zips).committed
    _close_rows(_classes(store.class_summary()), _classes(class_summary(enrich(lines, zips))))
    totals = [
        store.class_summary().agg({"total_records": "sum"}).first()[0],
        store.district_summary().agg({"records": "sum"}).first()[0],
        store.product_summary().agg({"records": "sum"}).first()[0],
    ]
    assert totals == [7, 7, 7]
