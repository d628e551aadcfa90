"""Copies of files under other names. All lines are made up for the tests."""

from __future__ import annotations

import random

import pytest
from edge import edge_rows, lines_frame, zips_frame
from pyspark.sql import functions as F

from mailscope.incremental.refresh import refresh, retire_files
from mailscope.incremental.store import EXACT, SummaryStore
from mailscope.operators import repeats
from mailscope.operators.aggregates import class_summary
from mailscope.operators.classify import enrich

NULLS = [["", "1", "a", "", "NaN", "", "1", "0"], ["1", "", "a", "", "NaN", "", "1", "0"]]


def named(name, rows):
    return [[name, *row] for row in rows]


@pytest.fixture(scope="module")
def lines(spark):
    """Files with the same lines shuffled, and others that only look alike."""
    base = [r[1:] for r in edge_rows()]
    shuffled = random.Random(3).sample(base, len(base))
    rows = [
        *named("b.gz", base), *named("a.gz", shuffled), *named("c.gz", base[::-1]),
        *named("fewer.gz", base[:-1]),
        *named("twice.gz", [*base[:-1], base[0]]), *named("twice again.gz", [base[0], *base[:-1]]),
        *named("other twice.gz", [*base[:-1], base[1]]),
        *named("n1.gz", NULLS), *named("n2.gz", NULLS[::-1]), *named("n3.gz", [NULLS[0]] * 2),
    ]
    return lines_frame(spark, rows)


WANT = [("b.gz", "a.gz"), ("c.gz", "a.gz"), ("n2.gz", "n1.gz"), ("twice.gz", "twice again.gz")]


def test_copies_hold_the_same_lines_equally_often(lines, tmp_path):
    assert sorted(map(tuple, repeats.repeated_files(lines, str(tmp_path / "list")).collect())) == WANT


def test_equal_marks_are_checked_line_by_line(lines, tmp_path, monkeypatch):
    monkeypatch.setattr(repeats, "file_marks",
                        lambda rows: rows.select("source_file", F.lit(1).alias("mark")).distinct())
    assert sorted(map(tuple, repeats.repeated_files(lines, str(tmp_path / "list")).collect())) == WANT


def test_no_lines_have_no_copies(lines, tmp_path):
    assert repeats.repeated_files(lines.where("false"), str(tmp_path / "list")).collect() == []


def test_retired_files_leave_an_exact_store(spark, tmp_path):
    lines = lines_frame(spark, edge_rows() + named("extract1_v2.gz", [r[1:] for r in edge_rows() if r[0] == "extract1.gz"]))
    listing = lines.select(F.col("source_file").alias("path")).distinct()
    store = SummaryStore(spark, str(tmp_path / "state"))
    refresh(store, listing, lines, zips_frame(spark), EXACT)
    copies = repeats.repeated_files(lines, str(tmp_path / "list"))
    assert retire_files(store, copies, lines, zips_frame(spark)).committed
    assert not retire_files(store, copies, lines, zips_frame(spark)).committed
    assert not refresh(store, listing, lines, zips_frame(spark)).committed
    want = class_summary(enrich(lines_frame(spark), zips_frame(spark))).collect()
    got = {r.rural_urban: r for r in store.class_summary().collect()}
    assert len(got) == len(want)
    for row in want:
        assert tuple(got[row.rural_urban]) == pytest.approx(tuple(row))
