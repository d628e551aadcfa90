"""Operators against brute-force statements: ranks, picks, file rules, approximate aggregates."""

from __future__ import annotations

import random

import pytest
from support import duckdb_rows

from mailscope.functions.files import file_number, is_extract_name
from mailscope.functions.labels import class_label, gap_leader
from mailscope.functions.zips import zip_key
from mailscope.operators.filesets import ordered_backlog
from mailscope.operators.rankings import first_per_key, with_global_rank
from mailscope.plans.enriched_sql import ENRICHED_ROWS_SQL
from mailscope.plans import reports


@pytest.mark.parametrize("n", [0, 1, 7, 2500])
def test_global_rank_is_dense_and_ordered(spark, n):
    rnd = random.Random(n)
    rows = [(rnd.randint(0, 50), i) for i in range(n)]
    df = spark.createDataFrame(rows, "k bigint, pos bigint").repartition(5)
    got = sorted((r.k, r.pos, r.rank) for r in with_global_rank(df, ["k", "pos"], "rank").collect())
    want = [(k, pos, i + 1) for i, (k, pos) in enumerate(sorted(rows))]
    assert sorted(got) == sorted(want)


def test_global_rank_holds_over_many_files_and_extra_columns(spark, tmp_path):
    n = 120_000
    df = spark.range(n).selectExpr("(id * 7919) % 120000 AS pos", "id % 13 AS k", "uuid() AS other")
    df.repartition(6).write.parquet(str(tmp_path / "rows"))
    ranked = with_global_rank(spark.read.parquet(str(tmp_path / "rows")), ["k", "pos"], "rank")
    rows = ranked.select("k", "pos", "rank").toPandas().sort_values(["k", "pos"])
    assert rows["rank"].tolist() == list(range(1, n + 1))


def test_first_per_key_keeps_the_named_row(spark):
    df = spark.createDataFrame([("a", 2.0, "x"), ("a", 1.0, "z"), ("a", 1.0, "y"), (None, 5.0, "q"), (None, 3.0, "p")],
                               "k string, v double, name string")
    got = sorted((r.k or "", r.name) for r in first_per_key(df, "k", ["v", "name"]).collect())
    assert got == [("", "p"), ("a", "y")]


@pytest.mark.parametrize("value,key", [("501", "00501"), ("00501", "00501"), ("-1", "-1"), (" 12345", " 12345"),
                                       ("12345-6789", "12345-6789"), ("123456", "123456"), ("ABCDE", "ABCDE"),
                                       (None, None), ("7", "00007")])
def test_zip_key(spark, value, key):
    got = spark.createDataFrame([(value,)], "z string").select(zip_key("z").alias("k")).first().k
    assert got == key


@pytest.mark.parametrize("name,number,is_extract", [
    ("extract12_v2.gz", 12, True), ("extract_final_a.gz", 0, True), ("extracts/extract3.gz", 3, False),
    ("extract3.gz.tmp", 3, False), ("Extract50004.GZ", 50004, False), ("", 0, False), ("extract2.gz", 2, True)])
def test_file_rules(spark, name, number, is_extract):
    row = spark.createDataFrame([(name,)], "p string").select(
        file_number("p").alias("n"), is_extract_name("p").alias("e")).first()
    assert (row.n, row.e) == (number, is_extract)


def test_labels_and_leader(spark):
    df = spark.createDataFrame([("Yes", 1.0, 2.0), ("No", 2.0, 2.0), ("yes", 3.0, 2.0), (None, None, 1.0)],
                               "c string, r double, u double")
    got = [(r.l, r.g) for r in df.select(class_label("c").alias("l"), gap_leader("r", "u").alias("g")).collect()]
    assert got == [("Rural", "Urban higher"), ("Urban", "Urban higher"), (None, "Rural higher"), (None, None)]


def test_backlog_orders_by_file_number_then_position(spark):
    manifest = spark.createDataFrame(
        [(0, "extract10.gz"), (1, "extract2.gz"), (2, "extract_final_a.gz"), (3, "extract2.gz"), (4, "extract1.gz")],
        "entry_no bigint, path string")
    fetched = spark.createDataFrame([(0, "extract1.gz"), (1, "")], "line_no bigint, path string")
    got = [(r.path, r.file_no, r.download_rank) for r in ordered_backlog(manifest, fetched).collect()]
    assert got == [("extract_final_a.gz", 0, 1), ("extract2.gz", 2, 2), ("extract2.gz", 2, 3), ("extract10.gz", 10, 4)]


def _enriched_scores(folder: str) -> dict:
    _, rows = duckdb_rows(folder, ENRICHED_ROWS_SQL + "SELECT rural_urban, score FROM enriched")
    by_class: dict = {}
    for cls, score in rows:
        by_class.setdefault(cls, []).append(score)
    return by_class


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_score_quantiles_within_allowed_error(spark, data_dir, scale):
    folder = str(data_dir / scale)
    scores = _enriched_scores(folder)
    got = {r.rural_urban: r for r in reports.score_quantiles_by_class_from_tables(spark, folder).collect()}
    assert set(got) == set(scores)
    for cls, values in scores.items():
        n = len(values)
        assert got[cls].records == n
        for q, v in ((0.1, got[cls].p10), (0.5, got[cls].p50), (0.9, got[cls].p90)):
            assert v in values
            below = sum(x < v for x in values) / n
            at_most = sum(x <= v for x in values) / n
            assert below <= q + 0.01 and at_most >= q - 0.01, (cls, q, v, below, at_most)
