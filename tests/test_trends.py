"""Weekly rates, volume weights and the split gap, worked out by hand. All lines are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest

from mailscope.plans.trends import on_time_trend, rural_gap_by_product_mix, service_breaks, volume_weighted_rates

ROW = "source_file string, rural_urban string, orgn_dist_name string, prodt string, score double, " \
      "avg_days_to_delr double, score_plus_1 double"
MAY, JUNE, JULY = date(2026, 5, 4), date(2026, 6, 1), date(2026, 7, 6)


def rows(spark, *lines):
    """Lines as (file, class, district, product, score)."""
    return spark.createDataFrame([(*line, 2.0, None) for line in lines], ROW)


def periods(spark):
    return spark.createDataFrame([("may", MAY), ("june", JUNE), ("july", JULY), ("none", None)], "path string, week_start date")


def test_change_is_against_the_latest_earlier_week_with_lines(spark):
    lines = rows(
        spark, ("may", "Yes", "a", "p", 0.5), ("may", "Yes", "a", "p", 0.7), ("july", "Yes", "a", "p", 0.9),
        ("june", "No", "a", "p", 0.4), ("july", "No", "a", "p", 0.3), ("none", "No", "a", "p", 0.1),
        ("unlisted", "No", "a", "p", 0.3), ("june", None, "a", "p", 1.0), ("july", None, "a", "p", 1.0))
    got = {(r.week_start, r.rural_urban): (r.records, r.on_time_pct, r.change_pct)
           for r in on_time_trend(lines, periods(spark)).collect()}
    want = {
        (MAY, "Yes"): (2, 60, None), (JULY, "Yes"): (1, 90, 30), (JUNE, "No"): (1, 40, None), (JULY, "No"): (1, 30, -10),
        (None, "No"): (2, 20, None), (JUNE, None): (1, 100, None), (JULY, None): (1, 100, 0),
    }
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_lines_share_the_pieces_of_their_cell(spark):
    lines = rows(
        spark, ("may", "Yes", "a", "p", 1.0), ("may", "No", "a", "p", 0.0), ("may", "No", "a", "p", 0.6),
        ("may", "Yes", "a", "q", 0.0), ("june", "Yes", "a", "p", 0.5), ("may", "No", None, "p", 0.2),
        ("may", None, "zero", "p", 0.2))
    volumes = spark.createDataFrame(
        [(MAY, "a", "p", 300), (MAY, "a", "q", 900), (MAY, None, "p", 50), (MAY, "zero", "p", 0)],
        "week_start date, orgn_dist_name string, prodt string, pieces bigint")
    found = volume_weighted_rates(lines, periods(spark), volumes).collect()
    got = {r.rural_urban: tuple(r)[1:] for r in found}
    want = {"Yes": (3, 2, 1000, 10, 50), "No": (3, 2, 200, 30, 80 / 3), None: (1, 0, 0, None, 20)}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert sum(r.pieces for r in found) == pytest.approx(300 + 900)


def test_effects_add_up_to_the_whole_gap(spark):
    lines = rows(
        spark, ("f", "Yes", "a", "both", 0.9), ("f", "Yes", "a", "both", 0.5), ("f", "Yes", "a", "rural only", 0.2),
        ("f", "No", "a", "both", 0.4), ("f", "No", "a", None, 1.0), ("f", "yes", "a", "both", 0.0), ("f", None, "a", "x", 0.0))
    got = {r.prodt: tuple(r)[1:] for r in rural_gap_by_product_mix(lines).collect()}
    assert got.keys() == {"both", "rural only", None}
    assert got["rural only"] == pytest.approx((1 / 3, 0, 20, None, 20 / 3, 0))
    assert got["both"] == pytest.approx((2 / 3, 1 / 2, 70, 40, 1 / 6 * 55, 30 * 7 / 12))
    assert sum(r[-1] + r[-2] for r in got.values()) == pytest.approx(160 / 3 - 70)


def test_a_class_without_lines_leaves_no_gap(spark):
    assert [tuple(r) for r in rural_gap_by_product_mix(rows(spark, ("f", "Yes", "a", "p", 0.5))).collect()] == [
        ("p", 1.0, None, 50.0, None, None, None)]
    assert rural_gap_by_product_mix(rows(spark)).collect() == []


def test_break_is_the_best_split_and_the_earliest_of_equals(spark):
    lines = rows(
        spark, ("may", "Yes", "a", "p", 0.2), ("may", "Yes", "a", "p", 0.4), ("june", "Yes", "a", "q", 0.3), ("july", "Yes", "a", "p", 0.9),
        ("may", "No", "a", "p", 0.5), ("june", "No", "a", "p", 0.5), ("july", "No", "a", "p", 0.5),
        ("june", None, None, "p", 0.0), ("july", None, None, "p", 1.0), ("none", None, None, "p", 1.0),
        ("june", "Yes", "one week", "p", 0.0), ("july", "No", "a", "p", float("inf")))
    got = {(r[0], r[1]): tuple(r)[2:] for r in service_breaks(lines, periods(spark)).collect()}
    want = {("a", "Yes"): (3, 1, 30, 90, 60), ("a", "No"): (1, 2, 50, 50, 0), (None, None): (1, 1, 0, 100, 100)}
    assert {k: v[0] for k, v in got.items()} == {("a", "Yes"): JULY, ("a", "No"): JUNE, (None, None): JULY}
    assert all(got[k][1:] == pytest.approx(want[k]) for k in want)
