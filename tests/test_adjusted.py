"""Adjusted rates against a direct least-squares fit of every line. All lines are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest

from mailscope.plans.adjusted import adjusted_rates

ROW = "source_file string, rural_urban string, orgn_dist_name string, prodt string, score double, " \
      "avg_days_to_delr double, score_plus_1 double"
WEEKS = {f"f{i}": date(2026, 1, 5) + timedelta(weeks=i) for i in range(4)} | {"f4": None}


def periods(spark):
    return spark.createDataFrame(list(WEEKS.items()), "path string, week_start date")


def fitted(lines):
    """Adjusted percent per factor and level, from one row of a design matrix per line."""
    named = [(("class", c), ("district", d), ("product", p), ("week", str(WEEKS[f]) if WEEKS.get(f) else None))
             for f, c, d, p, _ in lines]
    levels = sorted({level for row in named for level in row}, key=str)
    rows = [[1.0] + [float(level in row) for level in levels] for row in named]
    penalties = np.hstack([np.zeros((len(levels), 1)), np.eye(len(levels))])
    right = [100 * line[-1] for line in lines] + [0.0] * len(levels)
    constant, *effects = np.linalg.lstsq(np.vstack([rows, penalties]), np.array(right), rcond=None)[0]
    return {level: constant + effect for level, effect in zip(levels, effects)}


def test_equals_a_fit_over_all_lines(spark):
    draw = random.Random(5)
    lines = [(draw.choice([*WEEKS, "unlisted"]), draw.choice(["Yes", "No", "No"]), draw.choice(["a", "b", "B ", None]),
              draw.choice(["p", "q", None]), draw.random()) for _ in range(300)]
    ignored = [("f1", "yes", "z", "p", 0.5), ("f1", None, "z", "p", 0.5), ("f1", "No", "z", "p", float("inf"))]
    frame = spark.createDataFrame([(*line, None, None) for line in lines + ignored], ROW)
    got = {(r.factor, r.level): r for r in adjusted_rates(frame, periods(spark)).collect()}
    want = fitted(lines)
    assert got.keys() == want.keys()
    assert {k: r.adjusted_pct for k, r in got.items()} == pytest.approx(want, abs=1e-8)
    rural = [line[-1] for line in lines if line[1] == "Yes"]
    assert got["class", "Yes"].records == len(rural)
    assert got["class", "Yes"].plain_pct == pytest.approx(100 * np.mean(rural))


def test_no_lines_and_too_many_levels(spark):
    assert adjusted_rates(spark.createDataFrame([], ROW), periods(spark)).collect() == []
    one = spark.createDataFrame([("f0", "Yes", "a", "p", 0.5, None, None)], ROW)
    assert {r.adjusted_pct for r in adjusted_rates(one, periods(spark)).collect()} == {50.0}
    with pytest.raises(ValueError, match="levels"):
        adjusted_rates(one, periods(spark), max_levels=3)
