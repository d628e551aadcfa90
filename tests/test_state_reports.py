"""Reports rolled up from the measure state equal the reports over the lines."""

from __future__ import annotations

import math

import pytest

from mailscope.operators.aggregates import measure_state
from mailscope.operators.classify import classify_destination, enrich
from mailscope.plans import reports
from mailscope.plans import state_reports as from_state
from mailscope.sources.tables import TableSet

PAIRS = [
    ("class_report", reports.class_report, True),
    ("product_report", reports.product_report, True),
    ("product_class_summary", lambda e: reports.product_summary(e), False),
    ("district_class_summary", lambda e: reports.district_summary(e), False),
    ("district_product_summary", reports.district_product_summary, False),
    ("rural_district_summary", lambda e: reports.rural_district_summary(e), False),
    ("worst_rural_districts", reports.worst_rural_districts, True),
    ("lane_summary", reports.lane_summary, False),
    ("origin_summary", reports.origin_summary, False),
    ("dest_summary", reports.dest_summary, False),
    ("sending_vs_receiving", reports.sending_vs_receiving, False),
    ("district_class_gap", reports.district_class_gap, False),
    ("product_class_gap", reports.product_class_gap, False),
    ("district_target_gaps", reports.district_target_gaps, False),
    ("kpi_scorecard_fresh", reports.kpi_scorecard_fresh, False),
    ("worst_rural_products_fresh", reports.worst_rural_products_fresh, True),
]


def _key(row):
    return tuple((v is None, "" if isinstance(v, float) else str(v)) for v in row)


def _same(a_rows, b_rows, ordered):
    a = [tuple(r) for r in a_rows]
    b = [tuple(r) for r in b_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark, data_dir):
    t = TableSet(spark, str(data_dir / request.param))
    enriched = enrich(t.measurements, t.zip_classes)
    lanes = classify_destination(enriched, t.zip_classes)
    state = measure_state(lanes).cache()
    return enriched, lanes, state


@pytest.mark.parametrize("name,line_fn,ordered", PAIRS, ids=[p[0] for p in PAIRS])
def test_state_rollup_equals_line_report(inputs, name, line_fn, ordered):
    enriched, lanes, state = inputs
    needs_lanes = name in ("lane_summary", "dest_summary", "sending_vs_receiving")
    line_df = line_fn(lanes if needs_lanes else enriched)
    state_df = getattr(from_state, name)(state)
    assert state_df.columns == line_df.columns
    _same(state_df.collect(), line_df.collect(), ordered)


def test_build_state_writes_one_row_per_group(spark, data_dir, tmp_path):
    state = from_state.build_state(spark, str(data_dir / "sf0.001"), str(tmp_path / "state"))
    keys = ["orgn_dist_name", "prodt", "rural_urban", "dest_class"]
    assert state.count() == state.select(*keys).distinct().count()
    total = state.agg({"records": "sum"}).first()[0]
    assert total == reports.class_report(reports.enriched_rows(spark, str(data_dir / "sf0.001"))).agg(
        {"total_records": "sum"}).first()[0]
