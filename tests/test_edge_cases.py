"""Known answers on the small edge-case data set, and one variation per rule."""

from __future__ import annotations

import math

import pytest
from edge import lines_frame, zips_frame

from mailscope.operators.aggregates import class_summary
from mailscope.operators.classify import classify_destination, enrich
from mailscope.plans import dashboard, reports
from mailscope.plans.ingest import new_batch_row_counts


def by_class(rows):
    return {r["rural_urban"]: r for r in rows}


def approx(a, b, tol=1e-9):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_row_counts_raw_cleaned_classified(spark):
    lines, zips = lines_frame(spark), zips_frame(spark)
    listing = spark.createDataFrame(
        [("extract1.gz",), ("extract2.gz",), ("extract10.gz",)], "path string"
    ).selectExpr("path", "CAST(NULL AS BIGINT) AS size_bytes", "CAST(NULL AS TIMESTAMP) AS modified_at")
    ledger = spark.createDataFrame([], "entry_no bigint, path string")
    row = new_batch_row_counts(listing, ledger, lines, zips).first()
    assert (row.new_files, row.raw_rows, row.clean_rows, row.enriched_rows, row.classified_rows) == (3, 12, 7, 7, 6)


def test_class_summary_known_answers(spark):
    got = by_class(reports.class_report(enrich(lines_frame(spark), zips_frame(spark))).collect())
    assert set(got) == {None, "No", "Yes"}
    assert (got[None].total_records, got[None].avg_score, got[None].avg_days, got[None].avg_score_plus_1) == (
        1, 0.25, 5.0, 0.5)
    assert (got["No"].total_records, got["No"].avg_score, got["No"].avg_days) == (1, 0.75, 2.0)
    yes = got["Yes"]
    assert yes.total_records == 5
    assert approx(yes.avg_score, 0.65) and approx(yes.avg_days, 3.75) and approx(yes.avg_score_plus_1, 0.8)


def test_class_report_orders_null_class_first(spark):
    rows = reports.class_report(enrich(lines_frame(spark), zips_frame(spark))).collect()
    assert [r.rural_urban for r in rows] == [None, "No", "Yes"]


def test_worst_rural_districts_known_answers(spark):
    rows = reports.worst_rural_districts(enrich(lines_frame(spark), zips_frame(spark))).collect()
    assert [r.orgn_dist_name for r in rows] == ["North", "West"]
    assert rows[0].records == 3 and approx(rows[0].avg_score, 0.583333333333) and approx(rows[0].avg_days, 4.0)
    assert rows[1].records == 2 and approx(rows[1].avg_score, 0.75) and approx(rows[1].avg_days, 3.0)


def test_worst_rural_products_known_answers(spark):
    rows = reports.worst_rural_products_fresh(enrich(lines_frame(spark), zips_frame(spark))).collect()
    assert [(r["rank"], r.mail_short) for r in rows] == [(1, "Flats"), (2, "Letters")]
    assert approx(rows[0].avg_score_pct, 58.3333333333) and approx(rows[1].avg_score_pct, 75.0)


def test_kpi_scorecard_known_answers(spark):
    summary = class_summary(enrich(lines_frame(spark), zips_frame(spark)))
    k = dashboard.kpi_scorecard(summary).first()
    assert approx(k.rural_pct, 65.0) and approx(k.urban_pct, 75.0)
    assert approx(k.rural_vs_target, -24.0) and approx(k.urban_vs_target, -14.0)
    assert approx(k.gap_pct, 10.0) and k.gap_leader == "Urban higher"
    assert approx(k.rural_days, 3.75) and approx(k.days_vs_urban, 1.75)
    assert k.total_records == 6


def test_sending_vs_receiving_known_answers(spark):
    zips = zips_frame(spark)
    lanes = classify_destination(enrich(lines_frame(spark), zips), zips)
    got = {(r.direction, r.class_label): r.avg_score_pct for r in reports.sending_vs_receiving(lanes).collect()}
    assert approx(got[("Sending (Origin)", "Rural")], 65.0)
    assert approx(got[("Sending (Origin)", "Urban")], 75.0)
    assert approx(got[("Receiving (Destination)", "Rural")], 75.0)
    assert approx(got[("Receiving (Destination)", "Urban")], 50.0)


# --- variations ---------------------------------------------------------------

def _one_line(source="extract1.gz", orgn="00501", dest="10001", dist="North", prodt="Letters",
              score="0.5", plus1="0.5", days="3", moe="0.01"):
    return [source, orgn, dest, dist, prodt, score, plus1, days, moe]


def test_unpadded_zip_matches_padded_listing(spark):
    rows = [_one_line(orgn="501")]
    got = enrich(lines_frame(spark, rows), zips_frame(spark)).first()
    assert got.rural_urban == "Yes" and got.zip_code == "00501" and got.orgn_zip_5 == "501"


def test_unpadded_listing_matches_padded_zip(spark):
    zips = zips_frame(spark, [("501", "Yes")])
    got = enrich(lines_frame(spark, [_one_line(orgn="00501")]), zips).first()
    assert got.rural_urban == "Yes" and got.zip_code == "501"


def test_non_numeric_zip_gets_null_class_without_error(spark):
    got = enrich(lines_frame(spark, [_one_line(orgn="ABCDE")]), zips_frame(spark)).collect()
    assert len(got) == 1 and got[0].rural_urban is None


def test_zip_with_space_or_plus4_is_kept_as_written(spark):
    zips = zips_frame(spark, [("12345", "Yes")])
    rows = [_one_line(orgn=" 12345"), _one_line(orgn="12345-6789")]
    got = enrich(lines_frame(spark, rows), zips).collect()
    assert [r.rural_urban for r in got] == [None, None]


def test_repeated_listing_multiplies_rows(spark):
    zips = zips_frame(spark, [("00501", "Yes"), ("501", "No")])
    got = enrich(lines_frame(spark, [_one_line(orgn="00501")]), zips).collect()
    assert sorted(r.rural_urban for r in got) == ["No", "Yes"]


def test_nan_score_is_dropped(spark):
    rows = [_one_line(score="NaN"), _one_line(score="0.5")]
    got = enrich(lines_frame(spark, rows), zips_frame(spark)).collect()
    assert len(got) == 1 and got[0].score == 0.5


def test_nan_days_read_as_null(spark):
    got = enrich(lines_frame(spark, [_one_line(days="NaN")]), zips_frame(spark)).first()
    assert got.avg_days_to_delr is None


def test_margin_limit_is_inclusive(spark):
    rows = [_one_line(moe="0.05"), _one_line(moe="0.0500001"), _one_line(moe="")]
    got = enrich(lines_frame(spark, rows), zips_frame(spark)).collect()
    assert [r.overall_moe for r in got] == [0.05]


def test_equal_district_scores_ordered_by_name(spark):
    rows = [_one_line(dist="Zeta"), _one_line(dist="Alpha"), _one_line(dist="")]
    got = reports.worst_rural_districts(enrich(lines_frame(spark, rows), zips_frame(spark))).collect()
    assert [r.orgn_dist_name for r in got] == [None, "Alpha", "Zeta"]


def test_equal_rates_lead_to_urban_higher(spark):
    rows = [_one_line(orgn="00501", score="0.5"), _one_line(orgn="10001", score="0.5")]
    summary = class_summary(enrich(lines_frame(spark, rows), zips_frame(spark)))
    assert dashboard.kpi_scorecard(summary).first().gap_leader == "Urban higher"


def test_no_urban_rows_null_urban_figures(spark):
    summary = class_summary(enrich(lines_frame(spark, [_one_line(orgn="00501")]), zips_frame(spark)))
    k = dashboard.kpi_scorecard(summary).first()
    assert k.urban_pct is None and k.gap_pct is None and k.gap_leader is None and k.days_vs_urban is None
    assert k.rural_pct == 50.0 and k.total_records == 1


def test_class_spellings_stay_separate(spark):
    zips = zips_frame(spark, [("00501", "Yes"), ("00502", "yes"), ("00503", "No ")])
    rows = [_one_line(orgn="00501"), _one_line(orgn="00502"), _one_line(orgn="00503")]
    got = by_class(reports.class_report(enrich(lines_frame(spark, rows), zips)).collect())
    assert set(got) == {"Yes", "yes", "No "}
    k = dashboard.kpi_scorecard(class_summary(enrich(lines_frame(spark, rows), zips))).first()
    assert k.urban_pct is None and k.total_records == 3


@pytest.mark.parametrize("value,decimals,text", [(81.25, 1, "81.2"), (2.675, 2, "2.67"), (-24.0, 1, "-24.0"),
                                                 (1234.5, 0, "1234"), (0.05, 1, "0.1"), (-0.04, 1, "-0.0")])
def test_display_rounding_matches_half_even_on_binary_value(spark, value, decimals, text):
    from mailscope.functions.display import format_fixed

    got = spark.createDataFrame([(value,)], "v double").select(format_fixed("v", decimals).alias("t")).first().t
    assert got == text == f"{value:.{decimals}f}"
