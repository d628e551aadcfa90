"""Mended spellings, worked out by hand. All lines are made up for the tests."""

from __future__ import annotations

from mailscope.plans.repaired import repaired_analysis
from mailscope.schemas import LINE_COLUMNS

LINE = ", ".join(f"{c} {'string' if i < 5 else 'double'}" for i, c in enumerate(LINE_COLUMNS))


def test_spelling_neither_splits_districts_nor_loses_classes(spark, tmp_path):
    def line(zip_code, district, score, moe=0.01):
        return ("f", zip_code, "1", district, "p ", score, None, 2.0, moe)

    lines = spark.createDataFrame([
        line("501", "North", 0.5), line(" 00501-1234", "NORTH\u00a0", 0.7), line("00501", "NORTH", 0.9), line("00501", "north", 0.5),
        line("00502", "North", 0.1), line("00502", "North", 0.3), line("00503", "\t", 0.4), line("-1 ", "North", 0.9), line(" ", "North", 0.9),
        line("00501", "North", float("nan")), line("00501", "North", 0.5, 0.06), line("00504", "b", 1.0), line("00504", "B", 0.0),
    ], LINE)
    zips = spark.createDataFrame(
        [("501", "YES "), ("00501-0000", "yes"), ("502", "Yes"), ("00502", "No"), ("00503", "no"), ("00504", "maybe")],
        "zip_code string, forhp_rural_approximation string")
    got = {(r.district, r.rural_urban): (r.records, round(r.avg_score, 9)) for r in repaired_analysis(lines, zips, str(tmp_path / "out")).collect()}
    assert got == {("North", "Yes"): (4, 0.65), ("North", None): (2, 0.2), (None, "No"): (1, 0.4), ("B", None): (2, 0.5)}
    mended = {(r.column, r.spelling): (r.mended, r.records) for r in spark.read.parquet(str(tmp_path / "out/mended_spellings")).collect()}
    assert mended["orgn_dist_name", "NORTH\u00a0"] == ("North", 1) and mended["orgn_dist_name", "b"] == ("B", 1)
    assert mended["orgn_zip_5", " 00501-1234"] == ("00501", 1) and mended["dest_zip_5", "1"] == ("00001", 13)
    assert mended["forhp_rural_approximation", "maybe"] == (None, 1) and mended["zip_code", "502"] == ("00502", 1)
    assert mended["prodt", "p "] == ("p", 13) and ("orgn_dist_name", "North") not in mended
