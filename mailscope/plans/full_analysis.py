"""The full run: clean, classify and store every line, then report from the stored copy.

The lines are read once (gzipped CSV is not splittable and cannot prune
columns), cleaned, classified against the broadcast ZIP list and written as
Parquet. The three printed reports then read the columnar copy, each
touching only the few columns it needs, instead of rescanning the raw files.
Rows are sorted within each task by class and district before the write:
no shuffle, but runs of equal values compress better (about an eighth
smaller here) and let a class filter skip row groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators.classify import enrich
from mailscope.plans.enriched_sql import ENRICHED_ROWS_SQL
from mailscope.plans.reports import class_report, product_report, worst_rural_districts
from mailscope.session import new_run_dir
from mailscope.sources.extracts import scan_extracts
from mailscope.sources.layouts import Layout, scan_mixed_extracts
from mailscope.sources.tables import TableSet
from mailscope.sources.zips import scan_zip_classes


@dataclass(frozen=True)
class FullAnalysis:
    """The written enriched table and the reports read from it."""

    enriched: DataFrame
    class_report: DataFrame
    product_report: DataFrame
    worst_rural_districts: DataFrame

    def write_reports(self, out: str) -> None:
        """Write the three reports as Parquet folders under ``out``, each in its order."""
        for name in ("class_report", "product_report", "worst_rural_districts"):
            getattr(self, name).write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}")


def write_enriched(enriched: DataFrame, out: str) -> None:
    """Overwrite the enriched table as unpartitioned Parquet."""
    (
        enriched.sortWithinPartitions("rural_urban", "orgn_dist_name")
        .write.mode("overwrite")
        .parquet(out)
    )


def full_analysis(lines: DataFrame, zips: DataFrame, out: str, spread: int | None = None) -> FullAnalysis:
    """Clean and classify all lines, write them to ``out``, and report from the written table.

    Gzipped extracts are read one task per file, so one very large file is
    read by a single task. ``spread`` deals the scanned lines round-robin
    over that many tasks before classification and the write: the read stays
    in one task per file, but the rest of the work and the output files are
    shared evenly. It costs a shuffle of the lines, so it is off by default.
    """
    if spread:
        lines = lines.repartition(spread)
    write_enriched(enrich(lines, zips), out)
    written = lines.sparkSession.read.parquet(out)
    return FullAnalysis(
        enriched=written,
        class_report=class_report(written),
        product_report=product_report(written),
        worst_rural_districts=worst_rural_districts(written),
    )


def full_analysis_from_extracts(
    spark: SparkSession, landing: str, zip_list_csv: str, out: str, spread: int | None = None,
    layouts: Sequence[Layout] | None = None,
) -> FullAnalysis:
    """The full run over the gzipped CSV extracts of a landing folder and the ZIP list CSV.

    ``layouts`` declares the headers that the files may have; without it, all
    must have the plain one.
    """
    lines = scan_mixed_extracts(spark, landing, layouts) if layouts else scan_extracts(spark, landing)
    return full_analysis(lines, scan_zip_classes(spark, zip_list_csv), out, spread)


def full_analysis_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The full run over a table folder, written to a fresh folder in the shared folder."""
    t = TableSet(spark, folder)
    return full_analysis(t.measurements, t.zip_classes, new_run_dir(spark, "enriched")).enriched


FULL_ANALYSIS_SQL = ENRICHED_ROWS_SQL + """
SELECT source_file, orgn_zip_5, dest_zip_5, orgn_dist_name, prodt, score, score_plus_1,
       avg_days_to_delr, overall_moe, zip_code, rural_urban
FROM enriched
"""
