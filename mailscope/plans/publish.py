"""The five result folders that a dashboard loads, published from the measure state and read back.

Everything a folder holds is a roll-up of the state, so the lines are read once
for all five, and a stream that keeps the state can publish after each batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators.aggregates import (
    class_summary_from_state,
    district_summary_from_state,
    product_summary_from_state,
)
from mailscope.plans.dashboard import kpi_scorecard, worst_districts_from_summary, worst_rural_products
from mailscope.plans.enriched_sql import ENRICHED_ROWS_SQL
from mailscope.plans.export import EXPORTS, export_summaries
from mailscope.plans.state_reports import build_state, dest_summary, origin_summary
from mailscope.session import new_run_dir
from mailscope.sources.sinks import write_parquet_tables
from mailscope.sources.summaries import scan_summary

# Folder name, schema, and the columns that name a row and its class.
FOLDERS = {
    "rural_urban_summary": (EXPORTS["rural_urban_summary"], None, "rural_urban"),
    "district_summary": (EXPORTS["district_summary"], "orgn_dist_name", "rural_urban"),
    "mailtype_summary": (EXPORTS["mailtype_summary"], "prodt", "rural_urban"),
    "origin_summary": ("origin_rural_label string, records bigint, avg_score double", None, "origin_rural_label"),
    "dest_summary": ("dest_rural_label string, records bigint, avg_score double", None, "dest_rural_label"),
}


def publish_results(state: DataFrame, out: str) -> None:
    """Overwrite the five summary folders under ``out`` from a measure state, as CSV with a header line."""
    export_summaries({
        "rural_urban_summary": class_summary_from_state(state),
        "district_summary": district_summary_from_state(state),
        "mailtype_summary": product_summary_from_state(state),
        "origin_summary": origin_summary(state),
        "dest_summary": dest_summary(state),
    }, out)


def _folder(spark: SparkSession, out: str, name: str) -> DataFrame:
    return scan_summary(spark, f"{out.rstrip('/')}/{name}", FOLDERS[name][0])


def published_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every row of the written folders in one form: ``summary, name, class, records`` and three means.

    ``name`` is the district or product; what a folder does not hold is NULL.
    """
    parts = []
    for summary, (_, name, label) in FOLDERS.items():
        rows = _folder(spark, out, summary)
        missing = F.lit(None).cast("double")
        parts.append(rows.select(
            F.lit(summary).alias("summary"),
            (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
            F.col(label).alias("class"),
            F.col("total_records" if "total_records" in rows.columns else "records").alias("records"),
            *[(F.col(c) if c in rows.columns else missing).alias(c) for c in ("avg_score", "avg_days", "avg_score_plus_1")],
        ))
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class DashboardFigures:
    """What the dashboard shows first, computed from the published folders."""

    scorecard: DataFrame
    worst_districts: DataFrame
    worst_products: DataFrame

    def write(self, out: str) -> None:
        """Write each figure as a Parquet folder under ``out``."""
        write_parquet_tables({f"{out.rstrip('/')}/{name}": df for name, df in vars(self).items()})


def dashboard_figures(spark: SparkSession, out: str) -> DashboardFigures:
    """Headline figures, worst districts and worst products from the written files alone."""
    classes = _folder(spark, out, "rural_urban_summary")
    return DashboardFigures(
        scorecard=kpi_scorecard(classes),
        worst_districts=worst_districts_from_summary(_folder(spark, out, "district_summary"), classes),
        worst_products=worst_rural_products(_folder(spark, out, "mailtype_summary")),
    )


PUBLISHED_ROWS_SQL = ENRICHED_ROWS_SQL + """
, labels(flag, label) AS (VALUES ('Yes', 'Rural'), ('No', 'Urban'))
SELECT 'rural_urban_summary' AS summary, NULL AS name, rural_urban AS class, count(*) AS records,
       avg(score) AS avg_score, avg(avg_days_to_delr) AS avg_days, avg(score_plus_1) AS avg_score_plus_1
FROM enriched GROUP BY rural_urban
UNION ALL
SELECT 'district_summary', nullif(orgn_dist_name, ''), rural_urban, count(*), avg(score), avg(avg_days_to_delr), NULL
FROM enriched GROUP BY orgn_dist_name, rural_urban
UNION ALL
SELECT 'mailtype_summary', nullif(prodt, ''), rural_urban, count(*), avg(score), NULL, NULL
FROM enriched GROUP BY prodt, rural_urban
UNION ALL
SELECT 'origin_summary', NULL, label, count(*), avg(score), NULL, NULL
FROM enriched JOIN labels ON flag = rural_urban GROUP BY label
UNION ALL
SELECT 'dest_summary', NULL, label, count(*), avg(score), NULL, NULL
FROM enriched_lanes JOIN labels ON flag = dest_class GROUP BY label
"""


def publish_results_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a table folder's results and figures to a fresh folder; returns every published row."""
    out = new_run_dir(spark, "published")
    publish_results(build_state(spark, folder), out)
    dashboard_figures(spark, out).write(f"{out}/figures")
    return published_rows(spark, out)
