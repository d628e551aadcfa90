"""Export the stored summaries as CSV folders for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.schemas import CLASS_SUMMARY_SCHEMA, DISTRICT_SUMMARY_SCHEMA, PRODUCT_SUMMARY_SCHEMA
from mailscope.session import new_run_dir
from mailscope.sources.summaries import scan_summary, write_summary
from mailscope.sources.tables import TableSet

# Folder name and schema of each exported summary, as the dashboard reads them.
EXPORTS = {
    "rural_urban_summary": CLASS_SUMMARY_SCHEMA,
    "district_summary": DISTRICT_SUMMARY_SCHEMA,
    "mailtype_summary": PRODUCT_SUMMARY_SCHEMA,
}


def export_summaries(summaries: dict[str, DataFrame], out: str) -> None:
    """Overwrite ``<out>/<name>/`` with each summary as CSV with a header line."""
    for name, df in summaries.items():
        write_summary(df, f"{out.rstrip('/')}/{name}")


def exported_row_counts(spark: SparkSession, out: str) -> DataFrame:
    """Read the export back: one row per summary folder with its row count."""
    counts = [
        scan_summary(spark, f"{out.rstrip('/')}/{name}", schema).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("summary"), "rows")
        for name, schema in EXPORTS.items()
    ]
    out_df = counts[0]
    for df in counts[1:]:
        out_df = out_df.unionByName(df)
    return out_df


def summary_csv_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export a table folder's stored summaries to a fresh folder; returns the rows read back."""
    t = TableSet(spark, folder)
    out = new_run_dir(spark, "results")
    export_summaries(
        {
            "rural_urban_summary": t.rural_urban_summary,
            "district_summary": t.district_summary,
            "mailtype_summary": t.mailtype_summary,
        },
        out,
    )
    return exported_row_counts(spark, out)
