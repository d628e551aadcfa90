"""Parquet tables in one folder, one ``<name>.parquet`` per table.

This is the layout of a converted bucket: measurement lines with the file
each came from, the ZIP list, the bucket listing, the published file list,
the two ledgers and the three stored summaries.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mailscope.schemas import LINE_COLUMNS, ZIP_LIST_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class TableSet:
    """Lazy access to the tables of one folder.

    Each property is a DataFrame over a Parquet scan; nothing is read until a
    query runs, and Catalyst prunes columns and pushes filters into the scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def measurements(self) -> DataFrame:
        """Measurement lines as stored.

        Kept raw so the quality filter applies to stored columns and reaches
        the Parquet scan as pushed filters; NaN is handled by that filter and
        by ``normalize_lines`` after it.
        """
        return self.table("measurements").select(*LINE_COLUMNS)

    @cached_property
    def zip_classes(self) -> DataFrame:
        return self.table("zip_classes").select(*ZIP_LIST_COLUMNS)

    @cached_property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files").select("path", "size_bytes", "modified_at")

    @cached_property
    def extract_manifest(self) -> DataFrame:
        return self.table("extract_manifest").select("entry_no", "path")

    @cached_property
    def fetched_files(self) -> DataFrame:
        return self.table("fetched_files").select("line_no", "path")

    @cached_property
    def processed_files(self) -> DataFrame:
        return self.table("processed_files").select("entry_no", "path")

    @cached_property
    def rural_urban_summary(self) -> DataFrame:
        return self.table("rural_urban_summary").select(
            "rural_urban", "total_records", "avg_score", "avg_days", "avg_score_plus_1"
        )

    @cached_property
    def district_summary(self) -> DataFrame:
        return self.table("district_summary").select(
            "orgn_dist_name", "rural_urban", "records", "avg_score", "avg_days"
        )

    @cached_property
    def mailtype_summary(self) -> DataFrame:
        return self.table("mailtype_summary").select("prodt", "rural_urban", "records", "avg_score")

    @cached_property
    def stored_lane_summary(self) -> DataFrame:
        return self.table("stored_lane_summary").select(
            "origin_class", "dest_class", "records", "avg_score", "avg_days"
        )

    @cached_property
    def extract_periods(self) -> DataFrame:
        """The week that each file's lines measure."""
        return self.table("extract_periods").select("path", "week_start")

    @cached_property
    def mail_volumes(self) -> DataFrame:
        """Pieces mailed per week, origin district and product."""
        return self.table("mail_volumes").select("week_start", "orgn_dist_name", "prodt", "pieces")

    @cached_property
    def zip_classes_update(self) -> DataFrame:
        """The ZIP list's next release."""
        return self.table("zip_classes_update").select(*ZIP_LIST_COLUMNS)

    @cached_property
    def relanded_files(self) -> DataFrame:
        """Files that landed again under their old name, one row per further landing."""
        return self.table("relanded_files").select("path", "relanded_at")

    @cached_property
    def relanded_lines(self) -> DataFrame:
        return self.table("relanded_lines").select(*LINE_COLUMNS, "relanded_at")

    @cached_property
    def raw_extract_lines(self) -> DataFrame:
        """Newly arrived extract files as text, one row per line."""
        return self.table("raw_extract_lines").select("source_file", "line_no", "line")
