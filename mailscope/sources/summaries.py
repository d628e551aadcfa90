"""Summary exports: CSV folders with a header line, read by the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def scan_summary(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read every ``*.csv`` part of a summary folder with a fixed schema.

    Other objects in the folder (``_SUCCESS``, notes) are skipped. A missing
    folder reads as an empty table of the same schema, as a dashboard that
    has not seen its first export would show.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("pathGlobFilter", "*.csv")
    )
    try:
        return reader.csv(folder)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def write_summary(summary: DataFrame, folder: str) -> None:
    """Overwrite a summary export as CSV with a header.

    The dashboard concatenates every ``*.csv`` part, so the part count is
    left to the plan. Values keep their spaces, line breaks and quotes (doubled,
    as CSV readers expect); an empty string reads back as missing, like a NULL.
    """
    (
        summary.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("emptyValue", "")
        .csv(folder)
    )
