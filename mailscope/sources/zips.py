"""The rural/urban ZIP list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_zip_classes(
    spark: SparkSession,
    path: str,
    zip_column: str = "ZIP_CODE",
    flag_column: str = "FORHP_Rural_approximation",
) -> DataFrame:
    """Read the ZIP list CSV as ``zip_code, forhp_rural_approximation`` strings.

    Codes stay strings: inferring them as integers would drop leading zeros
    and make one non-numeric code fail the join. Keys are padded at join time
    (``functions.zip_key``), and repeated codes are kept, as listed.
    """
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return raw.select(
        F.col(zip_column).alias("zip_code"),
        F.col(flag_column).alias("forhp_rural_approximation"),
    )
