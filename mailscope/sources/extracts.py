"""Gzipped CSV measurement extracts.

Each extract is a gzipped CSV file with a header line. Columns are bound by
header name: every column is read as a string under the expected header, and
``enforceSchema=false`` makes Spark check each file's header against it, so a
file with renamed or reordered columns fails the read instead of being
silently misread by position. Measures are then cast with ``try_cast`` (a bad
value becomes NULL, not a failed job) and NaN is read as NULL.

Gzip is not splittable, so a scan runs at most one task per file; convert to
Parquet once (see ``plans.full_analysis``) and report from the columnar copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mailscope.functions.zips import nan_to_null
from mailscope.schemas import EXTRACT_HEADER, LINE_COLUMNS, MEASURE_COLUMNS

EXTRACT_GLOB = "extract*.gz"

# Files far older than the newest one seen are still read: file identity is
# the name, and a late upload can carry an old timestamp.
NO_AGE_LIMIT = "36500d"


def header_schema(header: Sequence[str] = EXTRACT_HEADER) -> StructType:
    """All-string schema for an extract header."""
    return StructType([StructField(name, StringType(), True) for name in header])


def _csv_options(header: Sequence[str]) -> dict[str, str]:
    return {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def normalize_lines(lines: DataFrame) -> DataFrame:
    """NaN measures become NULL; other columns are unchanged."""
    return lines.withColumns({m: nan_to_null(m) for m in MEASURE_COLUMNS if m in lines.columns})


def _typed(raw: DataFrame) -> DataFrame:
    """Bind the raw string columns to a measurement line."""
    casts = {m: F.col(m).try_cast("double") for m in MEASURE_COLUMNS}
    typed = raw.withColumns(casts).withColumn("source_file", F.col("_metadata.file_name"))
    return normalize_lines(typed.select(*LINE_COLUMNS))


def scan_extracts(
    spark: SparkSession,
    landing: str,
    pattern: str = EXTRACT_GLOB,
    header: Sequence[str] = EXTRACT_HEADER,
) -> DataFrame:
    """All top-level extract files of a landing folder as measurement lines.

    Only names directly in ``landing`` that match ``pattern`` are read, so
    subfolder copies and partial uploads are left out.
    """
    raw = (
        spark.read.schema(header_schema(header))
        .options(**_csv_options(header))
        .option("pathGlobFilter", pattern)
        .csv(landing)
    )
    return _typed(raw)


def scan_extract_files(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str] = EXTRACT_HEADER
) -> DataFrame:
    """The listed extract files as measurement lines."""
    if not paths:
        raise ValueError("scan_extract_files needs at least one path")
    raw = spark.read.schema(header_schema(header)).options(**_csv_options(header)).csv(list(paths))
    return _typed(raw)


def read_extract_stream(
    spark: SparkSession,
    landing: str,
    pattern: str = EXTRACT_GLOB,
    header: Sequence[str] = EXTRACT_HEADER,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Extract files arriving in a landing folder, as a stream of measurement lines.

    The file source remembers every name it has read in its checkpoint, so a
    restart reads only unseen files and a rewritten name is never reread.
    Files are taken oldest first. ``maxFileAge`` is lifted so a file landing
    with an old timestamp is still read.
    """
    reader = (
        spark.readStream.schema(header_schema(header))
        .options(**_csv_options(header))
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", NO_AGE_LIMIT)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _typed(reader.csv(landing))
