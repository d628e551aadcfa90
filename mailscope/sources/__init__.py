"""Readers and writers at the edges of every job.

Everything in between works on DataFrames, so a job can be fed from gzipped
CSV extracts in a bucket, from a Parquet copy of them, or from tables built
in a test.
"""

from mailscope.sources.extracts import (
    normalize_lines,
    read_extract_stream,
    scan_extract_files,
    scan_extracts,
)
from mailscope.sources.files import (
    list_landed_files,
    scan_ledger,
    scan_manifest,
)
from mailscope.sources.sinks import write_parquet_tables
from mailscope.sources.summaries import scan_summary, write_summary
from mailscope.sources.tables import TableSet, read_table
from mailscope.sources.zips import scan_zip_classes

__all__ = [
    "TableSet",
    "list_landed_files",
    "normalize_lines",
    "read_extract_stream",
    "read_table",
    "scan_extract_files",
    "scan_extracts",
    "scan_ledger",
    "scan_manifest",
    "scan_summary",
    "scan_zip_classes",
    "write_parquet_tables",
    "write_summary",
]
