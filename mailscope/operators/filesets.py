"""File-set logic: which files exist, which are done, which are pending.

File identity is the exact name: no trimming or case folding, and a blank
name matches nothing but another blank. Set differences are left anti joins,
which Spark runs as a broadcast or shuffled hash join, never as a per-name
scan of a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.files import file_number, is_extract_name
from mailscope.operators.rankings import with_global_rank


def extract_files(listing: DataFrame) -> DataFrame:
    """Listing rows that are top-level extract files, with their file numbers."""
    return listing.where(is_extract_name("path")).withColumn("file_no", file_number("path"))


def unseen_files(files: DataFrame, ledger: DataFrame, key: str = "path") -> DataFrame:
    """Rows of ``files`` whose name is not in ``ledger`` (exact match)."""
    done = ledger.select(F.col(key).alias("_done")).where(F.col("_done").isNotNull())
    return files.join(done, files[key] == done["_done"], "left_anti")


def lines_of_files(lines: DataFrame, files: DataFrame, how: str = "left_semi") -> DataFrame:
    """The lines whose ``source_file`` is among ``files``, joined on that name.

    The smallest and the largest name are read first (one row) and stand as
    plain bounds beside the join, so that a scan of lines stored in file order
    skips the row groups of all other files.
    """
    low, high = files.agg(F.min("source_file"), F.max("source_file")).first()
    bounds = [F.lit(name).cast("string") for name in (low, high)]
    return lines.where(F.col("source_file").between(*bounds)).join(files, "source_file", how)


def ordered_backlog(manifest: DataFrame, fetched: DataFrame) -> DataFrame:
    """Published files not yet fetched, in download order.

    One row per pending manifest entry (a name listed twice stays twice).
    Order is by the first number in the name, so ``extract2.gz`` precedes
    ``extract10.gz``, then by manifest position. ``download_rank`` numbers
    the rows from 1 without gathering them in one task.
    """
    pending = unseen_files(manifest, fetched).withColumn("file_no", file_number("path"))
    ranked = with_global_rank(pending, ["file_no", "entry_no"], "download_rank")
    return ranked.select("entry_no", "path", "file_no", "download_rank").orderBy("download_rank")


def line_counts(lines: DataFrame) -> DataFrame:
    """Measurement lines per source file (``source_file, line_count``)."""
    return lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("line_count"))
