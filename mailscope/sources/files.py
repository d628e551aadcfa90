"""Bucket listings, the published file list and the ledgers of file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mailscope.schemas import LEDGER_SCHEMA


def _qualified(spark: SparkSession, folder: str) -> str:
    """A folder's full location as its file system spells it, without ``..`` or doubled slashes."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    return hadoop.Path(full.toUri().normalize()).toString().rstrip("/")


def list_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """One row per object under a landing folder: ``path, size_bytes, modified_at``.

    ``path`` is the object name relative to the folder (``extract3.gz``,
    ``extracts/extract3.gz``). Only file metadata is read: the ``content``
    column is never selected, so no object body is fetched. Hidden objects
    (names starting with ``_`` or ``.``) are not listed, as Spark skips them.
    A listed path outside the folder fails the query, as its name is unknown.
    """
    root = _qualified(spark, landing)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    inside = F.startswith(F.col("path"), F.lit(f"{root}/"))
    name = F.substr(F.col("path"), F.lit(len(root) + 2))
    return listing.select(
        F.when(inside, name).otherwise(F.raise_error(F.concat(F.lit("not under the landing folder: "), "path"))).alias("path"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def _missing(err: AnalysisException) -> bool:
    return getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND"


def _json_array(spark: SparkSession, path: str, element: str) -> DataFrame:
    """Elements of a JSON array document with their positions.

    A single JSON document cannot be split, so one task parses each file;
    these are lists of file names (metadata), and the summary store keeps
    its own ledger in Parquet. A malformed document fails the read rather
    than reading as an empty list, which would make every file look new.
    """
    doc = spark.read.text(path, wholetext=True)
    parsed = F.from_json("value", f"array<{element}>", {"mode": "FAILFAST"})
    return doc.select(F.posexplode(parsed).alias("pos", "item"))


def scan_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The published file list, a JSON array of objects with a ``path`` field.

    ``entry_no`` is each entry's position in the list.
    """
    items = _json_array(spark, path, "struct<path:string>")
    return items.select(F.col("pos").cast("bigint").alias("entry_no"), F.col("item.path").alias("path"))


def scan_ledger(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """A ledger of file names: ``entry_no, path``.

    ``fmt="json"`` reads one JSON array of names (the processed-files
    ledger); ``entry_no`` is the position. ``fmt="lines"`` reads one name per
    text line (the fetched-files record); ``entry_no`` increases with the
    line's position in the file. Repeated and blank names are kept as
    written. A ledger that does not exist yet reads as empty; any other
    read error, such as a malformed JSON document, propagates.
    """
    try:
        if fmt == "json":
            items = _json_array(spark, path, "string")
            return items.select(F.col("pos").cast("bigint").alias("entry_no"), F.col("item").alias("path"))
        if fmt == "lines":
            lines = spark.read.text(path)
            return lines.select(F.monotonically_increasing_id().alias("entry_no"), F.col("value").alias("path"))
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise
    raise ValueError(f"unknown ledger format {fmt!r}")
