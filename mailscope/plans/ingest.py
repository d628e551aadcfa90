"""Ingest bookkeeping: landed extracts, pending files, the download backlog.

A bucket listing, the published file list and two ledgers of names are all
file-level metadata; these queries compare them by exact name with anti
joins and count them with global aggregates. Lines are only touched to count
them per file, reading the ``source_file`` column alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.files import is_extract_name
from mailscope.operators.classify import with_key_stats
from mailscope.operators.filesets import extract_files, line_counts, lines_of_files, ordered_backlog, unseen_files
from mailscope.operators.quality import reliable
from mailscope.sources.tables import TableSet


def landed_extracts(listing: DataFrame) -> DataFrame:
    """Landed objects that count as extract files, with their file numbers."""
    return extract_files(listing).select("path", "size_bytes", "modified_at", "file_no")


LANDED_EXTRACTS_SQL = """
SELECT path, size_bytes, modified_at,
       coalesce(TRY_CAST(nullif(regexp_extract(path, '([0-9]+)', 1), '') AS BIGINT), 0) AS file_no
FROM landed_files
WHERE NOT contains(path, '/') AND starts_with(path, 'extract') AND ends_with(path, '.gz')
"""


def landed_extracts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return landed_extracts(TableSet(spark, folder).landed_files)


def new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed extract files the ledger does not name."""
    return unseen_files(extract_files(listing), ledger)


def unprocessed_files(listing: DataFrame, ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed extract files not yet folded in, and how many lines each holds (0 if header-only)."""
    pending = new_files(listing, ledger).select("path", "modified_at")
    pending_lines = lines_of_files(lines.select("source_file"), pending.select(F.col("path").alias("source_file")))
    counts = line_counts(pending_lines).withColumnRenamed("source_file", "path")
    return pending.join(counts, "path", "left").select(
        "path", "modified_at", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count")
    )


UNPROCESSED_FILES_SQL = """
WITH p AS (
  SELECT path, modified_at FROM landed_files
  WHERE NOT contains(path, '/') AND starts_with(path, 'extract') AND ends_with(path, '.gz')
    AND path NOT IN (SELECT path FROM processed_files)
)
SELECT p.path, p.modified_at, count(m.source_file) AS line_count
FROM p LEFT JOIN measurements m ON m.source_file = p.path
GROUP BY p.path, p.modified_at
"""


def unprocessed_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return unprocessed_files(t.landed_files, t.processed_files, t.measurements)


def file_reconciliation(manifest: DataFrame, fetched: DataFrame, listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every extract file by name, with how far it came and where it was lost.

    One row per ``path`` found in the published list, the fetched record or the
    ledger, or landed under an extract file's name. ``published``, ``fetched`` and
    ``processed`` count its entries there. A file ``awaits_fetch`` when published
    but not fetched, ``awaits_refresh`` when landed as an extract but not
    processed, and is ``lost`` when fetched but not landed: no later run would
    fetch it again. Blank names are left out. The four lists are stacked and
    counted by name, in one exchange.
    """
    sides = {"published": manifest, "fetched": fetched, "processed": ledger, "_landed": listing}
    stacked = [df.select("path", *[F.lit(int(name == side)).alias(name) for name in sides]) for side, df in sides.items()]
    counts = reduce(DataFrame.unionByName, stacked).where("path <> ''").groupBy("path").agg(
        *[F.sum(name).alias(name) for name in sides])
    landed, extract = F.col("_landed") > 0, is_extract_name("path")
    named = F.col("published") + F.col("fetched") + F.col("processed") > 0
    return counts.where(named | extract).select(
        "path", "published", "fetched", landed.alias("landed"), "processed",
        ((F.col("published") > 0) & (F.col("fetched") == 0)).alias("awaits_fetch"),
        (landed & extract & (F.col("processed") == 0)).alias("awaits_refresh"),
        ((F.col("fetched") > 0) & ~landed).alias("lost"),
    )


FILE_RECONCILIATION_SQL = """
WITH names AS (
  SELECT path FROM extract_manifest UNION SELECT path FROM fetched_files UNION SELECT path FROM processed_files
  UNION SELECT path FROM landed_files
        WHERE NOT contains(path, '/') AND starts_with(path, 'extract') AND ends_with(path, '.gz')
),
counted AS (
  SELECT path, (SELECT count(*) FROM extract_manifest m WHERE m.path = n.path) AS published,
         (SELECT count(*) FROM fetched_files f WHERE f.path = n.path) AS fetched,
         path IN (SELECT path FROM landed_files) AS landed,
         (SELECT count(*) FROM processed_files p WHERE p.path = n.path) AS processed
  FROM names n WHERE path <> ''
)
SELECT *, published > 0 AND fetched = 0 AS awaits_fetch,
       landed AND processed = 0 AND NOT contains(path, '/') AND starts_with(path, 'extract') AND ends_with(path, '.gz')
         AS awaits_refresh,
       fetched > 0 AND NOT landed AS lost
FROM counted
"""


DOWNLOAD_BACKLOG_SQL = """
WITH p AS (
  SELECT entry_no, path,
         coalesce(TRY_CAST(nullif(regexp_extract(path, '([0-9]+)', 1), '') AS BIGINT), 0) AS file_no
  FROM extract_manifest WHERE path NOT IN (SELECT path FROM fetched_files)
)
SELECT entry_no, path, file_no, row_number() OVER (ORDER BY file_no, entry_no) AS download_rank FROM p
ORDER BY download_rank
"""


def download_backlog_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return ordered_backlog(t.extract_manifest, t.fetched_files)


def ingest_progress(listing: DataFrame, ledger: DataFrame, manifest: DataFrame, fetched: DataFrame) -> DataFrame:
    """One row of ingest counters.

    Each counter is a global aggregate over its own table; they are set side
    by side as scalar subqueries of the ledger count, with no cross join.
    """
    pending = new_files(listing, ledger).agg(F.count(F.lit(1))).scalar()
    fetched_names = fetched.agg(F.countDistinct("path")).scalar()
    backlog = unseen_files(manifest, fetched).agg(F.count(F.lit(1))).scalar()
    base = ledger.agg(F.count(F.lit(1)).alias("ledger_entries"))
    return base.select(
        "ledger_entries",
        pending.alias("new_files"),
        (F.col("ledger_entries") + pending).alias("ledger_entries_after"),
        fetched_names.alias("fetched_names"),
        backlog.alias("backlog_entries"),
    )


INGEST_PROGRESS_SQL = """
WITH n AS (
  SELECT count(*) AS c FROM landed_files
  WHERE NOT contains(path, '/') AND starts_with(path, 'extract') AND ends_with(path, '.gz')
    AND path NOT IN (SELECT path FROM processed_files)
)
SELECT (SELECT count(*) FROM processed_files) AS ledger_entries,
       (SELECT c FROM n) AS new_files,
       (SELECT count(*) FROM processed_files) + (SELECT c FROM n) AS ledger_entries_after,
       (SELECT count(DISTINCT path) FROM fetched_files) AS fetched_names,
       (SELECT count(*) FROM extract_manifest WHERE path NOT IN (SELECT path FROM fetched_files))
         AS backlog_entries
"""


def ingest_progress_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return ingest_progress(t.landed_files, t.processed_files, t.extract_manifest, t.fetched_files)


def new_batch_row_counts(listing: DataFrame, ledger: DataFrame, lines: DataFrame, zips: DataFrame) -> DataFrame:
    """Row counts of the files a refresh would fold in: raw, cleaned, enriched, classified.

    One pass over the new files' lines: each line is joined to its ZIP's
    statistics (one row per ZIP), so the enriched count is the sum of listing
    counts (at least one per line) and the classified count the sum of
    flagged listings, without materialising the pairs.
    """
    pending = new_files(listing, ledger)
    n_files = pending.agg(F.count(F.lit(1))).scalar()
    batch = lines_of_files(lines, pending.select(F.col("path").alias("source_file")))
    stats = with_key_stats(batch, zips)
    clean = reliable()
    listings = F.coalesce(F.col("listings"), F.lit(0))
    counts = stats.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(clean, F.lit(1))).alias("clean_rows"),
        F.sum(F.when(clean, F.greatest(listings, F.lit(1)))).alias("enriched_rows"),
        F.sum(F.when(clean, F.coalesce(F.col("flagged"), F.lit(0)))).alias("classified_rows"),
    )
    return counts.select(
        n_files.alias("new_files"),
        "raw_rows",
        "clean_rows",
        F.coalesce(F.col("enriched_rows"), F.lit(0)).cast("bigint").alias("enriched_rows"),
        F.coalesce(F.col("classified_rows"), F.lit(0)).cast("bigint").alias("classified_rows"),
    )


def new_batch_row_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return new_batch_row_counts(t.landed_files, t.processed_files, t.measurements, t.zip_classes)


NEW_BATCH_ROW_COUNTS_SQL = """
WITH nf AS (
  SELECT path FROM landed_files
  WHERE NOT contains(path, '/') AND starts_with(path, 'extract') AND ends_with(path, '.gz')
    AND path NOT IN (SELECT path FROM processed_files)
),
zl AS (
  SELECT CASE WHEN regexp_full_match(zip_code, '[0-9]{1,5}') THEN lpad(zip_code, 5, '0') ELSE zip_code END AS k,
         forhp_rural_approximation AS flag
  FROM zip_classes
),
b AS (SELECT * FROM measurements WHERE source_file IN (SELECT path FROM nf)),
c AS (
  SELECT *, CASE WHEN regexp_full_match(orgn_zip_5, '[0-9]{1,5}') THEN lpad(orgn_zip_5, 5, '0')
                 ELSE orgn_zip_5 END AS k
  FROM b
  WHERE orgn_zip_5 IS NOT NULL AND orgn_zip_5 <> '-1' AND score IS NOT NULL AND NOT isnan(score)
    AND overall_moe IS NOT NULL AND overall_moe <= 0.05
),
e AS (SELECT c.k, zl.flag FROM c LEFT JOIN zl ON c.k = zl.k)
SELECT (SELECT count(*) FROM nf) AS new_files,
       (SELECT count(*) FROM b) AS raw_rows,
       (SELECT count(*) FROM c) AS clean_rows,
       (SELECT count(*) FROM e) AS enriched_rows,
       (SELECT count(flag) FROM e) AS classified_rows
"""
