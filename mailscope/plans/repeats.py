"""The class summary without files that repeat another file's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators.aggregates import class_summary_from_state, measure_state
from mailscope.operators.classify import enrich
from mailscope.operators.filesets import lines_of_files
from mailscope.operators.merge import take_out_exact
from mailscope.operators.repeats import repeated_files
from mailscope.plans.enriched_sql import ENRICHED_ROWS_SQL
from mailscope.session import new_run_dir
from mailscope.sources.tables import TableSet


def without_repeated_files(lines: DataFrame, zips: DataFrame, out: str) -> DataFrame:
    """The class summary over the files that stay, with ``removed_records``: what the others had added.

    The list of removed files, each with the file it repeats, is written to
    ``out``. The summary is taken over all lines once; the removed files' part
    is then taken out of its sums.
    """
    removed = repeated_files(lines, out).select("source_file")
    keys = ["rural_urban"]
    part = measure_state(enrich(lines_of_files(lines, removed), zips), keys)
    left = take_out_exact(measure_state(enrich(lines, zips), keys), part, keys)
    gone = part.select(F.col("rural_urban").alias("class"), F.col("records").alias("removed"))
    summary = class_summary_from_state(left)
    return summary.join(F.broadcast(gone), F.col("rural_urban").eqNullSafe(F.col("class")), "left").select(
        *summary.columns, F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed_records"))


WITHOUT_REPEATED_FILES_SQL = ENRICHED_ROWS_SQL + """
, line_counts AS (
  SELECT source_file, orgn_zip_5, dest_zip_5, orgn_dist_name, prodt, score, score_plus_1, avg_days_to_delr,
         overall_moe, count(*) AS n
  FROM measurements GROUP BY ALL
),
contents AS (
  SELECT source_file, list_sort(list({'a': orgn_zip_5, 'b': dest_zip_5, 'c': orgn_dist_name, 'd': prodt, 'e': score,
         'f': score_plus_1, 'g': avg_days_to_delr, 'h': overall_moe, 'n': n}::VARCHAR)) AS content
  FROM line_counts GROUP BY source_file
),
kept AS (SELECT min(source_file) AS source_file FROM contents GROUP BY content)
SELECT rural_urban, count(*) FILTER (WHERE stays) AS total_records, avg(score) FILTER (WHERE stays) AS avg_score,
       avg(avg_days_to_delr) FILTER (WHERE stays) AS avg_days,
       avg(score_plus_1) FILTER (WHERE stays) AS avg_score_plus_1, count(*) FILTER (WHERE NOT stays) AS removed_records
FROM (SELECT *, source_file IN (SELECT source_file FROM kept) AS stays FROM enriched)
GROUP BY rural_urban
"""


def without_repeated_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return without_repeated_files(t.measurements, t.zip_classes, new_run_dir(spark, "repeated-files"))
