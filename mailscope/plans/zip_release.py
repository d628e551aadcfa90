"""A new release of the rural/urban ZIP list, applied to all earlier mail.

The state is kept per origin ZIP as written, before any class is given. It has a
row for each district, product and ZIP that occur together, however many lines
there are, and any ZIP list can be applied to it when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators.aggregates import (
    class_summary_from_state,
    district_summary_from_state,
    measure_state,
    product_summary_from_state,
)
from mailscope.operators.classify import classify_origin
from mailscope.operators.quality import keep_reliable
from mailscope.plans.enriched_sql import ENRICHED_ROWS_SQL
from mailscope.plans.export import export_summaries
from mailscope.session import new_run_dir
from mailscope.sources.extracts import normalize_lines
from mailscope.sources.tables import TableSet

ZIP_STATE_KEYS = ("orgn_dist_name", "prodt", "orgn_zip_5")


def zip_state(lines: DataFrame) -> DataFrame:
    """Measure state of the reliable lines per district, product and origin ZIP; states add up like any other."""
    return measure_state(normalize_lines(keep_reliable(lines)), ZIP_STATE_KEYS)


def export_under(state: DataFrame, zips: DataFrame, out: str) -> None:
    """Write the class, district and product summaries of a ZIP state under a ZIP list, as CSV folders."""
    classed = classify_origin(state, zips)
    export_summaries({
        "rural_urban_summary": class_summary_from_state(classed),
        "district_summary": district_summary_from_state(classed),
        "mailtype_summary": product_summary_from_state(classed),
    }, out)


def zip_list_changes(state: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Each district's figures by class under the new ZIP list, beside count and rate under the old one.

    A group that only one list gives has a count of 0 and no means under the other.
    """
    keys = ["orgn_dist_name", "rural_urban"]
    sides = [district_summary_from_state(classify_origin(state, zips)).withColumn("_new", F.lit(is_new))
             for zips, is_new in ((new, True), (old, False))]

    def side(is_new: bool, column: str):
        return F.max(F.when(F.col("_new") == is_new, F.col(column)))

    return sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.coalesce(side(True, "records"), F.lit(0)).alias("records"),
        side(True, "avg_score").alias("avg_score"),
        side(True, "avg_days").alias("avg_days"),
        F.coalesce(side(False, "records"), F.lit(0)).alias("old_records"),
        side(False, "avg_score").alias("old_score"),
    )


ZIP_LIST_CHANGES_SQL = ENRICHED_ROWS_SQL + """
, new_list AS (
  SELECT CASE WHEN regexp_full_match(zip_code, '[0-9]{1,5}') THEN lpad(zip_code, 5, '0') ELSE zip_code END AS zip_key,
         forhp_rural_approximation AS flag
  FROM zip_classes_update
),
both_lists AS (
  SELECT orgn_dist_name, rural_urban, score, avg_days_to_delr, false AS new FROM enriched
  UNION ALL
  SELECT c.orgn_dist_name, z.flag, c.score, c.avg_days_to_delr, true
  FROM clean c LEFT JOIN new_list z ON c.orgn_key = z.zip_key
)
SELECT orgn_dist_name, rural_urban, count(*) FILTER (WHERE new) AS records, avg(score) FILTER (WHERE new) AS avg_score,
       avg(avg_days_to_delr) FILTER (WHERE new) AS avg_days, count(*) FILTER (WHERE NOT new) AS old_records,
       avg(score) FILTER (WHERE NOT new) AS old_score
FROM both_lists GROUP BY orgn_dist_name, rural_urban
"""


def apply_new_zip_list_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the state of a table folder, write its summaries under the new list, and compare the two lists."""
    t, run = TableSet(spark, folder), new_run_dir(spark, "zip-release")
    zip_state(t.measurements).write.parquet(f"{run}/state")
    state = spark.read.parquet(f"{run}/state")
    export_under(state, t.zip_classes_update, f"{run}/results")
    return zip_list_changes(state, t.zip_classes, t.zip_classes_update)
