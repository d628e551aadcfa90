"""Replay the pairwise refresh once per landing day.

The pairwise merge weighs each batch as much as all history, so its answer
depends on how files were batched. Replaying one refresh per UTC landing
day, in date order, from the stored state shows how far that drifts from an
exact summary.

The replay does not run a refresh per day: one scan of the new files' lines
computes every day's batch summary per class at once (a group by day and
class), and the merges are then folded per class in day order
(``operators.merge.replay_pairwise``). Each class's fold holds one entry per
landing day with data, bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators.classify import enrich
from mailscope.operators.filesets import extract_files, lines_of_files, unseen_files
from mailscope.operators.merge import replay_pairwise
from mailscope.plans.enriched_sql import ENRICHED_ROWS_SQL
from mailscope.sources.tables import TableSet

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def _daily_batches(ledger: DataFrame, listing: DataFrame, lines: DataFrame, zips: DataFrame) -> DataFrame:
    """Enriched lines of the files not in the ledger, each with its file's UTC landing day."""
    pending = unseen_files(extract_files(listing), ledger).select(
        F.col("path").alias("source_file"), utc_day("modified_at").alias("landing_day")
    )
    return enrich(lines_of_files(lines, pending, "inner"), zips)


def daily_pairwise_replay(
    class_state: DataFrame, ledger: DataFrame, listing: DataFrame, lines: DataFrame, zips: DataFrame
) -> DataFrame:
    """The class summary after one pairwise refresh per landing day, in day order."""
    per_day = _daily_batches(ledger, listing, lines, zips).groupBy("landing_day", "rural_urban").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg("score").alias("avg_score"),
        F.avg("avg_days_to_delr").alias("avg_days"),
        F.avg("score_plus_1").alias("avg_score_plus_1"),
    )
    return replay_pairwise(
        class_state,
        per_day,
        keys=["rural_urban"],
        count_col="total_records",
        mean_cols=["avg_score", "avg_days", "avg_score_plus_1"],
        order_col="landing_day",
    )


def daily_pairwise_district_replay(
    district_state: DataFrame, ledger: DataFrame, listing: DataFrame, lines: DataFrame, zips: DataFrame
) -> DataFrame:
    """The district-by-class summary after one pairwise refresh per landing day, in day order."""
    keys = ["orgn_dist_name", "rural_urban"]
    per_day = _daily_batches(ledger, listing, lines, zips).groupBy("landing_day", *keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("score").alias("avg_score"),
        F.avg("avg_days_to_delr").alias("avg_days"),
    )
    return replay_pairwise(
        district_state, per_day, keys=keys, count_col="records", mean_cols=["avg_score", "avg_days"],
        order_col="landing_day",
    )


def daily_pairwise_refresh_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return daily_pairwise_replay(t.rural_urban_summary, t.processed_files, t.landed_files, t.measurements, t.zip_classes)


def daily_pairwise_district_refresh_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return daily_pairwise_district_replay(
        t.district_summary, t.processed_files, t.landed_files, t.measurements, t.zip_classes
    )


# The same result in closed form: folding pairwise means halves every earlier
# value at each merge, so per class and measure, with the non-null values
# listed in order (stored value first), the value followed by r others weighs
# 2^-(r+1), except the first, which weighs 2^-r.
def _weighted(measure: str, alias: str) -> str:
    return f"""
{alias} AS (
  SELECT rural_urban, sum({measure} * pow(2.0, -(r + 1 - f))) AS v FROM (
    SELECT rural_urban, {measure},
           row_number() OVER (PARTITION BY rural_urban ORDER BY day DESC) - 1 AS r,
           CASE WHEN row_number() OVER (PARTITION BY rural_urban ORDER BY day) = 1 THEN 1 ELSE 0 END AS f
    FROM events WHERE {measure} IS NOT NULL)
  GROUP BY rural_urban
)"""


DAILY_PAIRWISE_REFRESH_SQL = ENRICHED_ROWS_SQL + """
, new_files AS (
  SELECT path, CAST(floor(epoch_us(modified_at) / 86400000000.0) AS BIGINT) AS day FROM landed_files
  WHERE NOT contains(path, '/') AND starts_with(path, 'extract') AND ends_with(path, '.gz')
    AND path NOT IN (SELECT path FROM processed_files)
),
daily AS (
  SELECT n.day, e.rural_urban, count(*) AS cnt, avg(e.score) AS m1, avg(e.avg_days_to_delr) AS m2,
         avg(e.score_plus_1) AS m3
  FROM enriched e JOIN new_files n ON e.source_file = n.path GROUP BY n.day, e.rural_urban
),
events AS (
  SELECT rural_urban, -1 AS day, total_records AS cnt, avg_score AS m1, avg_days AS m2,
         avg_score_plus_1 AS m3
  FROM rural_urban_summary
  UNION ALL SELECT rural_urban, day, cnt, m1, m2, m3 FROM daily
),
counts AS (SELECT rural_urban, CAST(sum(cnt) AS BIGINT) AS total_records FROM events GROUP BY rural_urban),
""" + ",".join(_weighted(m, a) for m, a in (("m1", "w1"), ("m2", "w2"), ("m3", "w3"))) + """
SELECT c.rural_urban, c.total_records, w1.v AS avg_score, w2.v AS avg_days, w3.v AS avg_score_plus_1
FROM counts c
LEFT JOIN w1 ON c.rural_urban IS NOT DISTINCT FROM w1.rural_urban
LEFT JOIN w2 ON c.rural_urban IS NOT DISTINCT FROM w2.rural_urban
LEFT JOIN w3 ON c.rural_urban IS NOT DISTINCT FROM w3.rural_urban
"""


def _weighted_keyed(measure: str, alias: str, keys: str) -> str:
    return f"""
{alias} AS (
  SELECT {keys}, sum({measure} * pow(2.0, -(r + 1 - f))) AS v FROM (
    SELECT {keys}, {measure},
           row_number() OVER (PARTITION BY {keys} ORDER BY day DESC) - 1 AS r,
           CASE WHEN row_number() OVER (PARTITION BY {keys} ORDER BY day) = 1 THEN 1 ELSE 0 END AS f
    FROM events WHERE {measure} IS NOT NULL)
  GROUP BY {keys}
)"""


_SAME_DISTRICT = (
    "c.orgn_dist_name IS NOT DISTINCT FROM {w}.orgn_dist_name AND c.rural_urban IS NOT DISTINCT FROM {w}.rural_urban"
)

DAILY_PAIRWISE_DISTRICT_REFRESH_SQL = ENRICHED_ROWS_SQL + """
, new_files AS (
  SELECT path, CAST(floor(epoch_us(modified_at) / 86400000000.0) AS BIGINT) AS day FROM landed_files
  WHERE NOT contains(path, '/') AND starts_with(path, 'extract') AND ends_with(path, '.gz')
    AND path NOT IN (SELECT path FROM processed_files)
),
daily AS (
  SELECT n.day, e.orgn_dist_name, e.rural_urban, count(*) AS cnt, avg(e.score) AS m1,
         avg(e.avg_days_to_delr) AS m2
  FROM enriched e JOIN new_files n ON e.source_file = n.path GROUP BY n.day, e.orgn_dist_name, e.rural_urban
),
events AS (
  SELECT orgn_dist_name, rural_urban, -1 AS day, records AS cnt, avg_score AS m1, avg_days AS m2
  FROM district_summary
  UNION ALL SELECT orgn_dist_name, rural_urban, day, cnt, m1, m2 FROM daily
),
counts AS (
  SELECT orgn_dist_name, rural_urban, CAST(sum(cnt) AS BIGINT) AS records FROM events
  GROUP BY orgn_dist_name, rural_urban
),
""" + ",".join(_weighted_keyed(m, a, "orgn_dist_name, rural_urban") for m, a in (("m1", "w1"), ("m2", "w2"))) + f"""
SELECT c.orgn_dist_name, c.rural_urban, c.records, w1.v AS avg_score, w2.v AS avg_days
FROM counts c
LEFT JOIN w1 ON {_SAME_DISTRICT.format(w="w1")}
LEFT JOIN w2 ON {_SAME_DISTRICT.format(w="w2")}
"""
