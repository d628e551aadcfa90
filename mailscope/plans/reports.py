"""Reports over the cleaned, classified measurement lines.

Each report is a function of the enriched rows (``operators.classify.enrich``) and a
``*_from_tables(spark, folder)`` job that reads the tables of a folder. Every
report is one scan of the lines with the ZIP list broadcast, followed by a
partial and a final aggregate; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.labels import (
    as_percent,
    class_gap,
    class_label,
    delta_vs_target,
    gap_leader,
    scorecard_columns,
)
from mailscope.operators.aggregates import (
    class_summary,
    district_summary,
    product_summary,
    rural_district_summary,
    summarize,
)
from mailscope.operators.classify import classify_destination, enrich
from mailscope.operators.quality import only_class
from mailscope.operators.rankings import lowest_n
from mailscope.plans.dashboard import worst_products
from mailscope.plans.enriched_sql import ENRICHED_ROWS_SQL
from mailscope.schemas import (
    RECEIVING_LABEL,
    RURAL,
    SENDING_LABEL,
    TARGET_PCT,
    URBAN,
)
from mailscope.sources.tables import TableSet


def enriched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, classified lines of a table folder."""
    t = TableSet(spark, folder)
    return enrich(t.measurements, t.zip_classes)


def lane_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines with the destination ZIP's class in ``dest_class``."""
    t = TableSet(spark, folder)
    return classify_destination(enrich(t.measurements, t.zip_classes), t.zip_classes)


# --- class, product and district reports of the full run --------------------

def class_report(enriched: DataFrame) -> DataFrame:
    """Row count and mean on-time rate, days and next-day rate per class, NULL class first."""
    return class_summary(enriched).orderBy(F.asc_nulls_first("rural_urban"))


CLASS_REPORT_SQL = ENRICHED_ROWS_SQL + """
SELECT rural_urban, count(*) AS total_records, avg(score) AS avg_score,
       avg(avg_days_to_delr) AS avg_days, avg(score_plus_1) AS avg_score_plus_1
FROM enriched GROUP BY rural_urban ORDER BY rural_urban NULLS FIRST
"""


def class_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return class_report(enriched_rows(spark, folder))


def product_report(enriched: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` product-and-class groups in name order (alphabetical, not worst)."""
    return lowest_n(
        product_summary(enriched), n, [F.asc_nulls_first("prodt"), F.asc_nulls_first("rural_urban")], rank_col=None
    )


PRODUCT_REPORT_SQL = ENRICHED_ROWS_SQL + """
SELECT prodt, rural_urban, count(*) AS records, avg(score) AS avg_score
FROM enriched GROUP BY prodt, rural_urban
ORDER BY prodt NULLS FIRST, rural_urban NULLS FIRST LIMIT 20
"""


def product_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_report(enriched_rows(spark, folder))


def worst_rural_districts(enriched: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` districts with the lowest mean on-time rate over rural lines; no minimum size."""
    return lowest_n(
        rural_district_summary(enriched),
        n,
        [F.asc("avg_score"), F.asc_nulls_first("orgn_dist_name")],
        rank_col=None,
    )


WORST_RURAL_DISTRICTS_SQL = ENRICHED_ROWS_SQL + """
SELECT orgn_dist_name, count(*) AS records, avg(score) AS avg_score, avg(avg_days_to_delr) AS avg_days
FROM enriched WHERE rural_urban = 'Yes' GROUP BY orgn_dist_name
ORDER BY avg_score, orgn_dist_name NULLS FIRST LIMIT 20
"""


def worst_rural_districts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return worst_rural_districts(enriched_rows(spark, folder))


# --- summaries as the refresh stores them ------------------------------------

PRODUCT_CLASS_SUMMARY_SQL = ENRICHED_ROWS_SQL + """
SELECT prodt, rural_urban, count(*) AS records, avg(score) AS avg_score
FROM enriched GROUP BY prodt, rural_urban
"""


def product_class_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_summary(enriched_rows(spark, folder))


DISTRICT_CLASS_SUMMARY_SQL = ENRICHED_ROWS_SQL + """
SELECT orgn_dist_name, rural_urban, count(*) AS records, avg(score) AS avg_score,
       avg(avg_days_to_delr) AS avg_days
FROM enriched GROUP BY orgn_dist_name, rural_urban
"""


def district_class_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return district_summary(enriched_rows(spark, folder))


RURAL_DISTRICT_SUMMARY_SQL = ENRICHED_ROWS_SQL + """
SELECT orgn_dist_name, count(*) AS records, avg(score) AS avg_score, avg(avg_days_to_delr) AS avg_days
FROM enriched WHERE rural_urban = 'Yes' GROUP BY orgn_dist_name
"""


def rural_district_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rural_district_summary(enriched_rows(spark, folder))


def district_product_summary(enriched: DataFrame) -> DataFrame:
    """Drill-down per district, product and class: ``records, avg_score, avg_days``."""
    return summarize(enriched, ["orgn_dist_name", "prodt", "rural_urban"], "records", ["score", "avg_days_to_delr"])


DISTRICT_PRODUCT_SUMMARY_SQL = ENRICHED_ROWS_SQL + """
SELECT orgn_dist_name, prodt, rural_urban, count(*) AS records, avg(score) AS avg_score,
       avg(avg_days_to_delr) AS avg_days
FROM enriched GROUP BY orgn_dist_name, prodt, rural_urban
"""


def district_product_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return district_product_summary(enriched_rows(spark, folder))


# --- direction: sending (origin) and receiving (destination) ----------------

def _lane_state(lanes: DataFrame) -> DataFrame:
    """Row count and score sum per origin and destination class (one scan)."""
    return lanes.groupBy("rural_urban", "dest_class").agg(
        F.count(F.lit(1)).alias("records"), F.sum("score").alias("score_sum"), F.count("score").alias("score_n")
    )


def _labelled_mean(rows: DataFrame, class_col: str, label_name: str) -> DataFrame:
    labelled = rows.withColumn(label_name, class_label(class_col)).where(F.col(label_name).isNotNull())
    return labelled.groupBy(label_name).agg(F.count(F.lit(1)).alias("records"), F.avg("score").alias("avg_score"))


def origin_summary(enriched: DataFrame) -> DataFrame:
    """Mean on-time rate of mail sent from rural and from urban ZIPs."""
    return _labelled_mean(enriched, "rural_urban", "origin_rural_label")


ORIGIN_SUMMARY_SQL = ENRICHED_ROWS_SQL + """
SELECT CASE rural_urban WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' END AS origin_rural_label,
       count(*) AS records, avg(score) AS avg_score
FROM enriched WHERE rural_urban IN ('Yes', 'No') GROUP BY 1
"""


def origin_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return origin_summary(enriched_rows(spark, folder))


def dest_summary(lanes: DataFrame) -> DataFrame:
    """Mean on-time rate of mail received by rural and by urban ZIPs."""
    return _labelled_mean(lanes, "dest_class", "dest_rural_label")


DEST_SUMMARY_SQL = ENRICHED_ROWS_SQL + """
SELECT CASE dest_class WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' END AS dest_rural_label,
       count(*) AS records, avg(score) AS avg_score
FROM enriched_lanes WHERE dest_class IN ('Yes', 'No') GROUP BY 1
"""


def dest_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return dest_summary(lane_rows(spark, folder))


def sending_vs_receiving(lanes: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """On-time percent by class as sender and as receiver, beside the target.

    One small per-lane aggregate is computed from a single scan; each lane
    row then stands for both directions (exploded into a sending and a
    receiving row), and one more aggregate rolls them up by direction and
    label.
    """
    directions = F.explode(
        F.array(
            F.struct(F.lit(SENDING_LABEL).alias("direction"), class_label("rural_urban").alias("class_label")),
            F.struct(F.lit(RECEIVING_LABEL).alias("direction"), class_label("dest_class").alias("class_label")),
        )
    )
    sides = _lane_state(lanes).select(directions.alias("side"), "records", "score_sum", "score_n")
    rolled = (
        sides.where(F.col("side.class_label").isNotNull())
        .groupBy(F.col("side.direction").alias("direction"), F.col("side.class_label").alias("class_label"))
        .agg(F.sum("records").alias("records"), F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"))
    )
    return rolled.select(
        "direction",
        "class_label",
        "records",
        as_percent(F.try_divide(F.col("score_sum"), F.col("score_n"))).alias("avg_score_pct"),
        F.lit(float(target)).alias("target_pct"),
    )


SENDING_VS_RECEIVING_SQL = ENRICHED_ROWS_SQL + """
SELECT 'Sending (Origin)' AS direction,
       CASE rural_urban WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' END AS class_label,
       count(*) AS records, avg(score) * 100 AS avg_score_pct, 89.0 AS target_pct
FROM enriched_lanes WHERE rural_urban IN ('Yes', 'No') GROUP BY 2
UNION ALL
SELECT 'Receiving (Destination)' AS direction,
       CASE dest_class WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' END AS class_label,
       count(*) AS records, avg(score) * 100 AS avg_score_pct, 89.0 AS target_pct
FROM enriched_lanes WHERE dest_class IN ('Yes', 'No') GROUP BY 2
"""


def sending_vs_receiving_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sending_vs_receiving(lane_rows(spark, folder))


def lane_summary(lanes: DataFrame) -> DataFrame:
    """Per origin class and destination class: row count and the three means."""
    rolled = summarize(lanes, ["rural_urban", "dest_class"], "records", ["score", "avg_days_to_delr", "score_plus_1"])
    return rolled.select(
        F.col("rural_urban").alias("origin_class"),
        "dest_class",
        "records",
        "avg_score",
        "avg_days",
        "avg_score_plus_1",
    )


LANE_SUMMARY_SQL = ENRICHED_ROWS_SQL + """
SELECT rural_urban AS origin_class, dest_class, count(*) AS records, avg(score) AS avg_score,
       avg(avg_days_to_delr) AS avg_days, avg(score_plus_1) AS avg_score_plus_1
FROM enriched_lanes GROUP BY rural_urban, dest_class
"""


def lane_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return lane_summary(lane_rows(spark, folder))


# --- rural against urban side by side ----------------------------------------

def _class_gap(enriched: DataFrame, key: str) -> DataFrame:
    """Rural and urban on-time percent per ``key``, their gap and the leader."""
    cls = F.col("rural_urban")
    rolled = (
        enriched.where(cls.isin(RURAL, URBAN))
        .groupBy(key)
        .agg(
            F.count(F.when(cls == RURAL, F.lit(1))).alias("rural_records"),
            as_percent(F.avg(F.when(cls == RURAL, F.col("score")))).alias("rural_pct"),
            F.count(F.when(cls == URBAN, F.lit(1))).alias("urban_records"),
            as_percent(F.avg(F.when(cls == URBAN, F.col("score")))).alias("urban_pct"),
        )
    )
    return rolled.select(
        key,
        "rural_records",
        "rural_pct",
        "urban_records",
        "urban_pct",
        class_gap("rural_pct", "urban_pct").alias("gap_pct"),
        gap_leader("rural_pct", "urban_pct").alias("gap_leader"),
    )


def district_class_gap(enriched: DataFrame) -> DataFrame:
    return _class_gap(enriched, "orgn_dist_name")


def product_class_gap(enriched: DataFrame) -> DataFrame:
    return _class_gap(enriched, "prodt")


def _class_gap_sql(key: str) -> str:
    return ENRICHED_ROWS_SQL + f"""
, g AS (
  SELECT {key},
         count(*) FILTER (WHERE rural_urban = 'Yes') AS rural_records,
         avg(score) FILTER (WHERE rural_urban = 'Yes') * 100 AS rural_pct,
         count(*) FILTER (WHERE rural_urban = 'No') AS urban_records,
         avg(score) FILTER (WHERE rural_urban = 'No') * 100 AS urban_pct
  FROM enriched WHERE rural_urban IN ('Yes', 'No') GROUP BY {key}
)
SELECT {key}, rural_records, rural_pct, urban_records, urban_pct,
       abs(rural_pct - urban_pct) AS gap_pct,
       CASE WHEN rural_pct > urban_pct THEN 'Rural higher'
            WHEN rural_pct <= urban_pct THEN 'Urban higher' END AS gap_leader
FROM g
"""


DISTRICT_CLASS_GAP_SQL = _class_gap_sql("orgn_dist_name")
PRODUCT_CLASS_GAP_SQL = _class_gap_sql("prodt")


def district_class_gap_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return district_class_gap(enriched_rows(spark, folder))


def product_class_gap_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_class_gap(enriched_rows(spark, folder))


def district_target_gaps(enriched: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Per district and class: percent against the target and against the class overall.

    The class overall rolls up the per-district sums (two rows, one per
    class) and is joined back by class, so the lines are scanned once.
    """
    cls = F.col("rural_urban")
    per_district = (
        enriched.where(cls.isin(RURAL, URBAN))
        .groupBy("orgn_dist_name", "rural_urban")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("score").alias("score_sum"), F.count("score").alias("score_n"))
    )
    per_class = per_district.groupBy("rural_urban").agg(
        as_percent(F.try_divide(F.sum("score_sum"), F.sum("score_n"))).alias("class_pct")
    )
    # At most two rows: the filter above keeps two class values.
    joined = per_district.join(F.broadcast(per_class), "rural_urban")
    pct = as_percent(F.try_divide(F.col("score_sum"), F.col("score_n")))
    return joined.select(
        "orgn_dist_name",
        "rural_urban",
        "records",
        pct.alias("pct"),
        delta_vs_target(pct, target).alias("vs_target"),
        "class_pct",
        (pct - F.col("class_pct")).alias("vs_class"),
    )


DISTRICT_TARGET_GAPS_SQL = ENRICHED_ROWS_SQL + """
, kept AS (SELECT * FROM enriched WHERE rural_urban IN ('Yes', 'No')),
d AS (SELECT orgn_dist_name, rural_urban, count(*) AS records, avg(score) * 100 AS pct
      FROM kept GROUP BY orgn_dist_name, rural_urban),
c AS (SELECT rural_urban, avg(score) * 100 AS class_pct FROM kept GROUP BY rural_urban)
SELECT d.orgn_dist_name, d.rural_urban, d.records, d.pct, d.pct - 89.0 AS vs_target,
       c.class_pct, d.pct - c.class_pct AS vs_class
FROM d JOIN c USING (rural_urban)
"""


def district_target_gaps_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return district_target_gaps(enriched_rows(spark, folder))


# --- headline figures computed from the lines --------------------------------

def kpi_scorecard_fresh(enriched: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Headline rural and urban figures straight from the lines (one global aggregate)."""
    cls = F.col("rural_urban")
    figures = enriched.agg(
        as_percent(F.avg(F.when(cls == RURAL, F.col("score")))).alias("r_pct"),
        as_percent(F.avg(F.when(cls == URBAN, F.col("score")))).alias("u_pct"),
        F.avg(F.when(cls == RURAL, F.col("avg_days_to_delr"))).alias("r_days"),
        F.avg(F.when(cls == URBAN, F.col("avg_days_to_delr"))).alias("u_days"),
        F.count(cls).alias("total"),
    )
    return figures.select(
        *scorecard_columns(F.col("r_pct"), F.col("u_pct"), F.col("r_days"), F.col("u_days"), F.col("total"), target)
    )


KPI_SCORECARD_FRESH_SQL = ENRICHED_ROWS_SQL + """
, f AS (
  SELECT avg(score) FILTER (WHERE rural_urban = 'Yes') * 100 AS r,
         avg(score) FILTER (WHERE rural_urban = 'No') * 100 AS u,
         avg(avg_days_to_delr) FILTER (WHERE rural_urban = 'Yes') AS rd,
         avg(avg_days_to_delr) FILTER (WHERE rural_urban = 'No') AS ud,
         count(rural_urban) AS total
  FROM enriched
)
SELECT r AS rural_pct, u AS urban_pct, r - 89.0 AS rural_vs_target, u - 89.0 AS urban_vs_target,
       abs(r - u) AS gap_pct,
       CASE WHEN r > u THEN 'Rural higher' WHEN r <= u THEN 'Urban higher' END AS gap_leader,
       rd AS rural_days, rd - ud AS days_vs_urban, total AS total_records
FROM f
"""


def kpi_scorecard_fresh_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_scorecard_fresh(enriched_rows(spark, folder))


def worst_rural_products_fresh(enriched: DataFrame, n: int = 10, prefix: int = 50) -> DataFrame:
    """The ``n`` worst rural products, one per name prefix, from the lines.

    Groups whose mean exceeds 100% are dropped; per prefix the lowest group
    survives (ties to the smaller name), then the ``n`` lowest are ranked.
    """
    rural = only_class(enriched, RURAL)
    per_product = rural.groupBy("prodt").agg(
        F.count(F.lit(1)).alias("records"), as_percent(F.avg("score")).alias("avg_score_pct")
    )
    return worst_products(per_product, n, prefix)


WORST_RURAL_PRODUCTS_FRESH_SQL = ENRICHED_ROWS_SQL + """
, p AS (
  SELECT prodt, count(*) AS records, avg(score) * 100 AS avg_score_pct
  FROM enriched WHERE rural_urban = 'Yes' GROUP BY prodt
),
k AS (
  SELECT *, substring(prodt, 1, 50) AS mail_short FROM p WHERE avg_score_pct <= 100
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY mail_short ORDER BY avg_score_pct, prodt NULLS FIRST) AS pick
  FROM k
)
SELECT row_number() OVER (ORDER BY avg_score_pct, mail_short NULLS FIRST) AS rank,
       mail_short, prodt, records, avg_score_pct
FROM best WHERE pick = 1
ORDER BY avg_score_pct, mail_short NULLS FIRST LIMIT 10
"""


def worst_rural_products_fresh_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return worst_rural_products_fresh(enriched_rows(spark, folder))


# --- spread and coverage -----------------------------------------------------

# Relative rank error 1/10000: far inside one percentile point.
QUANTILE_ACCURACY = 10000


def score_quantiles_by_class(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of score per class.

    ``percentile_approx`` keeps a mergeable sketch per task, so the
    percentiles cost one pass and a small shuffle; each result is a score
    that occurs in the class.
    """
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    rolled = enriched.groupBy("rural_urban").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return rolled.select(
        "rural_urban",
        "records",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def score_quantiles_by_class_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return score_quantiles_by_class(enriched_rows(spark, folder))


def over_unity_scores(enriched: DataFrame) -> DataFrame:
    """Product and class groups holding on-time fractions above 1."""
    rolled = enriched.groupBy("prodt", "rural_urban").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("score") > 1, F.lit(1))).alias("over_one"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("avg_score"),
    )
    return rolled.where(F.col("over_one") > 0)


OVER_UNITY_SCORES_SQL = ENRICHED_ROWS_SQL + """
SELECT prodt, rural_urban, count(*) AS records, count(*) FILTER (WHERE score > 1) AS over_one,
       max(score) AS max_score, avg(score) AS avg_score
FROM enriched GROUP BY prodt, rural_urban HAVING count(*) FILTER (WHERE score > 1) > 0
"""


def over_unity_scores_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return over_unity_scores(enriched_rows(spark, folder))
