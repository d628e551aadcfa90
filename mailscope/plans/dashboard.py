"""Dashboard figures from the stored summaries.

The dashboard reads the three stored summaries (class, district, product)
and derives headline figures, chart rows and rankings from them. These are
small tables (one row per group), so every query here is cheap; they are
still plain DataFrame plans so the same code serves a summary of any size.
A value needed beside every row (the overall rural rate) is a scalar
subquery, not a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.display import caption_text, format_fixed
from mailscope.functions.labels import (
    as_percent,
    class_gap,
    class_label,
    delta_vs_target,
    gap_leader,
    name_prefix,
    scorecard_columns,
)
from mailscope.operators.quality import drop_impossible_rates, drop_unclassified, drop_unscored_groups, only_class
from mailscope.operators.rankings import first_per_key, lowest_n
from mailscope.schemas import DEDUPE_PREFIX_CHARS, RURAL, SHORT_NAME_CHARS, TARGET_PCT, URBAN
from mailscope.sources.tables import TableSet


def _class_figures(class_summary: DataFrame) -> DataFrame:
    """One row: rural and urban percent and days, and the classified total."""
    cls = F.col("rural_urban")
    return class_summary.agg(
        as_percent(F.max(F.when(cls == RURAL, F.col("avg_score")))).alias("r_pct"),
        as_percent(F.max(F.when(cls == URBAN, F.col("avg_score")))).alias("u_pct"),
        F.max(F.when(cls == RURAL, F.col("avg_days"))).alias("r_days"),
        F.max(F.when(cls == URBAN, F.col("avg_days"))).alias("u_days"),
        F.coalesce(F.sum(F.when(cls.isNotNull(), F.col("total_records"))), F.lit(0)).cast("bigint").alias("total"),
    )


def kpi_scorecard(class_summary: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Headline figures: both on-time percents against the target, gap, days, total.

    The rural row is the class exactly 'Yes', the urban row exactly 'No'; a
    missing row makes every figure that uses it NULL. Nothing is rounded.
    """
    f = _class_figures(class_summary)
    return f.select(*scorecard_columns(F.col("r_pct"), F.col("u_pct"), F.col("r_days"), F.col("u_days"), F.col("total"), target))


_CLASS_FIGURES_SQL = """
WITH f AS (
  SELECT max(avg_score) FILTER (WHERE rural_urban = 'Yes') * 100 AS r,
         max(avg_score) FILTER (WHERE rural_urban = 'No') * 100 AS u,
         max(avg_days) FILTER (WHERE rural_urban = 'Yes') AS rd,
         max(avg_days) FILTER (WHERE rural_urban = 'No') AS ud,
         CAST(coalesce(sum(total_records) FILTER (WHERE rural_urban IS NOT NULL), 0) AS BIGINT) AS total
  FROM rural_urban_summary
)
"""

KPI_SCORECARD_SQL = _CLASS_FIGURES_SQL + """
SELECT r AS rural_pct, u AS urban_pct, r - 89.0 AS rural_vs_target, u - 89.0 AS urban_vs_target,
       abs(r - u) AS gap_pct,
       CASE WHEN r > u THEN 'Rural higher' WHEN r <= u THEN 'Urban higher' END AS gap_leader,
       rd AS rural_days, rd - ud AS days_vs_urban, total AS total_records
FROM f
"""


def kpi_scorecard_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_scorecard(TableSet(spark, folder).rural_urban_summary)


def kpi_display_strings(class_summary: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """The headline figures as the dashboard displays them, rounded half to even."""
    f = _class_figures(class_summary)
    r, u, rd, ud, total = (F.col(c) for c in ("r_pct", "u_pct", "r_days", "u_days", "total"))
    return f.select(
        F.concat(format_fixed(r, 1), F.lit("%")).alias("rural_rate"),
        F.concat(format_fixed(delta_vs_target(r, target), 1), F.lit("% vs FY26 Target")).alias("rural_delta"),
        F.concat(format_fixed(u, 1), F.lit("%")).alias("urban_rate"),
        F.concat(format_fixed(delta_vs_target(u, target), 1), F.lit("% vs FY26 Target")).alias("urban_delta"),
        F.concat(format_fixed(class_gap(r, u), 1), F.lit("%")).alias("gap"),
        gap_leader(r, u).alias("gap_leader"),
        format_fixed(rd, 2).alias("rural_days"),
        F.concat(format_fixed(rd - ud, 2), F.lit(" vs Urban")).alias("days_delta"),
        F.concat(format_fixed(total / F.lit(1e6), 0), F.lit("M")).alias("total_millions"),
        caption_text(total).alias("caption"),
    )


KPI_DISPLAY_STRINGS_SQL = _CLASS_FIGURES_SQL + """
SELECT printf('%.1f', r) || '%' AS rural_rate,
       printf('%.1f', r - 89.0) || '% vs FY26 Target' AS rural_delta,
       printf('%.1f', u) || '%' AS urban_rate,
       printf('%.1f', u - 89.0) || '% vs FY26 Target' AS urban_delta,
       printf('%.1f', abs(r - u)) || '%' AS gap,
       CASE WHEN r > u THEN 'Rural higher' WHEN r <= u THEN 'Urban higher' END AS gap_leader,
       printf('%.2f', rd) AS rural_days,
       printf('%.2f', rd - ud) || ' vs Urban' AS days_delta,
       printf('%.0f', total / 1e6) || 'M' AS total_millions,
       'Data loaded: ' || format('{:,}', total) || ' total records analyzed' AS caption
FROM f
"""


def kpi_display_strings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_display_strings(TableSet(spark, folder).rural_urban_summary)


def class_comparison(class_summary: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Labelled class rows for the comparison charts (unclassified row dropped)."""
    return drop_unclassified(class_summary).select(
        "rural_urban",
        class_label("rural_urban").alias("class_label"),
        "total_records",
        as_percent("avg_score").alias("avg_score_pct"),
        "avg_days",
        F.lit(float(target)).alias("target_pct"),
    )


CLASS_COMPARISON_SQL = """
SELECT rural_urban, CASE rural_urban WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' END AS class_label,
       total_records, avg_score * 100 AS avg_score_pct, avg_days, 89.0 AS target_pct
FROM rural_urban_summary WHERE rural_urban IS NOT NULL
"""


def class_comparison_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return class_comparison(TableSet(spark, folder).rural_urban_summary)


def product_comparison(product_summary: DataFrame, chars: int = SHORT_NAME_CHARS) -> DataFrame:
    """Classified product rows with percent, class label and a shortened name."""
    return drop_unclassified(product_summary).select(
        "prodt",
        "rural_urban",
        class_label("rural_urban").alias("class_label"),
        "records",
        as_percent("avg_score").alias("avg_score_pct"),
        name_prefix("prodt", chars).alias("mail_simple"),
    )


PRODUCT_COMPARISON_SQL = """
SELECT prodt, rural_urban, CASE rural_urban WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' END AS class_label,
       records, avg_score * 100 AS avg_score_pct, substring(prodt, 1, 45) AS mail_simple
FROM mailtype_summary WHERE rural_urban IS NOT NULL
"""


def product_comparison_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_comparison(TableSet(spark, folder).mailtype_summary)


def worst_districts_from_summary(
    district_summary: DataFrame, class_summary: DataFrame, n: int = 10, target: float = TARGET_PCT
) -> DataFrame:
    """The ``n`` rural districts with the lowest stored percent (``n`` from 5 to 20).

    Each row carries the overall rural percent of the class summary (not a
    mean of districts) and the target.
    """
    if not 5 <= n <= 20:
        raise ValueError("n runs from 5 to 20")
    rural_avg = only_class(class_summary, RURAL).agg(as_percent(F.max("avg_score"))).scalar()
    kept = only_class(drop_unscored_groups(district_summary), RURAL)
    top = lowest_n(kept, n, [F.asc("avg_score"), F.asc_nulls_first("orgn_dist_name")])
    return top.select(
        "rank",
        "orgn_dist_name",
        "records",
        as_percent("avg_score").alias("avg_score_pct"),
        "avg_days",
        rural_avg.alias("rural_avg_pct"),
        F.lit(float(target)).alias("target_pct"),
    )


WORST_DISTRICTS_FROM_SUMMARY_SQL = """
SELECT row_number() OVER (ORDER BY avg_score, orgn_dist_name NULLS FIRST) AS rank,
       orgn_dist_name, records, avg_score * 100 AS avg_score_pct, avg_days,
       (SELECT max(avg_score) * 100 FROM rural_urban_summary WHERE rural_urban = 'Yes') AS rural_avg_pct,
       89.0 AS target_pct
FROM district_summary
WHERE avg_score IS NOT NULL AND rural_urban = 'Yes'
ORDER BY avg_score, orgn_dist_name NULLS FIRST LIMIT 10
"""


def worst_districts_from_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return worst_districts_from_summary(t.district_summary, t.rural_urban_summary)


def worst_products(per_product: DataFrame, n: int = 10, prefix: int = DEDUPE_PREFIX_CHARS) -> DataFrame:
    """Rank the lowest products, one per name prefix, ignoring means above 100%.

    ``per_product`` has ``prodt, records, avg_score_pct``. In this order:
    drop percents above 100 (a NULL percent drops too), cut the name to
    ``prefix`` characters, keep the lowest product per prefix (ties to the
    smaller name, so the worst variant survives), then rank the ``n`` lowest.
    """
    kept = drop_impossible_rates(per_product).withColumn("mail_short", name_prefix("prodt", prefix))
    best = first_per_key(kept, "mail_short", [F.asc("avg_score_pct"), F.asc_nulls_first("prodt")])
    top = lowest_n(best, n, [F.asc("avg_score_pct"), F.asc_nulls_first("mail_short")])
    return top.select("rank", "mail_short", "prodt", "records", "avg_score_pct")


def worst_rural_products(product_summary: DataFrame, n: int = 10, prefix: int = DEDUPE_PREFIX_CHARS) -> DataFrame:
    """The ``n`` rural products with the lowest stored percent, one per name prefix."""
    rural = only_class(product_summary, RURAL).select(
        "prodt", "records", as_percent("avg_score").alias("avg_score_pct")
    )
    return worst_products(rural, n, prefix)


WORST_RURAL_PRODUCTS_SQL = """
WITH k AS (
  SELECT prodt, records, avg_score * 100 AS avg_score_pct, substring(prodt, 1, 50) AS mail_short
  FROM mailtype_summary WHERE rural_urban = 'Yes' AND avg_score * 100 <= 100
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


def worst_rural_products_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return worst_rural_products(TableSet(spark, folder).mailtype_summary)


def classified_total(class_summary: DataFrame) -> DataFrame:
    """Stored record total after the unclassified row is dropped, and the rows counted."""
    kept = drop_unclassified(class_summary)
    return kept.agg(
        F.coalesce(F.sum("total_records"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("class_rows"),
    )


CLASSIFIED_TOTAL_SQL = """
SELECT CAST(coalesce(sum(total_records), 0) AS BIGINT) AS total_records, count(*) AS class_rows
FROM rural_urban_summary WHERE rural_urban IS NOT NULL
"""


def classified_total_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return classified_total(TableSet(spark, folder).rural_urban_summary)


def measure_range(class_summary: DataFrame, district_summary: DataFrame) -> DataFrame:
    """Chart ranges: min and max classified days, and the lowest rural district percent."""
    worst = only_class(district_summary, RURAL).agg(as_percent(F.min("avg_score"))).scalar()
    days = drop_unclassified(class_summary).agg(
        F.min("avg_days").alias("days_min"), F.max("avg_days").alias("days_max")
    )
    return days.select("days_min", "days_max", worst.alias("worst_district_pct"))


MEASURE_RANGE_SQL = """
SELECT min(avg_days) AS days_min, max(avg_days) AS days_max,
       (SELECT min(avg_score) * 100 FROM district_summary WHERE rural_urban = 'Yes') AS worst_district_pct
FROM rural_urban_summary WHERE rural_urban IS NOT NULL
"""


def measure_range_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return measure_range(t.rural_urban_summary, t.district_summary)


def stored_summary_totals(
    class_summary: DataFrame, district_summary: DataFrame, product_summary: DataFrame
) -> DataFrame:
    """Per class value, the record totals of the three summaries and whether they agree."""
    stacked = (
        class_summary.select("rural_urban", F.lit("class").alias("_t"), F.col("total_records").alias("_n"))
        .unionByName(district_summary.select("rural_urban", F.lit("district").alias("_t"), F.col("records").alias("_n")))
        .unionByName(product_summary.select("rural_urban", F.lit("product").alias("_t"), F.col("records").alias("_n")))
    )
    t = F.col("_t")
    totals = stacked.groupBy("rural_urban").agg(
        F.sum(F.when(t == "class", F.col("_n"))).cast("bigint").alias("class_total"),
        F.sum(F.when(t == "district", F.col("_n"))).cast("bigint").alias("district_total"),
        F.sum(F.when(t == "product", F.col("_n"))).cast("bigint").alias("product_total"),
    )
    c, d, p = F.col("class_total"), F.col("district_total"), F.col("product_total")
    agree = F.coalesce((c == d) & (d == p), F.lit(False))
    return totals.select("rural_urban", "class_total", "district_total", "product_total", agree.alias("consistent"))


STORED_SUMMARY_TOTALS_SQL = """
WITH s AS (
  SELECT rural_urban, 'class' AS t, total_records AS n FROM rural_urban_summary
  UNION ALL SELECT rural_urban, 'district', records FROM district_summary
  UNION ALL SELECT rural_urban, 'product', records FROM mailtype_summary
),
g AS (
  SELECT rural_urban,
         CAST(sum(n) FILTER (WHERE t = 'class') AS BIGINT) AS class_total,
         CAST(sum(n) FILTER (WHERE t = 'district') AS BIGINT) AS district_total,
         CAST(sum(n) FILTER (WHERE t = 'product') AS BIGINT) AS product_total
  FROM s GROUP BY rural_urban
)
SELECT *, coalesce(class_total = district_total AND district_total = product_total, false) AS consistent
FROM g
"""


def stored_summary_totals_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return stored_summary_totals(t.rural_urban_summary, t.district_summary, t.mailtype_summary)


def impossible_product_rates(product_summary: DataFrame) -> DataFrame:
    """Stored product groups whose mean on-time rate exceeds 100%, for correction."""
    return product_summary.where(F.col("avg_score") > 1).select(
        "prodt", "rural_urban", "records", as_percent("avg_score").alias("avg_score_pct")
    )


IMPOSSIBLE_PRODUCT_RATES_SQL = """
SELECT prodt, rural_urban, records, avg_score * 100 AS avg_score_pct
FROM mailtype_summary WHERE avg_score > 1
"""


def impossible_product_rates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return impossible_product_rates(TableSet(spark, folder).mailtype_summary)
