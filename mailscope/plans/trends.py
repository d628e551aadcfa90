"""Rates over time, weighted by volume, and split into product mix and service.

Each query first reduces the lines to a measure state per group, and joins the
week that a file measures to that, so lines are read once and never moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import as_percent
from mailscope.operators.aggregates import measure_state, rollup_state, state_mean
from mailscope.plans.enriched_sql import ENRICHED_ROWS_SQL
from mailscope.plans.reports import enriched_rows
from mailscope.schemas import RURAL, URBAN
from mailscope.sources.tables import TableSet


def weekly_state(enriched: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure state per measured week and ``keys``.

    ``periods`` has a file's ``path`` and the ``week_start`` it measures. The week
    is NULL for files without one.
    """
    per_file = measure_state(enriched, ["source_file", *keys])
    weeks = periods.select(F.col("path").alias("source_file"), "week_start")
    return rollup_state(per_file.join(weeks, "source_file", "left"), ["week_start", *keys])


def on_time_trend(enriched: DataFrame, periods: DataFrame) -> DataFrame:
    """On-time percent per measured week and class, and its change since the class's latest earlier week.

    The first week of a class has no change, nor have lines without a week.
    """
    weeks = weekly_state(enriched, periods, ["rural_urban"]).select(
        "week_start",
        "rural_urban",
        "records",
        as_percent(state_mean("score")).alias("on_time_pct"),
        state_mean("avg_days_to_delr").alias("avg_days"),
    )
    dated = F.col("week_start").isNotNull()
    before = F.lag("on_time_pct").over(Window.partitionBy("rural_urban", dated).orderBy("week_start"))
    return weeks.withColumn("change_pct", F.when(dated, F.col("on_time_pct") - before))


ON_TIME_TREND_SQL = ENRICHED_ROWS_SQL + """
, weeks AS (
  SELECT p.week_start, e.rural_urban, count(*) AS records, 100 * avg(e.score) AS on_time_pct,
         avg(e.avg_days_to_delr) AS avg_days
  FROM enriched e LEFT JOIN extract_periods p ON p.path = e.source_file
  GROUP BY p.week_start, e.rural_urban
)
SELECT w.*, w.on_time_pct - (
         SELECT arg_max(o.on_time_pct, o.week_start) FROM weeks o
         WHERE o.week_start < w.week_start AND o.rural_urban IS NOT DISTINCT FROM w.rural_urban) AS change_pct
FROM weeks w
"""


def on_time_trend_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return on_time_trend(enriched_rows(spark, folder), TableSet(spark, folder).extract_periods)


def volume_weighted_rates(enriched: DataFrame, periods: DataFrame, volumes: DataFrame) -> DataFrame:
    """On-time percent per class, weighted by pieces mailed and plain.

    ``volumes`` gives the pieces of a cell: a week, district and product. All
    lines of a cell share its pieces equally, whatever their class; lines of
    cells without pieces have no weight.
    """
    cell = ["week_start", "orgn_dist_name", "prodt"]
    groups = weekly_state(enriched, periods, [*cell[1:], "rural_urban"])
    sizes = groups.groupBy(*cell).agg(F.sum("records").alias("lines"))
    weights = sizes.join(volumes.where("pieces > 0"), cell).select(*cell, (F.col("pieces") / F.col("lines")).alias("each"))
    rated = groups.join(weights, cell, "left")
    weighted = F.col("each").isNotNull()
    totals = rated.groupBy("rural_urban").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(weighted, F.col("records")).otherwise(0)).alias("weighted_records"),
        F.coalesce(F.sum(F.col("each") * F.col("records")), F.lit(0.0)).alias("pieces"),
        F.sum(F.col("each") * F.col("score_sum")).alias("on_time_pieces"),
        F.sum("score_sum").alias("score_sum"),
    )
    return totals.select(
        "rural_urban", "records", "weighted_records", "pieces",
        as_percent(F.try_divide("on_time_pieces", "pieces")).alias("weighted_pct"),
        as_percent(F.col("score_sum") / F.col("records")).alias("plain_pct"),
    )


VOLUME_WEIGHTED_RATES_SQL = ENRICHED_ROWS_SQL + """
, dated AS (SELECT e.*, p.week_start FROM enriched e LEFT JOIN extract_periods p ON p.path = e.source_file),
shared AS (
  SELECT d.rural_urban, d.score,
         v.pieces / count(*) OVER (PARTITION BY d.week_start, d.orgn_dist_name, d.prodt) AS share
  FROM dated d LEFT JOIN mail_volumes v
    ON v.week_start = d.week_start AND v.orgn_dist_name = d.orgn_dist_name AND v.prodt = d.prodt AND v.pieces > 0
)
SELECT rural_urban, count(*) AS records, count(share) AS weighted_records, coalesce(sum(share), 0.0) AS pieces,
       100 * sum(share * score) / sum(share) AS weighted_pct, 100 * avg(score) AS plain_pct
FROM shared GROUP BY rural_urban
"""


def volume_weighted_rates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return volume_weighted_rates(enriched_rows(spark, folder), t.extract_periods, t.mail_volumes)


def rural_gap_by_product_mix(enriched: DataFrame) -> DataFrame:
    """Each product's part in the gap between the rural and the urban on-time percent.

    ``mix_effect`` comes from the product's share of each class's lines, and
    ``rate_effect`` from its rates; together, over all products, they add up to
    the whole gap. A product of one class only differs in mix alone. If either
    class has no lines there is no gap, and that class's shares and all effects
    are NULL.
    """
    classes = {"rural": RURAL, "urban": URBAN}
    state = measure_state(enriched.where(F.col("rural_urban").isin(RURAL, URBAN)), ["prodt", "rural_urban"])

    def of(name: str, column: str) -> Column:
        return F.sum(F.when(F.col("rural_urban") == classes[name], F.col(column)))

    products = state.groupBy("prodt").agg(*[of(n, c).alias(f"{n}_{c}") for n in classes for c in ("records", "score_sum")])
    totals = {n: state.where(F.col("rural_urban") == v).agg(F.sum("records")).scalar() for n, v in classes.items()}
    shares = {
        f"{n}_share": F.when(totals[n].isNotNull(), F.coalesce(F.col(f"{n}_records"), F.lit(0)) / totals[n]) for n in classes
    }
    rates = {f"{n}_pct": as_percent(F.col(f"{n}_score_sum") / F.col(f"{n}_records")) for n in classes}
    rural, urban = F.coalesce("rural_pct", "urban_pct"), F.coalesce("urban_pct", "rural_pct")
    return products.withColumns(shares | rates).select(
        "prodt", *shares, *rates,
        ((F.col("rural_share") - F.col("urban_share")) * (rural + urban) / 2).alias("mix_effect"),
        ((rural - urban) * (F.col("rural_share") + F.col("urban_share")) / 2).alias("rate_effect"),
    )


RURAL_GAP_BY_PRODUCT_MIX_SQL = ENRICHED_ROWS_SQL + """
, products AS (
  SELECT prodt, count(*) FILTER (WHERE rural_urban = 'Yes') AS r, count(*) FILTER (WHERE rural_urban = 'No') AS u,
         100 * avg(score) FILTER (WHERE rural_urban = 'Yes') AS rp,
         100 * avg(score) FILTER (WHERE rural_urban = 'No') AS up
  FROM enriched WHERE rural_urban IN ('Yes', 'No') GROUP BY prodt
),
shares AS (
  SELECT prodt, r / nullif(sum(r) OVER (), 0) AS rs, u / nullif(sum(u) OVER (), 0) AS us, rp, up FROM products
)
SELECT prodt, rs AS rural_share, us AS urban_share, rp AS rural_pct, up AS urban_pct,
       (rs - us) * (coalesce(rp, up) + coalesce(up, rp)) / 2 AS mix_effect,
       (coalesce(rp, up) - coalesce(up, rp)) * (rs + us) / 2 AS rate_effect
FROM shares
"""


def rural_gap_by_product_mix_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rural_gap_by_product_mix(enriched_rows(spark, folder))


def service_breaks(enriched: DataFrame, periods: DataFrame, tie: float = 1e-9) -> DataFrame:
    """The week in which the on-time rate of each district and class shifted most, with its level before and after.

    The break is the week whose start best splits the group's lines into two with
    a mean each, by least squares; the earliest of splits within ``tie`` of the
    best. Groups with lines in one week only have none. Only weekly sums are
    compared, so the windows hold one row per week.
    """
    group = ["orgn_dist_name", "rural_urban"]
    finite = enriched.where(F.abs("score") < float("inf"))
    weeks = weekly_state(finite, periods, group).where("week_start IS NOT NULL")
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = weeks.select(
        *group, F.col("week_start").alias("break_week"),
        F.sum("records").over(earlier).alias("records_before"), F.sum("score_sum").over(earlier).alias("sum_before"),
        F.sum("records").over(whole).alias("n"), F.sum("score_sum").over(whole).alias("total"),
    ).where("records_before IS NOT NULL").withColumn("records_after", F.col("n") - F.col("records_before"))
    # By how much two means lower the sum of squares below that of one mean.
    shift = F.col("sum_before") - F.col("records_before") * F.col("total") / F.col("n")
    gained = splits.withColumn("gain", shift * shift * (1 / F.col("records_before") + 1 / F.col("records_after")))
    best = gained.withColumn("best", F.max("gain").over(whole)).where(F.col("gain") >= F.col("best") - tie)
    values = ["break_week", "records_before", "records_after", "sum_before", "total"]
    first = best.groupBy(*group).agg(F.min(F.struct(*values)).alias("first")).select(*group, "first.*")
    before = as_percent(F.col("sum_before") / F.col("records_before"))
    after = as_percent((F.col("total") - F.col("sum_before")) / F.col("records_after"))
    return first.select(*group, *values[:3], before.alias("before_pct"), after.alias("after_pct"),
                        (after - before).alias("change_pct"))


SERVICE_BREAKS_SQL = ENRICHED_ROWS_SQL + """
, dated AS (
  SELECT e.orgn_dist_name, e.rural_urban, e.score, p.week_start
  FROM enriched e JOIN extract_periods p ON p.path = e.source_file
  WHERE p.week_start IS NOT NULL AND isfinite(e.score)
),
splits AS (
  SELECT w.orgn_dist_name, w.rural_urban, w.week_start AS break_week,
         count(*) FILTER (WHERE d.week_start < w.week_start) AS records_before,
         count(*) FILTER (WHERE d.week_start >= w.week_start) AS records_after,
         100 * avg(d.score) FILTER (WHERE d.week_start < w.week_start) AS before_pct,
         100 * avg(d.score) FILTER (WHERE d.week_start >= w.week_start) AS after_pct,
         records_before * var_pop(d.score) FILTER (WHERE d.week_start < w.week_start)
           + records_after * var_pop(d.score) FILTER (WHERE d.week_start >= w.week_start) AS squares
  FROM (SELECT DISTINCT orgn_dist_name, rural_urban, week_start FROM dated) w
  JOIN dated d ON d.orgn_dist_name IS NOT DISTINCT FROM w.orgn_dist_name
              AND d.rural_urban IS NOT DISTINCT FROM w.rural_urban
  GROUP BY w.orgn_dist_name, w.rural_urban, w.week_start
),
ranked AS (
  SELECT *, min(squares) OVER (PARTITION BY orgn_dist_name, rural_urban) AS least FROM splits WHERE records_before > 0
)
SELECT orgn_dist_name, rural_urban, break_week, records_before, records_after, before_pct, after_pct,
       after_pct - before_pct AS change_pct
FROM ranked WHERE squares <= least + 1e-9
QUALIFY row_number() OVER (PARTITION BY orgn_dist_name, rural_urban ORDER BY break_week) = 1
"""


def service_breaks_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return service_breaks(enriched_rows(spark, folder), TableSet(spark, folder).extract_periods)
