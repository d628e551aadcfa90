"""The reports as roll-ups of the additive measure state.

A line-based report scans every measurement line. At scale a dashboard that
shows twenty figures would scan the lines twenty times. The measure state
(``operators.aggregates.measure_state``: per district, product, origin class
and destination class, a row count and per measure a sum and a non-null
count) is built in one scan, or kept by the exact refresh or the stream, and
holds at most one row per group. Every report below rolls it up instead, so
the lines are read once and each figure costs a small aggregate.

Each function gives the same rows as its line-based namesake in
``plans.reports`` (means agree up to floating-point summation order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.labels import (
    as_percent,
    class_gap,
    class_label,
    delta_vs_target,
    gap_leader,
    scorecard_columns,
)
from mailscope.operators.aggregates import MEANS, STATE_KEYS, measure_state, rollup_state, state_mean
from mailscope.operators.classify import classify_destination, enrich
from mailscope.operators.rankings import lowest_n
from mailscope.plans.dashboard import worst_products
from mailscope.schemas import RECEIVING_LABEL, RURAL, SENDING_LABEL, TARGET_PCT, URBAN
from mailscope.session import new_run_dir
from mailscope.sources.tables import TableSet


def build_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the measure state of a table folder in one scan and write it (default: the shared folder)."""
    t = TableSet(spark, folder)
    state = measure_state(classify_destination(enrich(t.measurements, t.zip_classes), t.zip_classes), STATE_KEYS)
    target = out or new_run_dir(spark, "measure-state")
    state.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _means(state: DataFrame, keys: Sequence[str], count_name: str, measures: Sequence[str]) -> DataFrame:
    rolled = rollup_state(state, keys)
    return rolled.select(
        *keys, F.col("records").alias(count_name), *[state_mean(m).alias(MEANS[m]) for m in measures]
    )


def class_report(state: DataFrame) -> DataFrame:
    return _means(state, ["rural_urban"], "total_records", ["score", "avg_days_to_delr", "score_plus_1"]).orderBy(
        F.asc_nulls_first("rural_urban")
    )


def product_class_summary(state: DataFrame) -> DataFrame:
    return _means(state, ["prodt", "rural_urban"], "records", ["score"])


def product_report(state: DataFrame, n: int = 20) -> DataFrame:
    return lowest_n(product_class_summary(state), n, [F.asc_nulls_first("prodt"), F.asc_nulls_first("rural_urban")],
                    rank_col=None)


def district_class_summary(state: DataFrame) -> DataFrame:
    return _means(state, ["orgn_dist_name", "rural_urban"], "records", ["score", "avg_days_to_delr"])


def district_product_summary(state: DataFrame) -> DataFrame:
    return _means(state, ["orgn_dist_name", "prodt", "rural_urban"], "records", ["score", "avg_days_to_delr"])


def rural_district_summary(state: DataFrame) -> DataFrame:
    rural = state.where(F.col("rural_urban") == RURAL)
    return _means(rural, ["orgn_dist_name"], "records", ["score", "avg_days_to_delr"])


def worst_rural_districts(state: DataFrame, n: int = 20) -> DataFrame:
    return lowest_n(rural_district_summary(state), n, [F.asc("avg_score"), F.asc_nulls_first("orgn_dist_name")],
                    rank_col=None)


def lane_summary(state: DataFrame) -> DataFrame:
    rolled = _means(state, ["rural_urban", "dest_class"], "records", ["score", "avg_days_to_delr", "score_plus_1"])
    return rolled.select(F.col("rural_urban").alias("origin_class"), "dest_class", "records", "avg_score",
                         "avg_days", "avg_score_plus_1")


def _labelled(state: DataFrame, class_col: str, label_name: str) -> DataFrame:
    labelled = state.withColumn(label_name, class_label(class_col)).where(F.col(label_name).isNotNull())
    return _means(labelled, [label_name], "records", ["score"])


def origin_summary(state: DataFrame) -> DataFrame:
    return _labelled(state, "rural_urban", "origin_rural_label")


def dest_summary(state: DataFrame) -> DataFrame:
    return _labelled(state, "dest_class", "dest_rural_label")


def sending_vs_receiving(state: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    def side(class_col: str, direction: str) -> DataFrame:
        rolled = _labelled(state, class_col, "class_label")
        return rolled.select(F.lit(direction).alias("direction"), "class_label", "records",
                             as_percent("avg_score").alias("avg_score_pct"), F.lit(float(target)).alias("target_pct"))

    return side("rural_urban", SENDING_LABEL).unionByName(side("dest_class", RECEIVING_LABEL))


def _sum_where(cond: Column, col: str) -> Column:
    return F.sum(F.when(cond, F.col(col)))


def _class_gap(state: DataFrame, key: str) -> DataFrame:
    cls = F.col("rural_urban")
    rural, urban = cls == RURAL, cls == URBAN
    rolled = state.where(cls.isin(RURAL, URBAN)).groupBy(key).agg(
        F.coalesce(_sum_where(rural, "records"), F.lit(0)).cast("bigint").alias("rural_records"),
        as_percent(F.try_divide(_sum_where(rural, "score_sum"), _sum_where(rural, "score_n"))).alias("rural_pct"),
        F.coalesce(_sum_where(urban, "records"), F.lit(0)).cast("bigint").alias("urban_records"),
        as_percent(F.try_divide(_sum_where(urban, "score_sum"), _sum_where(urban, "score_n"))).alias("urban_pct"),
    )
    return rolled.select(key, "rural_records", "rural_pct", "urban_records", "urban_pct",
                         class_gap("rural_pct", "urban_pct").alias("gap_pct"),
                         gap_leader("rural_pct", "urban_pct").alias("gap_leader"))


def district_class_gap(state: DataFrame) -> DataFrame:
    return _class_gap(state, "orgn_dist_name")


def product_class_gap(state: DataFrame) -> DataFrame:
    return _class_gap(state, "prodt")


def district_target_gaps(state: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    kept = rollup_state(state.where(F.col("rural_urban").isin(RURAL, URBAN)), ["orgn_dist_name", "rural_urban"])
    per_class = kept.groupBy("rural_urban").agg(
        as_percent(F.try_divide(F.sum("score_sum"), F.sum("score_n"))).alias("class_pct")
    )
    # At most two rows: the filter keeps two class values.
    joined = kept.join(F.broadcast(per_class), "rural_urban")
    pct = as_percent(state_mean("score"))
    return joined.select("orgn_dist_name", "rural_urban", "records", pct.alias("pct"),
                         delta_vs_target(pct, target).alias("vs_target"), "class_pct",
                         (pct - F.col("class_pct")).alias("vs_class"))


def kpi_scorecard_fresh(state: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    cls = F.col("rural_urban")
    rural, urban = cls == RURAL, cls == URBAN
    f = state.agg(
        as_percent(F.try_divide(_sum_where(rural, "score_sum"), _sum_where(rural, "score_n"))).alias("r_pct"),
        as_percent(F.try_divide(_sum_where(urban, "score_sum"), _sum_where(urban, "score_n"))).alias("u_pct"),
        F.try_divide(_sum_where(rural, "avg_days_to_delr_sum"), _sum_where(rural, "avg_days_to_delr_n")).alias("r_days"),
        F.try_divide(_sum_where(urban, "avg_days_to_delr_sum"), _sum_where(urban, "avg_days_to_delr_n")).alias("u_days"),
        F.coalesce(_sum_where(cls.isNotNull(), "records"), F.lit(0)).alias("total"),
    )
    return f.select(*scorecard_columns(F.col("r_pct"), F.col("u_pct"), F.col("r_days"), F.col("u_days"),
                                       F.col("total"), target))


def worst_rural_products_fresh(state: DataFrame, n: int = 10, prefix: int = 50) -> DataFrame:
    per_product = rollup_state(state.where(F.col("rural_urban") == RURAL), ["prodt"]).select(
        "prodt", "records", as_percent(state_mean("score")).alias("avg_score_pct")
    )
    return worst_products(per_product, n, prefix)
