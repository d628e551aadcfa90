"""Summaries of measurement lines.

Every mean is unweighted (each measurement line counts once) and skips
NULLs of its own column; every count is of rows; NULL keys form a group.
All aggregates run as a partial aggregate in each task followed by a final
aggregate after the shuffle, so only one row per group and task crosses the
network and a hot key is absorbed before the shuffle.

Besides the direct summaries there is an additive *measure state*: per
group, the row count and, per measure, a sum and a non-null count. States
merge by union and sum, roll up to coarser keys exactly, and a mean is
``sum / count``. The exact incremental refresh and the streaming refresh
keep their state in this form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.operators.quality import only_class
from mailscope.schemas import RURAL

# Measure columns of an enriched line and the name of their mean in the summaries.
MEANS = {
    "score": "avg_score",
    "avg_days_to_delr": "avg_days",
    "score_plus_1": "avg_score_plus_1",
}

# Grain of the measure state: every summary is a roll-up of it.
STATE_KEYS = ("orgn_dist_name", "prodt", "rural_urban", "dest_class")


def _means(measures: Sequence[str]) -> list[Column]:
    return [F.avg(m).alias(MEANS[m]) for m in measures]


def summarize(
    enriched: DataFrame, keys: Sequence[str], count_name: str, measures: Sequence[str]
) -> DataFrame:
    """Row count and means of ``measures`` per group of ``keys``."""
    return enriched.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *_means(measures))


def class_summary(enriched: DataFrame) -> DataFrame:
    """Per class: ``total_records, avg_score, avg_days, avg_score_plus_1``."""
    return summarize(enriched, ["rural_urban"], "total_records", ["score", "avg_days_to_delr", "score_plus_1"])


def district_summary(enriched: DataFrame) -> DataFrame:
    """Per district and class: ``records, avg_score, avg_days``."""
    return summarize(enriched, ["orgn_dist_name", "rural_urban"], "records", ["score", "avg_days_to_delr"])


def product_summary(enriched: DataFrame) -> DataFrame:
    """Per product and class: ``records, avg_score``."""
    return summarize(enriched, ["prodt", "rural_urban"], "records", ["score"])


def rural_district_summary(enriched: DataFrame, value: str = RURAL) -> DataFrame:
    """Per district over rural lines only: ``records, avg_score, avg_days``."""
    return summarize(only_class(enriched, value), ["orgn_dist_name"], "records", ["score", "avg_days_to_delr"])


# --- additive measure state -------------------------------------------------

def _sum_name(m: str) -> str:
    return f"{m}_sum"


def _n_name(m: str) -> str:
    return f"{m}_n"


STATE_MEASURES = tuple(MEANS)
STATE_VALUE_COLUMNS = ("records",) + tuple(
    name for m in STATE_MEASURES for name in (_sum_name(m), _n_name(m))
)


def measure_state(enriched: DataFrame, keys: Sequence[str] = STATE_KEYS) -> DataFrame:
    """Additive state per group: ``records`` and per measure a sum and a non-null count."""
    aggs = [F.count(F.lit(1)).alias("records")]
    for m in STATE_MEASURES:
        aggs += [F.sum(m).alias(_sum_name(m)), F.count(m).alias(_n_name(m))]
    return enriched.groupBy(*keys).agg(*aggs)


def rollup_state(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge states (or roll one up to coarser keys) by summing every value column.

    Sums of no non-null value stay NULL and their counts are 0; the mean is
    then NULL as well.
    """
    return state.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in STATE_VALUE_COLUMNS])


def state_mean(m: str) -> Column:
    """Mean of a measure from its state columns; NULL when nothing was counted."""
    return F.try_divide(F.col(_sum_name(m)), F.col(_n_name(m)))


def class_summary_from_state(state: DataFrame) -> DataFrame:
    rolled = rollup_state(state, ["rural_urban"])
    return rolled.select(
        "rural_urban",
        F.col("records").alias("total_records"),
        state_mean("score").alias("avg_score"),
        state_mean("avg_days_to_delr").alias("avg_days"),
        state_mean("score_plus_1").alias("avg_score_plus_1"),
    )


def district_summary_from_state(state: DataFrame) -> DataFrame:
    rolled = rollup_state(state, ["orgn_dist_name", "rural_urban"])
    return rolled.select(
        "orgn_dist_name",
        "rural_urban",
        "records",
        state_mean("score").alias("avg_score"),
        state_mean("avg_days_to_delr").alias("avg_days"),
    )


def product_summary_from_state(state: DataFrame) -> DataFrame:
    rolled = rollup_state(state, ["prodt", "rural_urban"])
    return rolled.select("prodt", "rural_urban", "records", state_mean("score").alias("avg_score"))
