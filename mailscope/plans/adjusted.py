"""On-time rates by class, district, product and week, each adjusted for the other three."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.plans.reports import enriched_rows
from mailscope.plans.trends import weekly_state
from mailscope.schemas import RURAL, URBAN
from mailscope.sources.tables import TableSet

FACTORS = {"class": "rural_urban", "district": "orgn_dist_name", "product": "prodt", "week": "week_start"}
SCHEMA = "factor string, level string, records bigint, plain_pct double, adjusted_pct double"


def shared_records(enriched: DataFrame, periods: DataFrame) -> DataFrame:
    """How many rural and urban lines two levels share, and the sum of their scores.

    One row per pair of levels found together, as ``a`` and ``b``, each a level
    and the factor it belongs to; a level paired with itself gives its own totals.
    """
    kept = enriched.where(F.col("rural_urban").isin(RURAL, URBAN) & (F.abs("score") < float("inf")))
    cells = weekly_state(kept, periods, [c for c in FACTORS.values() if c != "week_start"])
    levels = [F.struct(F.lit(f).alias("factor"), F.col(c).cast("string").alias("level")) for f, c in FACTORS.items()]
    pairs = F.array(*[F.struct(a.alias("a"), b.alias("b")) for i, a in enumerate(levels) for b in levels[i:]])
    return cells.select(F.explode(pairs).alias("pair"), "records", "score_sum").groupBy("pair.a", "pair.b").agg(
        F.sum("records").alias("records"), F.sum("score_sum").alias("score_sum"))


def adjusted_rates(enriched: DataFrame, periods: DataFrame, max_levels: int = 10_000) -> DataFrame:
    """Each level's plain on-time percent, and its percent if all else were alike.

    The percent of a line is modelled as a constant plus one effect per factor
    level, by least squares with the sum of squared effects added, so levels
    with few lines stay near the constant. The lines are reduced to counts per
    pair of levels; only those reach the driver, which solves one equation per
    level. Names and weeks make hundreds of levels; more than ``max_levels`` fail.
    """
    spark = enriched.sparkSession
    pairs = shared_records(enriched, periods).cache()
    try:
        own = pairs.where(F.col("a").eqNullSafe(F.col("b")))
        if own.count() > max_levels:
            raise ValueError(f"more than {max_levels} levels to adjust for")
        shared = pairs.collect()
    finally:
        pairs.unpersist()
    totals = {r.a: (r.records, r.score_sum) for r in shared if r.a == r.b}
    if not totals:
        return spark.createDataFrame([], SCHEMA)
    place = {level: i for i, level in enumerate(totals, start=1)}
    lines, score = np.sum([t for level, t in totals.items() if level.factor == "class"], axis=0)
    mean = 100 * score / lines

    # Normal equations: the constant first, then the levels, whose effects count once more on the diagonal.
    equations, right = np.zeros((len(place) + 1,) * 2), np.zeros(len(place) + 1)
    equations[0, 0] = lines
    for r in shared:
        i, j = place[r.a], place[r.b]
        equations[i, j] = equations[j, i] = r.records
        if i == j:
            equations[i, i] += 1
            equations[0, i] = equations[i, 0] = r.records
            right[i] = 100 * r.score_sum - mean * r.records
    effects = np.linalg.solve(equations, right)
    return spark.createDataFrame(
        [(*level, n, 100 * s / n, float(mean + effects[0] + effects[place[level]])) for level, (n, s) in totals.items()], SCHEMA)


def adjusted_rates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted_rates(enriched_rows(spark, folder), TableSet(spark, folder).extract_periods)
