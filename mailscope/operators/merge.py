"""Merging stored summaries with a new batch.

Two semantics are offered:

- ``merge_pairwise`` stacks stored and batch rows and groups by key: counts
  add up, but each mean is the plain mean of the stacked means, so a batch
  weighs as much as all history and the answer depends on batching. This is
  how the existing dashboard's summaries have been maintained, and it is kept
  so their figures can be reproduced.
- ``merge_exact`` adds additive measure states (see ``aggregates``): the
  result equals one run over all lines, whatever the batching.

Both merge by union and group, never by an equi-join on the keys, which
would fail to match the NULL class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.operators.aggregates import STATE_KEYS, STATE_VALUE_COLUMNS, rollup_state


def merge_pairwise(
    old: DataFrame, new: DataFrame, keys: Sequence[str], count_col: str, mean_cols: Sequence[str]
) -> DataFrame:
    """Stack ``old`` and ``new`` and group by ``keys``: sum the count, average each mean."""
    cols = [*keys, count_col, *mean_cols]
    stacked = old.select(*cols).unionByName(new.select(*cols))
    return stacked.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col), *[F.avg(m).alias(m) for m in mean_cols]
    )


def merge_exact(old_state: DataFrame, batch_state: DataFrame, keys: Sequence[str] = STATE_KEYS) -> DataFrame:
    """Add a batch's measure state to the stored one."""
    return rollup_state(old_state.unionByName(batch_state), keys)


def take_out_exact(state: DataFrame, part: DataFrame, keys: Sequence[str] = STATE_KEYS) -> DataFrame:
    """Take a part, such as some files' lines, out of a measure state that holds it.

    Groups left without rows are dropped. Counts stay exact; sums may differ from
    those of the remaining lines in their last digits.
    """
    negative = part.select(*keys, *[(-F.col(c)).alias(c) for c in STATE_VALUE_COLUMNS])
    return rollup_state(state.unionByName(negative), keys).where("records > 0")


def replay_pairwise(
    start: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    count_col: str,
    mean_cols: Sequence[str],
    order_col: str,
) -> DataFrame:
    """The state after one pairwise merge per batch, in ``order_col`` order.

    ``start`` holds the stored rows; ``batches`` one summary row per key and
    batch, with the batch's position in ``order_col``. A key absent from a
    batch keeps its values; a NULL batch mean leaves the stored mean as it
    is. Counts add up. Means are folded per key in batch order, merge by
    merge, so each key's list holds one entry per batch it appears in (bounded
    by the number of batches, not by the data), and the arithmetic is that of
    the merges themselves.
    """
    if not keys:
        raise ValueError("replay_pairwise needs at least one key")
    idx = {m: i for i, m in enumerate(mean_cols)}
    means = {f"m{idx[m]}": F.col(m).cast("double") for m in mean_cols}

    # One union and one grouping, so NULL keys meet as one group.
    stored = start.select(
        *keys, F.col(count_col).cast("bigint").alias("_count"), F.lit(None).cast("bigint").alias("_pos"),
        *[c.alias(n) for n, c in means.items()],
    )
    batch = batches.select(
        *keys, F.col(count_col).cast("bigint").alias("_count"), F.col(order_col).cast("bigint").alias("_pos"),
        *[c.alias(n) for n, c in means.items()],
    )
    is_start = F.col("_pos").isNull()
    event = F.struct(F.col("_pos").alias("pos"), *[F.col(n) for n in means])
    grouped = stored.unionByName(batch).groupBy(*keys).agg(
        F.sum("_count").alias("_total"),
        *[
            agg
            for m in mean_cols
            for agg in (
                F.sum(F.when(is_start, F.col(f"m{idx[m]}"))).alias(f"_s{idx[m]}"),
                F.count(F.when(is_start, F.col(f"m{idx[m]}"))).alias(f"_n{idx[m]}"),
            )
        ],
        F.array_sort(F.collect_list(F.when(~is_start, event))).alias("_events"),
    )

    init = F.struct(
        *[
            expr
            for m in mean_cols
            for expr in (
                F.col(f"_s{idx[m]}").cast("double").alias(f"a{idx[m]}"),
                F.coalesce(F.col(f"_n{idx[m]}"), F.lit(0)).cast("bigint").alias(f"n{idx[m]}"),
            )
        ]
    )

    def step(acc: Column, e: Column) -> Column:
        fields = []
        for m in mean_cols:
            i = idx[m]
            x = e[f"m{i}"]
            total = F.coalesce(acc[f"a{i}"], F.lit(0.0)) + F.coalesce(x, F.lit(0.0))
            n = acc[f"n{i}"] + F.when(x.isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
            mean = F.when(n == 0, F.lit(None).cast("double")).otherwise(total / n)
            fields += [mean.alias(f"a{i}"), F.when(mean.isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias(f"n{i}")]
        return F.struct(*fields)

    folded = grouped.withColumn("_acc", F.aggregate(F.col("_events"), init, step))
    return folded.select(
        *keys,
        F.col("_total").alias(count_col),
        *[F.try_divide(F.col("_acc")[f"a{idx[m]}"], F.col("_acc")[f"n{idx[m]}"]).alias(m) for m in mean_cols],
    )
