"""Top-k lists, one-per-key picks and global ranks.

Ties never depend on row order: every ranking ends with a name key. Spark
sorts NULL first in an ascending order, which is the order the reports use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def lowest_n(df: DataFrame, n: int, order: Sequence[Column | str], rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 when ``rank_col`` is given.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its own best ``n`` and only those meet, so the numbering
    window afterwards sees at most ``n`` rows.
    """
    top = df.orderBy(*_cols(order)).limit(n)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))).cast("bigint"))


def first_per_key(df: DataFrame, key: Column | str, order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each ``key`` in ``order``.

    Unlike ``dropDuplicates``, which keeps an arbitrary row, this keeps the
    row the order names; Spark plans it with a per-group limit.
    """
    w = Window.partitionBy(key).orderBy(*_cols(order))
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


# Ranges that a global ranking is dealt over, and keys looked at to place each boundary.
RANGES, KEYS_PER_RANGE = 200, 20


def with_global_rank(df: DataFrame, order: Sequence[str], rank_col: str) -> DataFrame:
    """Number every row 1..N in ``order`` without sending all rows to one task.

    Boundaries between key ranges come from the keys with the smallest
    hashes. They depend on the data alone, so every use of them agrees however
    often Spark computes it. Rows are numbered within their range, and the
    number of rows in earlier ranges is added. ``order`` must identify rows
    uniquely for the numbering to be deterministic.
    """
    keyed = df.withColumn("_key", F.struct(*order))
    some = keyed.select("_key").orderBy(F.xxhash64("_key"), "_key").limit(RANGES * KEYS_PER_RANGE)
    bounds = some.agg(F.sort_array(F.collect_list("_key")).alias("_bounds")).select(
        F.filter("_bounds", lambda _, i: i % KEYS_PER_RANGE == KEYS_PER_RANGE - 1).alias("_bounds"))
    ranged = keyed.crossJoin(F.broadcast(bounds)).withColumn(  # one row of boundaries
        "_range", F.size(F.filter("_bounds", lambda b: b < F.col("_key")))).drop("_bounds", "_key")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.withColumn("_place", place).join(F.broadcast(offsets), "_range")
    return numbered.withColumn(rank_col, (F.col("_offset") + F.col("_place")).cast("bigint")).drop(
        "_range", "_place", "_offset")
