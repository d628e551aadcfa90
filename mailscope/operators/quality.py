"""Row and group filters.

The row rules are written on the stored columns, so Catalyst pushes them
into the scan (``PushedFilters: IsNotNull(score), LessThanOrEqual(overall_moe,
0.05), Not(EqualTo(orgn_zip_5,-1))``) and Parquet skips what it can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.schemas import MAX_MOE, RURAL, SENTINEL_ZIP


def known_origin(zip_col: str = "orgn_zip_5", sentinel: str = SENTINEL_ZIP) -> Column:
    """Origin ZIP present and not the 'unknown' sentinel (NULL fails too)."""
    c = F.col(zip_col)
    return c.isNotNull() & (c != F.lit(sentinel))


def has_score(score_col: str = "score") -> Column:
    """On-time fraction present and a number (NaN fails)."""
    c = F.col(score_col)
    return c.isNotNull() & ~F.isnan(c)


def within_margin(max_moe: float = MAX_MOE, moe_col: str = "overall_moe") -> Column:
    """Margin of error present and at most the limit (the limit itself passes)."""
    c = F.col(moe_col)
    return c.isNotNull() & (c <= F.lit(float(max_moe)))


def reliable(max_moe: float = MAX_MOE, sentinel: str = SENTINEL_ZIP) -> Column:
    """All three row rules together."""
    return known_origin(sentinel=sentinel) & has_score() & within_margin(max_moe)


def keep_reliable(lines: DataFrame, max_moe: float = MAX_MOE, sentinel: str = SENTINEL_ZIP) -> DataFrame:
    """Drop lines with an unknown origin, no score, or too wide a margin.

    Repeated lines all stay: each line is one measurement.
    """
    return lines.where(reliable(max_moe, sentinel))


def only_class(df: DataFrame, value: str = RURAL, class_col: str = "rural_urban") -> DataFrame:
    """Rows of one class, matched exactly ('yes' is not 'Yes')."""
    return df.where(F.col(class_col) == F.lit(value))


def drop_unclassified(df: DataFrame, class_col: str = "rural_urban") -> DataFrame:
    """Drop the NULL class (rows whose ZIP is not in the list)."""
    return df.where(F.col(class_col).isNotNull())


def drop_unscored_groups(df: DataFrame, score_col: str = "avg_score") -> DataFrame:
    """Drop groups whose mean score is missing."""
    return df.where(F.col(score_col).isNotNull())


def drop_impossible_rates(df: DataFrame, pct_col: str = "avg_score_pct", cap: float = 100.0) -> DataFrame:
    """Drop groups whose mean on-time percent exceeds the cap (a HAVING, not a row rule)."""
    return df.where(F.col(pct_col) <= F.lit(float(cap)))
