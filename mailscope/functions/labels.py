"""Labels and arithmetic of the dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.schemas import (
    RURAL,
    RURAL_HIGHER,
    RURAL_LABEL,
    TARGET_PCT,
    URBAN,
    URBAN_HIGHER,
    URBAN_LABEL,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_percent(c: Column | str) -> Column:
    """A fraction times 100, unrounded."""
    return _col(c) * F.lit(100.0)


def class_label(c: Column | str) -> Column:
    """'Rural' for exactly 'Yes', 'Urban' for exactly 'No', else NULL."""
    c = _col(c)
    return F.when(c == F.lit(RURAL), F.lit(RURAL_LABEL)).when(c == F.lit(URBAN), F.lit(URBAN_LABEL))


def delta_vs_target(pct: Column | str, target: float = TARGET_PCT) -> Column:
    """Signed percentage points from the target."""
    return _col(pct) - F.lit(float(target))


def class_gap(rural: Column | str, urban: Column | str) -> Column:
    """Absolute gap in percentage points; NULL if either side is missing."""
    return F.abs(_col(rural) - _col(urban))


def gap_leader(rural: Column | str, urban: Column | str) -> Column:
    """'Rural higher' when rural is strictly greater, else 'Urban higher'.

    A tie goes to 'Urban higher'. NULL when either side is missing.
    """
    r, u = _col(rural), _col(urban)
    return F.when(r > u, F.lit(RURAL_HIGHER)).when(r <= u, F.lit(URBAN_HIGHER))


def name_prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (code points); NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def scorecard_columns(
    rural_pct: Column, urban_pct: Column, rural_days: Column, urban_days: Column, total_records: Column,
    target: float = TARGET_PCT,
) -> list[Column]:
    """The nine headline columns from the rural and urban figures."""
    return [
        rural_pct.alias("rural_pct"),
        urban_pct.alias("urban_pct"),
        delta_vs_target(rural_pct, target).alias("rural_vs_target"),
        delta_vs_target(urban_pct, target).alias("urban_vs_target"),
        class_gap(rural_pct, urban_pct).alias("gap_pct"),
        gap_leader(rural_pct, urban_pct).alias("gap_leader"),
        rural_days.alias("rural_days"),
        (rural_days - urban_days).alias("days_vs_urban"),
        total_records.cast("bigint").alias("total_records"),
    ]
