"""Display strings, rounded as the dashboard shows them.

Numbers are rounded only here, for display; filters and rankings use the
unrounded values. ``format_number`` rounds the exact binary value of the
double, halves to even (81.25 gives 81.2, 2.675 gives 2.67), which is how
the dashboard's Python formatting rounds; ``format_string`` and ``round`` do
not agree with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_grouped(c: Column | str, decimals: int) -> Column:
    """Fixed decimals with comma thousands separators: ``1,234,567``."""
    return F.format_number(_col(c), decimals)


def format_fixed(c: Column | str, decimals: int) -> Column:
    """Fixed decimals with no separators: ``81.2``, ``-24.0``, ``120``."""
    return F.regexp_replace(F.format_number(_col(c), decimals), ",", "")


def caption_text(total: Column | str) -> Column:
    """The dashboard's caption line for a record total."""
    return F.concat(F.lit("Data loaded: "), format_grouped(total, 0), F.lit(" total records analyzed"))
