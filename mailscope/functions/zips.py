"""ZIP code keys and measure cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ZIP written with one to five ASCII digits; only these are padded.
_DIGITS_ONLY = "^[0-9]{1,5}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip_key(c: Column | str) -> Column:
    """Join key for a ZIP code as written.

    Extracts drop leading zeros (``501`` for ``00501``), so values of one to
    five digits are left-padded with zeros to five. Anything else (``-1``,
    ``12345-6789``, a value led by a space) is kept unchanged and matches
    only itself. A blind ``lpad`` would turn ``-1`` into ``000-1`` and cut
    longer codes, so the pad is guarded by the pattern.
    """
    c = _col(c)
    return F.when(c.rlike(_DIGITS_ONLY), F.lpad(c, 5, "0")).otherwise(c)


def zip_spellings(key: Column | str) -> Column:
    """All ways of writing a key that :func:`zip_key` maps to it: ``00501``, ``0501`` and ``501``."""
    c = _col(key)
    zeros = F.least(F.length(c) - F.length(F.ltrim(c, F.lit("0"))), F.lit(4))
    unpadded = F.transform(F.sequence(F.lit(0), zeros), lambda i: F.substring(c, i + 1, F.lit(5)))
    return F.when(c.rlike("^[0-9]{5}$"), unpadded).otherwise(F.array(c))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so means skip it as they skip missing values."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
