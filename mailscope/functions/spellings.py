"""Mended spellings of names, ZIP codes and rural flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions.zips import zip_key
from mailscope.schemas import RURAL, URBAN

# Space, no-break space and the control characters from tab to carriage return.
BLANKS = " \u00a0\t\n\x0b\x0c\r"


def mended_text(c: Column | str) -> Column:
    """Text without blanks at its ends; NULL if nothing is left."""
    return F.nullif(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(BLANKS)), F.lit(""))


def mended_zip(c: Column | str) -> Column:
    """A ZIP code's five digits: ZIP+4 forms are cut, lost leading zeros return; other text is only trimmed."""
    text = mended_text(c)
    return zip_key(F.when(text.rlike("^[0-9]{5}-[0-9]{4}$"), F.left(text, F.lit(5))).otherwise(text))


def mended_flag(c: Column | str) -> Column:
    """The rural flag in its usual spelling; NULL for anything but yes and no."""
    text = F.lower(mended_text(c))
    return F.when(text == RURAL.lower(), RURAL).when(text == URBAN.lower(), URBAN)
