"""File-name rules of the landing bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_extract_name(c: Column | str, prefix: str = "extract", suffix: str = ".gz") -> Column:
    """True for a top-level extract object: no '/', the prefix and suffix, case-sensitive.

    Excludes subfolder copies (``extracts/extract5.gz``), partial uploads
    (``extract5.gz.tmp``) and other spellings (``Extract5.GZ``).
    """
    c = _col(c)
    return (~c.contains("/")) & c.startswith(prefix) & c.endswith(suffix)


def file_number(c: Column | str) -> Column:
    """Integer value of the first run of ASCII digits in a name, else 0.

    ``extract12_v2.gz`` gives 12; a name without digits gives 0. A plain cast
    of the empty match would raise under ANSI mode, hence ``try_cast``.
    """
    digits = F.regexp_extract(_col(c), "([0-9]+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def file_uri(base: str, name: Column | str) -> Column:
    """Full location of a file from a base folder and its name."""
    sep = "" if base.endswith("/") else "/"
    return F.concat(F.lit(base + sep), _col(name))
