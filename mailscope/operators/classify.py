"""Rural/urban classification joins.

The ZIP list is a dimension of bounded size (one row per listed code, tens
of thousands), while the measurement lines are the fact table and one origin
ZIP may hold a large share of them. Spark broadcasts the list while it is
below ``spark.sql.autoBroadcastJoinThreshold``: every task joins its own slice
of lines locally, no line is shuffled, and a hot ZIP costs nothing extra. A
larger list is joined by a shuffle, whose skewed partitions adaptive
execution splits.

Two lookups are offered:

- ``classify_origin`` pairs each line with every listing of its origin ZIP
  (a ZIP listed twice yields two rows, as the list is taken as written);
- ``classify_destination`` and the key statistics reduce the list to one
  row per ZIP first, so they never change the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.zips import zip_key, zip_spellings
from mailscope.operators.quality import keep_reliable
from mailscope.schemas import ENRICHED_COLUMNS, MAX_MOE, SENTINEL_ZIP
from mailscope.sources.extracts import normalize_lines

KEY = "zip_key"


def zip_dimension(zips: DataFrame) -> DataFrame:
    """The ZIP list with its join key: ``zip_key, zip_code, rural_urban``."""
    return zips.select(
        zip_key("zip_code").alias(KEY),
        F.col("zip_code"),
        F.col("forhp_rural_approximation").alias("rural_urban"),
    ).where(F.col(KEY).isNotNull())


def zip_key_stats(zips: DataFrame) -> DataFrame:
    """One row per ZIP key of the list.

    ``listings`` counts its rows, ``flagged`` those with a flag,
    ``distinct_flags`` the distinct flags as written, ``has_null_flag``
    whether any flag is missing, and ``consensus_flag`` is the flag when
    every listing carries the same non-null one, else NULL.
    """
    flag = F.col("forhp_rural_approximation")
    stats = (
        zips.select(zip_key("zip_code").alias(KEY), flag)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(flag).alias("flagged"),
            F.countDistinct(flag).alias("distinct_flags"),
            F.max(flag).alias("_any_flag"),
        )
    )
    return stats.select(
        KEY,
        "listings",
        "flagged",
        "distinct_flags",
        (F.col("flagged") < F.col("listings")).alias("has_null_flag"),
        F.when(
            (F.col("distinct_flags") == 1) & (F.col("flagged") == F.col("listings")), F.col("_any_flag")
        ).alias("consensus_flag"),
    )


def lookup_join(facts: DataFrame, zip_col: str, dim: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """Left-join ``dim`` (keyed by ``zip_key``) to ``facts`` on a ZIP column as it is stored.

    Every spelling of a key gets a row on the small side, so nothing is
    computed per fact row to find its key. With ``salt_buckets`` each fact row
    takes a random salt and the dimension is copied once per value, which
    spreads a hot ZIP over many tasks where adaptive execution cannot: in a
    stream with a list too large to broadcast. The result does not depend on it.
    """
    spelled = dim.withColumn("_spelling", F.explode(zip_spellings(KEY))).drop(KEY)
    cond = facts[zip_col] == spelled["_spelling"]
    if salt_buckets:
        facts = facts.withColumn("_salt", (F.rand(seed=17) * salt_buckets).cast("int"))
        spelled = spelled.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        cond = (facts[zip_col] == spelled["_spelling"]) & (facts["_salt"] == spelled["_copy"])
    return facts.join(spelled, cond, "left").drop("_spelling", "_salt", "_copy")


def classify_origin(clean: DataFrame, zips: DataFrame) -> DataFrame:
    """Pair each line with every listing of its origin ZIP; unmatched lines once, class NULL.

    Adds ``zip_code`` (as listed) and ``rural_urban`` (the flag as listed).
    """
    joined = lookup_join(clean, "orgn_zip_5", zip_dimension(zips))
    return joined.select(*[c for c in clean.columns], "zip_code", "rural_urban")


def classify_destination(enriched: DataFrame, zips: DataFrame, out_col: str = "dest_class") -> DataFrame:
    """Add the destination ZIP's class without changing the row count.

    The list is reduced to one row per key first: a key whose listings all
    carry one identical flag gets that flag, any other key (conflicting or
    missing flags) gets NULL, and an unlisted destination gets NULL.
    """
    consensus = zip_key_stats(zips).select(KEY, F.col("consensus_flag").alias(out_col))
    return lookup_join(enriched, "dest_zip_5", consensus)


def with_key_stats(df: DataFrame, zips: DataFrame, zip_col: str = "orgn_zip_5") -> DataFrame:
    """Add the list's statistics for a ZIP column (NULL when unlisted); row count unchanged."""
    return lookup_join(df, zip_col, zip_key_stats(zips))


def enrich(
    lines: DataFrame, zips: DataFrame, max_moe: float = MAX_MOE, sentinel: str = SENTINEL_ZIP
) -> DataFrame:
    """Cleaned, classified lines: the base of every report.

    Drops unreliable lines, reads NaN measures as NULL, then classifies the
    origin ZIP. Columns: the nine line columns, ``zip_code``, ``rural_urban``,
    then any extra columns the lines carry.
    """
    clean = normalize_lines(keep_reliable(lines, max_moe, sentinel))
    extra = [c for c in lines.columns if c not in ENRICHED_COLUMNS]
    return classify_origin(clean, zips).select(*ENRICHED_COLUMNS, *extra)
