"""Percentiles of the on-time rate and numbers of origin ZIPs, kept current as files arrive.

Neither can be merged from its own figures, so the state holds a sketch of each:
a quantile sketch of the scores and a distinct-count sketch of the ZIPs, per
district and class. Sketches of new files are merged in; earlier files are never
read again, and the errors stay within the same bounds however files are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.zips import zip_key
from mailscope.incremental.refresh import RefreshOutcome
from mailscope.incremental.store import SummaryStore
from mailscope.operators.classify import enrich
from mailscope.operators.filesets import lines_of_files, unseen_files
from mailscope.session import new_run_dir
from mailscope.sources.tables import TableSet

KEYS = ("orgn_dist_name", "rural_urban")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Sizes of the two sketches: ranks are off by about 0.002, distinct counts by about 0.8 %.
SCORE_SKETCH, ZIP_SKETCH = 2000, 14
MODE = "spread"


def spread_state(enriched: DataFrame) -> DataFrame:
    """Row count, score sketch and ZIP sketch per district and class."""
    return enriched.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.kll_sketch_agg_double("score", SCORE_SKETCH).alias("scores"),
        F.hll_sketch_agg(zip_key("orgn_zip_5"), ZIP_SKETCH).alias("zips"),
    )


def merge_spread(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two such states as one."""
    return old.unionByName(new).groupBy(*KEYS).agg(
        F.sum("records").alias("records"),
        F.kll_merge_agg_double("scores").alias("scores"),
        F.hll_union_agg("zips").alias("zips"),
    )


def fold_files(store: SummaryStore, files: DataFrame, lines: DataFrame, zips: DataFrame) -> RefreshOutcome:
    """Fold the lines of files (``path``) that the store's ledger lacks into its sketches.

    State and ledger are written first and count from one commit on, so a stop
    leaves both as they were.
    """
    if store.mode() not in (None, MODE):
        raise ValueError(f"{store.root} keeps {store.mode()} summaries")
    current = store.committed_version()
    version = (current or 0) + 1
    new = unseen_files(files.select("path").distinct(), store.ledger(current))
    store.stage(version, {"ledger": new.select(F.monotonically_increasing_id().alias("entry_no"), "path")})
    batch = store.read("ledger", version).select(F.col("path").alias("source_file"))
    count = batch.count()
    if not count:
        return RefreshOutcome(current, 0, 0, committed=False)
    state = spread_state(enrich(lines_of_files(lines, batch), zips))
    store.stage(version, {"spread": merge_spread(store.read("spread", current), state) if current else state})
    store.commit(version, MODE, new_files=count, raw_rows=None)
    return RefreshOutcome(version, count, None, committed=True)


def score_spread(state: DataFrame) -> DataFrame:
    """Percentiles of the score and the number of distinct origin ZIPs per district and class."""
    return state.select(
        *KEYS, "records",
        *[F.kll_sketch_get_quantile_double("scores", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
        F.hll_sketch_estimate("zips").alias("zip_count"),
    )


def incremental_score_spread_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the ledger's files first, then all others, and report from the state."""
    t = TableSet(spark, folder)
    store = SummaryStore(spark, new_run_dir(spark, "spread"))
    fold_files(store, t.processed_files, t.measurements, t.zip_classes)
    fold_files(store, t.measurements.select(F.col("source_file").alias("path")), t.measurements, t.zip_classes)
    return score_spread(store.read("spread", store.committed_version()))
