"""Files that land again under their old name, with corrected lines.

The state is kept per file and class, so a file's part can be replaced by that of
its later landing without reading any other file. The ledger says which landing
of each file is counted; landings may be folded in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.incremental.refresh import RefreshOutcome
from mailscope.incremental.store import SummaryStore
from mailscope.operators.aggregates import class_summary_from_state, measure_state, rollup_state
from mailscope.operators.classify import enrich
from mailscope.plans.enriched_sql import ENRICHED_ROWS_SQL
from mailscope.session import new_run_dir
from mailscope.sources.tables import TableSet

KEYS = ["source_file", "rural_urban"]
MODE = "per-file"


def fold_landings(store: SummaryStore, landings: DataFrame, lines: DataFrame, zips: DataFrame) -> RefreshOutcome:
    """Count the latest landing of each file, and commit state and ledger together.

    ``landings`` has ``source_file`` and ``landed_at``, one row per landing, NULL
    being a first landing of unknown time, before all others. ``lines`` carry the
    same two columns. Landings no later than the counted one change nothing, so
    a rerun or an older landing that comes late is harmless. A landing without
    lines leaves the file without lines.
    """
    if store.mode() not in (None, MODE):
        raise ValueError(f"{store.root} keeps {store.mode()} summaries")
    current = store.committed_version()
    version = (current or 0) + 1
    latest = landings.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    if current:
        counted = store.read("landings", current)
        held = counted.select("source_file", F.col("landed_at").alias("held_at"), F.lit(True).alias("held"))
        later = F.col("held").isNull() | (F.col("landed_at") > F.col("held_at")) | (
            F.col("held_at").isNull() & F.col("landed_at").isNotNull())
        latest = latest.join(held, "source_file", "left").where(later).select("source_file", "landed_at")
    store.stage(version, {"new_landings": latest})
    latest = store.read("new_landings", version)
    files = latest.count()
    if not files:
        return RefreshOutcome(current, 0, 0, committed=False)

    # Names and times are compared as one value each, so that an unknown time meets itself.
    batch = latest.select("source_file", F.coalesce(F.col("landed_at").cast("string"), F.lit("")).alias("_landing"))
    own = lines.withColumn("_landing", F.coalesce(F.col("landed_at").cast("string"), F.lit("")))
    own = own.join(batch, ["source_file", "_landing"], "left_semi").drop("_landing", "landed_at")
    tables = {"file_state": measure_state(enrich(own, zips), KEYS), "landings": latest}
    if current:
        for name, new in tables.items():
            kept = store.read(name, current).join(latest.select("source_file"), "source_file", "left_anti")
            tables[name] = kept.unionByName(new)
    store.stage(version, tables)
    store.commit(version, MODE, new_files=files, raw_rows=None)
    return RefreshOutcome(version, files, None, committed=True)


def corrected_class_summary(store: SummaryStore, since: int = 1) -> DataFrame:
    """The class summary now, with ``record_change`` against an earlier version's count."""
    now = rollup_state(store.read("file_state", store.committed_version()), ["rural_urban"])
    before = rollup_state(store.read("file_state", since), ["rural_urban"])
    # Classes that lost all their lines stay, with none.
    gone = before.select("rural_urban", *[F.lit(0).cast(t).alias(c) for c, t in now.dtypes[1:]])
    summary = class_summary_from_state(now.unionByName(gone))
    old = before.select(F.col("rural_urban").alias("class"), F.col("records").alias("old_records"))
    return summary.join(F.broadcast(old), F.col("rural_urban").eqNullSafe(F.col("class")), "left").select(
        *summary.columns, (F.col("total_records") - F.coalesce("old_records", F.lit(0))).alias("record_change"))


CORRECTED_CLASS_SUMMARY_SQL = ENRICHED_ROWS_SQL.replace("FROM measurements", "FROM every_line").replace(
    "SELECT source_file,", "SELECT first, current, source_file,", 1).replace("WITH clean", """WITH last_landings AS (
  SELECT path, max(relanded_at) AS relanded_at FROM relanded_files GROUP BY path
),
every_line AS (
  SELECT *, true AS first, source_file NOT IN (SELECT path FROM last_landings) AS current FROM measurements
  UNION ALL BY NAME
  SELECT r.* EXCLUDE (relanded_at), false AS first, true AS current
  FROM relanded_lines r JOIN last_landings l ON l.path = r.source_file AND l.relanded_at = r.relanded_at
),
clean""", 1) + """
SELECT rural_urban, count(*) FILTER (WHERE current) AS total_records, avg(score) FILTER (WHERE current) AS avg_score,
       avg(avg_days_to_delr) FILTER (WHERE current) AS avg_days,
       avg(score_plus_1) FILTER (WHERE current) AS avg_score_plus_1,
       count(*) FILTER (WHERE current) - count(*) FILTER (WHERE first) AS record_change
FROM enriched GROUP BY rural_urban
"""


def refresh_corrected_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count all files as they first landed, then fold their later landings in."""
    t = TableSet(spark, folder)
    store = SummaryStore(spark, new_run_dir(spark, "corrections"))
    first = t.measurements.withColumn("landed_at", F.lit(None).cast("timestamp"))
    fold_landings(store, first.select("source_file", "landed_at"), first, t.zip_classes)
    later = t.relanded_files.select(F.col("path").alias("source_file"), F.col("relanded_at").alias("landed_at"))
    fold_landings(store, later, t.relanded_lines.withColumnRenamed("relanded_at", "landed_at"), t.zip_classes)
    return corrected_class_summary(store)
