"""Versioned summary state in a shared folder.

Layout under the store's root::

    <name>/version=<n>/   one Parquet folder per table and version
    commits/              one row per committed version, appended last

A refresh writes every table of version ``n + 1`` (summaries, the ledger
entries it adds, its batch state) and only then appends its commit row.
Readers take the highest committed version, so a run that stops before its
commit leaves the previous state readable, and a retry overwrites the
uncommitted folders. Appending the commit row is atomic: Spark's output
committer publishes the row's file only when the write job succeeds.

Summaries are rewritten per version (they are small); the ledger is kept as
per-version additions, so a version costs only the names it adds. One
writer at a time: the store does not arbitrate concurrent refreshes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mailscope.operators.aggregates import (
    class_summary_from_state,
    district_summary_from_state,
    product_summary_from_state,
)
from mailscope.sources.sinks import write_parquet_tables
from mailscope.schemas import (
    CLASS_SUMMARY_SCHEMA,
    DISTRICT_SUMMARY_SCHEMA,
    LEDGER_SCHEMA,
    PRODUCT_SUMMARY_SCHEMA,
)

PAIRWISE = "pairwise"
EXACT = "exact"
MODES = (PAIRWISE, EXACT)
# Kept by a stream, whose checkpoint is its ledger; a refresh must not write here.
STREAM = "stream"

COMMIT_SCHEMA = (
    "version bigint, mode string, committed_at timestamp, new_files bigint, raw_rows bigint"
)


def _missing(err: AnalysisException) -> bool:
    return getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND"


class SummaryStore:
    """Committed versions of the refresh state under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: tuple[int | None, str | None] | None = None

    # --- commits --------------------------------------------------------

    def _commit_log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException as err:
            if _missing(err):
                return None
            raise

    def commits(self) -> DataFrame:
        """The commit log: one row per committed version (empty for a new store)."""
        log = self._commit_log()
        return self.spark.createDataFrame([], COMMIT_SCHEMA) if log is None else log

    def _latest(self) -> tuple[int | None, str | None]:
        """Highest committed version and the store's mode, read once per commit.

        The log holds one small row per refresh; one aggregate reads both.
        A store without a log has committed nothing, which needs no job.
        """
        if self._log is None:
            log = self._commit_log()
            if log is None:
                self._log = (None, None)
            else:
                row = log.agg(F.max("version").alias("version"), F.min_by("mode", "version").alias("mode")).first()
                self._log = (row["version"], row["mode"])
        return self._log

    def committed_version(self) -> int | None:
        """Highest committed version, or None when nothing was ever committed."""
        return self._latest()[0]

    def mode(self) -> str | None:
        """The merge mode fixed at the first commit, or None for an empty store."""
        return self._latest()[1]

    def commit(self, version: int, mode: str, new_files: int | None, raw_rows: int | None) -> None:
        """Publish a fully written version."""
        row = [(version, mode, datetime.now(timezone.utc), new_files, raw_rows)]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).write.mode("append").parquet(f"{self.root}/commits")
        self._log = None

    # --- tables ---------------------------------------------------------

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version}"

    def stage(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write (or rewrite) tables of an uncommitted version, concurrently."""
        write_parquet_tables({self.path(name, version): df for name, df in tables.items()})

    def read(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def _version(self, version: int | None) -> int:
        v = self.committed_version() if version is None else version
        if v is None:
            raise LookupError(f"no committed version under {self.root}")
        return v

    def ledger(self, version: int | None = None) -> DataFrame:
        """Ledger entries up to a version (default: committed): ``entry_no, path, version``.

        An empty store has an empty ledger.
        """
        v = self.committed_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA + ", version bigint")
        entries = self.spark.read.parquet(f"{self.root}/ledger")
        return entries.where(F.col("version") <= v).select(
            "entry_no", "path", F.col("version").cast("bigint").alias("version")
        )

    def retired(self, version: int | None = None) -> DataFrame:
        """Names of files taken out of the summaries up to a version (default: committed): ``path``."""
        v = self.committed_version() if version is None else version
        try:
            entries = self.spark.read.schema("path string, version bigint").parquet(f"{self.root}/retired")
        except AnalysisException as err:
            if _missing(err):
                return self.spark.createDataFrame([], "path string")
            raise
        return entries.where(F.col("version") <= (v or 0)).select("path")

    def ledger_report(self, version: int | None = None) -> DataFrame:
        """The ledger in entry order with ``is_new`` marking the names the version added."""
        v = self._version(version)
        return (
            self.ledger(v)
            .orderBy("entry_no")
            .select("path", (F.col("version") == v).alias("is_new"))
        )

    def _summary(self, name: str, from_state, version: int | None) -> DataFrame:
        v = self._version(version)
        return self.read(name, v) if self.mode() == PAIRWISE else from_state(self.read("state", v))

    def class_summary(self, version: int | None = None) -> DataFrame:
        return self._summary("class", class_summary_from_state, version)

    def district_summary(self, version: int | None = None) -> DataFrame:
        return self._summary("district", district_summary_from_state, version)

    def product_summary(self, version: int | None = None) -> DataFrame:
        return self._summary("product", product_summary_from_state, version)

    # --- adoption -------------------------------------------------------

    def adopt(
        self,
        class_summary: DataFrame,
        district_summary: DataFrame,
        product_summary: DataFrame,
        ledger: DataFrame,
    ) -> int:
        """Start an empty store from summaries and a ledger kept elsewhere (pairwise mode).

        Summaries stored as means cannot seed exact state, which needs sums
        and counts; an exact store starts from the lines themselves.
        """
        if self.committed_version() is not None:
            raise ValueError(f"{self.root} already holds committed state")
        version = 1
        self.stage(
            version,
            {
                "class": class_summary.selectExpr(*_columns(CLASS_SUMMARY_SCHEMA)),
                "district": district_summary.selectExpr(*_columns(DISTRICT_SUMMARY_SCHEMA)),
                "product": product_summary.selectExpr(*_columns(PRODUCT_SUMMARY_SCHEMA)),
                "ledger": ledger.select(F.col("entry_no").cast("bigint"), F.col("path")),
            },
        )
        self.commit(version, PAIRWISE, new_files=0, raw_rows=None)
        return version


def _columns(schema: str) -> list[str]:
    """``CAST(name AS type) AS name`` expressions for a DDL schema string."""
    out = []
    for field in schema.split(","):
        name, dtype = field.split()
        out.append(f"CAST({name} AS {dtype}) AS {name}")
    return out
