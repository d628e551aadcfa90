"""The incremental refresh: fold newly landed extract files into the stored summaries.

One run:

1. reads the committed version and its ledger;
2. finds the landed extract files the ledger does not name and, if there
   are none, stops without writing anything;
3. writes those names as the new version's ledger entries and reads them
   back, so the batch and the ledger describe exactly the same files, even
   if more files land meanwhile (a header-only file, or one whose lines are
   all filtered out, enters the ledger too and is never read again);
4. scans the new files' lines once: quality filter, origin and destination
   classification, and an additive measure state per district, product,
   origin class and destination class, counting the raw lines on the way
   (``observe``, no extra pass);
5. merges the batch into the summaries (``pairwise`` as the existing
   summaries were kept, or ``exact``) and writes them;
6. commits the version.

A run stopped anywhere before step 6 leaves the previous version as the
answer; running again redoes the same batch and counts it once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mailscope.operators.aggregates import (
    STATE_KEYS,
    class_summary_from_state,
    district_summary_from_state,
    measure_state,
    product_summary_from_state,
    rollup_state,
)
from mailscope.operators.classify import classify_destination, enrich
from mailscope.operators.filesets import extract_files, lines_of_files, unseen_files
from mailscope.operators.merge import merge_exact, merge_pairwise, take_out_exact
from mailscope.functions.files import file_uri
from mailscope.incremental.store import EXACT, MODES, PAIRWISE, SummaryStore
from mailscope.operators.rankings import with_global_rank
from mailscope.sources.damaged import load_damaged_lines, scan_text_lines, sound_lines
from mailscope.sources.extracts import scan_extract_files
from mailscope.sources.files import list_landed_files
from mailscope.sources.layouts import Layout, scan_mixed_extracts

# Measurement lines of a refresh: either all lines with their ``source_file``
# (the batch is picked by a semi join; a table partitioned by source_file
# then gets dynamic partition pruning), or a reader that is given the batch's
# file names (a DataFrame with ``source_file``) and reads only those files.
LineSource = DataFrame | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StagedRefresh:
    """A fully written, not yet committed version."""

    version: int
    mode: str
    new_files: int
    raw_rows: int | None


@dataclass(frozen=True)
class RefreshOutcome:
    """What a refresh did: the committed version after it, and the batch it folded in."""

    version: int | None
    new_files: int
    raw_rows: int | None
    committed: bool


def _resolve_mode(store: SummaryStore, requested: str | None) -> str:
    fixed = store.mode()
    if fixed is None:
        mode = requested or EXACT
    elif requested is not None and requested != fixed:
        raise ValueError(f"store at {store.root} keeps {fixed} summaries, not {requested}")
    else:
        mode = fixed
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    return mode


def _batch_state(lines: DataFrame, zips: DataFrame) -> DataFrame:
    return measure_state(classify_destination(enrich(lines, zips), zips), STATE_KEYS)


def _batch_lines(lines: LineSource, batch_files: DataFrame) -> DataFrame:
    if isinstance(lines, DataFrame):
        return lines_of_files(lines, batch_files)
    return lines(batch_files)


def _observed_rows(observed: Observation, batch_lines: DataFrame) -> int:
    """Raw line count seen while the batch state was written.

    When the batch's files hold no lines at all no task observes anything;
    the count is then taken directly, which costs nothing for empty files.
    """
    try:
        value = observed.get.get("raw_rows")
    except Py4JJavaError:
        value = None
    return batch_lines.count() if value is None else value


def stage_refresh(
    store: SummaryStore,
    listing: DataFrame,
    lines: LineSource,
    zips: DataFrame,
    mode: str | None = None,
) -> StagedRefresh | None:
    """Write the next version of the summaries and ledger, without committing it.

    ``listing`` is the landing folder's listing (``path, size_bytes,
    modified_at``), ``lines`` the measurement lines with their
    ``source_file`` or a reader of named files (``LineSource``), ``zips``
    the ZIP list. Returns None when there is nothing new.
    """
    mode = _resolve_mode(store, mode)
    current = store.committed_version()
    ledger = store.ledger(current)
    # The pending names are read three times below (emptiness, range bounds,
    # numbering); they are file metadata, cached for this run only.
    pending = unseen_files(extract_files(listing), ledger).select("path").cache()
    try:
        if pending.isEmpty():
            return None
        version = (current or 0) + 1
        last_entry = ledger.agg(F.coalesce(F.max("entry_no"), F.lit(-1))).scalar()
        entries = with_global_rank(pending, ["path"], "_rank").select(
            (last_entry + F.col("_rank")).cast("bigint").alias("entry_no"), "path"
        )
        store.stage(version, {"ledger": entries})
    finally:
        pending.unpersist()
    batch_files = store.read("ledger", version).select(F.col("path").alias("source_file"))
    new_files = batch_files.count()

    observed = Observation("refresh_batch")
    batch_lines = _batch_lines(lines, batch_files).observe(observed, F.count(F.lit(1)).alias("raw_rows"))
    store.stage(version, {"batch": _batch_state(batch_lines, zips)})
    raw_rows = _observed_rows(observed, batch_lines)
    batch = store.read("batch", version)

    if mode == EXACT:
        state = merge_exact(store.read("state", current), batch) if current else rollup_state(batch, STATE_KEYS)
        store.stage(version, {"state": state})
    else:
        new = {
            "class": (class_summary_from_state(batch), ["rural_urban"], "total_records",
                      ["avg_score", "avg_days", "avg_score_plus_1"]),
            "district": (district_summary_from_state(batch), ["orgn_dist_name", "rural_urban"], "records",
                         ["avg_score", "avg_days"]),
            "product": (product_summary_from_state(batch), ["prodt", "rural_urban"], "records", ["avg_score"]),
        }
        merged = {}
        for name, (summary, keys, count_col, means) in new.items():
            if current:
                merged[name] = merge_pairwise(store.read(name, current), summary, keys, count_col, means)
            else:
                merged[name] = summary.select(*keys, count_col, *means)
        store.stage(version, merged)
    return StagedRefresh(version, mode, new_files, raw_rows)


def refresh(
    store: SummaryStore,
    listing: DataFrame,
    lines: LineSource,
    zips: DataFrame,
    mode: str | None = None,
) -> RefreshOutcome:
    """Fold unseen extract files into the store and commit; a no-op when nothing is new."""
    staged = stage_refresh(store, listing, lines, zips, mode)
    if staged is None:
        return RefreshOutcome(store.committed_version(), 0, 0, committed=False)
    store.commit(staged.version, staged.mode, staged.new_files, staged.raw_rows)
    return RefreshOutcome(staged.version, staged.new_files, staged.raw_rows, committed=True)


def retire_files(store: SummaryStore, files: DataFrame, lines: LineSource, zips: DataFrame) -> RefreshOutcome:
    """Take files out of an exact store's summaries, such as copies of other files, and commit.

    ``files`` names them in ``source_file``. Only files that the ledger holds and
    that were not retired before are taken out, so a rerun changes nothing. They
    stay in the ledger, so no refresh folds them in again.
    """
    if store.mode() != EXACT:
        raise ValueError("files can be taken out of exact summaries only")
    current = store.committed_version()
    named = files.select(F.col("source_file").alias("path")).distinct()
    held = named.join(store.ledger(current), "path", "left_semi")
    version = current + 1
    store.stage(version, {"retired": unseen_files(held, store.retired(current))})
    batch_files = store.read("retired", version).select(F.col("path").alias("source_file"))
    if batch_files.isEmpty():
        return RefreshOutcome(current, 0, 0, committed=False)
    part = _batch_state(_batch_lines(lines, batch_files), zips)
    store.stage(version, {"state": take_out_exact(store.read("state", current), part, STATE_KEYS)})
    store.commit(version, EXACT, new_files=0, raw_rows=0)
    return RefreshOutcome(version, 0, 0, committed=True)


def refresh_landing(
    spark: SparkSession,
    store: SummaryStore,
    landing: str,
    zips: DataFrame,
    mode: str | None = None,
    spread: int | None = None,
    layouts: Sequence[Layout] | None = None,
    quarantine: str | None = None,
) -> RefreshOutcome:
    """Refresh from a landing folder of gzipped CSV extracts, reading only the new files.

    ``spread`` deals the batch's lines over that many tasks after the read,
    for very large (unsplittable) files. ``layouts`` declares the headers that
    the files may have; without it, all must have the plain one. With a
    ``quarantine`` folder, damaged lines and files are set aside there and only
    sound lines are folded in and counted; columns may then stand in any order.
    """
    if layouts and quarantine:
        raise ValueError("give either layouts or a quarantine")

    def read_batch(batch_files: DataFrame) -> DataFrame:
        # Only the batch's file locations reach the driver, to name the files to read.
        uris = [r.uri for r in batch_files.select(file_uri(landing, "source_file").alias("uri")).collect()]
        if quarantine:
            lines = sound_lines(load_damaged_lines(scan_text_lines(spark, uris), quarantine))
        else:
            lines = scan_mixed_extracts(spark, uris, layouts) if layouts else scan_extract_files(spark, uris)
        return lines.repartition(spread) if spread else lines

    return refresh(store, list_landed_files(spark, landing), read_batch, zips, mode)


__all__ = ["LineSource", "RefreshOutcome", "StagedRefresh", "refresh", "refresh_landing", "retire_files", "stage_refresh"]
