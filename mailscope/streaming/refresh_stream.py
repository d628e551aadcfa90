"""The refresh as Structured Streaming jobs over a landing folder.

Two streams read the extract files of a landing folder as they arrive:

- ``start_summary_stream`` keeps the additive measure state (row count, and
  per measure a sum and a non-null count, per district, product, origin
  class and destination class) in Spark's state store, and after each
  micro-batch commits that state as a new version, with the five result
  folders of a dashboard if wanted. Readers take the last committed version,
  so they never meet a mixture. The checkpoint replaces the ledger: a restart
  reads only files it has not seen, and the result does not depend on how files
  fall into micro-batches. Complete output mode needs no watermark; the
  state is bounded by the number of groups, not by the lines.
- ``start_enriched_stream`` appends the cleaned, classified lines of each
  new file to a Parquet table. The file sink's log makes each micro-batch
  land exactly once across stops and restarts.

Both join the ZIP list as a static table, which Spark broadcasts while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailscope.incremental.store import STREAM, SummaryStore
from mailscope.operators.aggregates import STATE_KEYS, measure_state
from mailscope.operators.classify import classify_destination, enrich
from mailscope.plans.publish import publish_results, published_rows
from mailscope.schemas import EXTRACT_HEADER
from mailscope.sources.extracts import read_extract_stream


def _spread(lines: DataFrame, spread: int | None) -> DataFrame:
    """Deal lines round-robin over ``spread`` tasks (off when None)."""
    return lines.repartition(spread) if spread else lines


def _trigger(writer, once: bool, interval: str | None):
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_summary_stream(
    spark: SparkSession,
    landing: str,
    zips: DataFrame,
    checkpoint: str,
    out: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    interval: str | None = None,
    header=EXTRACT_HEADER,
    spread: int | None = None,
    results: bool = False,
) -> StreamingQuery:
    """Keep the summaries of a landing folder current; returns the running query.

    With ``once`` (the default) it processes every file present and stops,
    which suits a scheduled run; otherwise it polls every ``interval``.
    ``spread`` deals each batch's lines over that many tasks after the read,
    for very large (unsplittable) files. ``results`` also publishes the five
    summary folders that a dashboard loads, as one set with each version.
    ``checkpoint`` and ``out`` belong together: start both anew, or neither.
    """
    lines = _spread(read_extract_stream(spark, landing, header=header, max_files_per_trigger=max_files_per_trigger),
                    spread)
    state = measure_state(classify_destination(enrich(lines, zips), zips), STATE_KEYS)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # Complete mode: each batch is the whole state. A batch replayed after a
        # stop rewrites its uncommitted version, or finds it committed.
        store, version = SummaryStore(batch.sparkSession, out), epoch_id + 1
        if version <= (store.committed_version() or 0):
            return
        store.stage(version, {"state": batch})
        if results:
            publish_results(store.read("state", version), store.path("results", version))
        store.commit(version, STREAM, new_files=None, raw_rows=None)

    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once, interval).start()


def read_stream_summary(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of the stream's last committed version: state, class, district or product."""
    store = SummaryStore(spark, out)
    tables = {"class": store.class_summary, "district": store.district_summary, "product": store.product_summary,
              "state": lambda: store.read("state", store.committed_version())}
    if name not in tables:
        raise ValueError(f"unknown summary {name!r}")
    return tables[name]()


def read_published_set(spark: SparkSession, out: str) -> DataFrame:
    """Every row of the five result folders that the stream published last."""
    store = SummaryStore(spark, out)
    return published_rows(spark, store.path("results", store.committed_version()))


def start_enriched_stream(
    spark: SparkSession,
    landing: str,
    zips: DataFrame,
    checkpoint: str,
    out: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    interval: str | None = None,
    header=EXTRACT_HEADER,
    spread: int | None = None,
) -> StreamingQuery:
    """Append the cleaned, classified lines of each new extract file to a Parquet table."""
    lines = _spread(read_extract_stream(spark, landing, header=header, max_files_per_trigger=max_files_per_trigger),
                    spread)
    writer = (
        enrich(lines, zips)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once, interval).start()
