"""mailscope: delivery-performance analytics on Spark.

Reads mail delivery measurement extracts, drops unreliable rows, classifies
postal codes as rural or urban, and reports on-time rates and delivery times
by class, district, product and direction. Summaries stay current through
replay-safe incremental refreshes or Structured Streaming.

Subpackages:

- ``functions``: Column expressions (ZIP keys, labels, percent, display strings).
- ``sources``: readers and writers at the edges (Parquet tables, gzipped CSV
  extracts, the ZIP list, summary exports, ledgers and bucket listings).
- ``operators``: DataFrame-to-DataFrame building blocks (quality filters,
  classification joins, aggregates, rankings, file-set logic, merges).
- ``plans``: the report and check queries built from those operators.
- ``incremental``: the versioned summary store and the refresh job.
- ``streaming``: the Structured Streaming form of the refresh.
"""

__version__ = "0.1.0"
