"""Files that hold the same lines as another file, equally often and in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.schemas import EXTRACT_HEADER, MEASURE_COLUMNS


def _line() -> list[Column]:
    """A line's columns, with one form of zero, so that equal lines are equal in every digit."""
    return [(F.col(c) + F.lit(0.0) if c in MEASURE_COLUMNS else F.col(c)).alias(c) for c in EXTRACT_HEADER]


def file_marks(lines: DataFrame) -> DataFrame:
    """One row per file with a mark that does not depend on the order of its lines: ``source_file, mark``.

    The mark holds the number of lines and two sums of line hashes, so lines
    that repeat count as often as they occur. Files with the same lines have the
    same mark; the reverse is all but certain, and ``repeated_files`` checks it.
    """
    columns = _line()
    parts = [*columns, *[c.isNull() for c in columns]]  # hashing skips nulls, so say where they are
    hashes = [F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)") for seed in (0, 1)]
    mark = F.struct(F.count(F.lit(1)).alias("lines"), F.sum(hashes[0]).alias("a"), F.sum(hashes[1]).alias("b"))
    return lines.groupBy("source_file").agg(mark.alias("mark"))


def _compared(lines: DataFrame, marked: DataFrame) -> DataFrame:
    """Each file whose mark another shares, beside the first of them by name, and whether their lines are ``same``."""
    group = Window.partitionBy("mark")
    first = F.min("source_file").over(group)
    shared = marked.select("source_file", first.alias("repeats"), F.count(F.lit(1)).over(group).alias("files"))
    shared = shared.where("files > 1").drop("files")
    counted = lines.select("source_file", *_line()).join(shared, "source_file").groupBy(
        "repeats", "source_file", *EXTRACT_HEADER).agg(F.count(F.lit(1)).alias("n"))
    is_first = F.col("source_file") == F.col("repeats")
    wanted = F.max(F.when(is_first, F.col("n"))).over(Window.partitionBy("repeats", *EXTRACT_HEADER))
    files = counted.withColumn("wanted", wanted).groupBy("repeats", "source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("n") == F.col("wanted"), 1)).alias("alike"))
    first_lines = F.max(F.when(is_first, F.col("lines"))).over(Window.partitionBy("repeats"))
    return files.select("source_file", "repeats", is_first.alias("is_first"),
                        ((F.col("alike") == F.col("lines")) & (F.col("lines") == first_lines)).alias("same"))


def repeated_files(lines: DataFrame, out: str) -> DataFrame:
    """Write and return the files that repeat another: ``source_file`` and the file it ``repeats``.

    Two files are copies if they hold the same lines equally often; text
    compares exactly, NULL equals NULL and NaN equals NaN. Of each set of copies
    the first by name stays and is not listed. Only files that share a mark are
    read again, to compare their lines. Files with one mark but other lines are
    compared among themselves in a further round, until none is left.

    The list is written to ``out``, one folder per round.
    """
    marked, turn = file_marks(lines), 0
    while True:
        path = f"{out.rstrip('/')}/round={turn}"
        _compared(lines, marked).write.mode("overwrite").parquet(path)
        others = lines.sparkSession.read.parquet(path).where("NOT same")
        if others.isEmpty():
            break
        marked, turn = others.select("source_file", F.col("repeats").alias("mark")), turn + 1
    found = [lines.sparkSession.read.parquet(f"{out.rstrip('/')}/round={t}") for t in range(turn + 1)]
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every.where("same AND NOT is_first").select("source_file", "repeats")
