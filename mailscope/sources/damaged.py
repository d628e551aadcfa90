"""Extract files of which some lines, or all, are damaged.

Lines are read as text and bound by their file's own header, whatever its
column order. A line that cannot be read whole is kept with the reason instead
of failing the run or losing only some of its values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.schemas import EXTRACT_HEADER, LINE_COLUMNS, MEASURE_COLUMNS
from mailscope.session import new_run_dir
from mailscope.sources.tables import TableSet

NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def csv_fields(line: Column | str) -> Column:
    """The fields of a CSV line as an array, or NULL where its quotes don't enclose whole fields.

    Between quotes, text stands as it is and a quote is written twice. Cut at
    its quotes, a sound line has every second part inside a field; the others are
    empty (a doubled quote) or begin and end with the comma beside a field. Time
    grows with the line's length only.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, '"', -1)
    last = F.size(parts) - 1

    def misplaced(part: Column, i: Column) -> Column:
        joined = ((i == 0) | part.startswith(",")) & ((i == last) | part.endswith(","))
        return (i % 2 == 0) & (part != "") & ~joined

    def marked(part: Column, i: Column) -> Column:
        # No part holds a quote, so a quote can mark what follows: a comma between fields, or a quote in one.
        between = F.replace(part, F.lit(","), F.lit('",'))
        doubled = (part == "") & (i > 0) & (i < last)
        return F.when(i % 2 == 1, part).when(doubled, '"q').otherwise(between)

    sound = (last % 2 == 0) & ~F.exists(F.transform(parts, misplaced), lambda wrong: wrong)
    fields = F.split(F.array_join(F.transform(parts, marked), ""), '",', -1)
    quoted = F.when(sound, F.transform(fields, lambda f: F.replace(f, F.lit('"q'), F.lit('"'))))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def check_lines(raw: DataFrame) -> DataFrame:
    """Text lines (``source_file, line_no, line``) as measurement lines, each with its ``fault``.

    Line 1 of each file is its header; all other lines come back. ``fault`` is
    ``header`` if the file has no header with every measurement column exactly once
    (further columns are ignored), ``fields`` if a line has not as many fields as
    the header, ``number`` if a measure is no number, and NULL for a sound line.
    Faulty lines have NULL in all data columns. Empty fields and NaN are NULL.
    """
    split = raw.withColumn("_fields", csv_fields("line"))
    columns = F.array(*map(F.lit, EXTRACT_HEADER))
    named = F.filter("_fields", lambda f: F.array_contains(columns, f))
    once = (F.size(named) == len(EXTRACT_HEADER)) & (F.size(F.array_distinct(named)) == len(EXTRACT_HEADER))
    places = F.transform(columns, lambda c: (F.array_position("_fields", c) - 1).cast("int"))
    headers = split.where("line_no = 1").select(
        "source_file", F.size("_fields").alias("_width"), F.when(once, places).alias("_places"))
    texts = [F.nullif(F.get("_fields", F.get("_places", F.lit(i))), F.lit("")).alias(c) for i, c in enumerate(EXTRACT_HEADER)]
    read = split.where("line_no <> 1").join(headers, "source_file", "left").select(
        *raw.columns, "_fields", "_width", "_places", *texts)
    wrong = F.lit(False)
    for c in MEASURE_COLUMNS:
        wrong |= F.coalesce((F.col(c) != "NaN") & ~F.col(c).rlike(NUMBER), F.lit(False))
    whole = F.col("_fields").isNotNull() & (F.size("_fields") == F.col("_width"))
    fault = F.when(F.col("_places").isNull(), "header").when(~whole, "fields").when(wrong, "number")
    values = {c: F.when(F.col(c) != "NaN", F.col(c).try_cast("double")) if c in MEASURE_COLUMNS else F.col(c)
              for c in EXTRACT_HEADER}
    return read.withColumn("fault", fault).select(
        *raw.columns, *[F.when(F.col("fault").isNull(), v).alias(c) for c, v in values.items()], "fault")


def load_damaged_lines(raw: DataFrame, quarantine: str) -> DataFrame:
    """The lines as :func:`check_lines` reads them, after adding the faulty ones to ``quarantine``.

    The quarantine is a Parquet folder of ``source_file, line_no, line, fault``. A
    run repeated after a stop adds its lines again, equal to the first.
    """
    checked = check_lines(raw)
    faulty = checked.where("fault IS NOT NULL").select("source_file", "line_no", "line", "fault")
    faulty.write.mode("append").parquet(quarantine)
    return checked.drop("line")


def sound_lines(checked: DataFrame) -> DataFrame:
    """Only the lines without a fault, as measurement lines."""
    return checked.where("fault IS NULL").select(*LINE_COLUMNS)


def _numbered(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    file, seen = None, 0
    for frame in frames:
        if len(frame):
            before = (frame["source_file"] == file) * seen
            frame["line_no"] = frame.groupby("source_file").cumcount() + 1 + before
            file, seen = frame["source_file"].iloc[-1], frame["line_no"].iloc[-1]
            yield frame[["source_file", "line_no", "line"]]


def scan_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The listed gzipped files as text: ``source_file, line_no, line``, numbered from 1 in each file.

    Spark reads a compressed file whole in one task, in order.
    """
    text = spark.read.text(list(paths)).select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))
    return text.mapInPandas(_numbered, "source_file string, line_no bigint, line string")


# A field is free of quotes, or quoted text in which quotes are doubled.
DAMAGED_LINES_SQL = r"""
WITH split AS (
  SELECT source_file, line_no,
         CASE WHEN regexp_full_match(line, '(("[^"]*")+|[^",]*)(,(("[^"]*")+|[^",]*))*')
              THEN list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^",]*)', 1),
                     lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
  FROM raw_extract_lines
),
headers AS (
  SELECT source_file, fields AS header FROM split
  WHERE line_no = 1 AND len(list_filter(fields, lambda f: f IN (
          'orgn_zip_5', 'dest_zip_5', 'orgn_dist_name', 'prodt', 'score', 'score_plus_1', 'avg_days_to_delr', 'overall_moe'))) = 8
    AND list_has_all(fields, [
          'orgn_zip_5', 'dest_zip_5', 'orgn_dist_name', 'prodt', 'score', 'score_plus_1', 'avg_days_to_delr', 'overall_moe'])
),
named AS (
  SELECT s.source_file, s.line_no, h.header, s.fields,
         nullif(fields[list_position(header, 'orgn_zip_5')], '') AS orgn_zip_5,
         nullif(fields[list_position(header, 'dest_zip_5')], '') AS dest_zip_5,
         nullif(fields[list_position(header, 'orgn_dist_name')], '') AS orgn_dist_name,
         nullif(fields[list_position(header, 'prodt')], '') AS prodt,
         [nullif(nullif(fields[list_position(header, m)], ''), 'NaN')
          FOR m IN ['score', 'score_plus_1', 'avg_days_to_delr', 'overall_moe']] AS measures
  FROM split s LEFT JOIN headers h USING (source_file) WHERE s.line_no <> 1
),
judged AS (
  SELECT *, CASE WHEN header IS NULL THEN 'header'
                 WHEN fields IS NULL OR len(fields) <> len(header) THEN 'fields'
                 WHEN len(list_filter(measures, lambda m: NOT regexp_full_match(m, '-?\d+(\.\d+)?([eE][+-]?\d+)?'))) > 0
                 THEN 'number' END AS fault
  FROM named
)
SELECT source_file, line_no,
       CASE WHEN fault IS NULL THEN orgn_zip_5 END AS orgn_zip_5, CASE WHEN fault IS NULL THEN dest_zip_5 END AS dest_zip_5,
       CASE WHEN fault IS NULL THEN orgn_dist_name END AS orgn_dist_name, CASE WHEN fault IS NULL THEN prodt END AS prodt,
       CASE WHEN fault IS NULL THEN measures[1]::DOUBLE END AS score,
       CASE WHEN fault IS NULL THEN measures[2]::DOUBLE END AS score_plus_1,
       CASE WHEN fault IS NULL THEN measures[3]::DOUBLE END AS avg_days_to_delr,
       CASE WHEN fault IS NULL THEN measures[4]::DOUBLE END AS overall_moe, fault
FROM judged
"""


def load_damaged_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load_damaged_lines(TableSet(spark, folder).raw_extract_lines, new_run_dir(spark, "damaged-lines"))
