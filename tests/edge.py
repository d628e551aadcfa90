"""A small edge-case data set, made up for the tests, and helpers to land it as extract files.

Twelve lines in three files cover: a sentinel and a missing origin ZIP, a
missing score, margins above, at and without the limit, an unlisted ZIP,
missing days in a kept line, and a destination listed in no class.
"""

from __future__ import annotations

import gzip
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mailscope.schemas import EXTRACT_HEADER

# Made-up measurement lines: source_file then the extract header columns.
EDGE_LINES = """\
extract1.gz,00501,10001,North,Letters,0.5,0.75,4,0.05
extract1.gz,10001,00501,South,Letters,0.75,1.0,2,0.01
extract1.gz,99999,10001,South,Flats,0.25,0.5,5,0.01
extract1.gz,-1,10001,North,Letters,0.0,0.0,9,0.01
extract1.gz,,10001,North,Letters,0.0,0.0,9,0.01
extract1.gz,00501,10001,North,Letters,,0.0,9,0.01
extract1.gz,00501,10001,North,Letters,0.0,0.0,9,0.051
extract1.gz,00501,10001,North,Letters,0.0,0.0,9,
extract2.gz,00501,-1,North,Letters,1.0,1.0,2,0.02
extract2.gz,59001,10001,West,Flats,0.75,1.0,,0.02
extract2.gz,59001,59001,West,Flats,0.75,0.75,3,0.0
extract10.gz,00501,99999,North,Flats,0.25,0.5,6,0.03
"""

# Made-up ZIP list: code, rural flag.
EDGE_ZIPS = [("00501", "Yes"), ("59001", "Yes"), ("10001", "No")]

FILE_ORDER = ("extract1.gz", "extract2.gz", "extract10.gz")


def edge_rows() -> list[list[str]]:
    return [line.split(",") for line in EDGE_LINES.strip().splitlines()]


def write_extract(folder: str | Path, name: str, rows: list[list[str]], header=EXTRACT_HEADER,
                  mtime: float | None = None) -> Path:
    """Write one gzipped CSV extract (header line, then rows) and optionally stamp its time."""
    path = Path(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for row in rows:
            f.write(",".join(row) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def land_edge_file(folder: str | Path, name: str, mtime: float | None = None) -> Path:
    rows = [r[1:] for r in edge_rows() if r[0] == name]
    return write_extract(folder, name, rows, mtime=mtime)


def zips_frame(spark: SparkSession, rows=EDGE_ZIPS) -> DataFrame:
    return spark.createDataFrame(rows, "zip_code string, forhp_rural_approximation string")


def lines_frame(spark: SparkSession, rows: list[list[str]] | None = None) -> DataFrame:
    """The edge lines as a typed DataFrame (empty fields are NULL)."""
    rows = edge_rows() if rows is None else rows

    def num(v: str):
        return None if v == "" else float(v)

    typed = [
        (r[0], r[1] or None, r[2] or None, r[3] or None, r[4] or None, num(r[5]), num(r[6]), num(r[7]), num(r[8]))
        for r in rows
    ]
    schema = (
        "source_file string, orgn_zip_5 string, dest_zip_5 string, orgn_dist_name string, prodt string, "
        "score double, score_plus_1 double, avg_days_to_delr double, overall_moe double"
    )
    return spark.createDataFrame(typed, schema)
