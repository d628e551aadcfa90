"""Extract files with differing headers, read as one table of measurement lines.

Publishers reorder, rename and add columns between releases. Each known form is
declared as a :class:`Layout`; a file's own header line picks the layout that
its lines are bound by, so no column is ever read by the wrong position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.schemas import EXTRACT_HEADER, LINE_COLUMNS, MEASURE_COLUMNS
from mailscope.sources.extracts import EXTRACT_GLOB, header_schema, normalize_lines

FILE = "source_file"


@dataclass(frozen=True)
class Layout:
    """One header line: its columns in file order, and what renamed ones are called here.

    Columns that are no measurement column, even after renaming, are dropped.
    """

    columns: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        names = [self.renames.get(c, c) for c in self.columns]
        wrong = [c for c in EXTRACT_HEADER if names.count(c) != 1]
        if wrong:
            raise ValueError(f"a layout must hold each of these columns once: {', '.join(wrong)}")

    def places(self) -> list[int]:
        """Where each measurement column stands in the file."""
        names = [self.renames.get(c, c) for c in self.columns]
        return [names.index(c) for c in EXTRACT_HEADER]


PLAIN_LAYOUT = Layout(EXTRACT_HEADER)


def _bound(layouts: Sequence[Layout], width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reorder the columns of each file's lines by its header, which is its first line.

    Spark reads a compressed or multi-line CSV file whole in one task, in order.
    """
    known = {layout.columns: layout.places() for layout in layouts}
    names = [FILE, *EXTRACT_HEADER]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places = None, None
        for batch in batches:
            files = batch.column(0).dictionary_encode()
            start = 0
            while start < len(batch):
                file = batch.column(0)[start].as_py()
                same = pa.compute.equal(files.indices.slice(start), files.indices[start])
                length = pa.compute.index(same, False).as_py()
                length = len(same) if length < 0 else length
                rows = batch.slice(start, length)
                start += length
                if file != current:
                    header = [rows.column(i + 1)[0].as_py() for i in range(width)]
                    while header and header[-1] is None:
                        header.pop()
                    places = known.get(tuple(header))
                    if places is None:
                        raise ValueError(f"{file}: no declared layout has the header {header}")
                    current, rows = file, rows.slice(1)
                yield pa.RecordBatch.from_arrays([rows.column(0), *[rows.column(p + 1) for p in places]], names)

    return run


def scan_mixed_extracts(
    spark: SparkSession, paths: str | Sequence[str], layouts: Sequence[Layout] = (PLAIN_LAYOUT,),
    pattern: str = EXTRACT_GLOB,
) -> DataFrame:
    """Extract files of any declared layout as measurement lines, each named by its file.

    ``paths`` is a landing folder, of which the files matching ``pattern`` are
    read, or a list of files. A header that fits no layout fails the read and
    names the file; a file without any line adds nothing.

    Text stays as it is, line breaks, quotes (doubled inside quoted fields) and
    spaces included; empty text, NaN and measures that are no numbers become
    NULL. Each file is decompressed and parsed once.
    """
    width = max(len(layout.columns) for layout in layouts) + 1  # one more, to notice a longer header
    columns = [f"c{i}" for i in range(width)]
    raw = (
        spark.read.schema(header_schema(columns))
        .options(header="false", multiLine="true", escape='"', encoding="UTF-8",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", pathGlobFilter=pattern)
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    lines = raw.select(F.col("_metadata.file_name").alias(FILE), *columns).mapInArrow(
        _bound(layouts, width), header_schema([FILE, *EXTRACT_HEADER]))
    texts = {c: F.nullif(F.col(c), F.lit("")) for c in EXTRACT_HEADER if c not in MEASURE_COLUMNS}
    measures = {c: F.col(c).try_cast("double") for c in MEASURE_COLUMNS}
    return normalize_lines(lines.withColumns(texts | measures).select(*LINE_COLUMNS))
