"""Helpers the text operators share: words, hashes, saved steps and grouped batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.session import new_run_dir


def words(text: str | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, split at ASCII white space; none for a null text."""
    # bytes.lower and bytes.split know ASCII only, which is the rule wanted here.
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, equal on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; one for the whole text if it is shorter, none if it is empty."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    total = np.zeros(n - width + 1, np.uint64)
    for i in range(width):
        total = mix(total + hashes[i : n - width + 1 + i], i)
    return total


def saved(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write a step to the shared folder and read it back.

    Later steps then start from files every executor reaches, so a lost
    executor costs no recomputation of the steps before. Python functions of
    the step get at most about ``batch_bytes`` of rows at once, if given.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = spark.conf.get(setting, None)
    if batch_bytes:
        spark.conf.set(setting, batch_bytes)
    try:
        df.write.parquet(path)
    finally:
        if batch_bytes:
            spark.conf.unset(setting) if usual is None else spark.conf.set(setting, usual)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Re-cut batches sorted by ``key`` so that no group is split over two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = frame[key].to_numpy()
        last = int(np.searchsorted(values, values[-1], "left"))
        if held and held[-1][key].iloc[-1] != values[0]:
            yield pd.concat(held)
            held = []
        if last:
            yield pd.concat([*held, frame.iloc[:last]])
            held = []
        held.append(frame.iloc[last:])
    if held:
        yield pd.concat(held)


def slices(frames: Iterable[pd.DataFrame], column: str, most: int) -> Iterator[pd.DataFrame]:
    """Re-cut batches so that the texts or arrays of one hold ``most`` elements at most, or are a single one."""
    for frame in frames:
        ends = frame[column].str.len().fillna(0).cumsum().to_numpy()
        start = 0
        while start < len(frame):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield frame.iloc[start:stop]
            start = stop


def rows_for_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose id is in ``ids``, and possibly a few others, without moving any row.

    The ids are hashed to a bitmap of fixed size, which every task gets in
    words of 64 bits. With very many ids more other rows pass; none is ever lost.
    """
    size = 1 << 22

    def place(c: str):
        return F.pmod(F.xxhash64(F.col(c).cast("bigint")), F.lit(size)).cast("int")

    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_place") % 64)
    words = ids.select(place(ids.columns[0]).alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.bit_or(bit).alias("_bits"))
    among = (F.shiftright(place(column), 6) == words["_word"]) & (F.getbit(words["_bits"], place(column) % 64) == 1)
    return docs.join(F.broadcast(words), among, "left_semi")
