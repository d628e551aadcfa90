"""Whitening of embeddings: a distributed covariance, its leading components, and their projection.

The covariance is summed where the vectors lie; only its sums, whose size is
the square of the vectors' width, reach the driver. Its leading eigenvectors
are found there and sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.common import saved
from mailscope.sources.tables import read_table

# Entries become whole numbers, so that sums over all vectors are exact.
SCALE, SHIFT = 1024, 100_000
# Larger entries cannot be held exactly as scaled whole numbers.
LARGEST = float(2**40)
# Covariance sums kept at once: this many for each core, however large the table.
SUMS_PER_CORE = 4
# Components whose share of the variance is below this are rounding, not directions.
LEAST_SHARE = 1e-12


# --- leading eigenvectors of a symmetric matrix ------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction: diagonal, off-diagonal, and the unit vectors of the reflections."""
    a = np.array(matrix, np.float64)
    n = len(a)
    mirrors = []
    for k in range(n - 2):
        x = a[k + 1 :, k].copy()
        length = np.linalg.norm(x)
        x[0] += length if x[0] >= 0 else -length
        size = np.linalg.norm(x)
        v = x / size if size else x
        mirrors.append(v)
        # The rest of the matrix, reflected from both sides at once.
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the negative terms of the Sturm sequence."""
    tiny = np.finfo(np.float64).tiny ** 0.5
    squares = np.append(0.0, off**2)
    below = np.zeros(len(points), np.int64)
    q = np.ones(len(points))
    for d, s in zip(diagonal, squares):
        q = d - points - s / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest ``count`` eigenvalues, falling, each by bisection down to neighbouring numbers."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    high += np.abs(high) * 1e-15 + np.finfo(np.float64).tiny
    at_most = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the wanted one
    while True:
        middle = low + (high - low) / 2
        moving = (middle > low) & (middle < high)
        if not moving.any():
            return low
        above = count_below(diagonal, off, middle) <= at_most
        low = np.where(moving & above, middle, low)
        high = np.where(moving & ~above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = b by elimination with row exchanges; zero pivots count as ``least``."""
    n = len(diagonal)
    upper = np.zeros((n, 3))  # each row's pivot and the two entries right of it
    x = b.copy()
    row = np.array([diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(row[0]) < least:
            row[0] = least
        factor = below[0] / row[0]
        x[i + 1] -= factor * x[i]
        upper[i] = row
        row = np.array([below[1] - factor * row[1], below[2] - factor * row[2], 0.0])
    upper[-1] = row
    if abs(upper[-1, 0]) < least:
        upper[-1, 0] = least
    for i in range(n - 1, -1, -1):
        right = upper[i, 1] * x[i + 1] if i + 1 < n else 0.0
        right += upper[i, 2] * x[i + 2] if i + 2 < n else 0.0
        x[i] = (x[i] - right) / upper[i, 0]
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Vectors come from inverse iteration. Those of nearly equal eigenvalues are
    kept at right angles to each other while they are refined, so a repeated
    eigenvalue yields a full set of directions. Each vector's largest entry is
    positive, which fixes its sign.
    """
    n = len(matrix)
    count = min(count, n)
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    norm = float(np.abs(np.append(diagonal, off)).max()) or 1.0
    least = norm * np.finfo(np.float64).eps
    rng = np.random.default_rng(7)  # starting vectors only; any will do
    vectors = np.zeros((n, count))
    for k in range(count):
        near = [j for j in range(k) if values[j] - values[k] <= 1e-3 * norm]
        x = rng.standard_normal(n)
        for _ in range(5):
            for _ in range(2):  # twice, as once leaves rounding behind
                x -= vectors[:, near] @ (vectors[:, near].T @ x)
            x /= np.linalg.norm(x)
            x = _solve(diagonal, off, values[k], x, least)
            x /= np.abs(x).max()
        for _ in range(2):
            x -= vectors[:, near] @ (vectors[:, near].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for k in range(n - 3, -1, -1):
        v = mirrors[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    return values, vectors * np.sign(largest)


# --- sums over all vectors -----------------------------------------------------

def _whole(vectors: pd.Series) -> np.ndarray:
    """Vectors as scaled whole numbers, one a row."""
    return np.floor(SCALE * np.stack(vectors.to_numpy()).astype(np.float64)).astype(np.int64) + SHIFT


def _sums(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            yield pd.DataFrame({"place": [0], "n": [len(frame)], "sums": [_whole(frame["v"]).sum(axis=0)]})


def _products(mean: np.ndarray, rest: np.ndarray):
    """Sums of products of deviations from the mean, which is ``mean + rest`` with a whole first part."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(mean), len(mean)))
        for frame in frames:
            if len(frame):
                y = (_whole(frame["v"]) - mean) - rest
                total += y.T @ y
        if total.any():
            yield pd.DataFrame({"i": np.arange(len(mean)), "products": list(total)})

    return run


def _added(rows: DataFrame, by: list[str], array: str, kind: str) -> list:
    """Element-wise sums of an array column per group: one row per group and element."""
    long = rows.select(*by, F.posexplode(array).alias("j", "value"))
    return long.groupBy(*by, "j").agg(F.sum("value").cast(kind).alias("value")).collect()


def _projection(n: int, sums: list[int], mean: np.ndarray, rest: np.ndarray, weights: np.ndarray):
    """Deviation and whitened components of each vector."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        exact = np.array(sums, dtype=object)
        for frame in frames:
            if not len(frame):
                continue
            x = _whole(frame["v"])
            y = (x - mean) - rest
            # Plain 64-bit arithmetic where even the largest sum fits; else Python's own whole numbers.
            if n * n * float((y * y).sum(axis=1).max()) < 2**62 and n * float(np.abs(x).max()) < 2**62:
                deviation = ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
            else:
                deviation = [int(((n * row - exact) ** 2).sum()) for row in x.astype(object)]
            deviation = [d if d < 2**63 else None for d in deviation]
            yield pd.DataFrame({"id": frame["id"], "deviation": pd.array(deviation, "Int64"),
                                "whitened": list(y @ weights)})

    return run


def whitened_vectors(vectors: DataFrame, components: int = 8, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Whiten vectors on their leading principal components, fitted on all of them.

    Vectors that are null or empty, or hold a null, non-finite or larger entry
    than 2**40, are left out. An entry c counts as floor(1024 c) + 100000.
    Returns a row for each other input row and each component, from 1 by falling
    variance:

    - the id and ``component``;
    - ``n``: the number of vectors fitted;
    - ``deviation``: the squared distance of n times the vector from the sum of
      all, an exact whole number; null beyond 64 bits;
    - ``whitened``: the vector's deviation from the mean along the component,
      over its standard deviation;
    - ``explained``: the component's share of the whole variance;
    - ``identity_error``: the largest difference of the covariance of all
      ``whitened`` columns from the identity matrix, measured on the result.

    Directions without variance are no components, so equal vectors, or a single
    one, give no rows. Vectors of different widths are whitened apart. Repeated
    rows and ids each count and return.
    """
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    rows = rows.where(F.coalesce(~bad & (F.size("v") > 0), F.lit(False)))
    parts = [_whitened_width(rows.where(F.size("v") == w["width"]), components)
             for w in rows.select(F.size("v").alias("width")).distinct().collect()]
    parts = [p for p in parts if p is not None]
    if not parts:
        id_type = vectors.schema[id_col].dataType.simpleString()
        return vectors.sparkSession.createDataFrame(
            [], f"`{id_col}` {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, "
                "identity_error double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("id", id_col)


def _whitened_width(rows: DataFrame, components: int) -> DataFrame | None:
    """Whiten vectors of one width; None if they do not vary."""
    id_type = rows.schema["id"].dataType.simpleString()
    tasks = SUMS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    sums_of = rows.select("v").mapInPandas(_sums, "place int, n bigint, sums array<bigint>")
    counted = saved(sums_of, "vector-sums")
    n = counted.agg(F.sum("n")).first()[0]
    found = {r["j"]: r["value"] for r in _added(counted, ["place"], "sums", "bigint")}
    sums = [found[j] for j in range(len(found))]
    mean = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])

    # Few long tasks instead of one a file part: each returns a whole matrix.
    products = rows.select("v").coalesce(tasks).mapInPandas(_products(mean, rest), "i int, products array<double>")
    covariance = np.zeros((len(sums), len(sums)))
    for r in _added(products, ["i"], "products", "double"):
        covariance[r["i"], r["j"]] = r["value"] / n
    variance = float(np.trace(covariance))
    if not variance > 0:
        return None
    values, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
    kept = values > LEAST_SHARE * variance
    values, directions = values[kept], directions[:, kept]

    projected = saved(rows.mapInPandas(_projection(n, sums, mean, rest, directions / np.sqrt(values)),
                                       f"id {id_type}, deviation bigint, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    measured = projected.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs])
    error = max(abs(c - (i == j)) for c, (i, j) in zip(measured.first(), pairs))
    shares = F.array(*[F.lit(float(v / variance)) for v in values])
    return projected.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, "place").alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored embeddings whitened on their eight leading components."""
    return whitened_vectors(read_table(spark, folder, "embeddings"))
