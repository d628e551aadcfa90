"""Near-duplicate vectors by exact cosine similarity, tile against tile in principal-axis order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.common import saved
from mailscope.llm.components import connected_components
from mailscope.sources.tables import read_table

# Vectors per tile, rows of a tile compared at once, and dimensions added at a time.
TILE, STRIP, STEP = 8192, 512, 16
# Vectors used to find the principal axes. They set the order of the dimensions,
# which decides how early a comparison stops, never its result.
AXES_SAMPLE = 10_000


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of a bounded sample of the vectors of one width, widest spread first."""
    rows = vectors.where(F.size("v") == width).orderBy(F.xxhash64("id")).limit(AXES_SAMPLE).select("v").toPandas()
    x = unit_rows(rows["v"])
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def _close_rows(a, b, ra, rb, threshold: float) -> np.ndarray:
    """Which rows of unit vectors ``a`` and ``b`` reach the threshold, as a matrix.

    ``ra`` and ``rb`` are the same vectors along the principal axes. After each
    block of leading axes, what the rest can still add is at most the product
    of the two remaining norms; pairs that cannot reach the threshold stop.
    """
    width = a.shape[1]
    slack = threshold - 1e-9
    lead = min(STEP, width)
    rest_a = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", ra[:, :lead], ra[:, :lead]), 0))
    rest_b = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", rb[:, :lead], rb[:, :lead]), 0))
    part = ra[:, :lead] @ rb[:, :lead].T
    alive = part + np.outer(rest_a, rest_b) >= slack
    x, y = np.nonzero(alive)
    if len(x) > alive.size // 50:  # a dense group: one full product is cheaper and smaller than lists of pairs
        return a @ b.T >= threshold
    part = part[x, y]
    while lead < width and len(x):
        till = min(lead + STEP, width)
        part = part + np.einsum("ij,ij->i", ra[x, lead:till], rb[y, lead:till])
        tail = np.sqrt(np.einsum("ij,ij->i", ra[x, till:], ra[x, till:]) * np.einsum("ij,ij->i", rb[y, till:], rb[y, till:]))
        keep = part + tail >= slack
        x, y, part, lead = x[keep], y[keep], part[keep], till
    close = np.zeros(alive.shape, bool)
    close[x, y] = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
    return close


def _compare(frame: pd.DataFrame, axes: np.ndarray, threshold: float) -> pd.DataFrame:
    """Link counts, and enough links to connect every linked pair, of one pair of tiles."""
    own = frame["tile"].to_numpy() == frame["first"].iloc[0]
    unit = unit_rows(frame["v"])
    turned = unit @ axes
    a = np.flatnonzero(own)
    one = bool(own.all())
    b = a if one else np.flatnonzero(~own)
    a, b = a[np.argsort(turned[a, 0])], b[np.argsort(turned[b, 0])]
    ids, copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
    counts = np.zeros(len(frame), np.int64)
    label = ids.copy()
    links: list[tuple[int, int]] = []
    # Unit vectors this similar differ by at most this much along any axis.
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    lead_b = turned[b, 0]
    for start in range(0, len(a), STRIP):
        i = a[start : start + STRIP]
        lo = np.searchsorted(lead_b, turned[i[0], 0] - reach)
        hi = np.searchsorted(lead_b, turned[i[-1], 0] + reach, "right")
        j = b[lo:hi]
        if not len(j):
            continue
        close = _close_rows(unit[i], unit[j], turned[i], turned[j], threshold)
        if one:
            close &= i[:, None] != j[None]
        counts[i] += close @ copies[j]
        if not one:
            counts[j] += copies[i] @ close
        for r in np.flatnonzero(close.any(1)):
            met = np.append(j[close[r]], i[r])
            names = np.unique(label[met])
            links += [(int(names[0]), int(n)) for n in names[1:]]
            label[met] = names[0]
    hit = counts > 0
    out = pd.DataFrame({"a": ids[hit], "b": None, "n": counts[hit]})
    joined = pd.DataFrame(links, columns=["a", "b"]).assign(n=0)
    return pd.concat([out, joined]).astype({"a": "int64", "b": "Int64", "n": "int64"})


def _comparison(axes: np.ndarray, threshold: float):
    return lambda frame: _compare(frame, axes, threshold)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold``, all against all.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether the row is that one). ``threshold`` must
    be above 0. Vectors that are null, empty, zero, or hold a null or
    non-finite component link with nothing, and vectors of different widths
    never link. A row with a null id has no links and a null component.

    Equal vectors are first reduced to one with a count. The others are dealt
    over tiles of bounded size; each pair of tiles is one task's work, and
    reports counts and connecting links instead of all close pairs.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.col("id").isNotNull() & F.coalesce(~bad & F.exists("v", lambda x: x != 0), F.lit(False))
    # Adding zero turns a negative zero into a plain one, so equal vectors get equal digests.
    plain = F.transform("v", lambda x: x + F.lit(0).cast("float"))
    digest = [F.when(fit, F.xxhash64(F.lit(k), plain)).alias(f"d{k}") for k in (0, 1)]
    marked = saved(rows.select("id", "v", *digest), "vectors")
    same = marked.where("d0 is not null").groupBy("d0", "d1").agg(F.min("id").alias("id"),
                                                                   F.count(F.lit(1)).alias("copies"))
    first = saved(marked.join(same, ["id", "d0", "d1"]).dropDuplicates(["id", "d0", "d1"])
                  .select("id", "v", "copies"), "distinct-vectors")
    found = None
    for width, n in sorted(first.groupBy(F.size("v")).count().collect()):
        tiles = -(-n // TILE)
        axes = principal_axes(first, width)
        dealt = first.where(F.size("v") == width).withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        dealt = dealt.withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other"))
        part = dealt.groupBy("first", "second").applyInPandas(_comparison(axes, threshold), "a long, b long, n long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = marked.sparkSession.createDataFrame([], "a long, b long, n long")
    found = saved(found, "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    comp = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    out = (marked.select("id", "d0", "d1").join(same.withColumnRenamed("id", "first"), ["d0", "d1"], "left")
           .join(counts, "first", "left").join(comp, "first", "left"))
    links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("n", F.lit(0))
    group = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first", "id"))
    return out.select(F.col("id").alias(id_col), links.cast("bigint").alias("n_links"), group.alias("component_id"),
                      (F.col("id") == group).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored vectors with a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
