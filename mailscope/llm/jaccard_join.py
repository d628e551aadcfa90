"""Exact similarity join of documents by the Jaccard overlap of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.llm.common import mix, rows_for_ids, saved, slices, whole_groups, window_hashes, word_hashes, words
from mailscope.llm.components import connected_components
from mailscope.sources.tables import read_table

# Coordinates of a document's point: its shingles are hashed into this many groups.
GROUPS = 64
# Points of one leaf of the tree, and of one block of a very common shingle.
LEAF, BLOCK = 32, 1024
# Characters of text worked on at once.
TEXT_AT_ONCE = 2_000_000
# Documents looked at to tell rare shingles from usual ones. That only orders
# them, so this bounds memory and changes no result.
ORDER_SAMPLE = 2000


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    return np.unique(window_hashes(word_hashes(words(text)), shingle))


def odd_bits(s: np.ndarray) -> bytes:
    """A set as bits that tell which of some places hold an odd number of its shingles.

    Two sets differ by at least as many shingles as their bits do. There are at
    least twice as many places as shingles, so that few differences cancel out.
    """
    size = max(64, 1 << int(2 * len(s) - 1).bit_length())
    count = np.bincount((s >> np.uint64(8) & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits(count & 1 == 1, bitorder="little").tobytes()


class OddBits:
    """The bits of some sets, folded to the shorter length where two are compared."""

    def __init__(self, bits: np.ndarray):
        self.size = np.array([len(b) for b in bits])
        self.row = {}
        self.folded = {}
        for size in np.unique(self.size):
            at = np.flatnonzero(self.size >= size)
            self.row[size] = np.zeros(len(bits), np.int64)
            self.row[size][at] = np.arange(len(at))
            self.folded[size] = np.stack([
                np.bitwise_xor.reduce(np.frombuffer(bits[i], np.uint64).reshape(-1, size // 8), 0) for i in at])

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The least number of shingles that only one set of each pair of rows holds."""
        found = np.zeros(len(a), np.int64)
        least = np.minimum(self.size[a], self.size[b])
        for size in np.unique(least):
            at = np.flatnonzero(least == size)
            row, folded = self.row[size], self.folded[size]
            found[at] = np.bitwise_count(folded[row[a[at]]] ^ folded[row[b[at]]]).sum(1, dtype=np.int64)
        return found


def _found(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value would stand in a sorted table, and whether it is there."""
    at = np.searchsorted(table, values)
    return at, np.append(table, np.uint64(0))[at] == values if len(table) else np.zeros(len(values), bool)


class ShingleOrder:
    """An order of all shingles that puts those first which few documents should hold.

    Made from the documents that hold each word of a sample. How usual a shingle
    is follows from its words, as if they came together by chance; shingles that
    many sampled documents hold as a whole come last.
    """

    def __init__(self, counts: pd.DataFrame, shingle: int):
        self.shingle = shingle
        whole = counts["whole"].to_numpy(bool)
        key, n = counts["s"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy(np.int64)
        self.common = np.sort(key[whole])
        order = np.argsort(key[~whole])
        # Words that are not in the sample, or only once, count as 0.
        self.words = key[~whole][order]
        self.usual = np.append(np.round(16 * np.log2(n[~whole][order])), 0).astype(np.int64)

    def sort(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The shingle set of a text, sorted by hash and in this order."""
        hashes = word_hashes(words(text))
        s, at = np.unique(window_hashes(hashes, self.shingle), return_index=True)
        place, known = _found(self.words, hashes)
        upto = np.append(0, np.cumsum(np.where(known, self.usual[place], 0)))
        usual = upto[at + min(self.shingle, len(hashes))] - upto[at]
        return s, s[np.lexsort((usual, _found(self.common, s)[1]))]


def _order(docs: DataFrame, shingle: int) -> ShingleOrder:
    """The order that some sampled documents suggest; shingles are common from one in a hundred of them on."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(ORDER_SAMPLE)

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text", TEXT_AT_ONCE):
            for text in frame["text"]:
                yield pd.DataFrame({"whole": True, "s": shingle_set(text, shingle).view(np.int64)})
                yield pd.DataFrame({"whole": False, "s": np.unique(word_hashes(words(text))).view(np.int64)})

    found = docs.join(F.broadcast(ids.distinct()), "doc_id", "left_semi").select("text").mapInPandas(sets, "whole boolean, s long")
    found = found.groupBy("whole", "s").agg(F.count(F.lit(1)).alias("n"))
    return ShingleOrder(found.where(F.col("n") >= F.when(F.col("whole"), ORDER_SAMPLE // 100).otherwise(2)).toPandas(), shingle)


def _profiles(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, its point, its odd bits, and its join keys.

    Two sets that overlap enough share one of the first ``n - ceil(percent n / 100) + 1``
    shingles of any common order. With rare shingles first, hardly any others share one.
    """
    order = _order(docs, shingle)

    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text", TEXT_AT_ONCE):
            rows = []
            for text in frame["text"]:
                s, rare_first = order.sort(text)
                n = len(s)
                point = np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                first = rare_first[: n - -(-percent * n // 100) + 1]
                rows.append((n, int(s.sum(dtype=np.uint64).astype(np.int64)),
                             int(mix(s, 7).sum(dtype=np.uint64).astype(np.int64)),
                             point.astype(np.int32), odd_bits(s), first.view(np.int64)))
            out = pd.DataFrame(rows, columns=["n", "d1", "d2", "point", "bits", "keys"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    schema = "doc_id long, n long, d1 long, d2 long, point array<int>, bits binary, keys array<long>"
    return docs.mapInPandas(profile, schema)


def _verified(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those pairs ``a, b`` of documents whose whole shingle sets overlap enough.

    The sets are compared by the upper halves of their hashes first, which halves
    what is moved. Equal halves of different hashes can shift an overlap by a few
    shingles, so pairs that close to the limit are compared by whole hashes.
    """
    rated = saved(_rated(pairs, docs, shingle, percent, whole=False), "rated-pairs")
    # Two sets of n shingles in all have fewer than n * n / 2 ** 33 such halves on average.
    shift = (2 + F.col("total") * F.col("total") / 2.0**32) * (100 + percent)
    close, sure = rated.where(F.abs("margin") <= shift), rated.where(F.col("margin") > shift)
    again = _rated(close.select("a", "b"), docs, shingle, percent, whole=True).where("margin >= 0")
    return sure.unionByName(again).select("a", "b")


def _rated(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int, whole: bool) -> DataFrame:
    """Pairs with the ``total`` size of their sets and their ``margin``.

    The margin is 0 where they overlap just enough, and each shared shingle adds 100 + percent.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text", TEXT_AT_ONCE):
            found = [shingle_set(t, shingle) for t in frame["text"]]
            if whole:
                found = [s.view(np.int64) for s in found]
            else:
                found = [(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in found]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "s": found})

    kind = "bigint" if whole else "int"
    found = saved(rows_for_ids(docs, ids).mapInPandas(sets, f"doc_id long, s array<{kind}>"), "sets")
    both = pairs.join(found.select(F.col("doc_id").alias("a"), F.col("s").alias("sa")), "a").join(
        found.select(F.col("doc_id").alias("b"), F.col("s").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    total = (F.size("sa") + F.size("sb")).cast("bigint")
    return both.select("a", "b", total.alias("total"), (shared.cast("bigint") * (100 + percent) - percent * total).alias("margin"))


def _least_overlap(total, percent: int):
    """Shared shingles that two sets of ``total`` shingles in all need to link."""
    return -(-percent * total // (100 + percent))


def _tree_pairs(points: np.ndarray, bits: np.ndarray, sizes: np.ndarray, comps: np.ndarray, side: np.ndarray, percent: int):
    """Pairs of rows in different components whose points leave room for enough overlap.

    Rows are packed by size into leaves that keep the largest count per
    coordinate. The sum of coordinate minima of two leaves bounds the overlap
    of any pair between them, and the same sum of two points that of a pair.
    Pairs within that bound are then held against the differences of their bits.
    ``side`` restricts pairs to those between two blocks when it holds two values.
    """
    order = np.argsort(sizes, kind="stable")
    cut = np.arange(0, len(order), LEAF)
    tops = np.maximum.reduceat(points[order], cut)
    least = sizes[order][cut]
    two = side.min() != side.max()
    odd = None
    for i, start in enumerate(cut):
        near = np.minimum(tops[i], tops[i:]).sum(1) >= _least_overlap(least[i] + least[i:], percent)
        a = order[start : start + LEAF]
        for j in np.flatnonzero(near) + i:
            b = order[cut[j] : cut[j] + LEAF]
            room = np.minimum(points[a][:, None], points[b][None]).sum(2)
            ok = room >= _least_overlap(sizes[a][:, None] + sizes[b][None], percent)
            ok &= comps[a][:, None] != comps[b][None]
            if two:
                ok &= side[a][:, None] != side[b][None]
            x, y = np.nonzero(ok)
            if not len(x):
                continue
            odd = odd or OddBits(bits)
            x, y = a[x], b[y]
            total = sizes[x] + sizes[y]
            ok = odd.differences(x, y) <= total - 2 * _least_overlap(total, percent)
            if ok.any():
                yield x[ok], y[ok]


def _remaining_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs among documents that share a key but are not yet linked.

    Documents of a very common key are dealt over blocks of bounded size, and
    each pair of blocks is searched by a task of its own.
    """
    blocks = F.ceil(F.col("m") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), blocks).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("cell", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    # Rows that stay within their block appear once; a pair of blocks gets both.

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "cell"):
            cells = frame["cell"].to_numpy()
            points = np.stack(frame["point"].to_numpy())
            ids, sizes, comps, side, bits = (frame[c].to_numpy() for c in ("doc_id", "n", "comp", "own", "bits"))
            bounds = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
            found = []
            for s, e in zip(bounds[:-1], bounds[1:]):
                if e - s > 1:
                    for x, y in _tree_pairs(points[s:e], bits[s:e], sizes[s:e], comps[s:e], side[s:e], percent):
                        found.append((ids[s + x], ids[s + y]))
            if found:
                x, y = (np.concatenate(c) for c in zip(*found))
                yield pd.DataFrame({"a": np.minimum(x, y), "b": np.maximum(x, y)}).drop_duplicates()

    dealt = dealt.select("cell", "doc_id", "n", "comp", "own", "point", "bits")
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(search, "a long, b long").distinct()


def jaccard_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` hundredths of their union.

    Takes ``doc_id, text`` (other columns are ignored). Returns one row per
    input row: ``doc_id, n_shingles, component_id``, the last being the
    smallest ``doc_id`` reachable by links, itself included. The result is
    exact up to collisions of 64-bit hashes.

    Texts shorter than a shingle count as one; null and empty texts have no
    shingles and link with nothing. Rows with a null id keep a null component
    and link with nothing.

    Documents with equal sets are joined by the digest of the set, so copies
    cost one row each. The rest meet by keys; a document is compared
    with the smallest one it shares a key with first, and only members that are then still in
    different groups are searched through the tree of count vectors.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    profiles = saved(_profiles(docs, shingle, percent), "profiles")
    same = profiles.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("first"))
    reps = saved(
        profiles.where("n > 0").join(same.where("first is not null").select(F.col("first").alias("doc_id"),
                                                                            "n", "d1", "d2"),
                                     ["doc_id", "n", "d1", "d2"], "left_semi")
        .dropDuplicates(["doc_id", "n", "d1", "d2"]), "representatives")
    by_key = Window.partitionBy("key")
    members = reps.select(F.explode("keys").alias("key"), "doc_id").select(
        "key", "doc_id", F.count(F.lit(1)).over(by_key).alias("m"), F.min("doc_id").over(by_key).alias("head"))
    members = saved(members.where("m > 1"), "members")

    points = reps.select("doc_id", "n", "point", "bits")
    heads = members.where("head < doc_id").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    counts = points.drop("bits")
    heads = heads.join(counts.toDF("a", "na", "pa"), "a").join(counts.toDF("b", "nb", "pb"), "b")
    room = F.aggregate(F.zip_with("pa", "pb", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    heads = heads.where(F.least("na", "nb") * 100 >= percent * F.greatest("na", "nb")).where(
        room * (100 + percent) >= percent * (F.col("na") + F.col("nb")))
    heads = saved(heads.select("a", "b"), "pairs")
    # A document of a large group has many heads there; its smallest one mostly
    # settles where it belongs, and the others wait until that is known.
    links = saved(_verified(heads.groupBy("b").agg(F.min("a").alias("a")), docs, shingle, percent), "links")

    comp = saved(connected_components(links).withColumnRenamed("node", "doc_id"), "groups")
    of_a, of_b = comp.toDF("a", "ca"), comp.toDF("b", "cb")
    open_heads = heads.join(of_a, "a", "left").join(of_b, "b", "left").where(
        F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")
    left = members.join(comp, "doc_id", "left").withColumn("comp", F.coalesce("component_id", "doc_id"))
    mixed = left.groupBy("key").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi")).where("lo < hi")
    # A key of two members has no pair but that with its head.
    left = left.where("m > 2").join(mixed.select("key"), "key", "left_semi")
    left = left.select("key", "m", "doc_id", "comp").join(points, "doc_id")
    more = _verified(saved(_remaining_pairs(left, percent).union(open_heads).distinct(), "pairs"), docs, shingle, percent)
    comp = connected_components(links.unionByName(more)).withColumnRenamed("node", "first")

    return (
        profiles.select("doc_id", "n", "d1", "d2").join(same, ["n", "d1", "d2"], "left").join(comp, "first", "left")
        .select("doc_id", F.col("n").alias("n_shingles"),
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "first", "doc_id"))
                .alias("component_id"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_groups(read_table(spark, folder, "documents"), shingle=3, percent=90)
