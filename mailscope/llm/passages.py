"""Find passages that documents share, allowing small changes, by chaining common word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.llm.common import mix, rows_for_ids, saved, whole_groups, window_hashes, word_hashes, words
from mailscope.sources.tables import read_table

# A seed is the smallest hash among WINDOW successive runs of SEED_WORDS words,
# so two texts that share SEED_WORDS + WINDOW - 1 words in a row share a seed.
SEED_WORDS, WINDOW = 5, 12
# Largest jump between chained seeds, in words, and the cost of a word of difference.
MAX_GAP, GAP_COST = 40, 0.5


def seeds(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest value in each window of runs, every place once."""
    if len(hashes) <= WINDOW:
        return np.array([int(np.argmin(hashes))]) if len(hashes) else np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(views.argmin(1) + np.arange(len(views)))


def earlier_equals(values: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    found = np.empty(len(values), np.int64)
    found[order] = np.arange(len(values)) - np.repeat(first, np.diff(np.r_[first, len(values)]))
    return found


def ties(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a text is looked up by: places, words from the first seed to the last, and hashes.

    Each seed counts alone and with the next two. Any 50 equal words hold
    three seeds; where a passage strings together lines that other texts have
    singly, its seeds lead to those, but its threes do not. A seed that a text
    repeats also counts with its number, so that the repeats of one text meet
    those of another in order, and not all the first of them.
    """
    at = seeds(runs)
    span = at[2:] - at[:-2]
    threes = mix(window_hashes(runs[at], 3) + span.astype(np.uint64)) if len(span) else runs[:0]
    before = earlier_equals(runs[at])
    again = before > 0
    numbered = mix(runs[at[again]] + before[again].astype(np.uint64), 1)
    places = np.concatenate([at, at[: len(span)], at[again]])
    return places, np.concatenate([0 * at, span, 0 * at[again]]), np.concatenate([runs[at], threes, numbered])


class PrefixMax:
    """A Fenwick tree over places: the best (score, item) at or before a place."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)

    def update(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], value)
            place += place & -place

    def query(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        place += 1
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Chain matches of word ``a`` with word ``b`` that go forward in both texts.

    Returns ``first a, last a, first b, last b`` of each chain, in words, ends
    exclusive. A chain's score is its seeds' words less GAP_COST for each word
    between seeds. The cost of a gap splits into parts of its two ends, so the
    best predecessor is a prefix maximum in the tree. A jump of more than
    MAX_GAP words in either text ends a chain: if the best predecessor is that
    far away, the best one within reach is looked for among the latest matches.
    """
    order = np.lexsort((b, a))
    a, b = a[order].tolist(), b[order].tolist()
    places = {v: i for i, v in enumerate(sorted(set(b)))}
    tree = PrefixMax(len(places))
    found: list[list[int]] = []
    member: list[int] = []
    waiting: list[tuple[int, tuple[float, int]]] = []
    worth: list[float] = []
    near = 0  # the first match within reach in the first text
    for i, (x, y) in enumerate(zip(a, b)):
        # Matches at the same word of the first text cannot follow each other.
        if i and a[i - 1] != x:
            for place, value in waiting:
                tree.update(place, value)
            waiting.clear()
        score, before = tree.query(places[y] - 1)
        while x - a[near] > MAX_GAP:
            near += 1
        if before >= 0 and (before < near or y - b[before] > MAX_GAP):
            score, before = max(((worth[j], j) for j in range(near, i) if a[j] < x and 0 < y - b[j] <= MAX_GAP),
                                default=(0.0, -1))
        gain = score - GAP_COST * (x + y)
        if before >= 0:
            chain = member[before]
            found[chain][1], found[chain][3] = max(found[chain][1], x + SEED_WORDS), max(found[chain][3], y + SEED_WORDS)
        else:
            gain = 0.0
            chain = len(found)
            found.append([x, x + SEED_WORDS, y, y + SEED_WORDS])
        member.append(chain)
        worth.append(gain + SEED_WORDS + GAP_COST * (x + y))
        waiting.append((places[y], (worth[i], i)))
    return [tuple(c) for c in found]


def _alike(x: np.ndarray, y: np.ndarray) -> float:
    x, y = np.unique(x), np.unique(y)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / max(len(x) + len(y) - shared, 1)


def align(a: np.ndarray, b: np.ndarray, chain: tuple[int, int, int, int],
          min_similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Extend a chain over equal words at both ends, and cut it where the texts drift apart.

    Yields the four ends of each stretch and the Jaccard similarity of its two
    sides' runs of SEED_WORDS words, where that is high enough. A chain that is
    alike as a whole stays whole. In others a shared run gains a point and any
    other costs as many as keep a stretch above the limit; a stretch ends at
    its highest sum once the sum is used up.
    """
    s, e, t, f = chain
    while s > 0 and t > 0 and a[s - 1] == b[t - 1]:
        s, t = s - 1, t - 1
    while e < len(a) and f < len(b) and a[e] == b[f]:
        e, f = e + 1, f + 1
    x, y = window_hashes(a[s:e], SEED_WORDS), window_hashes(b[t:f], SEED_WORDS)
    whole = _alike(x, y)
    if whole >= min_similarity:
        yield s, e, t, f, whole
        return
    place = dict(zip(y[::-1].tolist(), range(len(y) - 1, -1, -1)))
    at = [place.get(v, -1) for v in x.tolist()]
    loss = (1 + min_similarity) / max(1 - min_similarity, 0.01) - 1
    start, total, best, last = -1, 0.0, 0.0, -1
    for i, there in enumerate([*at, None]):
        if there is None or there < 0:
            total -= loss
            if start >= 0 and (there is None or total <= 0):
                low, high = at[start], at[last]
                if high >= low:
                    alike = _alike(x[start : last + 1], y[low : high + 1])
                    if alike >= min_similarity:
                        yield s + start, s + last + SEED_WORDS, t + low, t + high + SEED_WORDS, alike
                start = -1
        else:
            if start < 0:
                start, total, best = i, 0.0, 0.0
            total += 1
            if total >= best:
                best, last = total, i


def _words(text: Column) -> Column:
    """The words of a text as :func:`mailscope.llm.common.words` gives them."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.filter(F.split(F.translate(text, upper, upper.lower()), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def shared_passages(docs: DataFrame, min_words: int = 50, min_similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that another document has too, word for word or nearly.

    Takes ``doc_id, text``. Returns one row per passage of a document and the
    earliest document that shares it: ``doc_id, start_word, end_word,
    source_id, source_start_word, source_end_word, similarity``, with ends
    exclusive; similarity is the Jaccard overlap of the runs of five words.
    Null and empty texts and rows with a null id share nothing. Rows that
    repeat a ``doc_id`` are one document and not compared with each other.

    Every seed, and every three in a row, ties the documents that hold it to
    the one with the smallest id, so a passage that very many documents share costs one match for each
    of them, not one for each pair.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def find_seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                runs = [window_hashes(h, SEED_WORDS) if len(h) >= SEED_WORDS else h[:0]
                        for h in (word_hashes(words(t)) for t in part["text"])]
                found = [ties(r) for r in runs]
                at, span, seed = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                                    "at": at, "span": span, "seed": seed.view(np.int64)})

    # Most seeds are in one text only and yet take more room than the texts, so they are moved once and never stored.
    all_seeds = docs.mapInPandas(find_seeds, "doc_id long, at int, span int, seed long")
    first = F.min(F.struct("doc_id", "at")).over(Window.partitionBy("seed"))
    matches = all_seeds.withColumn("first", first).where("doc_id > first.doc_id").select(
        "*", F.col("first.doc_id").alias("source_id"), F.col("first.at").alias("source_at"))
    matches = matches.select(F.xxhash64("doc_id", "source_id").alias("pair"), "doc_id", "source_id", "at", "source_at", "span")

    def chain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "pair"):
            # Three seeds in a row match at the first and at the last.
            ends = frame[frame["span"] > 0]
            ends = ends.assign(at=ends["at"] + ends["span"], source_at=ends["source_at"] + ends["span"])
            frame = pd.concat([frame, ends]).drop_duplicates(["pair", "at", "source_at"]).sort_values("pair", kind="stable")
            pair = frame["pair"].to_numpy()
            doc, source, a, b = (frame[c].to_numpy() for c in ("doc_id", "source_id", "at", "source_at"))
            bounds = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1], True])
            # A passage may reach past its outer seeds by a window at either end.
            least = min_words - 2 * (WINDOW + SEED_WORDS)
            rows = [(doc[i], source[i], *c) for i, j in zip(bounds[:-1], bounds[1:])
                    for c in chains(a[i:j], b[i:j]) if c[1] - c[0] >= least]
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "source_id", "s", "e", "t", "f"])

    found = saved(matches.repartition("pair").sortWithinPartitions("pair").mapInPandas(
        chain, "doc_id long, source_id long, s int, e int, t int, f int"), "chains")
    ids = found.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id")).distinct()
    texts = saved(rows_for_ids(docs, ids), "texts")
    # The words of a chain with room on both sides for the rest of its passage.
    room = 2 * (WINDOW + SEED_WORDS) + MAX_GAP

    def cut(side: str, start: str, end: str) -> tuple[Column, Column]:
        low = F.greatest(F.col(start) - room, F.lit(0))
        return low.alias(f"{side}_low"), F.array_join(F.slice(_words(F.col("text")), low + 1, F.col(end) - low + room), " ").alias(side)

    found = found.join(texts, "doc_id").select("doc_id", "source_id", "s", "e", "t", "f", *cut("own", "s", "e"))
    found = found.join(texts.withColumnRenamed("doc_id", "source_id"), "source_id").select(
        "doc_id", "source_id", "s", "e", "t", "f", "own_low", "own", *cut("other", "t", "f"))

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for r in frame.itertuples(index=False):
                a, b = word_hashes(words(r.own)), word_hashes(words(r.other))
                chain = (r.s - r.own_low, r.e - r.own_low, r.t - r.other_low, r.f - r.other_low)
                rows += [(r.doc_id, s + r.own_low, e + r.own_low, r.source_id, t + r.other_low, f + r.other_low, alike)
                         for s, e, t, f, alike in align(a, b, chain, min_similarity) if e - s >= min_words]
            if rows:
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in PASSAGE.split(", ")])

    return found.mapInPandas(aligned, PASSAGE).distinct()


PASSAGE = ("doc_id long, start_word long, end_word long, source_id long, source_start_word long, source_end_word long, "
           "similarity double")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that stored documents share."""
    return shared_passages(read_table(spark, folder, "documents"))
