"""Toxicity scores from averaged subword embeddings and a linear softmax, trained together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.common import saved
from mailscope.sources.tables import read_table

BUCKETS, WIDTH = 1 << 16, 8
# Lengths of the subwords in bytes; a word's ends count as one byte each.
LENGTHS = (3, 4, 5)
# Labelled texts used for training, at most, of each class.
MAX_PER_CLASS = 2000

# Letters in lower case; ASCII white space, control characters and punctuation are all one separator.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


def subwords(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and share of every subword of a text.

    A word is the mean of its subwords and the text the mean of its words, so
    the shares of a text with any word add up to 1.
    """
    b = _FOLD[np.frombuffer(b" " + text + b" ", np.uint8)]
    gap = b == 32
    word = np.cumsum(gap, dtype=np.int32)
    value = b.astype(np.uint32)
    buckets, owners = [], []
    key = value[:-1] * np.uint32(0x01000193) ^ value[1:]
    for length in range(3, LENGTHS[-1] + 1):
        n = len(b) - length + 1
        if n <= 0:
            break
        key = key[:n] * np.uint32(0x01000193) ^ value[length - 1 :]
        # Separators may stand at the ends only, where they mark those of the word.
        inside = word[length - 2 : length - 2 + n] == word[:n]
        inside &= ~gap[1 : n + 1]
        at = np.flatnonzero(inside)
        mixed = key[at] * np.uint32(0x85EBCA6B)
        buckets.append((mixed ^ mixed >> np.uint32(15)) % np.uint32(BUCKETS))
        owners.append(word[at + 1])
    if not buckets:
        return np.empty(0, np.uint32), np.empty(0)
    owner = np.concatenate(owners)
    count = np.bincount(owner, minlength=1)
    share = 1 / np.maximum(count, 1) / max(np.count_nonzero(count), 1)
    return np.concatenate(buckets), share[owner]


class SubwordClassifier:
    """Subword vectors averaged over a text, and a softmax of that mean, trained together.

    Two classes need one difference of softmax scores, so once trained every
    subword has a single number, and a text's score is their weighted mean.
    """

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
        self.classes = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    @staticmethod
    def _batch(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple:
        """Subwords of some texts by text, and the order that puts them by bucket."""
        sizes = np.array([len(ids) for ids, _ in rows])
        ids = np.concatenate([ids for ids, _ in rows])
        share = np.concatenate([s for _, s in rows]).astype(np.float32)
        owner = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
        order = np.argsort(ids, kind="stable").astype(np.int32)
        used, first = np.unique(ids[order], return_index=True)
        return ids, share, np.cumsum(sizes) - sizes, owner[order], share[order], used, first

    def fit(self, texts: list[str | None], labels: np.ndarray, weights: np.ndarray, epochs: int = 12,
            batch: int = 64, rate: float = 0.1, seed: int = 0) -> SubwordClassifier:
        """Minimise the weighted cross-entropy with Adam steps on the vectors and the softmax together."""
        rng = np.random.default_rng(seed)
        batches = []
        for picked in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch) or 1):
            rows, owners = [], []
            for i in picked:
                total = np.bincount(*subwords((texts[i] or "").encode("utf-8", "surrogatepass")), BUCKETS)
                if total.any():
                    rows.append((np.flatnonzero(total).astype(np.int32), total[total > 0].astype(np.float32)))
                    owners.append(i)
            if rows:
                batches.append((np.array(owners), self._batch(rows)))
        params = [self.vectors, self.classes, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for _ in range(epochs):
            for at in rng.permutation(len(batches)):
                p, (ids, share, starts, owner, sorted_share, used, first) = batches[at]
                means = np.add.reduceat(self.vectors[ids] * share[:, None], starts)
                scores = means @ self.classes + self.bias
                odds = np.exp(scores - scores.max(1, keepdims=True))
                odds /= odds.sum(1, keepdims=True)
                odds[np.arange(len(p)), labels[p]] -= 1
                odds *= (weights[p] / weights[p].sum())[:, None]
                slope = np.add.reduceat((odds @ self.classes.T)[owner] * sorted_share[:, None], first)
                step += 1
                for param, (m, v), g, where in zip(params, moments, (slope, means.T @ odds, odds.sum(0)),
                                                   (used, slice(None), slice(None))):
                    m[where] = 0.9 * m[where] + 0.1 * g
                    v[where] = 0.99 * v[where] + 0.01 * g * g
                    param[where] -= rate * (m[where] / (1 - 0.9**step)) / (np.sqrt(v[where] / (1 - 0.99**step)) + 1e-8)
        return self

    def subword_scores(self) -> tuple[np.ndarray, float]:
        """A number per bucket and the offset: label 1 against label 0."""
        return (self.vectors @ (self.classes[:, 1] - self.classes[:, 0])).astype(np.float32), float(
            self.bias[1] - self.bias[0])


def text_mean(text: bytes, buckets: np.ndarray) -> float:
    """The weighted mean of a text's subword numbers; 0 for a text without words."""
    ids, share = subwords(text)
    return float(buckets[ids] @ share)


def train(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> tuple[np.ndarray, float]:
    """Fit a classifier on the ``text`` of labelled rows; at most ``max_per_class`` of each label are used.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``. The rows
    are chosen by the hashes of their ids, so the choice does not depend on
    order, and only the chosen texts are fetched. Labels other than 0 and 1 and
    null labels are left out; repeated ids count as often as they occur. Without
    examples of both labels every text scores the same.
    """
    labelled = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    labelled = saved(labelled.join(docs.select("doc_id"), "doc_id"), "labelled-ids")
    found = dict(labelled.groupBy("label").count().collect())
    counts = [found.get(k, 0) for k in (0, 1)]
    if not all(counts):
        return np.zeros(BUCKETS, np.float32), 3.0 if counts[1] else -3.0
    ids = [labelled.where(F.col("label") == k).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
           for k in (0, 1)]
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id")
    rows = rows.toPandas().sort_values(["doc_id", "text"])
    # Weigh each class as often as it occurs, however many of its rows were taken.
    labels_of = rows["label"].to_numpy().astype(np.int64)
    weight = (np.array(counts) / np.maximum(np.bincount(labels_of, minlength=2), 1))[labels_of]
    return SubwordClassifier().fit(rows["text"].tolist(), labels_of, weight / weight.mean()).subword_scores()


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "score") -> DataFrame:
    """Add ``name``, the probability of label 1, to every row, from its whole text.

    All columns are kept (an existing one of that name is replaced). Null and empty
    texts get the score of a text about which nothing is known.
    """
    buckets, offset = model

    def score(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in frames:
            means = [text_mean((t or "").encode("utf-8", "surrogatepass"), buckets) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(means) + offset, -500, 500))))

    return docs.withColumn(name, F.pandas_udf(score, "double")(F.col("text").cast("string")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document, learnt from the labels outside a held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train(docs.where(~held_out), labels)
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
