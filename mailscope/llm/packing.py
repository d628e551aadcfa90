"""Pack documents into training sequences beside the documents most like them."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailscope.llm.common import mix, saved
from mailscope.sources.tables import read_table

# Documents of one shard of the index, and BM25's two constants.
SHARD_DOCS, K1, B = 512, 1.2, 0.75
# Words met lately that a task remembers the ids of, besides as many met before them.
CACHE_WORDS = 75_000
# New words are tokenized this many at a time.
WORDS_AT_ONCE = 500

_known: dict[str, tuple[dict[str, bytes], dict[str, bytes]]] = {}


@lru_cache(1)
def _tokenizer(tokenizer_json: str) -> tuple[Tokenizer, bool]:
    """The tokenizer, and whether a space between two words leaves no trace in their ids."""
    # Spark runs a task per core already; more threads would only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    one, two = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", "a a"))
    return tokenizer, two == one + one


def _word_ids(words: list[str], tokenizer_json: str) -> Iterator[bytes]:
    """The ids of each word alone, found for all of them at once."""
    tokenizer, traceless = _tokenizer(tokenizer_json)
    text = " ".join(words)
    # Offsets may shift where characters are composed; such words are handed over one by one.
    if traceless and unicodedata.is_normalized("NFC", text):
        found = tokenizer.encode(text, add_special_tokens=False)
        starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        ends = np.searchsorted(starts, np.cumsum([len(w) + 1 for w in words]))
    else:
        found = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(1, len(words) + 1))
    ids, start = np.array(found.ids, "<u4").tobytes(), 0
    for end in ends.tolist():
        yield ids[4 * start : 4 * end]
        start = end


def encode(texts: list[str], tokenizer_json: str, end_id: int) -> list[np.ndarray]:
    """Token ids of each text, with ``end_id`` after the last.

    Meant for vocabularies that never join characters across white space:
    every word is encoded once and remembered, also by later tasks of the
    same worker.
    """
    recent, older = _known.get(tokenizer_json, ({"": b""}, {}))
    if len(recent) > CACHE_WORDS:
        recent, older = {"": b""}, recent
    _known[tokenizer_json] = recent, older
    split = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
    new = []
    for word in set().union(*split) - recent.keys():
        if word in older:
            recent[word] = older[word]
        else:
            new.append(word)
    for at in range(0, len(new), WORDS_AT_ONCE):
        some = new[at : at + WORDS_AT_ONCE]
        recent.update(zip(some, _word_ids(some, tokenizer_json)))
    end = np.array([end_id], "<u4").tobytes()
    return [np.frombuffer(b"".join(map(recent.__getitem__, words)) + end, "<u4") for words in split]


class ShardIndex:
    """An inverted index of some documents: per term, its BM25 weight in each of them."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.terms = [np.unique(d, return_counts=True) for d in docs]
        used = np.unique(np.concatenate([t for t, _ in self.terms]))
        self.row = np.zeros(len(idf), np.int32)
        self.row[used] = np.arange(len(used))
        self.weights = np.zeros((len(used), len(docs)), np.float32)
        for d, (terms, n) in enumerate(self.terms):
            self.weights[self.row[terms], d] = (
                idf[terms] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(docs[d]) / mean_length)))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 of every document for the terms of one."""
        return self.weights[self.row[self.terms[doc][0]]].sum(0)


def fill_windows(docs: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int) -> Iterator[list[tuple]]:
    """Sequences as lists of ``(document, start, length)``; every token is in exactly one.

    Full windows of a long document stand alone. What is left of each document
    is then a seed, in turn, whose window takes the best-scoring unused
    neighbours; the last one taken is cut where the window ends, and its rest
    stays unused. The final, partly filled window is cut into powers of two,
    which need no padding.
    """
    start = np.array([len(d) // window * window for d in docs])
    left = np.array([len(d) for d in docs]) - start
    for d, s in enumerate(start):
        for at in range(0, s, window):
            yield [(d, at, window)]
    index = ShardIndex(docs, idf, mean_length)
    pieces: list[tuple] = []
    for seed in range(len(docs)):
        while left[seed]:
            pieces, room = [], window
            ranked = np.argsort(-index.scores(seed), kind="stable")
            ranked = ranked[left[ranked] > 0]
            for d in (seed, *ranked[ranked != seed].tolist()):
                n = int(min(left[d], room))
                pieces.append((d, int(start[d]), n))
                start[d] += n
                left[d] -= n
                room -= n
                if not room:
                    break
            if not room:
                yield pieces
                pieces = []
    filled = sum(n for _, _, n in pieces)
    while filled:
        room = size = 1 << (filled.bit_length() - 1)
        some = []
        while room:
            d, at, n = pieces.pop(0)
            if n > room:
                pieces.insert(0, (d, at + room, n - room))
                n = room
            some.append((d, at, n))
            room -= n
        yield some
        filled -= size


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` tokens.

    Takes ``doc_id, text`` (other columns are ignored; null texts are empty)
    and the path of a tokenizer file. Each document ends with ``end_id``.
    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``, with ``ids`` as little-endian 32-bit numbers. All
    sequences are full or as long as a power of two, so none needs padding.
    Repeated rows are packed as often as they occur.

    Similar documents are sorted together by the smallest hash of their token
    pairs; every run of up to 512 of them is a shard with its own BM25 index,
    whose term weights count the documents of the whole table. Neighbours are
    sought within the shard only.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    vocabulary = max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1)
    small = "<u2" if vocabulary <= 1 << 16 else "<u4"
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 200):
                part = frame.iloc[at : at + 200]
                ids = encode(part["text"].tolist(), spec, end_id)
                near = [int(mix(i[:-1].astype(np.uint64) << np.uint64(32) | i[1:]).min()) >> 1 if len(i) > 1 else 0
                        for i in ids]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "near": near,
                                    "ids": [i.astype(small).tobytes() for i in ids]})

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    tokens = saved(texts.mapInPandas(tokenize, f"doc_id {id_type}, near long, ids binary"), "tokens")

    def holders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(vocabulary + 1, np.int64)
        length = 0
        for frame in frames:
            for ids in frame["ids"]:
                n[np.unique(np.frombuffer(ids, small))] += 1
                length += len(ids) // np.dtype(small).itemsize
            n[-1] += len(frame)
        used = np.flatnonzero(n)
        yield pd.DataFrame({"term": np.append(used, -1), "n": np.append(n[used], length)})

    # One row per vocabulary entry at most, and two totals.
    stats = tokens.select("ids").mapInPandas(holders, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(vocabulary + 2)
    held[stats["term"]] = stats["n"]
    count, mean_length = held[-2], held[-1] / max(held[-2], 1)
    idf = np.log1p((count - held[:-2] + 0.5) / (held[:-2] + 0.5)).astype(np.float32)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 36
        for frame in frames:
            for at in range(0, len(frame), SHARD_DOCS):
                shard = frame.iloc[at : at + SHARD_DOCS]
                ids = [np.frombuffer(i, small) for i in shard["ids"]]
                names = shard["doc_id"].to_numpy()
                rows = []
                for pieces in fill_windows(ids, idf, mean_length, window):
                    offset = 0
                    for d, start, n in pieces:
                        rows.append((names[d], start, n, ids[d][start : start + n].astype("<u4").tobytes(), len(ids[d]),
                                     sequence, offset))
                        offset += n
                    sequence += 1
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    by_likeness = tokens.repartitionByRange("near", "doc_id").sortWithinPartitions("near", "doc_id")
    return by_likeness.select("doc_id", "ids").mapInPandas(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all stored documents into sequences of 4096 tokens, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), path, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
