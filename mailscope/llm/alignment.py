"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

One tokenizer is a byte-level BPE of the ``tokenizers`` library (called A
here), the other a ``sentencepiece`` model with byte fallback (B).
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from mailscope.llm.common import saved, slices
from mailscope.sources.tables import read_table

# Words that a task remembers twice over, rare ones first forgotten; longer ones are never remembered.
KNOWN_WORDS, LONG_WORD = 100_000, 200
# New words are tokenized this many at a time.
WORDS_AT_ONCE = 500
# Characters of text, and tokens of stored rows, that are worked on at once.
TEXT_AT_ONCE, TOKENS_AT_ONCE = 500_000, 500_000
# Token pairs that a task counts in memory, and that are sent to all tasks at once (16 bytes each).
PAIRS_COUNTED, PAIRS_AT_ONCE = 1_000_000, 4_000_000
# Bytes of rows handed to Python at once; Spark and Python both hold them.
BATCH_BYTES = 4_000_000

# One space between a character that is no space and a word: no token of either kind crosses into it.
WORD_START = re.compile(r"(?<=[^ ]) (?=\S)")
# Texts without any of these have such a place at every space.
OTHER_SPACE = re.compile(r"^ | (?:\s|$)")


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters stand for themselves; the other bytes follow in order
    from character 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers, the bytes of all their tokens, and the words met lately."""

    def __init__(self, byte_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.a = Tokenizer.from_str(byte_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        values = byte_characters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("pieces that go on after a space are not supported")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        # How a token is written in a group's text, before another token of the group and as its last.
        self.written = [f"{i}{end}" for size, last in ((len(self.a_bytes), "|"), (len(pieces), ";"))
                        for i in range(size) for end in (",", last)]
        self.recent: dict[str, tuple[bytes, bytes, str]] = {}
        self.older: dict[str, tuple[bytes, bytes, str]] = {}
        self.unfit: set[str] = set()  # words among them that cannot be aligned

    def _learn(self, words: list[str]) -> None:
        """Tokenize words that can stand in one text, and remember each one's ids and groups."""
        text = " " + " ".join(words)
        data = text.encode()
        a = np.array(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self.b.encode(text[1:]), np.int64)  # B puts the space before the text itself
        if (b"".join(map(self.a_bytes.__getitem__, a.tolist())) != data
                or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data):
            if len(words) == 1:
                self.recent[words[0]] = (b"", b"", "")
                self.unfit.add(words[0])
            else:  # one word is at fault, and the others are sound
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        # Both give the text back byte for byte, so the sizes of their tokens tell where each ends.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_last, b_last = cuts[a_group] == a_ends, cuts[b_group] == b_ends
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        written = np.concatenate([2 * a + a_last, 2 * (b + len(self.a_bytes)) + b_last])[order].tolist()
        texts = list(map(self.written.__getitem__, written))
        ends = np.cumsum([len(w) + 1 for w in (words if text.isascii() else map(str.encode, words))])
        a_cut, b_cut = (np.searchsorted(e, ends, "right").tolist() for e in (a_ends, b_ends))
        a, b = a.astype("<i4").tobytes(), b.astype("<i4").tobytes()
        i = j = 0
        for word, k, m in zip(words, a_cut, b_cut):
            self.recent[word] = (a[4 * i : 4 * k], b[4 * j : 4 * m], "".join(texts[i + j : k + m]))
            i, j = k, m

    def tokens(self, texts: list[str]) -> list[tuple[bytes, bytes, str]]:
        """Ids of A, ids of B and the written groups of each text; all empty where a text cannot be aligned."""
        split = [(WORD_START.split(t) if OTHER_SPACE.search(t) else t.split(" ")) if t else [] for t in texts]
        met = set().union(*split)
        new = met - self.recent.keys()
        for word in new & self.older.keys():
            self.recent[word] = self.older[word]
        plain, odd = [], []
        for word in new - self.older.keys():
            alone = len(word) > LONG_WORD or word[:1].isspace() or word[-1:] == " "
            (odd if alone else plain).append(word)
        for at in range(0, len(plain), WORDS_AT_ONCE):
            self._learn(plain[at : at + WORDS_AT_ONCE])
        for word in odd:
            self._learn([word])
        out = []
        for words in split:
            if words and self.unfit.isdisjoint(words):
                a, b, groups = zip(*map(self.recent.__getitem__, words))
                out.append((b"".join(a), b"".join(b), "".join(groups)[:-1]))
            else:
                out.append((b"", b"", ""))
        for word in odd:
            if len(word) > LONG_WORD:
                del self.recent[word]
                self.unfit.discard(word)
        if len(self.recent) > KNOWN_WORDS:
            self.older, self.recent = self.recent, {}
            self.unfit &= self.older.keys()
        return out


@lru_cache(1)
def _pair(byte_json: str, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(byte_json, piece_model)


def _aligned(byte_json: str, piece_model: bytes):
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = _pair(byte_json, piece_model)
        for frame in slices(frames, "text", TEXT_AT_ONCE):
            found = pair.tokens(frame["text"].fillna("").tolist())
            yield pd.DataFrame({
                "id": frame["id"],
                "a_ids": [np.frombuffer(a, "<i4") for a, _, _ in found],
                "b_ids": [np.frombuffer(b, "<i4") for _, b, _ in found],
                "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for _, _, g in found],
            })

    return run


def aligned_tokens(docs: DataFrame, byte_json: str, piece_model: bytes, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Token ids of each text in both tokenizers, and a digest of how they group.

    ``byte_json`` and ``piece_model`` are the contents of the tokenizers' files.
    A tokenizes a space and the text; B puts that space there itself. Special
    tokens are never added, and their strings in a text are plain text.

    Returns a row per input row: the id, ``a_ids``, ``b_ids`` and
    ``groups_sha256``. A group is the shortest run of text that ends with a
    token of A and one of B; the digest is of all groups written as
    ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that a tokenizer
    does not give back byte for byte (such as those holding U+2581, which B
    uses for a space), have no tokens and an empty digest.

    Texts are cut into words where no token of either kind can cross, and each
    task remembers the words it met lately, whose tokens are aligned once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, a_ids array<int>, b_ids array<int>, groups_sha256 string"
    return rows.mapInPandas(_aligned(byte_json, piece_model), schema).withColumnRenamed("id", id_col)


# --- links between tokens over the corpus ------------------------------------------

class Vocabularies:
    """Token lengths in bytes, from which the overlaps of stored tokens follow."""

    def __init__(self, byte_json: str, piece_model: bytes):
        pair = TokenizerPair(byte_json, piece_model)
        self.a_sizes, self.b_sizes = pair.a_sizes, pair.b_sizes

    def links(self, frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Each overlapping token pair of all rows, as one number, and how many pairs each row has.

        Between two neighbouring token ends lies text of exactly one token of
        each kind, and no two such stretches share both.
        """
        a, b = (np.concatenate([np.zeros(0, np.int32), *frame[c]]).astype(np.int64) for c in ("a_ids", "b_ids"))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)] if len(ends) else ends
        codes = a[np.searchsorted(a_ends, ends)] * len(self.b_sizes) + b[np.searchsorted(b_ends, ends)]
        last = np.append(0, a_ends)[np.cumsum([len(x) for x in frame["a_ids"]], dtype=np.int64)]
        return codes, np.diff(np.searchsorted(ends, last, "right"), prepend=0)


def _totals(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and their summed counts."""
    found, place = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def _pair_counts(vocabularies: Vocabularies):
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _pair.cache_clear()  # all texts are tokenized, so this worker's words are no longer needed
        codes, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for frame in slices(frames, "a_ids", TOKENS_AT_ONCE):
            some = np.unique(vocabularies.links(frame)[0], return_counts=True)
            codes.append(some[0])
            counts.append(some[1])
            held += len(some[0])
            if held > PAIRS_COUNTED:
                total = _totals(codes, counts)
                if len(total[0]) > PAIRS_COUNTED // 2:
                    yield pd.DataFrame({"code": total[0], "n": total[1]})
                    total = (total[0][:0], total[1][:0])
                codes, counts, held = [total[0]], [total[1]], len(total[0])
        total = _totals(codes, counts)
        yield pd.DataFrame({"code": total[0], "n": total[1]})

    return run


def token_links(aligned: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """How often each token of A overlaps each token of B over all rows of ``aligned_tokens``.

    Returns ``a_id``, ``b_id``, ``n`` and ``best``: whether no token of A meets
    this token of B more often.
    """
    found = aligned.select("a_ids", "b_ids").mapInPandas(_pair_counts(vocabularies), "code bigint, n bigint")
    counts = saved(found.groupBy("code").agg(F.sum("n").alias("n")), "token-links", BATCH_BYTES)
    width = F.lit(len(vocabularies.b_sizes))
    pairs = counts.select(F.call_function("div", F.col("code"), width).cast("int").alias("a_id"),
                          F.pmod("code", width).cast("int").alias("b_id"), "n")
    top = pairs.groupBy("b_id").agg(F.max("n").alias("most"))  # one row per token of B at most
    return pairs.join(F.broadcast(top), "b_id").select("a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("best"))


def _looked_up(vocabularies: Vocabularies, table, columns: list[str]):
    """Add what one part of the link counts says about each row, and return the named columns."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, counts, best = table.value
        for frame in slices(frames, "a_ids", TOKENS_AT_ONCE):
            found, sizes = vocabularies.links(frame)
            place = np.searchsorted(codes, found)
            place[place == len(codes)] = 0
            hit = codes[place] == found
            row = np.repeat(np.arange(len(frame)), sizes)[hit]
            ends = np.searchsorted(row, np.arange(len(frame)), "right")
            added = {}
            for column, values in (("n_best", best), ("count_sum", counts)):
                upto = np.append(0, np.cumsum(values[place[hit]], dtype=np.int64))
                added[column] = frame[column] + np.diff(upto[ends], prepend=0)
            yield frame.drop(columns=["n_links", *added]).assign(n_links=sizes, **added)[columns]

    return run


def alignment_summary(docs: DataFrame, byte_json: str, piece_model: bytes, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """How the two tokenizers agree on each text, and how usual its token pairs are in the corpus.

    Returns a row per input row: the id, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (overlapping pairs of tokens), ``n_best`` (those
    whose pair is the most frequent in the corpus for its token of B, ties
    included), ``count_sum`` (how often their pairs occur in the corpus, summed
    over the links) and ``groups_sha256``. Texts without tokens, as
    ``aligned_tokens`` states, have zeros and an empty digest.

    The corpus-wide counts reach the tasks in parts of bounded size, one pass
    over the stored tokens each.
    """
    spark = docs.sparkSession
    vocabularies = Vocabularies(byte_json, piece_model)
    rows = saved(aligned_tokens(docs, byte_json, piece_model, id_col, text_col).withColumnRenamed(id_col, "id"),
                 "aligned-tokens", BATCH_BYTES)
    links = saved(token_links(rows, vocabularies), "rated-links")
    code = F.col("a_id").cast("bigint") * len(vocabularies.b_sizes) + F.col("b_id")
    parts = max(1, -(-links.count() // PAIRS_AT_ONCE))
    zero = F.lit(0).cast("bigint")
    sizes = [F.size(c).cast("bigint").alias(n) for n, c in (("n_a", "a_ids"), ("n_b", "b_ids"))]
    rows = rows.select("*", *sizes, *[zero.alias(c) for c in ("n_links", "n_best", "count_sum")])
    for part in range(parts):
        some = links.select(code.alias("code"), "n", "best").where(F.pmod(F.xxhash64("code"), F.lit(parts)) == part)
        table = some.toPandas().sort_values("code")
        sent = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("code", "n", "best")))
        more = part + 1 < parts
        # The tokens themselves go no further than the last part.
        fields = [f for f in rows.schema if more or f.name not in ("a_ids", "b_ids")]
        rows = rows.mapInPandas(_looked_up(vocabularies, sent, [f.name for f in fields]), StructType(fields))
        rows = saved(rows, "rated-tokens", BATCH_BYTES)
    return rows.select(F.col("id").alias(id_col), "n_a", "n_b",
                       (F.col("n_a") + F.col("n_b") - F.col("n_links")).alias("n_groups"), "n_links", "n_best",
                       "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of two public tokenizers, whose files ``TOKENIZER_DIR`` holds, over the stored documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_json = f.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    return alignment_summary(read_table(spark, folder, "documents"), byte_json, piece_model)
