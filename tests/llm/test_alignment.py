"""Alignment of two tokenizers against walking both token lists. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from mailscope.llm import alignment

TEXTS = [
    None, "", " ", "  ", "\n", "one", " one", "one ", "a  b", "a   b    c", "x\n  y\n\tz \n", "it's (fine), isn't it?",
    "Hé 漢字🙂 naïve 𠜎𠜱 ö", "é a b   c", "<|endoftext|> </s> <0x41>", "under▁score", "good under▁score",
    "tab\tbetween\twords", "1234567890 3.14", "again again again", "x" * 700, "long " * 4000, "\x00 \x1c \x85 odd",
]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text("utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def plain_summary(texts, byte_json, piece_model):
    """The same figures from whole texts, walking both lists of tokens side by side."""
    first = Tokenizer.from_str(byte_json)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    value = alignment.byte_characters()
    rows, counts = [], Counter()
    for text in texts:
        found = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(value[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        want, links, groups = (" " + (text or "")).encode(), [], []
        if text and b"".join(t for _, t in a) == want == b"".join(t for _, t in b):
            a_ends, b_ends = (list(accumulate(len(t) for _, t in tokens)) for tokens in (a, b))
            i = j = 0
            groups.append(([a[0][0]], [b[0][0]]))
            while True:
                links.append((a[i][0], b[j][0]))
                step_a, step_b = a_ends[i] <= b_ends[j], b_ends[j] <= a_ends[i]
                i, j = i + step_a, j + step_b
                if i == len(a):
                    break
                if step_a and step_b:
                    groups.append(([], []))
                if step_a:
                    groups[-1][0].append(a[i][0])
                if step_b:
                    groups[-1][1].append(b[j][0])
        counts.update(links)
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a) if groups else 0, len(b) if groups else 0, len(groups), links,
                     hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    most = Counter()
    for (_, b_id), n in counts.items():
        most[b_id] = max(most[b_id], n)
    return [(a, b, g, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), sha)
            for a, b, g, links, sha in rows]


def summary(spark, texts, files):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id string, n_links int")
    return [tuple(r)[1:] for r in sorted(alignment.alignment_summary(docs, *files).collect())]


@pytest.mark.parametrize("at_once", [alignment.PAIRS_AT_ONCE, 40])
def test_alignment_matches_walking_both_token_lists(spark, files, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)  # few, so that the counts come in several parts
    rnd = random.Random(9)
    signs = ["a", "b", "the", " ", "  ", "\n", "é", "漢", "🙂", "ing", ".", "1", "▁", "'s"]
    texts = TEXTS + ["".join(rnd.choices(signs, k=rnd.randint(1, 40))) for _ in range(60)]
    got = summary(spark, texts, files)
    assert got == plain_summary(texts, *files)
    assert got[TEXTS.index("under▁score")] == (0, 0, 0, 0, 0, 0, "")


def test_forgotten_words_are_found_again(files, monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 5)
    pair = alignment.TokenizerPair(*files)
    texts = [f"some words number {i}" for i in range(40)]
    assert [pair.tokens([t]) for t in texts] == [[r] for r in alignment.TokenizerPair(*files).tokens(texts)]


def test_no_documents_give_no_rows(spark, files):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.alignment_summary(docs, *files).collect() == []
