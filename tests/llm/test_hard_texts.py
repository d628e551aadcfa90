"""Texts that are easy to misread: long numbers, misleading labels, repeated phrases. All are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailscope.llm import jaccard_join, packing, passages, pii


def test_long_numbers_are_read_and_take_no_longer_than_their_length(spark):
    assert pii.plain_spans("0" * 5000 + "1.1.1.1") == [(0, 5007, "ip")]
    assert pii.plain_spans("256.1.1.1 000.1.1.1 1.2.3.4.5.6.7.8") == [(10, 19, "ip"), (20, 27, "ip"), (28, 35, "ip")]
    start = time.perf_counter()
    assert pii.plain_spans("7" * 300_000) == []
    assert time.perf_counter() - start < 5


def test_a_copy_with_a_phrase_repeated_throughout_is_one_passage(spark):
    rnd = np.random.default_rng(1)
    base = [f"w{i}" for i in rnd.integers(0, 10**6, 3000)]
    phrase = "the same ten words come back again and again here".split()
    for at in range(0, 3000, 40):
        base[at : at + 10] = phrase
    copy = list(base)
    for at in range(25, 3000, 60):
        copy[at] = "changed"
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(copy))], "doc_id bigint, text string")
    found = passages.shared_passages(docs).collect()
    assert len(found) <= 4, found


def test_overlap_at_the_limit_is_decided_by_whole_hashes(spark):
    words = [f"w{i}" for i in range(2000)]
    # Of 190 and 190 single words, 180 shared ones are exactly nine tenths of the union of 200.
    rows = [(1, words[:190]), (2, words[10:200]), (3, words[500:690]), (4, words[511:701])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.jaccard_groups(docs, shingle=1, percent=90).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


def test_texts_that_share_much_but_not_enough_are_no_candidates():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)

    def candidates(changed: int) -> int:
        sets = [np.unique(np.r_[rng.permutation(base)[changed:], rng.integers(0, 2**63, changed).astype(np.uint64)])
                for _ in range(100)]
        points = np.stack([np.bincount((s % np.uint64(64)).astype(int), minlength=64) for s in sets])
        bits = np.array([jaccard_join.odd_bits(s) for s in sets], object)
        pairs = jaccard_join._tree_pairs(points, bits, np.array([len(s) for s in sets]), np.arange(100), np.zeros(100), 80)
        return len({(min(p), max(p)) for a, b in pairs for p in zip(a, b) if p[0] != p[1]})

    # Two sets with 25 changes each share about 72 hundredths of their union, with 10 each about 88.
    assert candidates(25) < 50 and candidates(10) == 100 * 99 // 2


def test_odd_bits_never_exceed_the_differences_of_two_sets():
    rng = np.random.default_rng(6)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (1, 2, 31, 33, 500, 520, 1000, 1100, 3000)]
    bits = jaccard_join.OddBits(np.array([jaccard_join.odd_bits(s) for s in sets], object))
    a, b = np.triu_indices(len(sets))
    true = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(a, b)])
    found = bits.differences(a, b)
    assert (found <= true).all() and (found[true > 0] > 0).all() and (found[a == b] == 0).all()


def test_words_in_use_stay_remembered_and_have_the_ids_of_the_whole_text(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    asked, word_ids = [], packing._word_ids
    monkeypatch.setattr(packing, "_known", {})
    monkeypatch.setattr(packing, "CACHE_WORDS", 50)
    monkeypatch.setattr(packing, "_word_ids", lambda words, spec: asked.extend(words) or word_ids(words, spec))
    whole = Tokenizer.from_file(path)
    # Made-up words: composed and loose accents, odd spaces, the name of a special token.
    odd = ["Été,", "ét", "́a", "a b", "　c", "İx's", "<|endoftext|>", "中", "x\x0b"]
    for i in range(20):
        text = " ".join(["Always", *odd[i % 9 :], *(f"new{i}w{j}" for j in range(30)), "here."])
        assert packing.encode([text], spec, 2)[0].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]
    assert asked.count("Always") == asked.count("here.") == 1


def test_texts_of_the_same_usual_words_share_no_join_key(spark):
    rnd = random.Random(5)
    texts = []
    for i in range(300):  # made-up texts: twelve words in ever new order, and a few that no other text has
        text = rnd.choices("a b c d e f g h i j k l".split(), k=90)
        for j in range(6):
            text.insert(15 * j, f"only{i}x{j}")
        texts.append((i, " ".join(text)))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    keys = jaccard_join._profiles(docs, shingle=3, percent=90).selectExpr("explode(keys) AS key")
    assert keys.count() > 2000
    assert keys.groupBy("key").count().where("count > 1").count() == 0
