"""The training-data operators on small invented rows, each against a plain version of its rule.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest

from mailscope.llm import embedding_dedup, passages, pii, toxicity, warc
from mailscope.llm.decontamination import benchmark_overlaps
from mailscope.llm.jaccard_join import jaccard_groups
from mailscope.llm.packing import pack_documents
from mailscope.session import shared_dir


def some_words(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return [f"w{rnd.randint(0, 10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = some_words(120, 1)
    near = [*base[:60], "changed", *base[61:]]
    far = [*base[:70], *some_words(50, 2)]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(far)), (4, " ".join(base)), (5, None), (6, ""),
            (7, "one two"), (8, "One  two"), (9, " ".join(some_words(3000, 3)))]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, seed string")


def test_jaccard_groups_match_all_pairs(docs):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    want = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                want[b] = min(want[b], want[a])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("doc_id < 0")
    assert jaccard_groups(none).count() == 0
    assert benchmark_overlaps(docs, none.selectExpr("doc_id AS item_id", "text")).count() == 0
    assert passages.shared_passages(none).count() == 0
    assert pii.find_personal_data(none).count() == 0


def test_overlaps_allow_changed_words(docs, spark):
    item = some_words(120, 1)[20:50]
    item[7] = item[20] = "other"
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(some_words(30, 9))), (3, None)], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.matched_words, r.start_word) for r in benchmark_overlaps(docs, items).collect()}
    assert got == {(i, 1, 28, 20) for i in (1, 2, 3, 4)}


def test_overlaps_allow_added_and_missing_words_and_find_long_quotes(spark):
    item, other = some_words(59, 30), some_words(200, 31)
    texts = [other[:50] + item[:30] + ["added"] + item[30:] + other[50:], item[:20] + item[21:40] + item[41:],
             other[:80] + item[:30] + other[80:], other[:80] + item[:12] + other[80:]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    got = {r.doc_id: (r.matched_words, r.start_word) for r in benchmark_overlaps(df, items).collect()}
    assert got == {0: (59, 50), 1: (57, 0), 2: (30, 80)}


def test_shared_passages_reach_their_ends(docs):
    got = {(r.doc_id, r.source_id): (r.start_word, r.end_word) for r in passages.shared_passages(docs).collect()}
    assert got[4, 1] == (0, 120) and got[2, 1] == (0, 120) and got[3, 1] == (0, 70)


def test_shared_passages_find_repeated_words_and_strings_of_known_lines(spark):
    lines = [some_words(12, 20 + i) for i in range(6)]
    strung = [w for line in lines for w in line]
    # Made-up rows: earlier texts hold each line singly, two later ones all of them in a row.
    texts = [line + some_words(60, 40 + i) for i, line in enumerate(lines)]
    texts += [some_words(30, 50) + strung, some_words(20, 51) + strung]
    texts += [["the"] * 90 + some_words(40, 52), some_words(40, 53) + ["the"] * 70]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {(r.doc_id, r.source_id): r.end_word - r.start_word for r in passages.shared_passages(df).collect()}
    assert set(got) == {(7, 6), (9, 8)} and got[7, 6] == 72 and got[9, 8] >= 50


def test_texts_that_share_nothing_leave_little_on_disk(spark):
    df = spark.createDataFrame([(i, " ".join(some_words(400, 100 + i))) for i in range(300)], "doc_id bigint, text string")
    folder = Path(shared_dir(spark).removeprefix("file:")) / "mailscope"
    before = set(folder.glob("*"))
    assert passages.shared_passages(df).count() == 0
    stored = sum(f.stat().st_size for run in set(folder.glob("*")) - before for f in run.glob("*.parquet"))
    assert stored < 0.1 * df.selectExpr("sum(length(text))").first()[0]


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 24))
    x[100:150] = x[0] + rng.normal(size=(50, 24)) * 0.25
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 24), (302, [float("nan")] * 24),
                                                        (303, x[5].tolist())]
    unit = np.vstack([x, x[5]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    counts = (unit @ unit.T >= 0.9).sum(1) - 1
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert [got[i].n_links for i in [*range(300), 303]] == counts.tolist()
    assert got[303].component_id == 5 and not got[303].kept and got[300].kept and got[301].n_links == 0


@pytest.mark.parametrize("text,found", [
    ("mail jo.doe@mail.example now", ["jo.doe@mail.example"]),
    ("mail jo (at) mail (dot) example now", ["jo (at) mail (dot) example"]),
    ("at 10.0.0.1, not 10.0.0.256", ["10.0.0.1"]),
    ("call +1 (555) 010-0199.", ["+1 (555) 010-0199"]),
    ("we met at noon. one two three", []),
    ("write jo at mail dot nl or flo at post dot example dot app today", ["jo at mail dot nl", "flo at post dot example dot app"]),
    ("write jo@mail dot jp today", ["jo@mail dot jp"]),
    ("host 10 dot 0 dot 0 dot 1 is up, 10 dot 0 dot 0 dot 256 is not", ["10 dot 0 dot 0 dot 1"]),
    ("look at the dot product, then at the dot on top", []),
    ("", []),
])
def test_personal_data_places(text, found):
    assert [text[s:e] for s, e, _ in pii.all_spans(text)[1]] == found


def test_misspelled_insults_score_higher():
    rnd = random.Random(4)
    ordinary = [f"{a}{b}" for a in ("mor", "tal", "ven", "sil", "dra") for b in ("ning", "ket", "low", "tern", "per", "ish")]
    plain = [" ".join(rnd.choices(ordinary, k=30)) for _ in range(200)]
    rude = [f"{t} {rnd.choice(['blockhead', 'nincompoop'])}" for t in plain[:100]]
    labels = np.r_[np.zeros(200, int), np.ones(100, int)]
    buckets, offset = toxicity.SubwordClassifier().fit(plain + rude, labels, np.ones(300)).subword_scores()
    new = " ".join(rnd.choices(ordinary, k=30))
    misspelled, clean = (toxicity.text_mean(t.encode(), buckets) + offset for t in (f"{new} blockheadd", new))
    assert misspelled > 0 > clean


def test_archives_read_back_in_order(spark, tmp_path):
    pages = spark.sql("""SELECT id AS capture_id, concat('http://b', id % 3, '.example/') AS url,
        timestamp_seconds(1000 - id) AS captured_at, if(id = 7, NULL, concat('é\\r\\n\\r\\n', id % 5)) AS payload FROM range(40)""")
    warc.write_archives(pages, str(tmp_path / "archive"))
    rows = warc.read_index(spark, str(tmp_path / "archive")).collect()
    assert [(r.url_key, r.captured_at) for r in rows] == sorted((r.url_key, r.captured_at) for r in rows)
    got = {r.capture_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows}
    assert len(got) == 40 and got[7] == ("response", None, 0) and got[3] == ("revisit", 38, 7) and got[38][0] == "response"


def test_loser_tree_merges_runs():
    runs = [sorted((random.Random(i).randint(0, 50), j) for j in range(i)) for i in range(9)]
    assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_packing_covers_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(docs, path, end_id=2, window=256).collect()
    lengths: dict[int, int] = {}
    for r in rows:
        lengths[r.sequence_id] = lengths.get(r.sequence_id, 0) + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths.values())
    for i in range(1, 10):
        own = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        assert [s for s, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) == next(r.doc_tokens for r in rows if r.doc_id == i)


def test_packing_puts_copies_together(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join(some_words(8, 1000 + i)) for i in range(250)]
    df = spark.createDataFrame(list(enumerate(texts * 8)), "doc_id int, text string")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = pack_documents(df, path, end_id=2, window=256).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    # A window has room for about seven texts: copies of one, and rests of others that were cut.
    held: dict[int, set[int]] = {}
    for r in rows:
        held.setdefault(r.sequence_id, set()).add(r.doc_id % 250)
    assert np.mean([len(texts) for texts in held.values()]) < 3.5
