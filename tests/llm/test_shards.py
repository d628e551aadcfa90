"""Contiguous balanced shards against a plain running sum. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

from mailscope.llm.shards import balanced_shards

SCHEMA = "doc_id bigint, text string, part string, size string"


def plain_shards(rows, shards):
    """The same rule in one pass over the sorted rows."""
    items = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        items.append(((doc_id is not None, doc_id or 0), zlib.crc32(data), len(data) + 1, doc_id))
    items.sort(key=lambda r: r[:3])
    total, upto, slots, out = sum(r[2] for r in items), 0, {}, []
    for _, crc, size, doc_id in items:
        upto += size
        shard = (2 * upto - size) * shards // (2 * total)
        out.append((doc_id, size, crc, shard, slots.setdefault(shard, 0)))
        slots[shard] += 1
    return out


def both_orders(spark, rows, shards):
    found = [sorted(map(tuple, balanced_shards(spark.createDataFrame(r, SCHEMA), shards).collect()), key=str)
             for r in (rows, rows[::-1])]
    assert found[0] == found[1]
    return found[0]


def test_shards_match_a_plain_running_sum(spark):
    rnd = random.Random(4)
    rows = [(i * 3, "é" * rnd.randint(0, 60), "a", None) for i in range(700)]
    rows += [(5000 + i, "the same text", None, "b") for i in range(400)]
    rows += [(40, None, "a", "b"), (None, "no id", "a", "b"), (None, None, "a", "b"), (7, "twice", None, None),
             (7, "twice", None, None), (7, "other", None, None)]
    got = both_orders(spark, rows, 8)
    assert got == sorted(plain_shards(rows, 8), key=str)
    sizes = [sum(r[1] for r in got if r[3] == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * max(r[1] for r in got)


def test_one_very_long_text_and_few_rows(spark):
    rows = [(1, "a", "", ""), (2, "x" * 1_000_000, "", ""), (3, None, "", "")]
    got = both_orders(spark, rows, 8)
    assert got == sorted(plain_shards(rows, 8), key=str)
    assert [r[3] for r in sorted(got)] == [0, 4, 7]


def test_no_documents_give_no_rows(spark):
    assert balanced_shards(spark.createDataFrame([], SCHEMA)).collect() == []
