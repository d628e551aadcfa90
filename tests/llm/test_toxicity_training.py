"""Learning toxicity from labelled documents. All texts are made up for the tests."""

from __future__ import annotations

import random

from mailscope.llm.toxicity import score_texts, train

DOC, LABEL = "doc_id bigint, text string, score string", "doc_id bigint, label int"


def test_labels_are_learnt_from_a_bounded_choice_of_documents(spark):
    rnd = random.Random(2)
    calm, rude = ["meadow", "letter", "harbour", "winter", "garden"], ["blockhead", "nitwit", "dimwit"]
    rows = [(i, " ".join(rnd.choices(calm, k=20) + rnd.choices(rude if i % 4 == 0 else calm, k=4)), "old") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, "old"), (401, "", "old"), (None, "no id", "old")], DOC)
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(0, 300)] + [(400, 0), (5000, 1), (301, None), (302, 7), (None, 1)], LABEL)
    model = train(docs, labels, max_per_class=60)
    found = score_texts(docs, model, "odds").collect()
    assert len(found) == 403 and {r.score for r in found} == {"old"}
    right = [(r.odds >= 0.5) == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert sum(right) >= 98


def test_without_both_labels_every_text_scores_the_same(spark):
    docs = spark.createDataFrame([(1, "a", ""), (2, None, "")], DOC)
    for labels, low in (([], True), ([(1, 0)], True), ([(1, 1)], False)):
        found = {r.score for r in score_texts(docs, train(docs, spark.createDataFrame(labels, LABEL))).collect()}
        assert len(found) == 1 and (found.pop() < 0.5) == low
    none = docs.where("false")
    assert score_texts(none, train(none, spark.createDataFrame([], LABEL))).count() == 0
