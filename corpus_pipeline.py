"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and pack documents.

Each stage takes the documents that the stage before kept and returns those it
keeps, with the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.common import saved
from mailscope.llm.decontamination import benchmark_overlaps
from mailscope.llm.jaccard_join import jaccard_groups
from mailscope.llm.packing import pack_documents
from mailscope.llm.pii import find_personal_data
from mailscope.llm.toxicity import score_texts, train
from mailscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learning from all labelled ones."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = score_texts(docs, train(docs, labels), name="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word runs."""
    copies = jaccard_groups(docs, shingle=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    leaks = benchmark_overlaps(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    # Other columns go by free names meanwhile, as the search adds columns of its own.
    kept = {c: f"_kept_{i}" for i, c in enumerate(docs.columns) if c not in ("text", "n_chars")}
    found = find_personal_data(docs.withColumnsRenamed(kept), keep=list(kept.values()))
    length = F.char_length("redacted").cast(docs.schema["n_chars"].dataType)
    columns = {"text": F.col("redacted"), "n_chars": length} | {c: F.col(name) for c, name in kept.items()}
    return found.select(*[columns[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens; see the operator for the columns."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each stage's result before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
