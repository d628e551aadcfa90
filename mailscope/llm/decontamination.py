"""Find benchmark passages in training documents by spaced-seed hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.common import saved
from mailscope.sources.tables import read_table

# Each mask takes the words marked 1 from a run of words and skips those marked
# 0, so a changed word at a skipped place, or outside the run, hides nothing.
MASKS = ("11011011", "10110111")
# Benchmark words whose hashes are broadcast at once.
BLOCK_WORDS = 200_000


def _word_hashes(text: Column) -> Column:
    """Hashes of the letter-and-digit words of a text, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(hashes: Column, masks: tuple[str, ...]) -> Column:
    """One hash per mask and place where the mask fits, mask after mask.

    All masks have one length, so a seed's place is its index modulo the
    number of places.
    """
    span = len(masks[0])

    def seed(number: int, mask: str):
        taken = [k for k, bit in enumerate(mask) if bit == "1"]
        return lambda i: F.xxhash64(F.lit(number), *[F.get(hashes, i + k) for k in taken])

    places = F.sequence(F.lit(0), F.size(hashes) - span)
    found = [F.transform(places, seed(number, mask)) for number, mask in enumerate(masks)]
    return F.when(F.size(hashes) >= span, F.concat(*found)).otherwise(F.array().cast("array<bigint>"))


def _in_runs(places: Column, length: int) -> Column:
    """Of ascending places, those in a row of at least ``length`` without a gap."""
    starts = F.filter(places, lambda p, k: F.get(places, k + (length - 1)) == p + (length - 1))
    return F.array_distinct(F.flatten(F.transform(starts, lambda p: F.sequence(p, p + (length - 1)))))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
                       min_match: float = 0.8, min_quote: int = 20) -> DataFrame:
    """Benchmark items whose wording a document repeats, allowing changed, added and missing words.

    Takes ``doc_id, text`` and ``item_id, text`` (other columns are ignored).
    Returns one row per document and item: ``doc_id, item_id, matched_words,
    item_words, start_word``. An item is laid over the document at every place
    where a seed agrees. It counts when at least ``min_match`` of its words are
    found, or when ``min_quote`` of them in a row are quoted. The words found
    are those equal at the best place, and those equal in threes or longer runs
    at any other, so words added or missing in between hide nothing.
    ``start_word`` is the place with the most equal words, and is negative when
    the document starts within the item.

    Null and empty texts match nothing, nor do items shorter than the masks,
    which are too short to tell a copy from chance. Rows with a null id are
    ignored. Repeated rows count once.

    The benchmark is the query set: its seeds are broadcast in blocks of
    bounded size, and the documents are never shuffled, only the few places
    where a seed agrees.
    """
    if len({len(m) for m in masks}) != 1:
        raise ValueError("masks must have one length")
    span = len(masks[0])
    items = benchmark.where("item_id is not null").select("item_id", _word_hashes(F.col("text")).alias("item"))
    items = saved(items.where(F.size("item") >= span).distinct(), "benchmark")
    total = items.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1
    texts = docs.where("doc_id is not null").select("doc_id", _word_hashes(F.col("text")).alias("words"))
    # The seeds are a column of their own, and the threshold is applied after the
    # grouping: so unfolding and lookup compile into one loop, which copies a
    # document's words only where a seed agrees. The outer form keeps Spark from
    # computing the seeds a second time to test for empty lists.
    texts = texts.select("doc_id", "words", _seeds(F.col("words"), masks).alias("seeds"))
    texts = texts.select("doc_id", "words", F.posexplode_outer("seeds").alias("at", "seed"))

    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block)
        seeds = part.select("item_id", "item", F.posexplode(_seeds(F.col("item"), masks)).alias("item_at", "seed"))
        hits = texts.join(F.broadcast(seeds), "seed")
        start = F.col("at") % (F.size("words") - span + 1) - F.col("item_at") % (F.size("item") - span + 1)
        hits = hits.select("doc_id", "item_id", "item", "words", start.alias("start"))
        # The item's words beside those of the document from the start place on.
        equal = F.filter(F.sequence(F.lit(0), F.size("item") - 1),
                         lambda i: (F.col("start") + i >= 0) & (F.get("item", i) == F.get("words", F.col("start") + i)))
        hits = hits.select("doc_id", "item_id", F.size("item").alias("item_words"), equal.alias("equal"), "start")
        found = hits if found is None else found.unionByName(hits)
    # Many seeds agree at one place; the words there are the same for all of them
    # unless an id has several texts.
    places = found.groupBy("doc_id", "item_id", "start").agg(F.max(F.struct(F.size("equal").alias("n"), "item_words", "equal")).alias("p"))
    places = places.select("doc_id", "item_id", "start", "p.*")
    best = places.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n", "item_words", (-F.col("start")).alias("back"), "equal")).alias("b"),
        F.flatten(F.collect_set(_in_runs(F.col("equal"), 3))).alias("others"),
        F.max(F.size(_in_runs(F.col("equal"), min_quote)) > 0).alias("quoted"))
    best = best.withColumn("matched_words", F.size(F.array_union("b.equal", "others")))
    best = best.where(F.col("quoted") | (F.col("matched_words") >= min_match * F.col("b.item_words")))
    return best.select("doc_id", "item_id", "matched_words", "b.item_words", (-F.col("b.back")).alias("start_word"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stored documents repeat for the most part, or quote at length."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
