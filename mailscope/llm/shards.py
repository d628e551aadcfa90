"""Contiguous shards of nearly equal size, cut by a global running sum of text sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.llm.common import saved
from mailscope.sources.tables import read_table


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents over ``shards`` shards that are runs of the documents in id order.

    A document's size is the UTF-8 length of its text plus one (a null text has
    no bytes, so its size is one). The running sum of sizes is cut at equal
    targets, and a document belongs to the shard in which its middle lies, so a
    shard misses its target by one document's size at most.

    Returns one row per input row: the id, ``size``, ``text_crc32`` (of the
    text in UTF-8), ``shard`` from 0 and ``slot``, its place in the shard from
    0 without gaps. Null ids come first. Rows with equal ids follow each other
    by checksum and size; wholly equal rows are interchangeable. Fewer
    documents than shards leave some shards empty, and no documents give no
    rows. The result depends on the rows alone, not on their order or files.

    Texts are read once and never moved: only id, size and checksum are sorted.
    Ranges of ids are summed apart, and each range starts where the totals of
    the ranges before it end.
    """
    text = F.col(text_col)
    order = ["id", "text_crc32", "size"]
    sizes = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    # Saved first, as finding the ranges reads its input twice, and saved again,
    # so that every later use sees the same ranges.
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(saved(sizes, "sizes").repartitionByRange(ranges, *order)
                   .withColumn("part", F.spark_partition_id()), "size-ranges")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    parts = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = parts.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                                    for c in ("bytes", "rows")])
    total = parts.agg(F.sum("bytes")).scalar()

    own = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({"upto": F.sum("size").over(own), "nth": F.row_number().over(own)})
    placed = summed.join(F.broadcast(starts), "part").select(
        *order,
        (F.col("rows_before") + F.col("nth")).alias("place"),
        # The middle of a document, in half bytes, so that the division stays in whole numbers.
        F.expr(f"(2 * (bytes_before + upto) - size) * {int(shards)}").alias("middle"),
    ).withColumn("shard", F.call_function("div", F.col("middle"), 2 * total).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every stored document, for eight shards of nearly equal bytes."""
    return balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
