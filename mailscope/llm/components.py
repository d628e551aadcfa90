"""Connected components of a link table, for duplicate groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of whole numbers, one undirected link a row, in
    any order and with repeats; nulls and links from a node to itself say
    nothing. Returns ``node, component_id``; nodes without a link are absent.

    Each round hangs a node's larger neighbours on its smallest one, then the
    smaller ones too, until only stars are left; the number of rounds grows
    with the logarithm of the longest chain. A node with very many links is
    only aggregated and joined, never gathered in one task.
    """
    a, b = (F.col(f"`{c}`").cast("bigint") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = saved(edges.where("u <> v").distinct(), "links")
    state = None
    while state != (state := _fingerprint(edges)):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        hung = (
            both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        )
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        moved = hung.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.*")
        edges = saved(moved.where("u <> v").distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and hash sum: equal when a round changed nothing."""
    h = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h)).first())
