"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolaudit.session import staged


def _stars(edges: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, move to its least neighbour.

    The least neighbours are written out before they are joined. Spark can then
    split the rows of a node with very many links, which it doesn't do while
    the other side of the join is still an aggregate.
    """
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = staged(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    large = staged(both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
    least = staged(large.groupBy("hi").agg(F.min("lo").alias("m")))
    moved = large.join(least, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every linked node; root is the least node of its component.

    Links are pairs in any order and may repeat; a link of a node to itself or
    to null says nothing. Each round writes its links to the shared folder, and
    the rounds end when the links no longer change; then every node points
    straight at its root. A node with very many links is no trouble: its
    neighbours are reduced to their minimum before they are shuffled.
    """
    edges = staged(links.filter(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")))
    before = edges.agg(mark).head()
    while True:
        edges = staged(_stars(edges))
        after = edges.agg(mark).head()
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
