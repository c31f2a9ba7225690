"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach: columns node and component.

    ``links`` has columns a and b, in any direction, repeated or not. Rounds alternate
    between two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are linked to the smallest neighbour instead. The smallest neighbours
    are written before links are joined with them: Spark splits the links of a node with
    very many over several tasks only if no aggregate stands between shuffle and join.
    """
    def hook(links: DataFrame, larger: bool) -> DataFrame:
        ends = links.select("a", "b")
        if larger:
            ends = ends.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = keep(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
        moved = ends.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))) \
            .where("a != b").distinct()

    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before, now = None, mark(links)
    while now != before:
        links = keep(hook(hook(links, True), False), "links")
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
