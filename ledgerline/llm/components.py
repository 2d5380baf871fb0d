"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (its least node) for every node of ``links`` (columns a and b).

    Each round ties every node's greater neighbours to the least one, then its smaller ones, so
    that components shrink to stars in a number of rounds that grows with the logarithm of their
    size. Repeated links and links of a node with itself don't matter.
    """
    links, before = keep(links.select("a", "b").distinct()), None
    while True:
        links = keep(_tied(_tied(links, greater=True), greater=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).filter("a <> b").unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _tied(links: DataFrame, greater: bool) -> DataFrame:
    sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if greater:
        sides = sides.unionByName(sides.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = sides.join(least, "a")
    if greater:
        return tied.filter("b >= a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.filter("a = least").select("a", F.col("least").alias("b"))
        )
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    ).distinct()
