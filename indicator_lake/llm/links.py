"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_lake.llm.tables import stored


def _to_smallest(links: DataFrame, upper: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    With ``upper``, only neighbours above the node are linked anew, and all
    neighbours count; without, only the neighbours below the node are looked at.
    """
    if upper:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.join(least, F.col("a") == F.col("node"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    moved = (moved.where("b > a") if upper else moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(own).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links`` (columns a, b).

    Alternates two steps that replace links by links to smaller nodes, until
    each node but the smallest of a component is linked to that one only. The
    number of links never grows, and the steps needed grow with the logarithm
    of the nodes. Nothing is collected; each round's links are written out.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
