"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Per ``a``, the smallest of itself and its ``b``; summed up before the shuffle, however many links it has."""
    return links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for all nodes of ``links`` (columns a and b, whole numbers).

    Large and small stars in turn: first every node links its larger
    neighbours to its smallest one, then each node and its smaller neighbours
    are linked to the smallest of these. Links settle into stars around the
    smallest nodes in a number of turns that grows with the logarithm of the
    graph.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.filter("b > a").join(_smallest(both), F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = large.join(_smallest(large), F.col("a") == F.col("node"))
        small = (small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
                 .filter("a <> b").distinct())
        links = stored(small, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
