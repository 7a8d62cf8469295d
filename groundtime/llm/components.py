"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.llm.texts import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected to it, for each node but the roots.

    ``edges`` has the long columns ``a`` and ``b``. Each round links every node's neighbours to
    the smallest of them, first the larger neighbours and then the smaller ones, until each
    component is a star. The number of edges never grows and rounds grow with the logarithm of
    the longest path; a node with very many neighbours is summed up before it is shuffled.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
        links = stored(larger.join(lowest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                       .union(lowest).distinct())
