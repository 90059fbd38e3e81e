"""Connected components of a large graph, as joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``node`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``, in any order.  Each round hangs
    every node's larger neighbours, then its smaller ones, on the smallest node
    beside it, until all components are stars; chains shorten by half a round.
    Links are only ever counted and summed by the driver.  Smallest nodes are written before
    they are joined, so that Spark can broadcast few and split the links of a busy node.
    """
    links = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        links = stored(smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("a", "m")).distinct(), "links")
