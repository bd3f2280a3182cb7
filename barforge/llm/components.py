"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the smallest node it can reach.

    Alternates two steps until nothing changes: every node ties its larger neighbours to
    its smallest one, then itself and its smaller neighbours likewise. The table never
    outgrows the links, and paths shrink by half or more each time. Returns node, component.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    sign = None
    while True:
        both = now.union(now.select("b", "a"))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = _lowest(down)
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
        now = stored(small.where("a != b").distinct(), "links")
        last, sign = sign, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == last:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
