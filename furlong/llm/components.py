"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.tables import save


def _stars(links: DataFrame) -> DataFrame:
    """Point every node and its larger neighbours at the smallest node next to it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    down = larger.union(least.select("a", "least")).filter("a <> b").distinct()
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return down.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*").filter("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on a single smallest node, which hangs on none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.filter("up > 1 or (up = 1 and down = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Rows node, component for every node of ``links`` (a, b), named by its smallest node.

    Each round contracts stars and writes the remaining links, so the plan stays
    short and a lost executor costs one round.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = save(links.distinct(), "links")
    while not _settled(links):
        links = save(_stars(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
