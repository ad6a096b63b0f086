"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.session import materialize


EDGES = 10_000  # for each task, about


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of links (a, b).

    Each pass ties the larger neighbours of a node to its smallest one, then the smaller
    ones, until every node hangs on its component's smallest node.  Links are few beside what
    they come from, so they are kept in few partitions: every task of a shuffle writes files.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    parts = edges.count() // EDGES + 1
    edges, state = edges.coalesce(parts), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.coalesce(parts).distinct().coalesce(parts))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select("b", "m").union(least)
        edges = materialize(small.toDF("a", "b").coalesce(parts).distinct().coalesce(parts))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
