"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.session import written


def _lowest(links: DataFrame) -> DataFrame:
    """Each row (u, v) with ``low``, the smallest of u and all v of u's rows."""
    low = links.groupBy("u").agg(F.min("v").alias("low")).select(
        F.col("u").alias("of"), F.least("u", "low").alias("low"))
    return links.join(low, F.col("u") == F.col("of")).drop("of")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Distributed union-find: each pass points nodes first at the smallest neighbour of a larger
    neighbour, then at the smallest of their smaller neighbours, until every node points at its root.
    Minima are taken before joining, so a node with very many links is no hot group. Each pass is
    written to the storage folder. Null ends and self-links are ignored.
    """
    stars = written(links.filter("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    state = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _lowest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smaller = _lowest(larger)
        stars = written(
            smaller.filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(smaller.select("u", F.col("low").alias("v"))).distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).collect()[0]
        if now == state:
            roots = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        state = now
