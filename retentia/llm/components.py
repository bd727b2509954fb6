"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.storage import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` has two columns of comparable, non-null nodes.  Alternating star
    contraction: each step hangs a node's larger neighbours, then its smaller
    ones, on the smallest node known near it, until nothing changes.  Minima
    are combined before each shuffle, so a hub with any number of links sends
    one row per task, and no node's neighbours are ever gathered in one place.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    links = stored(links, "component-links")
    seen = _fingerprint(links)
    while seen[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "component-large-stars")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct(), "component-small-stars")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
