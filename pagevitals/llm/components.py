"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevitals.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: (node, component).

    `links` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and rows with a null end are ignored.  Nodes that
    are their own smallest are left out.  Alternating large-star and small-star
    steps hang every node under ever smaller neighbours, in a number of steps
    that grows with the logarithm of the graph.  Each step is written to the
    shared folder; nothing is gathered on the driver but two numbers.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    mark = _fingerprint(edges)
    while mark[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the node's smallest neighbour."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", "m")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal when a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
