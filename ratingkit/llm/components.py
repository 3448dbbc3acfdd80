"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.storage import materialize


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("node", "component") % 1_000_003), F.lit(0))
    ).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links of 64-bit ids to one ``(node, component)`` row per linked node but the roots.

    ``component`` is the smallest id that the node reaches; that id itself has
    no row.  Links to oneself and links with a null end are ignored.

    Every round hangs the neighbours of a node onto the smallest of them, in
    turn for its larger and for its smaller neighbours, until each component is
    a star around its smallest id.  The rounds needed grow with the logarithm
    of the graph's size, and no group of neighbours is ever gathered: a node's
    smallest neighbour is an aggregate that is joined back.
    """
    edges = materialize(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
    )
    before = _mark(edges)
    while before[0]:
        both = edges.select("node", "component").union(
            edges.select(F.col("component").alias("node"), F.col("node").alias("component"))
        )
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        hung = (
            both.join(least, "node")
            .filter(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
            .distinct()
        )
        hung = materialize(hung)
        least = hung.groupBy("node").agg(F.min("component").alias("least"))
        edges = materialize(
            hung.join(least, "node")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .filter("node != component")
            .union(least.select("node", F.col("least").alias("component")))
            .distinct()
        )
        after = _mark(edges)
        if after == before:
            break
        before = after
    return edges
