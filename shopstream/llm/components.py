"""Connected components of a graph that Spark holds as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``, both long.

    A component is named by its smallest node. Each round moves every node to
    its smallest neighbour and keeps only the edges between nodes that still
    differ, so stars and dense groups vanish in one or two rounds. Rows are
    pre-aggregated by node before they are shuffled.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        moves = moves.select("node", F.least("node", "low").alias("component")).checkpoint()
        if labels is None:
            labels = moves
        else:
            later = moves.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = labels.join(later, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        start = moves.select(F.col("node").alias("a"), F.col("component").alias("x"))
        stop = moves.select(F.col("node").alias("b"), F.col("component").alias("y"))
        edges = edges.join(start, "a").join(stop, "b").where("x <> y")
        edges = edges.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
    return labels.checkpoint()
