"""Connected components of a table of links, by contracting links until none is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.llm.scratch import written


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` for every node of ``links``; the component is one of its nodes.

    In each round every node merges into the smallest of itself and its
    neighbours, links follow, and those inside one node disappear. Nodes should
    be hashes: then each round leaves a fraction of them, whatever the shape of
    the graph. A node with very many links costs no more, as minima and
    repeated links are combined before they move.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b")
    edges = written(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    names = None
    while not edges.isEmpty():
        least = written(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("to")), "merge")
        new = least.select(F.col("node").alias("x"), F.col("to"))
        if names is None:
            names = least.select("node", F.col("to").alias("component"))
        else:
            names = written(
                names.join(new, names["component"] == new["x"], "left").select(
                    "node", F.coalesce("to", "component").alias("component")
                ),
                "names",
            )
        moved = edges.join(new, edges["a"] == new["x"]).select(F.col("to").alias("a"), "b")
        moved = moved.join(new, moved["b"] == new["x"]).select("a", F.col("to").alias("b"))
        edges = written(moved.filter("a != b").distinct(), "edges")
    if names is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names
