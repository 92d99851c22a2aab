"""Connected components of links between documents, spread over the cluster."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Forest:
    """Connected components of a few thousand nodes inside a task, kept while links arrive in blocks."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, x: np.ndarray, y: np.ndarray) -> None:
        while True:
            a, b = self.root[x], self.root[y]
            apart = a != b
            if not apart.any():
                return
            x, y = x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (above := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = above

    def lowest(self, ids: np.ndarray) -> np.ndarray:
        """For each node, the smallest of its component's ids."""
        least = ids.copy()
        np.minimum.at(least, self.root, ids)
        return least[self.root]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round gives every node its first neighbour (or itself) in some order
    as its root, and carries on with the links between roots. The order is the
    natural one first, which settles stars around their smallest node at once,
    and then a new random one each round, which removes a good part of the
    nodes whatever the shape of the graph. So long chains take a number of
    rounds that grows with the logarithm of their length. Links with a null
    end, and links of a node to itself, are ignored.
    """
    links = links.select("a", "b").where("a != b").checkpoint()
    rounds = []
    for k in count():
        def order(node, k=k):
            return F.struct((F.xxhash64(F.lit(k), node) if k else F.col(node)).alias("rank"), F.col(node).alias("root"))

        both = links.union(links.select("b", "a"))
        hop = (both.groupBy("a").agg(F.min(order("b")).alias("first"))
               .select(F.col("a").alias("node"), F.least("first", order("a"))["root"].alias("root")).checkpoint())
        rounds.append(hop)
        links = (links.join(hop.toDF("a", "x"), "a").join(hop.toDF("b", "y"), "b").where("x != y")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint())
        if links.isEmpty():
            break
    found = rounds.pop()
    while rounds:
        found = rounds.pop().join(found.toDF("root", "above"), "root", "left").select(
            "node", F.coalesce("above", "root").alias("root"))
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")
