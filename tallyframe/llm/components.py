"""Connected components of a graph of integer nodes, as Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import saved, splittable


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a[i] - b[i]`` with the smallest node each one reaches.

    Used inside a task to replace the many links of a dense group by one link
    per node, which connect the same nodes.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(left):
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each node ``u`` with its smallest neighbour, or itself if that is smaller."""
    return splittable(links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``(node, component)`` for every node that has a link.

    ``component`` is the smallest node reachable. Links may repeat, point
    either way or join a node to itself. The method alternates two steps until
    the links stop changing: link a node's larger neighbours to its smallest
    one, then its smaller neighbours. Each step is an aggregate and a join, so
    a node with very many links is combined before the shuffle and split by
    adaptive execution; the number of rounds grows with the logarithm of the
    longest chain.
    """
    links = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    mark = None
    while True:
        both = links.where("u <> v").union(links.where("u <> v").select("v", "u"))
        # Larger neighbours of u move to its smallest neighbour.
        large = (both.join(_smallest_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = large.union(links.where("u = v")).distinct()
        # u and its smaller neighbours move to the smallest of them.
        lows = _smallest_neighbour(large)
        small = (large.join(lows, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lows.select("u", "m")).distinct())
        links = saved(small)
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == mark:
            return links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        mark = now
