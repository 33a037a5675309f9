"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node that ``links`` (``a``, ``b``) joins.

    ``component`` is the smallest node reachable. Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest neighbour (large-star and small-star),
    until nothing moves. That takes about as many rounds as the logarithm of the longest
    chain. Minima are pre-aggregated before the shuffle, and links never leave the executors.
    Links with a null end or from a node to itself say nothing and are ignored.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = _digest(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _least(links: DataFrame) -> DataFrame:
    """The smallest neighbour ``m`` of each ``a``. It is stored, since Spark can split a node with very many
    links in a join only if neither side was aggregated in the same stage."""
    return stored(links.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least(both).select("a", F.least("a", "m").alias("m"))
    return (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = _least(links)
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


class Groups:
    """Groups of the numbers 0 to n - 1, merged by arrays of pairs, within one task."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up
