"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.session import stage_table


def _pairs(rows: DataFrame, larger: str, smaller: str) -> DataFrame:
    return rows.select(F.col(larger).alias("a"), F.col(smaller).alias("b")).where("a > b").distinct()


def _state(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter.  Returns (``node``, ``root``) for nodes
    other than the roots themselves.  Every round hangs all neighbours of a node
    below its smallest neighbour, first the larger ones and then the smaller
    ones, until nothing moves; the number of rounds grows with the logarithm of
    the longest path.  Each round is written to the shared work folder.
    """
    tree = stage_table(_pairs(links.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")), "x", "y"), "links")
    state = _state(tree)
    while True:
        both = tree.union(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = _pairs(both.where("b > a").join(lowest, "a"), "b", "low")
        hung = hung.union(tree.join(lowest, "a").select("a", F.col("low").alias("b"))).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = _pairs(hung.join(lowest, "a"), "b", "low").union(lowest.select("a", F.col("low").alias("b"))).distinct()
        tree = stage_table(moved, "links")
        now = _state(tree)
        if now == state:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
