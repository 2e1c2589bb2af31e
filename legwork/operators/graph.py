"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.session import checkpoint_dir


def _settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared checkpoint folder from then on."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _with_lowest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``low``, the smallest ``b`` of their ``a``.

    The minimum is grouped by the complement of ``a``. The join then deals both sides anew, and Spark can
    split the rows of a hub over tasks; it could not if the grouping had already placed them.
    """
    low = edges.groupBy(F.bitwise_not("a").alias("k")).agg(F.min("b").alias("low"))
    return edges.join(low.select(F.bitwise_not("k").alias("a"), "low"), "a")


def _only_stars(down: DataFrame) -> bool:
    """Whether each node of ``down`` that has a smaller neighbour has no other neighbour."""
    ends = F.array(*(F.struct(F.col(end).alias("node"), F.lit(up).alias("up")) for end, up in (("a", 1), ("b", 0))))
    nodes = down.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.count("up").alias("n"))
    return nodes.filter("up > 0 and n > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """Map each node of an undirected graph to the smallest node of its component.

    ``edges`` has two long columns ``a`` and ``b``; pairs may repeat. The result has one row ``node, root`` for
    each node that isn't itself the smallest of its component. Edges are rewired, round by
    round, to each node's smallest neighbour until every component is a star around its
    smallest node; the number of rounds grows with the logarithm of the longest path. Each
    round is settled in the checkpoint folder. An empty graph gives no rows.
    """
    down = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = _settled(down.distinct())
    while not _only_stars(down):
        # Every larger neighbour of a node moves to the smallest neighbour of that node, itself included.
        both = down.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        moved = _with_lowest(both).filter("b > a")
        down = moved.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        # Every smaller neighbour of a node, and the node, move to the smallest of them.
        ends = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        down = _settled(_with_lowest(down).select(ends.alias("a"), F.col("low").alias("b")).distinct())
    return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
