"""Shards of near equal bytes by a k-d tree over document metadata.

Each document is a point: its source, its language and its length. The tree splits all documents at
the weighted median of the dimension that is widest there, by bytes, and goes on with both halves until
there are as many leaves as shards, a given number or as many as a target size needs. Documents of one source, language and length class thus end up
in few shards, while a source of any size is split over as many as its bytes fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.cuts import cut_keys, numbered
from legwork.llm.frames import settled, utf8_bytes

# A position in a dimension is a code of 16 bits; ties follow the text and then the id.
CODE_BITS, TIE_BITS = 16, 20
KEY_BITS = CODE_BITS + TIE_BITS


def _positions(docs: DataFrame) -> list[Column]:
    """The position of a document in each dimension, as a key of KEY_BITS bits."""
    name = lambda c: F.pmod(F.xxhash64(F.col(c)), F.lit(1 << CODE_BITS)) if c in docs.columns else F.lit(0).cast("long")
    length = F.floor(F.log2(utf8_bytes(F.col("text")) + 1) / 32 * ((1 << CODE_BITS) - 1)).cast("long")
    half = TIE_BITS // 2
    tie = F.pmod(F.xxhash64("text"), F.lit(1 << half)) * (1 << half) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << half))
    return [code * (1 << TIE_BITS) + tie for code in (name("source"), name("lang"), length)]


class KdTree:
    """A k-d tree with ``shards`` leaves over ``docs`` (``doc_id``, ``text``; ``source`` and ``lang`` if there).

    A document weighs the UTF-8 bytes of its text plus 1. Each split gives a side the part of the weight
    that its leaves are of the node's leaves, to within one document. Only the splits, one per leaf at
    most, reach the driver. With ``target_bytes``, there are as many leaves as the whole weight needs to have no more than that
    in each on average, and ``shards`` isn't used. An empty table gives a tree that puts everything into shard 0.
    """

    def __init__(self, docs: DataFrame, shards: int = 16, target_bytes: int | None = None) -> None:
        points = settled(
            docs.select((utf8_bytes(F.col("text")) + 1).alias("weight"), *(p.alias(f"p{i}") for i, p in enumerate(_positions(docs))))
        )
        if target_bytes is not None:
            shards = max(1, -(-(points.agg(F.sum("weight")).first()[0] or 0) // target_bytes))
        self.shards, self.levels = shards, []
        leaves = {0: shards}
        node = F.lit(0)
        dims = range(len(points.columns) - 1)
        widest = None
        at = points.withColumn("node", node)
        while any(n > 1 for n in leaves.values()):
            ends = [f(F.shiftright(f"p{i}", TIE_BITS)).alias(f"{f.__name__}{i}") for i in dims for f in (F.min, F.max)]
            spread = {r["node"]: r for r in at.groupBy("node").agg(F.sum("weight").alias("weight"), *ends).collect()}
            width = {n: [r[f"max{i}"] - r[f"min{i}"] for i in dims] for n, r in spread.items()}
            widest = widest or [max(1, w) for w in width.get(0, [1] * len(dims))]
            split = {n: max(dims, key=lambda i: width[n][i] / widest[i]) for n in spread if leaves[n] > 1}
            goals = [(n, spread[n]["weight"] * (leaves[n] // 2) / leaves[n]) for n in split]
            cuts = {}
            if goals:
                along = at.select(F.col("node").alias("grp"), self._along(split).alias("key"), "weight").filter("key is not null")
                goal_rows = F.inline(F.array(*(F.struct(F.lit(n).alias("grp"), F.lit(float(g)).alias("goal")) for n, g in goals)))
                found = cut_keys(along, docs.sparkSession.range(1).select(goal_rows), KEY_BITS)
                for r in found.collect():
                    goal = dict(goals)[r["grp"]]
                    cuts[r["grp"]] = r["cut"] + (r["below"] + r["at"] - goal < goal - r["below"])
            self.levels.append((split, cuts))
            leaves = {2 * n + side: m for n, k in leaves.items() for side, m in ((0, k // 2 if k > 1 else k), (1, k - k // 2 if k > 1 else 0))}
            at = self._descend(at, split, cuts)
        order = [n for n in sorted(leaves) if leaves[n]]
        self.leaf_shard = {n: i for i, n in enumerate(order)}

    @staticmethod
    def _along(split: dict[int, int]) -> Column:
        """Each row's position in the dimension that its node splits; null where the node is a leaf."""
        by_dim = {i: [n for n, d in split.items() if d == i] for i in set(split.values())}
        return F.coalesce(*(F.when(F.col("node").isin(nodes), F.col(f"p{i}")) for i, nodes in by_dim.items()))

    def _descend(self, at: DataFrame, split: dict[int, int], cuts: dict[int, int]) -> DataFrame:
        """Move each row to the child of its node on its side of the cut."""
        right = F.lit(0)
        if cuts:
            table = F.create_map(*(F.lit(x) for n, c in cuts.items() for x in (n, c)))
            right = F.coalesce((self._along(split) >= table[F.col("node")]).cast("int"), F.lit(0))
        return at.withColumn("node", 2 * F.col("node") + right)

    def assign(self, docs: DataFrame, into: str = "shard") -> DataFrame:
        """``docs`` with the shard of each row in the column ``into``, replacing one of that name.

        This evaluates the tree's comparisons on each row; nothing is joined or moved.
        """
        columns = [c for c in docs.columns if c != into]
        at = docs.select(F.struct(*columns).alias("_row"), *(p.alias(f"p{i}") for i, p in enumerate(_positions(docs))))
        at = at.withColumn("node", F.lit(0))
        for split, cuts in self.levels:
            at = self._descend(at, split, cuts)
        shard = F.create_map(*(F.lit(x) for pair in self.leaf_shard.items() for x in pair))[F.col("node")]
        return at.select("_row.*", F.coalesce(shard, F.lit(0)).alias(into))


def sharded(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with a column ``shard`` from 0 to ``shards`` - 1, of near equal bytes."""
    return KdTree(docs, shards).assign(docs)


def shard_slots(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; slots number a shard's rows from 0 without gaps."""
    rows = sharded(docs, shards).select(
        "doc_id",
        (utf8_bytes(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
    )
    return numbered(settled(rows), "shard", [F.col("doc_id"), F.col("text_crc32")], "slot")
