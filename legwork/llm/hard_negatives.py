"""Hard negatives: rows of another label that are almost as near to an anchor as rows of its own.

The search is exact. Space is cut by a tree in the manner of GNAT: each node has several split points, a row belongs to the nearest,
and each split point keeps the range of its distances to the rows behind every one of its siblings. A search for scores between
two bounds is a search in a ring around the anchor. A sibling whose range can't meet that ring is left out with all its
leaves; the leaves that remain are compared row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwork.llm import vectors as V
from legwork.llm.frames import settled

BRANCHES = 16
LEAF_SAMPLE = 150
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
RANGES = "node int, split int, child int, low double, high double"
# Distances are rounded. A ring is widened by this share of the squares it comes from, so that no row on its edge is lost.
ROUNDING = 1e-9
# What tells one search from another: the vector and label it starts from, and the score that its bounds come from.
KEY = ["vec", "label", "goal"]


def spread_out(rows: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` different rows, each the farthest from those before it among an even pick of the rows."""
    some = rows[np.linspace(0, len(rows) - 1, min(len(rows), 10 * k)).astype(int)]
    taken = [0]
    far = ((some - some[0]) ** 2).sum(axis=1)
    while len(taken) < k and far.max() > 0:
        taken.append(int(far.argmax()))
        far = np.minimum(far, ((some - some[taken[-1]]) ** 2).sum(axis=1))
    return some[taken]


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * (rows @ points.T)
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Split points per node, and the ranges of distances from each to the rows behind its siblings.

    Node 0 is the root. ``below`` lists a node's children, one per split point; a leaf has none.
    """

    def __init__(self, sample: np.ndarray):
        self.splits: list[np.ndarray] = []
        self.below: list[list[int]] = []
        self._grow(sample)
        # Until they are measured, no row is behind any split point.
        self.low = [np.full((len(b), len(b)), np.inf) for b in self.below]
        self.high = [np.full((len(b), len(b)), -np.inf) for b in self.below]
        self.least = np.full(len(self.below), np.inf)
        self.most = np.full(len(self.below), -np.inf)

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.below)
        splits = spread_out(rows, BRANCHES) if len(rows) > LEAF_SAMPLE else rows[:0]
        self.splits.append(splits)
        self.below.append([])
        if len(splits) > 1:
            near = distances(rows, splits).argmin(axis=1)
            self.below[node] = [self._grow(rows[near == i]) for i in range(len(splits))]
        return node

    def paths(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each node with the rows that reach it, their distances to its split points and the nearest of these."""
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if len(at):
                far = distances(rows[at], self.splits[node])
                near = far.argmin(axis=1) if self.below[node] else np.zeros(len(at), dtype=int)
                yield node, at, far, near
                todo += [(child, at[near == i]) for i, child in enumerate(self.below[node])]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The node of the leaf that each row falls into."""
        out = np.zeros(len(rows), dtype=np.int32)
        for node, at, _, _ in self.paths(rows):
            out[at] = node
        return out

    def measure(self, points: DataFrame, read: Callable[[pd.Series], np.ndarray]) -> None:
        """Take the ranges from all ``points`` (``vec``), not from the sample alone."""

        def widen(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found: dict[tuple[int, int, int], tuple[float, float]] = {}

            def add(key: tuple[int, int, int], values: np.ndarray) -> None:
                low, high = found.get(key, (np.inf, -np.inf))
                found[key] = min(low, float(values.min())), max(high, float(values.max()))

            for part in parts:
                rows = read(part["vec"])
                for node, at, far, near in self.paths(rows):
                    add((node, -1, -1), (rows[at] ** 2).sum(axis=1))
                    for child in np.unique(near) if self.below[node] else ():
                        for split in range(far.shape[1]):
                            add((node, split, int(child)), far[near == child, split])
            yield pd.DataFrame([(*key, *ends) for key, ends in found.items()], columns=["node", "split", "child", "low", "high"])

        ranges = points.select("vec").mapInPandas(widen, RANGES).groupBy("node", "split", "child")
        for node, split, child, low, high in ranges.agg(F.min("low"), F.max("high")).collect():  # as many as the tree has siblings
            if split < 0:
                self.least[node], self.most[node] = low, high
            else:
                self.low[node][split, child], self.high[node][split, child] = low, high

    def leaves_within(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[list[int]]:
        """Per anchor, the leaves that may hold a row whose inner product with it lies between its ``low`` and ``high``."""
        squares = (anchors**2).sum(axis=1)[:, None]
        out: list[list[int]] = [[] for _ in anchors]
        todo = [(0, np.arange(len(anchors)))]
        while todo:
            node, at = todo.pop()
            if not self.below[node]:
                for i in at:
                    out[i].append(node)
            elif len(at):
                far = distances(anchors[at], self.splits[node])[:, :, None]
                nearest = np.maximum(0, np.maximum(far - self.high[node], self.low[node] - far).max(axis=1))
                farthest = (far + self.high[node]).min(axis=1)
                # The ring: |x - a|^2 = |x|^2 + |a|^2 - 2 ax.
                least, most = self.least[self.below[node]], self.most[self.below[node]]
                slack = ROUNDING * (squares[at] + np.where(most > 0, most, 0) + 1)
                inner = least + squares[at] - 2 * high[at, None] - slack
                outer = most + squares[at] - 2 * low[at, None] + slack
                meets = (nearest**2 <= outer) & (farthest**2 >= inner) & (most > -np.inf)
                todo += [(child, at[meets[:, i]]) for i, child in enumerate(self.below[node])]
        return out


class Miner:
    """All points of a table in a split tree, ready to be searched. ``scale`` turns components into whole numbers."""

    def __init__(self, points: DataFrame, sample: int, scale: int, dtype: str):
        self.read = read = lambda vecs: np.floor(scale * V.unpacked(vecs, dtype))
        self.tree = tree = SplitTree(np.floor(scale * V.sampled(points, sample, dtype)))
        self.points = settled(V.in_leaves(points, lambda vecs: tree.leaf_of(read(vecs))))
        self.tree.measure(self.points, read)
        self.bins = V.Bins(self.points)
        self.points = self.bins.fill(self.points)

    def sent(self, asked: DataFrame, home: bool) -> DataFrame:
        """``asked`` (``vec``, ``label``, ``goal``, ``low``, ``high``) with the leaves and bins to visit, or their own leaf alone."""
        read, tree, bins = self.read, self.tree, self.bins

        def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                if len(part):
                    rows = read(part["vec"])
                    seen = tree.leaf_of(rows)[:, None].tolist() if home else tree.leaves_within(rows, part["low"].to_numpy(), part["high"].to_numpy())
                    yield part.assign(visits=seen, bins=[bins.of(s) for s in seen])

        more = [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("visits", "bins")]
        return asked.mapInPandas(send, T.StructType([*asked.schema.fields, *more]))

    def search(self, asked: DataFrame, k: int, same_label: bool, home: bool = False) -> DataFrame:
        """Per row of ``asked``, ``near``: the k best ids between its bounds as ``(far, id)``, ``far`` being the negative score."""
        read = self.read

        def search(here: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            here = here.assign(first=here["ids"].str[0]).sort_values("first")
            ids = here["ids"].to_numpy()
            scores = V.scores_in_leaves(read(here["vec"]), here["leaf"].to_numpy(), read(asked["vec"]), asked["visits"])
            low, high = (asked[c].to_numpy()[:, None] for c in ("low", "high"))
            wanted = (scores >= low) & (scores <= high)
            wanted &= (asked["label"].to_numpy()[:, None] == here["label"].to_numpy()) == same_label
            top = V.best(np.where(wanted, scores, -np.inf), k)
            found = asked[KEY].copy()
            found["scores"] = [scores[i, cols] for i, cols in enumerate(top)]
            found["ids"] = [[list(ids[c]) for c in cols] for cols in top]
            return found

        schema = "vec binary, label long, goal long, scores array<double>, ids array<array<long>>"
        found = V.meet(self.points, self.sent(asked, home), search, schema)
        one = lambda x: F.transform(x["ids"], lambda i: F.struct((-x["scores"]).cast("long").alias("far"), i.alias("id")))
        each = F.slice(F.array_sort(F.flatten(F.transform(F.arrays_zip("scores", "ids"), one))), 1, k)
        merged = found.select(*KEY, each.alias("near")).groupBy(*KEY).agg(F.flatten(F.collect_list("near")).alias("near"))
        return merged.select(*KEY, F.slice(F.array_sort("near"), 1, k).alias("near"))

    def closest(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """As :meth:`search`, in two steps: where the own leaf alone has k rows, all that count score as high as the last of them."""
        asked = settled(asked)
        home = self.search(asked, k, same_label, home=True).filter(F.size("near") == k)
        bound = home.select(*KEY, (-F.element_at("near", -1)["far"]).cast("double").alias("bound"))
        raised = asked.join(bound, KEY, "left").select(*KEY, F.coalesce("bound", "low").alias("low"), "high")
        return self.search(settled(raised), k, same_label)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    sample: int = 20_000,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are far enough.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``, vectors of one length; other columns are ignored. ``anchors`` says which rows are
    anchors. Each component x counts as floor(scale * x), and the score of two rows is their inner product, a whole number, exact up to
    2^53. A negative's score lies between ``least`` and ``most`` percent of the positive's. Higher scores come first, ties
    by smaller id. The result has ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id or label, and vectors that are null, empty or not finite, take no part. Equal rows count once. Positives
    without a negative, anchors without a positive and empty tables give no rows. The tree is grown from at most ``sample`` vectors.
    """
    dtype = V.kind(rows, "embedding")
    plain = rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").dropna(subset=["vec_id", "label"])
    plain = settled(V.packed(plain, "embedding", dtype))
    points = settled(V.without_copies(plain, ["vec", "label"], max(positives + 1, negatives)))
    if points.isEmpty():
        return rows.sparkSession.createDataFrame([], RESULT)
    miner = Miner(points, sample, scale, dtype)
    asking = settled(plain.filter(anchors).distinct())
    any_score = [F.lit(0).cast("long").alias("goal"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    alike = asking.select("vec", "label").distinct().select("vec", "label", *any_score)
    near = settled(miner.closest(alike, positives + 1, same_label=True).drop("goal"))

    goals = near.select("vec", "label", F.explode(F.array_distinct(F.transform("near", lambda n: -n["far"]))).alias("goal"))
    bounds = [F.ceil(F.col("goal") * least / 100).cast("double").alias("low"), F.floor(F.col("goal") * most / 100).cast("double").alias("high")]
    apart = miner.closest(goals.select(*KEY, *bounds).filter("low <= high"), negatives, same_label=False)

    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("vec_id")), 1, positives)
    pairs = asking.join(near, ["vec", "label"]).select("vec_id", "vec", "label", F.explode(others).alias("n"))
    found = pairs.withColumn("goal", -F.col("n.far")).join(apart, KEY).select("vec_id", "n", "goal", F.posexplode("near"))
    return found.select(
        F.col("vec_id").alias("anchor_id"),
        F.col("n.id").alias("positive_id"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("col.id").alias("negative_id"),
        F.col("goal").alias("positive_score"),
        (-F.col("col.far")).alias("negative_score"),
    )
