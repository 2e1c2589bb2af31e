"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is grown from a sample. A query walks it best bin first: a queue holds the centres not yet entered, and the one with the
highest inner product, which is the mean score of the points behind it, is entered next. How many leaves a query visits
is calibrated: for some queries the true neighbours are found in all leaves, and the visits are widened until they
would have found enough of them. All points are in the tree.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwork.llm import vectors as V
from legwork.llm.frames import settled

BRANCHES = 16
LEAF_SAMPLE = 150
K_MEANS_ROUNDS = 8
FOUND = "vec binary, scores array<double>, ids array<array<long>>, leaves array<int>"


def k_means(rows: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` centres of ``rows``, started from rows spread evenly over the table."""
    centres = rows[np.linspace(0, len(rows) - 1, k).astype(int)].copy()
    for _ in range(K_MEANS_ROUNDS):
        near = nearest_centre(rows, centres)
        sizes = np.bincount(near, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres[np.unique(nearest_centre(rows, centres))]


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(rows @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


class KMeansTree:
    """A tree of centres. Node 0 is the root; a node without ``below`` is a leaf and has a number in ``leaf``."""

    def __init__(self, sample: np.ndarray):
        self.centres = [np.zeros(sample.shape[1])]
        self.below: list[list[int]] = [[]]
        self.leaf = [-1]
        self.leaves = 0
        self._grow(0, sample)
        self.centres = np.stack(self.centres)

    def _grow(self, node: int, rows: np.ndarray) -> None:
        centres = k_means(rows, BRANCHES) if len(rows) > LEAF_SAMPLE else []
        if len(centres) < 2:
            self.leaf[node] = self.leaves
            self.leaves += 1
            return
        near = nearest_centre(rows, centres)
        self.below[node] = list(range(len(self.centres), len(self.centres) + len(centres)))
        for c in centres:
            self.centres.append(c)
            self.below.append([])
            self.leaf.append(-1)
        for i, child in enumerate(self.below[node]):
            self._grow(child, rows[near == i])

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into, by the nearest centre on every level."""
        out = np.zeros(len(rows), dtype=np.int32)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if not self.below[node]:
                out[at] = self.leaf[node]
            elif len(at):
                near = nearest_centre(rows[at], self.centres[self.below[node]])
                todo += [(child, at[near == i]) for i, child in enumerate(self.below[node])]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves of a best-bin-first walk."""
        means = self.centres @ query
        queue, seen = [(0.0, 0)], []
        while queue and len(seen) < most:
            _, node = heapq.heappop(queue)
            if self.below[node]:
                for child in self.below[node]:
                    heapq.heappush(queue, (-means[child], child))
            else:
                seen.append(self.leaf[node])
        return seen


def _walked(queries: DataFrame, tree: KMeansTree, most: int, bins: V.Bins, dtype: str) -> DataFrame:
    """``queries`` (``vec``) with the ``visits`` of their walk and the ``bins`` that hold those leaves."""

    def walk(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                seen = [tree.visits(q, most) for q in V.unpacked(part["vec"], dtype)]
                yield part.assign(visits=seen, bins=[bins.of(s) for s in seen])

    return queries.select("vec").mapInPandas(walk, "vec binary, visits array<int>, bins array<int>")


def _search(points: DataFrame, queries: DataFrame, k: int, dtype: str) -> DataFrame:
    """Per query ``vec``, ``near``: its k nearest ids in the leaves it visits, as ``(far, id, leaf)`` with ``far`` the negative score."""

    def search(here: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        here = here.assign(first=here["ids"].str[0]).sort_values("first")
        leaves, ids = here["leaf"].to_numpy(), here["ids"].to_numpy()
        scores = V.scores_in_leaves(V.unpacked(here["vec"], dtype), leaves, V.unpacked(asked["vec"], dtype), asked["visits"])
        top = V.best(scores, k)
        return pd.DataFrame(
            {
                "vec": asked["vec"].to_numpy(),
                "scores": [scores[i, cols] for i, cols in enumerate(top)],
                "ids": [[list(ids[c]) for c in cols] for cols in top],
                "leaves": [leaves[cols] for cols in top],
            }
        )

    found = V.meet(points, queries, search, FOUND)
    one = lambda far, leaf, ids: F.transform(ids, lambda i: F.struct(far.alias("far"), i.alias("id"), leaf.alias("leaf")))
    each = F.flatten(F.transform(F.arrays_zip("scores", "leaves", "ids"), lambda x: one(-x["scores"], x["leaves"], x["ids"])))
    merged = found.select("vec", F.slice(F.array_sort(each), 1, k).alias("near")).groupBy("vec").agg(F.flatten(F.collect_list("near")).alias("near"))
    return merged.select("vec", F.slice(F.array_sort("near"), 1, k).alias("near"))


def visits_needed(points: DataFrame, queries: DataFrame, tree: KMeansTree, bins: V.Bins, k: int, recall: float, dtype: str) -> int:
    """The fewest leaves that hold a share ``recall`` of the true ``k`` nearest ids of ``queries``, which must be few."""
    true = _search(points, _walked(queries, tree, tree.leaves, bins, dtype), k, dtype).collect()
    ranks = []
    for row in true:
        walk = tree.visits(np.frombuffer(row["vec"], dtype).astype(np.float64), tree.leaves)
        rank = {leaf: i + 1 for i, leaf in enumerate(walk)}
        ranks += [rank[x["leaf"]] for x in row["near"]]
    ranks.sort()
    return ranks[min(len(ranks) - 1, int(np.ceil(recall * len(ranks))) - 1)] if ranks else tree.leaves


def nearest(rows: DataFrame, queried: Column, k: int = 20, recall: float = 0.95, sample: int = 20_000, calibrated_on: int = 200) -> DataFrame:
    """The ``k`` rows of largest inner product for each row that meets ``queried``: ``query_id, rank, vec_id, score``.

    ``rows`` has ``vec_id`` and ``embedding``, vectors of one length; other columns are ignored. Fewer rows come back where the
    table has fewer others. Ties go to the smaller id. The tree is grown from at most ``sample`` vectors and searched so widely that
    ``recall`` of the true neighbours were found for ``calibrated_on`` of the queries.

    Rows with a null id, and vectors that are null, empty, all zero or not finite, take no part. Equal rows count once;
    a row is never its own neighbour, nor that of another row with its id. An empty table gives no rows.
    """
    dtype = V.kind(rows, "embedding")
    plain = rows.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0))
    plain = settled(V.packed(plain, "embedding", dtype))
    points = settled(V.without_copies(plain, ["vec"], k + 1))
    seeds = V.sampled(points, sample, dtype)
    if not len(seeds):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = KMeansTree(seeds)
    points = settled(V.in_leaves(points, lambda vecs: tree.leaf_of(V.unpacked(vecs, dtype))))
    bins = V.Bins(points)
    points = bins.fill(points)
    asking = plain.filter(queried).distinct()
    queries = settled(asking.select("vec").distinct())
    some = queries.orderBy(F.xxhash64(F.lit("calibration"), "vec"), "vec").limit(calibrated_on)
    most = visits_needed(points, some, tree, bins, k + 1, recall, dtype)
    found = _search(points, _walked(queries, tree, most, bins, dtype), k + 1, dtype)
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    listed = asking.select(F.col("vec_id").alias("query_id"), "vec").join(found, "vec").select("query_id", F.posexplode(others))
    return listed.select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.id").alias("vec_id"), (-F.col("col.far")).alias("score"))
