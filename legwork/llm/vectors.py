"""Vectors as bytes, copies held once, and blocks in which searched points and queries meet.

Both vector searches cut space into the leaves of a tree that is grown from a bounded sample. Here every point
gets its leaf, leaves are dealt to bins of a bounded number of rows, and each query goes to the bins it has to see.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BIN_ROWS = 8192
BLOCK_QUERIES = 50_000
# Scores of a block are computed for this many queries at once.
SLICE = 512


def kind(rows: DataFrame, column: str) -> str:
    """The numpy type in which the vectors of a column are packed."""
    return "<f4" if isinstance(rows.schema[column].dataType.elementType, T.FloatType) else "<f8"


def packed(rows: DataFrame, column: str, dtype: str) -> DataFrame:
    """``rows`` with the bytes ``vec`` in place of the array ``column``, without rows whose vector can't be compared.

    Those are null and empty vectors and those with a null, infinite or NaN component.
    """

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            arrays = [None if v is None else np.asarray(v, dtype=dtype) for v in part.pop(column)]
            part["vec"] = [a.tobytes() if a is not None and len(a) and np.isfinite(a).all() else None for a in arrays]
            yield part[part["vec"].notna()]

    fields = [f for f in rows.schema.fields if f.name != column]
    return rows.mapInPandas(pack, T.StructType([*fields, T.StructField("vec", T.BinaryType())]))


def unpacked(vecs: pd.Series, dtype: str) -> np.ndarray:
    """The vectors of a column of bytes, one a row, as doubles."""
    return np.frombuffer(b"".join(vecs), dtype).reshape(len(vecs), -1).astype(np.float64)


def without_copies(rows: DataFrame, by: list[str], keep: int) -> DataFrame:
    """One row per value of ``by``, with ``ids``, its ``keep`` smallest ``vec_id``.

    A search for k others of a point needs no more than k + 1 of its copies. Spark drops the rest before it shuffles.
    """
    order = Window.partitionBy(*by).orderBy("vec_id")
    first = rows.select(*by, "vec_id").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= keep)
    return first.groupBy(*by).agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def sampled(points: DataFrame, rows: int, dtype: str) -> np.ndarray:
    """Up to ``rows`` of the vectors, the same ones in every run."""
    picked = points.select("vec").orderBy(F.xxhash64("vec"), "vec").limit(rows).toPandas()
    return unpacked(picked["vec"], dtype) if len(picked) else np.empty((0, 0))


def in_leaves(points: DataFrame, leaf_of: Callable[[pd.Series], np.ndarray]) -> DataFrame:
    """``points`` with the number of the ``leaf`` they fall into."""

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield part.assign(leaf=leaf_of(part["vec"]))

    return points.mapInPandas(assign, T.StructType([*points.schema.fields, T.StructField("leaf", T.IntegerType())]))


class Bins:
    """Bins of at most about ``rows`` points: small leaves that follow each other share one, a large leaf fills several."""

    def __init__(self, points: DataFrame, rows: int = BIN_ROWS):
        counts = points.groupBy("leaf").count().orderBy("leaf").collect()  # one row per leaf of the tree
        self.first: dict[int, int] = {}
        self.parts: dict[int, int] = {}
        end = room = 0
        for leaf, n in counts:
            if n <= room:
                self.first[leaf], self.parts[leaf], room = end - 1, 1, room - n
            else:
                parts = ceil(n / rows)
                self.first[leaf], self.parts[leaf] = end, parts
                end, room = end + parts, rows - n if parts == 1 else 0

    def of(self, leaves: np.ndarray) -> list[int]:
        """The bins that hold the points of some leaves."""
        return sorted({self.first[x] + i for x in leaves if x in self.first for i in range(self.parts[x])})

    def fill(self, points: DataFrame) -> DataFrame:
        """``points`` with their ``bin``."""
        rows = [(leaf, self.first[leaf], self.parts[leaf]) for leaf in self.first]
        table = points.sparkSession.createDataFrame(rows, "leaf int, _first int, _parts int")
        spot = F.col("_first") + F.pmod(F.xxhash64("vec"), F.col("_parts")).cast("int")
        return points.join(F.broadcast(table), "leaf").withColumn("bin", spot).drop("_first", "_parts")


def meet(points: DataFrame, queries: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``search(points, queries)`` finds in each bin, for the queries whose array ``bins`` names it.

    Queries are dealt to rounds of about ``BLOCK_QUERIES``, each of which sees all points anew, so that neither
    side of a block grows with the table.
    """
    rounds = queries.count() // BLOCK_QUERIES + 1
    left = points.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    right = queries.withColumn("round", F.pmod(F.xxhash64("vec"), F.lit(rounds)).cast("int")).withColumn("bin", F.explode("bins"))

    def run(here: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [search(here, asked[i : i + SLICE]) for i in range(0, len(asked), SLICE)] if len(here) else []
        return pd.concat(found) if found else pd.DataFrame(columns=[f.name for f in out.fields])

    out = T.StructType.fromDDL(schema)
    pairs = left.groupBy("bin", "round").cogroup(right.drop("bins").groupBy("bin", "round"))
    return pairs.applyInPandas(run, out)


def scores_in_leaves(points: np.ndarray, leaves: np.ndarray, queries: np.ndarray, visits: pd.Series) -> np.ndarray:
    """Inner products of each query with the points in the leaves it visits, minus infinity for all others."""
    scores = np.full((len(queries), len(points)), -np.inf)
    visited = np.zeros((len(queries), 1 + max(leaves.max(), max((max(v, default=0) for v in visits), default=0))), dtype=bool)
    for row, seen in zip(visited, visits):
        row[seen] = True
    for leaf in np.unique(leaves):
        cols = np.flatnonzero(leaves == leaf)
        rows = np.flatnonzero(visited[:, leaf])
        scores[np.ix_(rows, cols)] = queries[rows] @ points[cols].T
    return scores


def best(scores: np.ndarray, k: int) -> list[np.ndarray]:
    """Per row, the columns of its ``k`` highest finite scores, highest first, ties by column."""
    wanted = scores > -np.inf
    if scores.shape[1] > k and wanted.mean() > 0.05:
        wanted &= scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    rows, cols = np.nonzero(wanted)
    order = np.lexsort((cols, -scores[rows, cols], rows))
    ends = np.cumsum(np.bincount(rows, minlength=len(scores)))[:-1]
    return [c[:k] for c in np.split(cols[order], ends)]
