"""Near-duplicate documents by SimHash fingerprints, found with the pigeonring principle.

A fingerprint's 64 bits lie on a ring of 2d + 1 segments, where d is the most bits by which linked
fingerprints differ. If two fingerprints differ in at most d bits, some segment starts a chain whose
first l segments together differ in at most l * d / (2d + 1) bits, for every l. That is less than one bit
for the first two segments only, so these are equal: they are the join key (at a distance of 1, the first
alone is). The budgets of the longer prefixes then prune the candidates of a key before the full distance is taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.frames import settled
from legwork.operators.graph import components

BITS = 64
HASH_SEED = 42
# Segments of a chain that are its key, at most.
KEY_SEGMENTS = 2
# Keys shared by more fingerprints than this compare neighbourhoods instead of pairs.
CROWDED = 64


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in map(b" ".join, runs)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, text_hash, fp`` for every row: a bit is set where over half of the text's shingle hashes set it.

    ASCII capitals are lower-cased, words are separated by ASCII white space, and a text with fewer
    words than a shingle is one shingle. Texts that are null or without words have fingerprint 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), simhash(F.col(text_col)).alias("fp")
    )


def _segment_ends(distance: int) -> list[int]:
    """Bit offsets at which the 2 * distance + 1 ring segments end."""
    n = 2 * distance + 1
    return [BITS * (i + 1) // n for i in range(n)]


def _rotated(fp: Column, bits: int) -> Column:
    """``fp`` with its first ``bits`` bits moved to the end."""
    if bits == 0:
        return fp
    return F.shiftleft(fp, bits).bitwiseOR(F.shiftrightunsigned(fp, BITS - bits))


def _chains(fps: DataFrame, distance: int) -> DataFrame:
    """A row per fingerprint and ring start: the key of the chain's equal segments, and the ring from there."""
    ends = [0, *_segment_ends(distance)]
    equal = min(distance, KEY_SEGMENTS)
    starts = []
    for i, start in enumerate(ends[:-1]):
        ring = _rotated(F.col("fp"), start)
        width = (ends[i + equal] if i + equal < len(ends) else BITS + ends[i + equal - len(ends) + 1]) - start
        key = F.shiftrightunsigned(ring, BITS - width)
        starts.append(F.struct(F.lit(i).alias("start"), key.alias("key"), ring.alias("ring")))
    return fps.select("fp", F.explode(F.array(*starts)).alias("c")).select("fp", "c.start", "c.key", "c.ring")


def _within_budgets(distance: int) -> Column:
    """Whether two rings that start alike keep every prefix of the chain within its share of ``distance``."""
    n = 2 * distance + 1
    ends = [0, *_segment_ends(distance)]
    differing = F.col("x.ring").bitwiseXOR(F.col("y.ring"))
    ok = F.bit_count(differing) <= distance
    for i in range(n):
        for length in range(n - 1, min(distance, KEY_SEGMENTS), -1):
            last = i + length
            width = (ends[last] if last <= n else BITS + ends[last - n]) - ends[i]
            prefix = F.bit_count(F.shiftrightunsigned(differing, BITS - width))
            ok = ((F.col("x.start") != i) | (prefix <= length * distance // n)) & ok
    return ok


def _neighbourhood_links(fps: DataFrame) -> DataFrame:
    """Links among ``fps`` at 2 or fewer differing bits, as a star per shared neighbour.

    Two fingerprints differ in at most 2 bits exactly if some value lies within 1 bit of both. Each
    fingerprint therefore meets the others at the 65 values around it; the work per fingerprint is fixed.
    """
    around = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), b)) for b in range(BITS)))
    lowest = F.min("fp").over(Window.partitionBy("near"))
    met = fps.select("fp", F.explode(around).alias("near")).select(lowest.alias("a"), F.col("fp").alias("b"))
    return met.filter("a <> b")


def links(fps: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints that connect all those at ``distance`` or fewer bits; pairs may repeat.

    ``fps`` has one distinct long column ``fp`` and should be settled. Keys with few
    fingerprints compare them pair by pair. Where over ``CROWDED`` share a key, as the variants of a
    much-copied text do, links run through common neighbours instead, which gives the same components
    without a pair for every two of them; this holds for a ``distance`` of 1 or 2, others compare all pairs.
    """
    chains = _chains(fps, distance)
    sizes = settled(chains.groupBy("start", "key").count().filter("count > 1"))
    limit = CROWDED if distance == 2 else 1 << 62
    shared = settled(chains.join(sizes, ["start", "key"]))
    few = shared.filter(F.col("count") <= limit)
    x, y = few.alias("x"), few.alias("y")
    same_chain = (F.col("x.start") == F.col("y.start")) & (F.col("x.key") == F.col("y.key"))
    pairs = x.join(y, same_chain & (F.col("x.fp") < F.col("y.fp")) & _within_budgets(distance))
    pairs = pairs.select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    if distance != 2:
        return pairs
    crowded = shared.filter(F.col("count") > limit).select("fp").distinct()
    return pairs.unionByName(_neighbourhood_links(crowded))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """``doc_id, text_hash, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``distance`` differing bits reach, the
    row's own included; rows without a text are linked to each other. Repeated rows are kept. A null id
    counts only where its whole component has no other. Other columns are ignored; an empty table gives no rows.
    """
    prints = settled(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = settled(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(distinct.select("fp"), distance))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    rooted = settled(rooted)
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = settled(rooted.join(lowest, "root").select("fp", "component_id"))
    return prints.join(named, "fp").select("doc_id", "text_hash", "fp", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any others) without near duplicates.

    Of each component the row with the smallest ``doc_id`` stays, one with a null id only where there is no
    other; of rows that share that id one stays. ``docs`` keeps its columns.
    """
    found = near_duplicates(docs, shingle_words=shingle_words, distance=distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("k")
    keep = found.groupBy("component_id", "fp").agg(first).groupBy("component_id").agg(F.min("k").alias("k"))
    keep = settled(keep.select(F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_hash")))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(keep["_id"]) & (hashed["_text_hash"] == keep["_hash"])
    return hashed.join(keep, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
