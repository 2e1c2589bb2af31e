"""Mixing sources to target weights by Pareto order sampling.

A source that gives more words than it has is repeated: every document gets the same number of
certain whole copies, and a sample of the documents one more. The sample is taken in the
order of each document's random odds divided by its inclusion odds, until it has the words that
are still due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.cuts import cut_keys
from legwork.llm.frames import settled, small_side, words

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
RANK_BITS = 36


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Share out all words among the sources: ``source, grp, source_size, root_size, target``.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null last, weigh ``weights`` in turn,
    repeating. No target exceeds ``most`` times its source; what is above is shared among the others by
    weight until none is above. ``grp`` numbers the sources. These steps sort the sources, one row for each.
    """
    source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.sqrt("size")).alias("root_size")
    )
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, map(float, weights)))
    source = source.withColumn("grp", (F.row_number().over(order) - 1).cast("long"))
    source = source.withColumn("w", F.get(weight, (F.col("grp") % len(weights)).cast("int")))
    # Sources reach their limit in the order of size over weight. With those before it at their limits, the
    # rest share what is left; the first source that this keeps within its limit ends the list of full ones.
    filled = Window.orderBy(F.col("source_size") / F.col("w"), "grp")
    before, onward = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    limit = most * F.col("source_size")
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    source = source.withColumn("level", left / F.sum("w").over(onward))
    source = source.withColumn("level", F.when(F.col("level") * F.col("w") <= limit, F.col("level")))
    # The first such level holds for all sources after it.
    source = source.withColumn("level", F.first("level", ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.coalesce(F.col("level") * F.col("w"), limit).cast("double")
    return source.select("source", "grp", "source_size", "root_size", target.alias("target"))


def _order_key(size: Column, due: Column, root_size: Column, identity: list[Column], seed: int) -> Column:
    """A document's place in the Pareto order, as a long of RANK_BITS bits.

    Inclusion odds fall with the square root of the length, so that a few very long documents don't make
    up what a source gives beyond its whole copies.
    """
    chance = F.least(F.lit(0.999), F.greatest(F.lit(1e-9), due / F.greatest(F.lit(1.0), F.sqrt(size) * root_size)))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    odds = (u / (1 - u)) / (chance / (1 - chance))
    return F.floor(odds / (1 + odds) * ((1 << RANK_BITS) - 1)).cast("long")


class Mix:
    """How often each document of ``docs`` goes into the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``; any may be null. Size is the number of words, 0 for a
    null text. The same rows give the same mix in any order; rows equal in ``doc_id`` and text are taken
    alike. A document is taken ``most`` times at most.
    """

    def __init__(
        self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7
    ) -> None:
        self.seed = seed
        self.sizes = settled(
            docs.select(
                "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), F.xxhash64("text").alias("text_hash")
            )
        )
        targets = source_targets(self.sizes, weights, most)
        ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        # Rounding must not turn a target of exactly n copies into n - 1 and a sample of everything.
        targets = targets.withColumn("certain", F.floor(ratio + 1e-9).cast("int"))
        due = F.greatest(F.lit(0.0), F.col("target") - F.col("certain") * F.col("source_size"))
        targets = small_side(settled(targets.withColumn("due", due)))
        ranked = self._ranked(self.sizes, targets).filter("due > 0 and size > 0")
        ranked = ranked.select("grp", "key", F.col("size").alias("weight"))
        cuts = cut_keys(ranked, targets.select("grp", F.col("due").alias("goal")), RANK_BITS)
        nearer = F.col("below") + F.col("at") - F.col("due") < F.col("due") - F.col("below")
        plan = targets.join(cuts, "grp").withColumn("last_key", F.when(nearer, F.col("cut")).otherwise(F.col("cut") - 1))
        self.plan = small_side(
            settled(plan.select("source", "grp", "source_size", "root_size", "target", "certain", "due", "last_key"))
        )

    def _ranked(self, sizes: DataFrame, plan: DataFrame) -> DataFrame:
        plan = plan.withColumnRenamed("source", "_source")
        key = _order_key(
            F.col("size"), F.col("due"), F.col("root_size"), [F.col("doc_id"), F.col("text_hash")], self.seed
        )
        return sizes.join(plan, sizes["source"].eqNullSafe(plan["_source"])).withColumn("key", key).drop("_source")

    def copies(self, sizes: DataFrame | None = None) -> DataFrame:
        """The rows of ``sizes`` (all documents, without texts, by default) with ``target``, ``source_size`` and ``copies``."""
        ranked = self._ranked(self.sizes if sizes is None else sizes, self.plan)
        extra = (F.col("due") > 0) & (F.col("size") > 0) & (F.col("key") <= F.col("last_key"))
        return ranked.withColumn("copies", F.col("certain") + extra.cast("int")).drop(
            "grp", "root_size", "certain", "due", "last_key", "key"
        )


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``; a document taken n times is there n times."""
    mix = Mix(docs, weights, most, seed)
    row = docs.select(
        F.struct(*docs.columns).alias("_row"),
        "doc_id",
        "source",
        F.size(words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    taken = mix.copies(row).filter("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
