"""A Merkle manifest of a dataset: one hash for all rows, and a proof per row.

Rows are leaves. Per source, in the order of their ids, every three neighbours become the hash of their hashes until one is left;
the sources' last hashes become one root in the same way. The levels are stored as rows that name the node above and the siblings
on the way there; one row spans four levels, so that a climb has few steps to shuffle. To check
a row as it is now, a recursive query climbs from its leaf to the root, takes up the siblings on its way and hashes
them together with what it carries. What arrives equals the root only if the row is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.frames import settled, small_side

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
WIDTH = 3
# Levels that one stored row spans, and the nodes that meet in one row above them.
SPAN = 4
BLOCK = WIDTH**SPAN
# A node's id is its step, in the upper bits, and the place of the first leaf under it. Steps of the upper tree start at TOP.
STEP_BITS, TOP = 56, 40
# Leaves that may ask for one copy of a node at once; nodes above more leaves are there several times.
COPY_LEAVES = BLOCK**2
# More than any tree here is high.
LEVELS = 2 * TOP
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = f"""
WITH RECURSIVE climb(place, node, step, path, carried) MAX RECURSION LEVEL {LEVELS} AS (
  SELECT place, place, 0, CAST(array() AS array<struct<before: binary, after: binary>>), received FROM {{leaves}}
  UNION ALL
  SELECT c.place, n.parent, c.step + 1, n.path,
         aggregate(n.path, c.carried, (below, run) -> unhex(sha2(
           CAST(lower(concat(hex(run.before), hex(below), hex(run.after))) AS BINARY), 256)))
  FROM climb c JOIN {{nodes}} n ON n.node = c.node AND n.copy = c.place div {COPY_LEAVES}
)
SELECT * FROM climb
"""


def leaf_hash(text: Column) -> Column:
    """The hash of a document's fields with this ``text``: each is its byte count, a colon and its value, or ``-`` if null."""
    parts = [text if c == "text" else F.col(c).cast("string") for c in FIELDS]
    marked = [F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def _joint_hash(hashes: Column) -> Column:
    """The hash, in bytes, of an array of hashes in bytes, which count as lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.array_join(F.transform(hashes, F.hex), "")).cast("binary"), 256))


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` from 0 in this order, nulls first, computed without gathering them."""
    dealt = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    dealt = settled(dealt)
    part = F.shiftright("_at", 33)
    sizes = dealt.groupBy(part.alias("_part")).count().orderBy("_part").collect()  # one row per partition
    starts, total = [], 0
    for number, n in sizes:
        starts.append((number, total))
        total += n
    table = F.broadcast(rows.sparkSession.createDataFrame(starts, "_part long, _start long"))
    return dealt.withColumn("_part", part).join(table, "_part").withColumn(
        "place", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    ).drop("_part", "_start", "_at")


def _joined(hashes: Column) -> Column:
    return F.unhex(F.array_join(F.transform(hashes, F.hex), ""))


def _level_above(level: Column) -> Column:
    """The joint hashes of every ``WIDTH`` neighbours in an array of hashes."""
    starts = F.sequence(F.lit(1), F.size(level), F.lit(WIDTH))
    return F.transform(starts, lambda at: _joint_hash(F.slice(level, at, F.lit(WIDTH))))


def _climbable(leaves: DataFrame, base: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over ``leaves``; returns their stored nodes, step by step, and their tops.

    ``leaves`` has ``node`` (its id), ``tree`` (the place of the tree's first leaf), ``place``, ``total`` (leaves of the tree), ``hash``,
    and the range ``low`` to ``high`` of the documents below. Stored nodes have ``node, parent, path, low, high``, where
    ``path`` holds the siblings before and after on each level up to the parent.
    """
    largest = leaves.agg(F.max("total")).first()[0] or 0
    nodes, tops, level, step, under = [], [], leaves, 0, 1
    while under < largest:
        tops.append(level.filter(F.col("total") <= under))
        under *= BLOCK
        step += 1
        first = F.col("place") - (F.col("place") - F.col("tree")) % under
        blocks = level.filter(F.col("total") > under // BLOCK).groupBy("tree", "total", first.alias("first")).agg(
            F.array_sort(F.collect_list(F.struct("place", "node", "hash", "low", "high"))).alias("members")
        )
        # A tree ends where one node remains; a block that has others beside it goes all levels up.
        blocks = blocks.withColumn("level0", F.col("members.hash"))
        for i in range(SPAN):
            level = F.col(f"level{i}")
            goes_on = (F.col("total") > under) | (F.size(level) > 1)
            blocks = blocks.withColumns({f"goes{i}": goes_on, f"level{i + 1}": F.when(goes_on, _level_above(level)).otherwise(level)})
        blocks = settled(blocks.withColumn("parent", F.lit((base + step) << STEP_BITS) + F.col("first")))

        siblings = []
        for i in range(SPAN):
            at = F.floor(F.col("n") / WIDTH**i).cast("int")
            before, after = F.slice(f"level{i}", at - at % WIDTH + 1, at % WIDTH), F.slice(f"level{i}", at + 2, WIDTH - 1 - at % WIDTH)
            siblings.append(F.when(F.col(f"goes{i}"), F.struct(_joined(before).alias("before"), _joined(after).alias("after"))))
        each = blocks.select("*", F.posexplode("members").alias("n", "m"))
        path = F.filter(F.array(*siblings), lambda run: run.isNotNull()).alias("path")
        nodes.append(each.select("m.node", "parent", path, "m.low", "m.high"))
        level = blocks.select(
            F.col("parent").alias("node"),
            "tree",
            F.col("first").alias("place"),
            "total",
            F.get(f"level{SPAN}", 0).alias("hash"),
            F.array_min("members.low").alias("low"),
            F.array_max("members.high").alias("high"),
        )
    tops.append(level)
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    return nodes, settled(top)


def checked(docs: DataFrame) -> DataFrame:
    """Each document's place in the manifest of ``docs``, and whether it is still what the manifest holds.

    ``docs`` has ``doc_id``, ``source``, ``leaf`` (the hash of the document when the manifest was made) and ``received`` (its hash
    now), both as hexadecimal text; other columns are ignored. The result has ``doc_id``, ``source``, ``leaf``, ``subroot`` (its
    source's hash), ``root``, ``proof`` (the hash of all siblings from the leaf up), ``folded_root`` (what its climb arrives
    at) and ``verified``, whether that is the root.

    Null sources and ids come first and count like any other value. Equal rows are leaves of their own, side by side; of rows equal in
    source and id, the one with the smaller hash comes first. An empty table gives no rows.
    """
    spark = docs.sparkSession
    leaves = settled(_in_order(docs.select("doc_id", "source", "leaf", "received"), "source", "doc_id", "leaf"))
    sources = leaves.groupBy("source").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("total"))
    sources = small_side(settled(sources))
    same = leaves["source"].eqNullSafe(sources["source"])
    placed = leaves.select("source", "place", F.unhex("leaf").alias("hash")).join(sources, same)
    span = [F.col("place").alias("low"), F.col("place").alias("high")]
    lower, subroots = _climbable(placed.select(F.col("place").alias("node"), "tree", "place", "total", "hash", *span), 0)

    order = _in_order(subroots.drop("place", "total").withColumnRenamed("tree", "start"), "start")
    order = order.withColumns({"tree": F.lit(0).cast("long"), "total": F.lit(order.count())})
    upper, root = _climbable(order.select("node", "tree", "place", "total", "hash", "low", "high"), TOP)
    nodes = None
    for level in [*lower, *upper]:
        nodes = level if nodes is None else nodes.unionByName(level)
    if nodes is None:
        nodes = spark.createDataFrame([], "node long, parent long, path array<struct<before: binary, after: binary>>, low long, high long")
    copies = F.sequence(F.expr(f"low div {COPY_LEAVES}"), F.expr(f"high div {COPY_LEAVES}"))
    nodes = settled(nodes.select("node", "parent", "path", F.explode(copies).alias("copy")))

    paths = _climbed(leaves.select("place", F.unhex("received").alias("received")), nodes)

    text = lambda c: F.lower(F.hex(c))
    tops = small_side(settled(subroots.select("tree", text("hash").alias("subroot")).join(sources.select("source", "tree"), "tree").drop("tree")))
    known = leaves.join(tops.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = known.crossJoin(F.broadcast(root.select(text("hash").alias("root")))).join(paths, "place").drop("place")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return whole.select("doc_id", "source", "leaf", "subroot", "root", "proof", "folded_root", verified)


def _climbed(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """What arrives at the root from each leaf (``folded_root``), and the hash of all siblings that it took up (``proof``).

    The recursion ends by itself at the root, so Spark's limit on its rows is lifted while it runs.
    """
    spark = leaves.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        steps = spark.sql(CLIMB, leaves=leaves, nodes=nodes)
        # Neighbours have siblings in common, which pack well if they are dealt together.
        block = F.expr(f"place div {BLOCK}").alias("block")
        dealt = steps.select(block, "place", "step", "path", "carried").repartition("block")
        paths = dealt.groupBy("block", "place").agg(
            F.max_by("carried", "step").alias("carried"), F.array_sort(F.collect_list(F.struct("step", "path"))).alias("steps")
        )
        siblings = F.flatten(F.col("steps.path"))
        proof = F.array_join(F.transform(siblings, lambda run: F.concat(F.hex(run["before"]), F.hex(run["after"]))), "")
        return settled(
            paths.select("place", F.lower(F.hex("carried")).alias("folded_root"), F.sha2(F.lower(proof).cast("binary"), 256).alias("proof"))
        )
    finally:
        spark.conf.set(ROW_LIMIT, limit)
