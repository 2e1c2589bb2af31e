"""Places where vehicles stop: clusters of visits a few metres apart.

A visit is dense if enough visits, itself included, lie within reach of it. Dense visits within reach of each other are one
place, also through others in between; any other visit within reach of a dense one belongs to the nearest. Equal positions are
one point with a count.

Points are dealt to the cells of a grid that are so small that all points of a cell are within reach of each other. A cell with enough
visits is therefore dense as a whole, and its points need not be compared: only those of the other cells are, of which each has a few.
Places are then built from cells. The work grows with the number of points, however many of them share a busy depot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.geo import EARTH_RADIUS_KM, haversine_km
from legwork.functions.times import seconds_between
from legwork.operators.graph import components
from legwork.session import checkpoint_dir

REACH_M = 15.0
DENSE_VISITS = 10
# Cells are this much narrower than they might be, more than what rounding can move a point.
_MARGIN = 1.001


def _cell(reach_m: float) -> Column:
    """The cell of a point in a grid through the globe, which has no poles or date line to care for.

    The diagonal of a cell is the straight way between two points that are just within reach.
    """
    lat, lon = F.radians("xcoord"), F.radians("ycoord")
    axes = {"i": F.cos(lat) * F.cos(lon), "j": F.cos(lat) * F.sin(lon), "k": F.sin(lat)}
    straight = 2 * math.sin(min(reach_m / (2000 * EARTH_RADIUS_KM), math.pi / 2))
    width = straight / (math.sqrt(3) * _MARGIN)
    return F.struct(*(F.floor(value / width).alias(name) for name, value in axes.items()))


def _block() -> Column:
    """The block of two by two by two cells that holds ``cell``. It is wider than the reach."""
    return F.struct(*(F.shiftright(f"cell.{name}", 1).alias(name) for name in "ijk"))


def _blocks_around() -> Column:
    """The block ``block`` and the 26 that touch it."""
    steps = (-1, 0, 1)
    at = lambda name, step: (F.col(f"block.{name}") + step).alias(name)
    return F.array(*(F.struct(at("i", i), at("j", j), at("k", k)) for i in steps for j in steps for k in steps))


def _metres(a: Column, b: Column) -> Column:
    return 1000 * haversine_km(a["xcoord"], a["ycoord"], b["xcoord"], b["ycoord"])


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each row of ``left`` as ``a`` with each of ``right`` as ``b`` whose block is the same or touches it."""
    around = left.select(F.struct(*left.columns).alias("a"), F.explode(_blocks_around()).alias("block"))
    return around.join(right.select(F.struct(*right.columns).alias("b"), "block"), "block").select("a", "b")


def _linked_cells(dense: DataFrame, reach_m: float) -> DataFrame:
    """``cell, root`` for each cell with dense points; cells of one place have the same root.

    Two cells are linked by any two points within reach. The outermost points of each are tried first. Only cells that these
    leave in different groups have all their points compared.
    """
    at = F.struct("xcoord", "ycoord")
    sides = (F.col("xcoord"), F.col("ycoord"), F.col("xcoord") + F.col("ycoord"), F.col("xcoord") - F.col("ycoord"))
    outer = F.array_distinct(F.array(*(pick(at, side) for side in sides for pick in (F.min_by, F.max_by))))
    cells = dense.groupBy("cell").agg(F.min("id").alias("node"), outer.alias("outer")).withColumn("block", _block()).checkpoint()
    apart = [F.abs(F.col(f"a.cell.{name}") - F.col(f"b.cell.{name}")) <= 2 for name in "ijk"]
    pairs = _side_by_side(cells, cells).filter(F.col("a.node") < F.col("b.node")).filter(apart[0] & apart[1] & apart[2])
    touch = F.exists("a.outer", lambda p: F.exists("b.outer", lambda q: _metres(p, q) <= reach_m))
    pairs = pairs.select("a.node", F.col("b.node").alias("_node"), touch.alias("linked")).checkpoint()
    first = components(pairs.filter("linked").select(F.col("node").alias("a"), F.col("_node").alias("b")))
    cells = cells.join(first, "node", "left").select("cell", "node", F.coalesce("root", "node").alias("root"))

    other = cells.select(*(F.col(c).alias(f"_{c}") for c in cells.columns))
    open_pairs = pairs.filter("not linked").join(cells, "node").join(other, "_node").filter("root <> _root")
    points = dense.select("cell", at.alias("p"))
    compared = open_pairs.join(points, "cell").join(points.select(F.col("cell").alias("_cell"), F.col("p").alias("q")), "_cell")
    links = compared.filter(_metres(F.col("p"), F.col("q")) <= reach_m).select(F.col("root").alias("a"), F.col("_root").alias("b"))
    second = components(links).select(F.col("node").alias("root"), F.col("root").alias("_root"))
    return cells.join(second, "root", "left").select("cell", F.coalesce("_root", "root").alias("root"))


def visit_places(visits: DataFrame, reach_m: float = REACH_M, dense_visits: int = DENSE_VISITS) -> DataFrame:
    """The place of each visit that has one: ``visit_id`` and the place's ``xcoord`` and ``ycoord``.

    A place is named by its dense visit with the smallest coordinates. Positions are latitude and longitude in degrees, as
    measured; visits without one have no place. At equal distance the dense visit with the smallest coordinates counts as nearest.
    """
    checkpoint_dir(visits.sparkSession)
    # Not a number compares as greater than infinity.
    located = visits.filter("abs(xcoord) < double('infinity') and abs(ycoord) < double('infinity')")
    points = located.groupBy("xcoord", "ycoord").agg(F.count(F.lit(1)).alias("visits")).withColumn("cell", _cell(reach_m))
    points = points.withColumn("block", _block()).withColumn("id", F.monotonically_increasing_id()).checkpoint()

    busy = points.groupBy("cell").agg(F.sum("visits").alias("n")).filter(F.col("n") >= dense_visits).select("cell")
    others = points.join(busy, "cell", "left_anti").select(*points.columns).checkpoint()
    metres = _metres(F.col("a"), F.col("b"))
    near = _side_by_side(others.select("id", "xcoord", "ycoord", "block"), points.select("xcoord", "ycoord", "visits", "block"))
    counted = near.filter(metres <= reach_m).groupBy("a.id").agg(F.sum("b.visits").alias("n")).filter(F.col("n") >= dense_visits)
    counted = counted.select("id").checkpoint()
    dense = points.join(busy, "cell", "left_semi").select(*points.columns).unionByName(others.join(counted, "id").select(*points.columns))

    groups = _linked_cells(dense, reach_m)
    at = F.struct("xcoord", "ycoord")
    lowest = dense.groupBy("cell").agg(F.min(at).alias("lowest")).join(groups, "cell")
    names = lowest.groupBy("root").agg(F.min("lowest").alias("place"))
    places = groups.join(names, "root").select("cell", "place")

    rest = others.join(counted, "id", "left_anti").select("id", "xcoord", "ycoord", "block")
    to_dense = _side_by_side(rest, dense.select("xcoord", "ycoord", "cell", "block")).withColumn("metres", metres)
    nearest = to_dense.filter(F.col("metres") <= reach_m).groupBy("a.id", "a.xcoord", "a.ycoord")
    nearest = nearest.agg(F.min(F.struct("metres", "b.xcoord", "b.ycoord", "b.cell")).alias("to"))
    members = dense.select("xcoord", "ycoord", "cell").unionByName(nearest.select("xcoord", "ycoord", "to.cell"))
    named = members.join(places, "cell").select("xcoord", "ycoord", "place")
    return located.join(named, ["xcoord", "ycoord"]).select("visit_id", "place.xcoord", "place.ycoord")


def place_summary(visits: DataFrame, placed: DataFrame) -> DataFrame:
    """``xcoord, ycoord, visits, drivers, avg_dwell_s`` per place, from visits and what :func:`visit_places` gave."""
    dwell = seconds_between(F.col("arrive_time"), F.col("leave_time"))
    seen = visits.select("visit_id", "driver_id", dwell.alias("dwell_s")).join(placed, "visit_id")
    per_driver = seen.groupBy("xcoord", "ycoord", "driver_id").agg(F.count(F.lit(1)).alias("n"), F.sum("dwell_s").alias("s"))
    total = F.sum("n")
    return per_driver.groupBy("xcoord", "ycoord").agg(
        total.alias("visits"), F.count("driver_id").alias("drivers"), (F.sum("s") / total).alias("avg_dwell_s")
    )
