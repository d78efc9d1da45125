"""Where buses stand still: connected clusters of zero-speed points.

Two points are linked when their great-circle distance is at most ``link_m``; clusters
are the connected components of that link graph, chains of any length included.

No step pairs up all the points of a place:

1. Points fall into grid cells whose diagonal is shorter than ``link_m``, so all points
   of one cell are linked to each other without comparing them.
2. Cells become the graph's nodes. Two nearby cells are joined when some pair of their
   positions lies within ``link_m``. The boxes around the cells' positions settle most
   pairs of cells at once: all positions are near enough, or none are. Other cells are cut
   into finer ones, whose boxes are compared in the same way, until few enough positions
   are left to compare one by one.
3. Components of the cell graph are found by contraction: each node merges into the first of
   its neighbours in a random order, new in each round, and the merged nodes form the next,
   much smaller graph. Long chains shrink as fast as crowds, and each round is stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.functions.geo import EARTH_RADIUS_M, haversine_m
from crumbline.session import settle

METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0
# Keeps the cell diagonal safely below the link distance.
CELL_MARGIN = 0.99
# Each finer grid has 4 x 4 cells in one of the last; the finest are some millimetres wide.
SPLIT_BITS = 2
FINEST = 6
# Rounding in a box's distance must not decide; closer calls go to the finer cells.
BOX_MARGIN = 1e-7
# So many pairs of positions, or so many for each position, are compared one by one.
DIRECT_PAIRS = 2_000_000
DIRECT_SHARE = 16


def _cell_id(cx: Column, cy: Column) -> Column:
    """One long per cell: both indices offset into 32 unsigned bits."""
    return F.shiftleft(cx + F.lit(1 << 31), 32) + (cy + F.lit(1 << 31))


def cell_side(link_m: float) -> float:
    """Side, in degrees, of a grid cell whose diagonal is shorter than ``link_m``."""
    return CELL_MARGIN * link_m / (math.sqrt(2.0) * METRES_PER_DEGREE)


def with_cell(points: DataFrame, link_m: float) -> DataFrame:
    """Add the finest grid's indices ``fx`` and ``fy``, the cell's ``cx`` and ``cy``, and its id ``cell``."""
    finest = cell_side(link_m) / (1 << SPLIT_BITS * FINEST)
    fine = points.withColumns({"fx": F.floor(F.col("longitude") / finest), "fy": F.floor(F.col("latitude") / finest)})
    cells = fine.withColumns({"cx": F.shiftright("fx", SPLIT_BITS * FINEST), "cy": F.shiftright("fy", SPLIT_BITS * FINEST)})
    return cells.withColumn("cell", _cell_id(F.col("cx"), F.col("cy")))


def _boxes(positions: DataFrame, level: int) -> DataFrame:
    """Box and number of the positions in each cell of a finer grid; level 0 is the grid itself."""
    shift = SPLIT_BITS * (FINEST - level)
    return positions.groupBy("cell", F.shiftright("fx", shift).alias("x"), F.shiftright("fy", shift).alias("y")).agg(
        F.struct(F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"),
                 F.max("longitude").alias("east"), F.count(F.lit(1)).alias("n")).alias("box"))


def _box_distance(near: bool) -> Column:
    """Bound on the distance of any position in box ``a`` from any in box ``b``: none is nearer, or
    none is farther."""
    def apart(low: str, high: str) -> Column:
        forth, back = F.col(f"b.{low}") - F.col(f"a.{high}"), F.col(f"a.{low}") - F.col(f"b.{high}")
        return F.greatest(forth, back, F.lit(0.0)) if near else F.greatest(-forth, -back)

    def cosine(box: str) -> Column:
        ends = [F.cos(F.radians(F.col(f"{box}.{side}"))) for side in ("south", "north")]
        # The equator, if the box holds it, has the largest cosine.
        inside = (F.col(f"{box}.south") <= 0) & (F.col(f"{box}.north") >= 0)
        return F.least(*ends) if near else F.when(inside, F.lit(1.0)).otherwise(F.greatest(*ends))

    half_lat, half_lon = (F.sin(F.radians(apart(*ends)) / 2) for ends in (("south", "north"), ("west", "east")))
    squared = half_lat * half_lat + cosine("a") * cosine("b") * half_lon * half_lon
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(squared, F.lit(1.0))))


def linked_cells(positions: DataFrame, link_m: float, max_abs_lat: float) -> DataFrame:
    """``(src, dst)`` pairs of different cells with positions within ``link_m``, each pair once.

    ``positions`` are distinct, have the columns of :func:`with_cell`, and are stored: they are read in
    every round.
    """
    side = cell_side(link_m)
    # A longitude degree spans at least METRES_PER_DEGREE * cos(max |lat|) metres.
    cos_min = max(math.cos(math.radians(min(max_abs_lat, 89.0))), 1e-6)
    reach_y = math.ceil(link_m / (side * METRES_PER_DEGREE)) + 1
    reach_x = math.ceil(link_m / (side * METRES_PER_DEGREE * cos_min)) + 1
    offsets = F.array(*[F.struct(F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy"))
                        for dx in range(-reach_x, reach_x + 1) for dy in range(-reach_y, reach_y + 1) if (dx, dy) > (0, 0)])
    cells = _boxes(positions, 0)
    # Each cell looks for partners among the nearby cells "after" its own (by offset order).
    pairs = cells.select("cell", "x", "y", "box", F.explode(offsets).alias("o")).select(
        F.col("cell").alias("src"), _cell_id(F.col("x") + F.col("o.dx"), F.col("y") + F.col("o.dy")).alias("dst"),
        F.struct("box.*", "x", "y").alias("a")).join(
        cells.select(F.col("cell").alias("dst"), F.struct("box.*", "x", "y").alias("b")), "dst")
    found, enough = None, max(DIRECT_PAIRS, DIRECT_SHARE * positions.count())
    for level in range(FINEST + 1):
        pairs = pairs.where(_box_distance(near=True) <= link_m * (1 + BOX_MARGIN)).withColumn(
            "linked", _box_distance(near=False) <= link_m * (1 - BOX_MARGIN))
        pairs = settle(pairs)
        sure = pairs.where("linked").select("src", "dst").distinct()
        found = sure if found is None else found.unionByName(sure)
        pairs = pairs.join(sure, ["src", "dst"], "left_anti").drop("linked")
        left = pairs.agg(F.sum(F.col("a.n") * F.col("b.n")).alias("n")).first()["n"] or 0
        if left <= enough or level == FINEST:
            break
        parts = _boxes(positions, level + 1)
        for cell, box in (("src", "a"), ("dst", "b")):
            finer = parts.select(
                F.col("cell").alias(cell), F.shiftright("x", SPLIT_BITS).alias("_x"), F.shiftright("y", SPLIT_BITS).alias("_y"),
                F.struct("box.*", "x", "y").alias("_finer"))
            pairs = pairs.withColumns({"_x": F.col(f"{box}.x"), "_y": F.col(f"{box}.y")}).join(
                finer, [cell, "_x", "_y"]).withColumn(box, F.col("_finer")).drop("_x", "_y", "_finer")
    if not left:
        return found
    shift = SPLIT_BITS * (FINEST - level)

    def members(cell: str, name: str) -> DataFrame:
        return positions.select(F.col("cell").alias(cell), F.shiftright("fx", shift).alias(f"{name}x"), F.shiftright(
            "fy", shift).alias(f"{name}y"), F.col("latitude").alias(f"{name}lat"), F.col("longitude").alias(f"{name}lon"))

    near = haversine_m(F.col("alat"), F.col("alon"), F.col("blat"), F.col("blon")) <= link_m
    compared = pairs.select("src", "dst", F.col("a.x").alias("ax"), F.col("a.y").alias("ay"), F.col("b.x").alias("bx"),
                            F.col("b.y").alias("by")).join(members("src", "a"), ["src", "ax", "ay"]).join(
        members("dst", "b"), ["dst", "bx", "by"]).where(near)
    return found.unionByName(compared.select("src", "dst").distinct())


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: the id of one node of each node's connected component.

    ``edges`` are stored and hold each pair in both directions.
    """
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        def ranked(node: str) -> Column:
            return F.struct(F.xxhash64(node, F.lit(len(steps))).alias("rank"), F.col(node).alias("node"))

        merged = settle(edges.groupBy("src").agg(F.min(ranked("dst")).alias("first")).select(
            F.col("src").alias("node"), F.least("first", ranked("src"))["node"].alias("label")))
        steps.append(merged)
        for end in ("src", "dst"):
            edges = edges.join(merged.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("label", f"_{end}")
        edges = settle(edges.where("_src != _dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct())
    labels = nodes.select("node", F.col("node").alias("label"))
    if steps:
        named = steps.pop()
        while steps:
            later = named.select(F.col("node").alias("label"), F.col("label").alias("last"))
            named = settle(steps.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label")))
        labels = nodes.join(named, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    return labels


def _standstills(breadcrumbs: DataFrame) -> DataFrame:
    return breadcrumbs.where((F.col("speed") == 0) & (F.col("trip_id") != -1)).select("trip_id", "latitude", "longitude")


def position_clusters(points: DataFrame, link_m: float) -> DataFrame:
    """Each distinct position with its ``points`` and the ``label`` of its cluster, stored."""
    positions = settle(with_cell(points.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("points")), link_m))
    bound = positions.agg(F.max(F.abs("latitude")).alias("m")).first()["m"] or 0.0
    links = linked_cells(positions, link_m, float(bound))
    edges = settle(links.withColumn("ends", F.explode(F.array(F.struct("src", "dst"), F.struct(
        F.col("dst").alias("src"), F.col("src").alias("dst"))))).select("ends.*"))
    labels = components(positions.select(F.col("cell").alias("node")).distinct(), edges)
    return positions.join(labels.withColumnRenamed("node", "cell"), "cell").select(
        "latitude", "longitude", "points", "label")


def stop_location_clusters(breadcrumbs: DataFrame, link_m: float = 25.0,
                           min_points: int = 5) -> DataFrame:
    """Clusters of zero-speed points of real trips with at least ``min_points`` points.

    Columns ``points, trips, center_lat, center_lon``.
    """
    still = settle(_standstills(breadcrumbs))
    labels = position_clusters(still, link_m).drop("points")
    return still.join(labels, ["latitude", "longitude"]).groupBy("label").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("trip_id").alias("trips"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
    ).where(F.col("points") >= min_points).select("points", "trips", "center_lat", "center_lon")


def standstill_positions(breadcrumbs: DataFrame, link_m: float = 25.0) -> DataFrame:
    """Every position where a bus of a real trip stood still, with its cluster.

    ``points`` counts its breadcrumbs, ``cell_positions`` the positions in its cell of about 25 metres.
    A cluster of any size has the name of its southernmost position, the westernmost of equals.
    """
    positions = settle(position_clusters(_standstills(breadcrumbs), link_m).withColumns({
        "cell_y": F.floor(F.col("latitude") * 4448), "cell_x": F.floor(F.col("longitude") * 3118)}))
    cells = positions.groupBy("cell_y", "cell_x").agg(F.count(F.lit(1)).alias("cell_positions"))
    clusters = positions.groupBy("label").agg(
        F.min(F.struct("latitude", "longitude")).alias("first"), F.sum("points").alias("cluster_points"))
    return positions.join(cells, ["cell_y", "cell_x"]).join(clusters, "label").select(
        "latitude", "longitude", "points", "cell_positions", F.col("first.latitude").alias("cluster_latitude"),
        F.col("first.longitude").alias("cluster_longitude"), "cluster_points")
