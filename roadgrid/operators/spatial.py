"""First-match point-in-polygon placement of sensor positions in zones.

Each position gets the first zone, in the zone table's line order, whose
polygon contains it; otherwise NULL. Where zones overlap, line order decides,
not the zone id.

The join is indexed by a quadtree whose cells halve from depth to depth. A zone
lies at the depth whose cells are just larger than the zone, in at most four
cells, so small zones have small cells however large others are. A point falls
in one cell of each depth; an equi-join for each depth in use gives it short
candidate lists and no pair twice. The exact even-odd test finds the first
containing candidate of each list, and the first of these by line order wins.
The cell table grows with the zones, not with the readings; it is broadcast only
after its size is checked, and joined by shuffle otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.functions.geo import edges_contain, parse_point, polygon_ring, ring_bbox, ring_edges
from roadgrid.operators.sizing import is_small

# Cells per side of the median zone's bounding box when no cell size is given.
CELLS_PER_ZONE_SIDE = 2
# Most cells per side any zone may span, so one huge or malformed zone cannot
# blow up the grid (larger cells only lengthen the candidate lists).
MAX_CELLS_PER_SIDE = 64
MAX_BROADCAST_CELLS = 500_000


def zone_rings(zones: DataFrame, ring, order: str = "zone_ord") -> DataFrame:
    """Zones with a ring (given as an expression over ``geom``), with its edges
    and bounding box; zones without one are left out."""
    return (zones.select(F.col(order).alias("zone_ord"), "c_qu", ring.alias("_ring"))
            .where(F.col("_ring").isNotNull() & (F.size("_ring") > 0))
            .select("zone_ord", "c_qu", ring_edges("_ring").alias("edges"),
                    ring_bbox("_ring").alias("bbox"))
            .where(F.col("bbox.min_x").isNotNull() & F.col("bbox.min_y").isNotNull()))


def usable_zones(zones: DataFrame, order: str = "zone_ord") -> DataFrame:
    """Zones whose geometry is a Polygon, with first-ring edges and bounding box."""
    return zone_rings(zones, polygon_ring("geom"), order)


def default_cell_size(prepared: DataFrame) -> float:
    """Half the median bounding-box side of the usable zones, but never so small
    that the largest zone spans more than ``MAX_CELLS_PER_SIDE`` cells a side
    (one small aggregate)."""
    side = F.greatest(F.col("bbox.max_x") - F.col("bbox.min_x"),
                      F.col("bbox.max_y") - F.col("bbox.min_y"))
    row = prepared.agg(F.percentile_approx(side, 0.5).alias("median"), F.max(side).alias("largest")).first()
    median = (row["median"] or 0.0) if row else 0.0
    largest = (row["largest"] or 0.0) if row else 0.0
    size = max(median / CELLS_PER_ZONE_SIDE, largest / MAX_CELLS_PER_SIDE)
    return size if size > 0 else 1.0


def grid_cell(value, size: float):
    """Index of the grid cell holding a coordinate."""
    return F.floor(value / F.lit(size))


def zone_grid(prepared: DataFrame, cell_size: float) -> DataFrame:
    """One row per grid cell touched by a zone's bounding box, with its
    candidate zones ordered by line position."""
    b = F.col("bbox")
    cells = (prepared
             .withColumn("cell_x", F.explode(F.sequence(grid_cell(b["min_x"], cell_size),
                                                          grid_cell(b["max_x"], cell_size))))
             .withColumn("cell_y", F.explode(F.sequence(grid_cell(b["min_y"], cell_size),
                                                          grid_cell(b["max_y"], cell_size)))))
    return (cells.groupBy("cell_x", "cell_y")
            .agg(F.array_sort(F.collect_list(F.struct("zone_ord", "c_qu", "edges")))
                 .alias("candidates")))


def assign_zone(points: DataFrame, zones: DataFrame, point_col: str = "geo_point_2d",
                out_col: str = "c_qu", cell_size: float | None = None,
                order: str = "zone_ord", max_broadcast_cells: int = MAX_BROADCAST_CELLS) -> DataFrame:
    """Left spatial join: add ``out_col``, the first containing zone's id, to ``points``."""
    return first_container(points, usable_zones(zones, order), point_col, out_col, cell_size,
                           max_broadcast_cells)


def quadtree_cell_size() -> Column:
    """Side of the cells that hold a zone of ``prepared``: the power of two at or above its longer side.

    A zone without any extent contains no point and gets NULL."""
    b = F.col("bbox")
    side = F.greatest(b["max_x"] - b["min_x"], b["max_y"] - b["min_y"])
    return F.when(side > 0, F.pow(F.lit(2.0), F.ceil(F.log2(side))))


def first_container(points: DataFrame, prepared: DataFrame, point_col: str = "geo_point_2d",
                    out_col: str = "c_qu", cell_size: float | None = None,
                    max_broadcast_cells: int = MAX_BROADCAST_CELLS) -> DataFrame:
    """Add ``out_col``: the ``c_qu`` of the first ring of ``prepared`` (see
    :func:`zone_rings`), by ``zone_ord``, that contains each point.

    With ``cell_size``, all zones lie in cells of that size instead of a quadtree's."""
    sized = prepared.withColumn("cell_size", quadtree_cell_size() if cell_size is None else F.lit(float(cell_size)))
    sizes = sorted(r[0] for r in sized.where("cell_size IS NOT NULL").select("cell_size").distinct().collect())
    grids = [zone_grid(sized.where(F.col("cell_size") == size), size) for size in sizes]
    small = not grids or is_small(reduce(DataFrame.unionByName, grids), max_broadcast_cells)
    pt = parse_point(point_col)
    joined = points.withColumn("_pt", pt)
    lon, lat = F.col("_pt.lon"), F.col("_pt.lat")
    for depth, (size, grid) in enumerate(zip(sizes, grids)):
        cells = grid.toDF("_cx", "_cy", "_candidates")
        here = (grid_cell(lon, size) == F.col("_cx")) & (grid_cell(lat, size) == F.col("_cy"))
        first = F.get(F.filter("_candidates", lambda z: edges_contain(z["edges"], lon, lat)), 0)
        joined = joined.join(F.broadcast(cells) if small else cells, here, "left") \
            .withColumn(f"_first_{depth}", F.struct(first["zone_ord"].alias("zone_ord"), first["c_qu"].alias("c_qu"))).drop("_cx", "_cy", "_candidates")
    hits = [F.when(F.col(f"_first_{i}.zone_ord").isNotNull(), F.col(f"_first_{i}")) for i in range(len(sizes))]
    found = F.array_min(F.array(*hits))["c_qu"] if hits else F.lit(None).cast("string")
    return joined.withColumn(out_col, found).drop("_pt", *[f"_first_{i}" for i in range(len(sizes))])


def distinct_positions(readings: DataFrame) -> DataFrame:
    """Distinct (iu_ac, geo_point_2d) pairs, compared as exact text; NULL is a value."""
    return readings.select("iu_ac", "geo_point_2d").distinct()


def extend_lookup(lookup: DataFrame, readings: DataFrame, zones: DataFrame) -> DataFrame:
    """A stored lookup and the positions of ``readings`` that it lacks; only those are placed."""
    known = lookup.select(F.col("iu_ac").alias("_iu"), F.col("geo_point_2d").alias("_g"))
    same = (F.col("iu_ac") == F.col("_iu")) & F.col("geo_point_2d").eqNullSafe(F.col("_g"))
    new = distinct_positions(readings).join(known, same, "left_anti")
    return lookup.select("iu_ac", "geo_point_2d", "c_qu").unionByName(build_zone_lookup(new, zones))


def build_zone_lookup(readings: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """The sensor lookup: one row per distinct sensor position with its zone."""
    return assign_zone(distinct_positions(readings), zones, cell_size=cell_size).select(
        "iu_ac", "geo_point_2d", "c_qu")

