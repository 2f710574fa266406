"""Points, GeoJSON polygons and planar containment as native Spark expressions.

Positions arrive as ``"lat, lon"`` text and zones as GeoJSON with ``[lon, lat]``
vertices. Containment is the even-odd rule on a polygon's first ring with
longitude as x (holes ignored). It runs as a higher-order-function expression
over a precomputed edge array, so it stays in the JVM with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadgrid.functions.measure import PLAIN_DECIMAL

GEOM_SCHEMA = "struct<type:string,coordinates:array<array<array<double>>>>"
EDGE_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"
POINT_SEPARATOR = ", "


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_point(text: str | Column) -> Column:
    """``struct(lat, lon)`` of ``"lat, lon"``: exactly two plain decimals
    separated by comma and space; NULL for anything else."""
    parts = F.split(_c(text), POINT_SEPARATOR)
    first, second = F.get(parts, 0), F.get(parts, 1)
    ok = (F.size(parts) == 2) & first.rlike(PLAIN_DECIMAL) & second.rlike(PLAIN_DECIMAL)
    return F.when(ok, F.struct(first.try_cast("double").alias("lat"),
                               second.try_cast("double").alias("lon")))


def valid_json(text: str | Column) -> Column:
    """``text`` if it is exactly one JSON value, else NULL.

    Spark's JSON functions accept single quotes, or text after the value."""
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(values) == 1, _c(text))


def geom_type(geom: str | Column) -> Column:
    return F.get_json_object(valid_json(geom), "$.type")


def polygon_ring(geom: str | Column) -> Column:
    """First ring of a GeoJSON Polygon as ``array<array<double>>`` ([lon, lat]).

    NULL for invalid JSON, MultiPolygons and every other type."""
    parsed = F.from_json(valid_json(geom), GEOM_SCHEMA)
    return F.when(parsed["type"] == "Polygon", F.get(parsed["coordinates"], 0))


MULTI_SCHEMA = "struct<type:string,coordinates:array<array<array<array<double>>>>>"


def multipolygon_first_ring(geom: str | Column) -> Column:
    """First ring of the first polygon of a GeoJSON MultiPolygon; NULL otherwise."""
    parsed = F.from_json(valid_json(geom), MULTI_SCHEMA)
    return F.when(parsed["type"] == "MultiPolygon", F.get(F.get(parsed["coordinates"], 0), 0))


def ring_edges(ring: str | Column) -> Column:
    """Edges (x1, y1, x2, y2) of a ring, closing it if the last point differs."""
    r = _c(ring)
    n = F.size(r)

    def edge(i):
        a, b = F.get(r, i), F.get(r, (i + 1) % n)
        return F.struct(F.get(a, 0).alias("x1"), F.get(a, 1).alias("y1"),
                        F.get(b, 0).alias("x2"), F.get(b, 1).alias("y2"))

    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), edge))


def crosses(edge: Column, x: Column, y: Column) -> Column:
    """Whether the ray from (x, y) towards +x crosses ``edge`` (half-open in y)."""
    straddles = (edge["y1"] > y) != (edge["y2"] > y)
    x_at = (edge["x2"] - edge["x1"]) * (y - edge["y1"]) / (edge["y2"] - edge["y1"]) + edge["x1"]
    return F.when(straddles, x < x_at).otherwise(F.lit(False))


def edges_contain(edges: str | Column, x: str | Column, y: str | Column) -> Column:
    """Even-odd containment of point (x, y) in the ring given by its edges.

    Any NULL (no ring, no point, a malformed vertex) gives false."""
    e, px, py = _c(edges), _c(x), _c(y)
    n_cross = F.size(F.filter(e, lambda edge: crosses(edge, px, py)))
    return F.coalesce((n_cross % 2) == 1, F.lit(False))


def ring_bbox(ring: str | Column) -> Column:
    """``struct(min_x, min_y, max_x, max_y)`` of a ring's vertices."""
    r = _c(ring)
    xs = F.transform(r, lambda p: F.get(p, 0))
    ys = F.transform(r, lambda p: F.get(p, 1))
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))


def coordinates_text(geom: str | Column) -> Column:
    """The ``coordinates`` member as nested brackets with ', ' separators.

    Numbers are written in shortest round-trip form, as Python's ``repr`` of a
    float would (``2.3``, ``48.85``); NULL when ``geom`` is not valid JSON or
    has no coordinates."""
    # get_json_object re-serialises the member compactly with numbers in
    # shortest form; spacing the separators gives the bracketed list text.
    raw = F.get_json_object(valid_json(geom), "$.coordinates")
    return F.regexp_replace(raw, ",", ", ")
