"""Map layers: the data behind one choropleth map per hour.

Any GeoJSON viewer can draw the frames; nothing here renders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.functions.geo import parse_point
from roadgrid.functions.measure import risk_colour
from roadgrid.functions.time import TITLE_PREFIX, hour_title

# Default map view: the centre of Paris and the zoom the maps were drawn at.
MAP_CENTER = (48.856578, 2.351828)
MAP_ZOOM = 12


def choropleth_layer(report: DataFrame, prefix: str = TITLE_PREFIX) -> DataFrame:
    """One coloured polygon per report row, with its hour's map title."""
    return report.select("t_1h", "c_qu", "c_ar", hour_title("t_1h", prefix).alias("title"), "geom",
                         "risk", risk_colour("risk").alias("colour"))


def label_layer(report: DataFrame, zones: DataFrame) -> DataFrame:
    """Each reported zone's id at its label position, over all hours of the report."""
    zone_ids = report.select("c_qu").distinct()
    anchors = zones.select("c_qu", "geom_x_y").where(F.col("geom_x_y").isNotNull())
    pt = parse_point("geom_x_y")
    return (zone_ids.join(F.broadcast(anchors), "c_qu").distinct()
            .withColumn("_pt", pt).where(F.col("_pt").isNotNull())
            .select("c_qu", "geom_x_y", F.col("_pt.lat").alias("lat"), F.col("_pt.lon").alias("lon"),
                    F.col("c_qu").alias("label")))


def hourly_map_frames(layer: DataFrame, center: tuple[float, float] = MAP_CENTER,
                      zoom: int = MAP_ZOOM) -> DataFrame:
    """One GeoJSON FeatureCollection per hour, features ordered by zone id as text.

    A group is one hour's zones, so it is bounded by the zone count."""
    rows = F.array_sort(F.collect_list(F.struct("c_qu", "risk", "colour", "geom", "c_ar")))

    def feature(r):
        return F.struct(F.lit("Feature").alias("type"), F.try_parse_json(r["geom"]).alias("geometry"),
                        F.struct(r["c_qu"].alias("c_qu"), r["risk"].alias("risk"),
                                 r["colour"].alias("colour")).alias("properties"))

    grouped = layer.groupBy("t_1h").agg(F.first("title").alias("title"), rows.alias("_rows"))
    frame = F.struct(F.lit("FeatureCollection").alias("type"), F.col("title"),
                     F.array(F.lit(center[0]), F.lit(center[1])).alias("center"),
                     F.lit(zoom).alias("zoom"), F.transform("_rows", feature).alias("features"))
    return grouped.select("t_1h", "title", F.size("_rows").cast("bigint").alias("n_features"),
                          F.to_json(frame, {"ignoreNullFields": "false"}).alias("frame"))
