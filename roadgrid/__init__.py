"""roadgrid: hourly road-sensor analytics on Spark.

Readings from permanent road sensors are placed in neighbourhood polygons with a
grid-indexed point-in-polygon join, enriched with zone attributes, averaged per
hour and zone or district, graded into congestion bands and turned into
map-ready layers. Every step is a lazy DataFrame transformation, so Catalyst
sees whole pipelines and Spark distributes the work.
"""

__version__ = "0.1.0"
