"""Congestion reports: mean occupancy and band per hour and zone or district,
and the summaries built on the zone report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.functions.measure import risk_colour
from roadgrid.functions.time import hour_instant, hour_title
from roadgrid.operators import layers, patterns, summaries
from roadgrid.operators import report as ops
from roadgrid.operators.daily import latest_fetch, readings_between
from roadgrid.operators.enrich import own_position_zone
from roadgrid.operators.spatial import build_zone_lookup
from roadgrid.plans.context import TrafficData
from roadgrid.session import materialize, work_dir


def congestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy and congestion band per hour and zone (the flagship report)."""
    data = TrafficData(spark, data_dir)
    return ops.zone_hourly_congestion(data.readings, data.lookup, data.zones)


def district_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy and band per hour and district, over readings, not zone means."""
    data = TrafficData(spark, data_dir)
    return ops.district_hourly(data.readings, data.lookup, data.zones)


def zone_hourly_mean_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy per hour and zone on narrow keys, with the zone's bracketed coordinates."""
    data = TrafficData(spark, data_dir)
    return ops.zone_hourly_narrow(data.readings, data.lookup, data.zones)


def _report(spark: SparkSession, data_dir: str) -> tuple[TrafficData, DataFrame]:
    data = TrafficData(spark, data_dir)
    return data, ops.zone_hourly_congestion(data.readings, data.lookup, data.zones)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The congestion report numbered in presentation order (hours, then zone ids as text)."""
    return summaries.order_report(_report(spark, data_dir)[1])


def report_for_hour(spark: SparkSession, data_dir: str, hour: str | None = None) -> DataFrame:
    """One hour's slice of the report; by default the latest hour of the readings."""
    data, report = _report(spark, data_dir)
    if hour is None:
        latest = data.readings.select(F.max_by("t_1h", hour_instant("t_1h")).alias("h")).first()
        hour = latest["h"] if latest else None
    return summaries.report_for_hour(report, hour)


def district_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and district, the number of zones in each congestion band."""
    return summaries.district_band_shares(_report(spark, data_dir)[1])


def city_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: zones reported, zones in the red band, mean and max of zone means."""
    return summaries.city_hourly_summary(_report(spark, data_dir)[1])


def band_hours_per_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and local day, hours in each band."""
    return summaries.band_hours_per_zone_day(_report(spark, data_dir)[1])


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours at which a zone's band changed from its previous reported hour."""
    return summaries.band_transitions(_report(spark, data_dir)[1])


def longest_red_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the longest run of consecutive red hours."""
    return summaries.longest_red_streak(_report(spark, data_dir)[1])


def peak_hour_per_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and local day, the hour with the highest mean."""
    return summaries.peak_hour_per_zone_day(_report(spark, data_dir)[1])


def top_congested_zones_per_hour(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most congested zones of each hour."""
    return summaries.top_congested_zones_per_hour(_report(spark, data_dir)[1], n)


def zone_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and local day: mean, lowest and highest hourly mean, hours reported."""
    return summaries.zone_daily_summary(_report(spark, data_dir)[1])


def weekly_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and week: mean and change from the previous week."""
    return summaries.weekly_zone_trend(_report(spark, data_dir)[1])


def zone_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical congestion per zone and local hour, weekdays apart from weekends."""
    return summaries.zone_hour_of_day_profile(_report(spark, data_dir)[1])


def _district(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TrafficData(spark, data_dir)
    return ops.district_hourly(data.readings, data.lookup, data.zones)


def district_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and local day: mean, busiest hour and red hours."""
    return summaries.district_daily_summary(_district(spark, data_dir))


def district_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How traffic spreads over the hours of the day in each district."""
    return summaries.district_hour_of_day_profile(_district(spark, data_dir))


def choropleth_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coloured zone polygon per hour and zone, with the hour's map title."""
    return layers.choropleth_layer(_report(spark, data_dir)[1])


def label_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone id labels at their label positions, the same set on every map."""
    data, report = _report(spark, data_dir)
    return layers.label_layer(report, data.zones)


def hourly_map_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One GeoJSON FeatureCollection per hour, written one folder per hour.

    The frames are stored under ``out_dir`` (a new folder in the shared
    checkpoint folder by default) and returned as read back."""
    _, report = _report(spark, data_dir)
    frames = layers.hourly_map_frames(layers.choropleth_layer(report))
    out = out_dir or work_dir(spark, "map-frames")
    frames.select("frame", "t_1h").write.mode("overwrite").partitionBy("t_1h").text(out)
    stored = spark.read.schema("value string, t_1h string").text(out)
    return stored.select("t_1h", F.get_json_object("value", "$.title").alias("title"),
                         F.json_array_length(F.get_json_object("value", "$.features"))
                         .cast("bigint").alias("n_features"),
                         F.col("value").alias("frame"))


def congestion_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion per hour and zone counting each reading once: latest fetch
    wins and each row is placed by its own position."""
    data = TrafficData(spark, data_dir)
    rows = own_position_zone(latest_fetch(data.readings), data.lookup)
    return ops.zone_hourly_once(rows, data.zones)


def district_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and local day, how many of its zones had a usable measure."""
    data, report = _report(spark, data_dir)
    return summaries.district_zone_coverage(report, data.zones)


def zone_hour_band_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and local hour of day, the share of reported hours in each band."""
    return summaries.zone_hour_band_heatmap(_report(spark, data_dir)[1])


def zone_rank_stability(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per zone and week, how often the zone was among the ``n`` most congested of its hour."""
    return summaries.zone_rank_stability(_report(spark, data_dir)[1], n)


def last_day_report(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Congestion per hour and zone from the readings of one period alone, with map titles and colours.

    ``start`` and ``end`` are ISO-8601 times with an offset, both included; by default the
    24 hours up to the newest reading. Positions seen only outside the period don't count."""
    data = TrafficData(spark, data_dir)
    rows = readings_between(data.readings, start, end)
    report = ops.zone_hourly_congestion(rows, materialize(build_zone_lookup(rows, data.zones)), data.zones)
    return report.select("t_1h", hour_title("t_1h").alias("title"), "c_qu", "c_ar", "geom", "k", "risk", risk_colour("risk").alias("colour"))


def district_peak_shift(spark: SparkSession, data_dir: str, min_hours: int = 12) -> DataFrame:
    """Per district, how the busiest hour moves between weeks, weekdays and weekends."""
    return patterns.district_peak_shift(_district(spark, data_dir), min_hours)


def unusual_zone_hours(spark: SparkSession, data_dir: str, min_days: int = 5, min_score: float = 3.0) -> DataFrame:
    """Hours in which a zone was far more congested than usual at that time of day."""
    return patterns.unusual_zone_hours(congestion_report_dedup(spark, data_dir), min_days, min_score)


def zone_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly occupancy of each zone: the last 24 hours forecast and measured, and the next 24 forecast."""
    return patterns.zone_day_ahead_forecast(congestion_report_dedup(spark, data_dir))


def sensor_critical_occupancy(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Per sensor, the occupancy at which its road carries the most vehicles."""
    return patterns.sensor_critical_occupancy(latest_fetch(TrafficData(spark, data_dir).readings), min_rows)
